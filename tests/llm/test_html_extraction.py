"""Tests for wrapper induction and main text extraction, using synthetic sites with known article text."""

import functools
import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import queries, wrappers
from stationcast.llm.html_extraction import (
    MAX_WRAPPER_TERMS,
    extract_main_text,
    infer_wrappers,
)
from stationcast.llm.markup import parse_page
from stationcast.llm.tables import SCHEMAS, read_table
from tests.llm.support import generate_text, add_extra_columns
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = SCHEMAS["pages"]

# Only the first template uses semantic markup. For the others, boilerplate can only be detected by comparing pages.
TEMPLATES = {
    "marked": "<header><h1>Site</h1></header><nav>{menu}</nav><div class='cookie-bar'>{notice}</div><main><article>"
    "<h1>{title}</h1>{body}<div class=ad>{advert}</div><form><p>Sign up</p></form></article>"
    "<section id=comments>{comments}</section></main><aside><p>{advert}</p></aside><footer>{legal}</footer>",
    "nameless": "<div>{menu}</div>{optional}<div><div><h1>{title}</h1>{body}</div><div>{comments}</div></div>"
    "<div><p>{legal}</p></div>",
    "cryptic": "<form><div class='a1 has-sidebar'><div class=b>{menu}</div><div class=c><h1>{title}</h1><div class=d>"
    "{body}<div class=e>{notice}</div><div class=f>{menu}</div></div></div><div class=g><p>{legal}</div></div></form>",
    "tabular": "<table><tr><td>{menu}<tr><td>{notice}<td><h1>{title}</h1>{body}<tr><td>{legal}</table>",
}


def generate_page(template, seed):
    rng = random.Random(seed)

    def random_text(n_words):
        return generate_text(n_words, rng.randrange(10**9))

    title = random_text(5)
    blocks = [("p", random_text(40))] + [
        (rng.choice(["p", "p", "h2", "blockquote"]), random_text(30))
        for _ in range(seed % 9)
    ]
    markup = template.format(
        menu="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{random_text(2)}</a>" for n in range(rng.randint(3, 6))
        )
        + "</ul>",
        notice="We store small files on your device.",
        optional=rng.choice(["", "<div>Closed on Sundays.</div>"]),
        title=title,
        body="".join(f"<{tag}>{block}</{tag}>" for tag, block in blocks),
        advert=random_text(12),
        comments="".join(
            f"<div><h4>{random_text(1)}</h4><p>{random_text(25)}</p></div>"
            for _ in range(rng.randint(0, 5))
        ),
        legal=generate_text(400, 0),
    )
    return f"<html><head><title>{title}</title></head><body>{markup}", "\n".join(
        [title, *(b for _, b in blocks)]
    )


def induce_wrapper(*pages):
    terms = (
        wrappers.fold_repeated_groups(wrappers.parse_wrapper(parse_page(page).stream))
        for page in pages
    )
    return wrappers.render_wrapper(functools.reduce(wrappers.generalize, terms))


def test_mismatches_become_optional_terms_and_repeated_groups():
    first = "<h1>a</h1><div class=note>b</div><div class=item>c</div><dl><dt>d<dd>e<dt>f<dd>g</dl>"
    second = (
        "<h1>h</h1><div class=item>i</div><div class=item>j</div><dl><dt>k<dd>l</dl>"
    )
    wrapper = induce_wrapper(first, second)
    assert (
        wrapper
        == "h1 # / div.note # / ? ( div.item # / ? )+ dl ( dt # / ? dd # / ? )+ /"
    )
    assert wrappers.render_wrapper(wrappers.parse_wrapper(wrapper)) == wrapper
    assert (
        induce_wrapper("<div>a</div><div>b</div>", "<div>c</div><div>d</div>")
        == "div # / div # /"
    )


@pytest.mark.parametrize("site", TEMPLATES)
def test_wrapper_matches_every_block_of_unseen_pages(site):
    wrapper = wrappers.parse_wrapper(
        induce_wrapper(*(generate_page(TEMPLATES[site], seed)[0] for seed in range(30)))
    )
    assert wrapper.size < 60
    for seed in range(30, 60):
        page = wrappers.parse_wrapper(
            parse_page(generate_page(TEMPLATES[site], seed)[0]).stream
        )
        assert set(dict(wrappers.match_blocks_to_slots(wrapper, page))) == set(
            page.slots()
        )


def test_extracts_articles_with_or_without_semantic_markup():
    cases = [
        (site, *generate_page(template, seed))
        for site, template in TEMPLATES.items()
        for seed in range(30)
    ]
    pages = create_df(
        PAGES_SCHEMA,
        [
            (n, f"https://{site}.example/{n}", markup)
            for n, (site, markup, _) in enumerate(cases)
        ],
    )
    wrappers_df = infer_wrappers(pages)
    assert collect_sorted_rows(
        extract_main_text(pages, wrappers_df), "page_id", "text"
    ) == [(n, row[2]) for n, row in enumerate(cases)]
    assert collect_sorted_rows(
        infer_wrappers(pages.repartition(7)), "host", "wrapper"
    ) == collect_sorted_rows(wrappers_df, "host", "wrapper")


def generate_sectioned_page(template_id, seed, section_ids, paragraphs=1):
    """Return the markup and expected text of a synthetic page with one section per ID.

    The page includes a notice that is identifiable as boilerplate only because it repeats across the template's pages.
    """

    def to_slug(number):
        return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))

    section_texts = [
        [generate_text(12, (seed * 100 + i) * 10 + n) for n in range(paragraphs)]
        for i in range(len(section_ids))
    ]
    body = "".join(
        f"<section id={to_slug(n)}><p>{'<p>'.join(section)}</section>"
        for n, section in zip(section_ids, section_texts)
    )
    markup = f"<div class={to_slug(template_id)}><article>{body}<div class=e>Closed on Sundays.</div></article></div>"
    return markup, "\n".join(text for section in section_texts for text in section)


@pytest.mark.parametrize("names", ["per template", "per page"])
def test_host_exceeding_wrapper_size_limit_keeps_all_templates(names):
    def build_page(n):
        first_section_id = 40 * (n % 70 if names == "per template" else n)
        return generate_sectioned_page(
            n % 70,
            n,
            range(first_section_id, first_section_id + 40),
            paragraphs=1 + n // 70,
        )

    cases = [("large", *build_page(n)) for n in range(210)]
    cases += [
        ("small", *generate_page(TEMPLATES["nameless"], seed)) for seed in range(30)
    ]
    pages = create_df(
        PAGES_SCHEMA,
        [
            (n, f"https://{site}.example/{n}", markup)
            for n, (site, markup, _) in enumerate(cases)
        ],
    )
    wrappers_df = infer_wrappers(pages)
    assert collect_sorted_rows(
        extract_main_text(pages, wrappers_df), "page_id", "text"
    ) == [(n, row[2]) for n, row in enumerate(cases)]

    wrapper_rows = collect_sorted_rows(wrappers_df, "host", "wrapper")
    sizes = [
        wrappers.parse_wrapper(wrapper).size
        for host, wrapper in wrapper_rows
        if host == "large.example"
    ]
    assert max(sizes) <= MAX_WRAPPER_TERMS < sum(sizes)
    assert (
        collect_sorted_rows(infer_wrappers(pages.repartition(7)), "host", "wrapper")
        == wrapper_rows
    )

    if names == "per template":
        unseen_pages = create_df(
            PAGES_SCHEMA,
            [(n, "https://large.example/", build_page(n)[0]) for n in range(210, 280)],
        )
        texts = collect_sorted_rows(
            extract_main_text(unseen_pages, wrappers_df), "page_id", "text"
        )
        assert texts == [(n, build_page(n)[1]) for n in range(210, 280)]


def test_handles_edge_case_pages():
    paragraphs = [generate_text(10, seed) for seed in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><p>only a menu</p></nav><footer>and a footer", ""),
        ("bare  text &lt;b&gt; 1 < 2", "bare text <b> 1 < 2"),
        (
            "<P title='a>b'>x&amp;amp;<B>y</B>\n&#x1F600;&nbsp;z<br>w</div><!-- <p>no",
            "x&amp;y 😀 z\nw",
        ),
        (
            "<script>'</p>'</script><style>p{}</style><svg/><p>same<p>same<script>no end",
            "same\nsame",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    urls = [None, "https://shared.example/"]
    rows = [
        (n, url, markup)
        for n, (markup, _) in enumerate(cases)
        for url in [*urls, f"//own{n}.example"]
    ]
    rows += [(None, "//twice.example", "<p>copy")] * 2
    result = extract_main_text(
        add_extra_columns(create_df(PAGES_SCHEMA, rows), "text", "host", "wrapper")
    )
    expected = [
        (n, text, len(text)) for n, (_, text) in enumerate(cases) for _ in range(3)
    ]
    assert (
        collect_sorted_rows(result, "page_id", "text", "n_chars")
        == [(None, "copy", 4)] * 2 + expected
    )
    assert extract_main_text(create_df(PAGES_SCHEMA, [])).count() == 0


def test_extracts_exact_article_from_ambiguous_or_malformed_markup():
    body = "<p>The first paragraph.</p><p>The second one.</p>"
    text = "The first paragraph.\nThe second one."
    boilerplate_snippets = [
        "<p hidden>x</p><div style='color: red; DISPLAY : none'>x</div><span hidden>x</span>",
        "<ins class=adsbygoogle>x</ins><a class=share-link href=/s>x</a><span class=ad>x<span>x</span>x</span>",
        "<video src=a><p>x</p></video><object>x</object><canvas>x</canvas><img class=ad><span class='ad'/>",
        "<div class=cookieBanner>x</div><div id=userComments><p>x</div><ul id=menu><li>x</ul><p id=notice>x</p>",
        "<site-footer><p>x</p></site-footer><amp-ad>x</amp-ad><div class='ad'/><p><span class=ad>never closed</p>",
        "<script src='a'/><script src=a/>x</script><style>x</style media><!--><!-- x --!>",
    ]
    layouts = [
        "<article class='post comments-open'>{}</article><div>x</div>",
        "<div class='layout sidebar-left'><article>{}</article><aside>x</aside></div>",
        "<div class=content-sidebar-wrap><div class=content>{}</div><div class=sidebar><p>x</div></div>",
        "<body class=ad-layout style='display:none'><div class=hasSidebar title='hidden class=ad'>{}</div>",
        "<nav><ul><li><a href=/>x</a><main>{}<div class=replies><article><p>"
        + "x " * 99
        + "</article></div></main>",
    ]
    cases = [
        (f"<article>{snippet}{body}</article>", text)
        for snippet in boilerplate_snippets
    ]
    cases += [(layout.format(body), text) for layout in layouts]
    cases += [
        (
            f"<article><header><div><h1>Title</h1></div><p>x</p></header>{body}</article>",
            f"Title\n{text}",
        ),
        (
            "<h2 id=social-life><a class=header>A</a></h2><pre>b <span class=comment># c</span></pre>",
            "A\nb # c",
        ),
        ("<p>before <span class=sponsored>x</span> after", "before after"),
        (f"<p>&#{'1' * 5_000}; &#{'0' * 5_000}65; &#000000000;", "� A �"),
    ]
    pages = create_df(
        PAGES_SCHEMA,
        [(n, f"//site{n}.example", markup) for n, (markup, _) in enumerate(cases)],
    )
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(cases)
    ]


def test_handles_boilerplate_and_end_tags_at_any_nesting_depth():
    paragraphs = [generate_text(10, seed) for seed in range(300)]
    article_tail = "<div class=ad><p>x</p></div><p hidden>x</p><aside><div>x</div></aside><p>The end.</p>"
    trailing_boilerplate = "<div>x</div><div id=comments><p>x</div><footer>x</footer>"
    # Synthetic articles with one unclosed div per paragraph, either all identical or with distinct class names.
    bodies = [
        "".join(f"<div><p>{text}</p>" for text in paragraphs),
        "".join(
            f"<div class={'x' * (n + 1)}><p>{text}</p>"
            for n, text in enumerate(paragraphs)
        ),
    ]
    cases = [
        (
            f"<article>{body}{article_tail}</article>{trailing_boilerplate}",
            "\n".join([*paragraphs, "The end."]),
        )
        for body in bodies
    ]
    cases += [
        (
            "<div>" * 300
            + f"<form><nav>x</nav><main><article>{article_tail}</article>{trailing_boilerplate}</main></form>",
            "The end.",
        ),
        (
            "<article><aside>"
            + "<div class=reply><p>x" * 2_000
            + "</aside><p>The end.",
            "The end.",
        ),
    ]
    rows = [
        (n, url, markup)
        for n, (markup, _) in enumerate(cases)
        for url in (None, f"//site{n}.example")
    ]
    expected = [(n, text) for n, (_, text) in enumerate(cases) for _ in range(2)]
    assert (
        collect_sorted_rows(
            extract_main_text(create_df(PAGES_SCHEMA, rows)), "page_id", "text"
        )
        == expected
    )


TAG_SOUP = st.builds(
    "<{}{}{}>{}".format,
    st.sampled_from(["", "", "/"]),
    st.sampled_from("div p li ul td tr main nav h1 a span video br amp-ad".split()),
    st.sampled_from(["", "", "/", " hidden", " class=ad", " class='x y'/", " id=#"]),
    st.sampled_from(["", "text", "&#9999999999;", "<"]),
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TAG_SOUP, max_size=40).map("".join))
def test_arbitrary_markup_parses_to_balanced_stream_with_one_slot_per_block(markup):
    page = parse_page(markup)
    assert wrappers.render_wrapper(wrappers.parse_wrapper(page.stream)) == page.stream
    assert (
        len(list(wrappers.parse_wrapper(page.stream).slots()))
        == len(page.texts)
        == len(page.linked)
    )


def test_query_returns_article_element_text(spark, sample_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = collect_sorted_rows(read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article_text(markup), len(extract_article_text(markup)))
        for page_id, url, markup in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == expected

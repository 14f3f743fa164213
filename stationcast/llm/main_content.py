"""Main content extraction: select the wrapper slots that hold the article, using per-host slot statistics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from stationcast.llm.markup import FURNITURE, HEADING_TAGS, LAYOUT_TAGS, TEXT, tag_of
from stationcast.llm.wrappers import Term

# A slot is a menu above this link text ratio, and template text below this fraction of the article's distinct ratio.
MENU_LINK_RATIO = 0.8
TEMPLATE_DISTINCT_RATIO = 0.35

# Weight multiplier for a region that is marked up as an article or contains the main heading.
_ARTICLE_MARKUP_BONUS = 4


class SlotStats(NamedTuple):
    """Text statistics for one slot, aggregated over a host's pages."""

    new_chars: float
    """Non-link characters per page, counting each distinct text once."""
    link_share: float
    variety: float
    """Ratio of distinct texts to blocks."""


def select_article_blocks(
    page: Term, slot_stats: Mapping[Term, SlotStats]
) -> set[Term]:
    """Return the text blocks of a page's article. ``slot_stats`` maps each block to the statistics of its slot.

    The article is the innermost region that holds most of the distinct text, plus any main heading on the path to it.
    Boilerplate, menus and repeated template text inside that region are excluded.
    """

    def content_weight(term: Term) -> float:
        """Sum ``new_chars`` once per slot, so that list lengths on this page do not affect the weight."""
        return sum(
            slot.new_chars
            for slot in {slot_stats[block] for block, _ in iter_blocks(term)}
        )

    def iter_blocks(term: Term, parent_token: str = "") -> Iterator[tuple[Term, str]]:
        if term.token == TEXT:
            yield term, tag_of(parent_token)
        elif not term.token.startswith(FURNITURE) or _wraps_page(term):
            for child in term.body:
                yield from iter_blocks(child, term.token)

    region, headings = page, []
    while tag_of(region.token) != "article":
        weights = {
            term: content_weight(term)
            * (_ARTICLE_MARKUP_BONUS if _has_article_markup(term) else 1)
            for term in region.body
        }
        child = _find_dominant_child(region, weights)
        if not child:
            break
        headings += [term for term in region.body if tag_of(term.token) == "h1"]
        region = child
    if region is not page:
        headers = (term for term in region.body if "header" in term.token)
        headings += [term for header in headers for term in _find(header, "h1")]

    blocks = dict(pair for term in [*headings, region] for pair in iter_blocks(term))
    main_slot = max((slot_stats[block] for block in blocks), default=None)

    def is_article_slot(slot: SlotStats, tag: str) -> bool:
        if slot == main_slot or tag in HEADING_TAGS - {"h1"}:
            return True
        return slot.variety >= TEMPLATE_DISTINCT_RATIO * main_slot.variety and (
            tag == "h1" or slot.link_share <= MENU_LINK_RATIO
        )

    return {
        block
        for block, tag in blocks.items()
        if is_article_slot(slot_stats[block], tag)
    }


def _find_dominant_child(region: Term, weights: Mapping[Term, float]) -> Term | None:
    """Return the child of ``region`` that holds the article, or None if no single child does."""
    children = [term for term in region.body if weights[term]]
    semantic_children = [
        term
        for term in children
        if _contains_tag(term, "article") or _contains_tag(term, "main")
    ]
    best = max(semantic_children or children, key=weights.get, default=None)
    if not best or tag_of(best.token) not in LAYOUT_TAGS:
        return None
    if semantic_children:
        return best
    siblings = [term for term in children if term is not best]
    is_repeated = any(
        term.token == best.token and best.token not in ("div", "table", "tr", "td")
        for term in siblings
    )
    has_prose = bool(region.token) and any(
        tag_of(term.token) == "p" for term in siblings
    )
    return (
        None
        if is_repeated or has_prose or 2 * weights[best] <= sum(weights.values())
        else best
    )


def _has_article_markup(term: Term) -> bool:
    return tag_of(term.token) in LAYOUT_TAGS and (
        _contains_tag(term, "h1") or _contains_tag(term, "article")
    )


def _wraps_page(term: Term) -> bool:
    """Check whether an element marked as boilerplate contains the whole article, such as a page-wide form."""
    is_layout = tag_of(term.token) in LAYOUT_TAGS and "header" not in term.token
    return is_layout and (
        _contains_tag(term, "main")
        or _contains_tag(term, "h1")
        and _contains_tag(term, "p")
        or _is_sidebar_layout(term)
    )


def _is_sidebar_layout(term: Term) -> bool:
    """Check whether an element named "sidebar" is really a container for both a sidebar and a content column."""
    if "sidebar" not in term.token:
        return False
    boilerplate = {child for child in term.body if child.token.startswith(FURNITURE)}
    has_prose = any(
        tag_of(child.token) in LAYOUT_TAGS and _contains_tag(child, "p")
        for child in set(term.body) - boilerplate
    )
    return has_prose and any(
        "sidebar" in child.token or "aside" in child.token for child in boilerplate
    )


def _contains_tag(term: Term, tag: str) -> bool:
    return any(_find(term, tag))


def _find(term: Term, tag: str) -> Iterator[Term]:
    """Yield the outermost ``tag`` elements in ``term``, including ``term`` itself, skipping nested boilerplate."""
    if tag_of(term.token) == tag:
        yield term
    else:
        yield from (
            found
            for child in term.body
            if child.token[0] != FURNITURE
            for found in _find(child, tag)
        )

"""Parse a page's HTML into a well-formed token stream and its text blocks.

The stream has a token for each opening block element (``div.story``, or ``!div.sidebar`` if it is marked as
boilerplate), ``/`` for each closing one, and ``#`` for each text block. Inline tags and empty elements emit no tokens.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import defaultdict
from typing import NamedTuple

TEXT, CLOSE, FURNITURE = "#", "/", "!"

# Block elements by role: page layout, body text, and boilerplate that is never part of an article.
LAYOUT_TAGS = frozenset(
    "div section article main table tbody tr td center form fieldset details".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption address caption thead tfoot th summary hgroup".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
_BLOCK_TAGS = LAYOUT_TAGS | _TEXT_TAGS | _BOILERPLATE_TAGS

# Inline elements whose text is only fallback content, and void elements, which never contain text.
_FALLBACK_TAGS = frozenset("video audio object canvas".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# Keywords in a class, id or role that mark boilerplate. Widget keywords also apply to inline elements mid-sentence.
_WIDGET_KEYWORDS = frozenset(
    "ad ads adslot adsbygoogle advert adverts advertisement advertising sponsor sponsored promo share sharing "
    "cookie cookies consent gdpr newsletter subscribe".split()
)
_BOILERPLATE_KEYWORDS = _WIDGET_KEYWORDS | frozenset(
    "nav navbar navigation menu toolbar breadcrumb breadcrumbs pager pagination header masthead topbar banner footer "
    "contentinfo copyright sidebar aside complementary widget related social notice alert popup modal "
    "comment comments reply replies respond".split()
)
_HIDDEN = "hidden"

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "main": ("nav", "header", "aside", "menu", "ul", "li"),
}

# Streams are traversed recursively, so nesting is collapsed from this depth on; see ``_PageParser._deep_token``.
_MAX_DEPTH = 60
_DEEPEST_NAME, _DEEPEST_FURNITURE = 80, 120

_MARKUP = re.compile(
    r"""<(?:!(?=--).*?(?:--!?>|\Z) | [!?][^>]*+>?
    | (script|style|title|noscript|template|textarea|select|button|iframe|svg)(?![\w-])
        (?:/>|[^>]*+(?<=["'\s]/)>|.*?(?:</\1(?![\w-])[^>]*+>?|\Z))
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SELF_CLOSED = re.compile(r"""(?<![^"'\s])/\Z""")
_MODIFIER_CLASS_PATTERN = re.compile(
    "^(has|with|no|tag|category) |^(comments?|ads?) (open|closed|enabled|disabled|free)$"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python rejects integers with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Page(NamedTuple):
    """``texts`` holds the decoded, whitespace-normalized blocks in order; ``linked``, their link character counts."""

    stream: str
    texts: list[str]
    linked: list[int]


def parse_page(markup: str | None) -> Page:
    """Parse any string as HTML. Missing end tags are implied, and unmatched end tags only end the current text block.

    Text in inline elements that are hidden, widgets or media fallback content is excluded from its block.
    """
    parser = _PageParser()
    parts = _MARKUP.split(markup or "")
    parser.text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            parser.tag(tag.lower(), bool(closing_slash), attributes)
        if text:
            parser.text(text)
    parser.close_down_to(0)
    return Page(" ".join(parser.tokens), parser.texts, parser.linked)


def tag_of(token: str) -> str:
    return token.removeprefix(FURNITURE).partition(".")[0]


class _PageParser:
    def __init__(self) -> None:
        self.tokens, self.texts, self.linked = [], [], []
        self._open, self._pending = [], []
        # The depths at which each tag is open, and a (depth, token) stack of the open elements that emitted a token.
        self._depths, self._nested = defaultdict(list), []
        # The depth of a boilerplate element nested too deeply to emit a token. Its text is dropped instead.
        self._furniture_depth = None
        self._in_link, self._link_chars = False, 0
        # The inline tag whose text is being suppressed (one entry per nesting level), and the depth where it opened.
        self._muted, self._muted_depth = [], 0

    def text(self, text: str) -> None:
        if self._muted or self._furniture_depth:
            return
        self._pending.append(
            html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        )
        if self._in_link:
            self._link_chars += len(self._pending[-1].strip())

    def tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        depth = len(self._open)
        if tag in ("br", "hr"):
            self.close_down_to(depth)
        elif not _is_block(tag):
            self._inline_tag(tag, is_closing, attributes)
        elif is_closing:
            self.close_down_to(self._depths[tag][-1] if self._depths[tag] else depth)
            self._in_link = False
        else:
            while depth and self._open[depth - 1] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                depth -= 1
            self.close_down_to(depth)
            self._open.append(tag)
            self._depths[tag].append(depth)
            token = _opening_token(tag, attributes)
            if depth < _MAX_DEPTH or (token := self._deep_token(token, depth)):
                self.tokens.append(token)
                self._nested.append((depth, token))
            if tag in ("article", "main", "h1"):
                self._muted.clear()
            if attributes and _SELF_CLOSED.search(attributes):
                self.close_down_to(depth)

    def close_down_to(self, depth: int) -> None:
        """Flush the current text block, then close all but the outermost ``depth`` elements."""
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.tokens.append(TEXT)
                self.texts.append(text)
                self.linked.append(min(self._link_chars, len(text)))
            self._pending, self._link_chars = [], 0
        while self._nested and self._nested[-1][0] >= depth:
            self._nested.pop()
            if self.tokens[-1] in (TEXT, CLOSE):
                self.tokens.append(CLOSE)
            else:
                self.tokens.pop()
        while len(self._open) > depth:
            self._depths[self._open.pop()].pop()
        if depth < self._muted_depth:
            self._muted.clear()
        if self._furniture_depth and depth <= self._furniture_depth:
            self._furniture_depth = None

    def _deep_token(self, token: str, depth: int) -> str | None:
        """Return a deeply nested element's token, or None if it repeats an ancestor with no boilerplate in between.

        Past ``_DEEPEST_NAME``, regular elements are reduced to their tag, so only nested boilerplate can add much
        depth. Past ``_DEEPEST_FURNITURE``, boilerplate emits no token and its text is dropped during parsing.
        """
        if not token.startswith(FURNITURE):
            token = token if len(self._nested) < _DEEPEST_NAME else tag_of(token)
            ancestors = (ancestor for _, ancestor in reversed(self._nested))
            return (
                None
                if token
                in itertools.takewhile(
                    lambda ancestor: ancestor[0] != FURNITURE, ancestors
                )
                else token
            )
        if len(self._nested) >= _DEEPEST_FURNITURE:
            self._furniture_depth = self._furniture_depth or depth
            return None
        return token

    def _inline_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or _SELF_CLOSED.search(attributes)
        ):
            return
        if tag in self._muted[:1] and is_closing:
            self._muted.pop()
        elif tag in self._muted[:1]:
            self._muted.append(tag)
        elif not (self._muted or is_closing) and _is_suppressed(tag, attributes):
            self._muted, self._muted_depth = [tag], len(self._open)


def _is_block(tag: str) -> bool:
    """Check for a block element. Custom elements count only if named as boilerplate, such as ``site-footer``."""
    return (
        tag in _BLOCK_TAGS
        or "-" in tag
        and not _BOILERPLATE_KEYWORDS.isdisjoint(tag.split("-"))
    )


def _is_suppressed(tag: str, attributes: str) -> bool:
    markers = _boilerplate_markers(tag, _parse_attributes(attributes))
    return (
        tag in _FALLBACK_TAGS
        or _HIDDEN in markers
        or not markers.isdisjoint(_WIDGET_KEYWORDS)
    )


def _opening_token(tag: str, attributes: str) -> str:
    """Return the tag plus its boilerplate markers, or else its first class or a layout element's id (letters only)."""
    attrs = _parse_attributes(attributes)
    markers = _boilerplate_markers(tag, attrs)
    if markers or tag in _BOILERPLATE_TAGS or tag == "form":
        return FURNITURE + ".".join([tag, *sorted(markers)])
    names = attrs.get("class", "").split() + (
        attrs.get("id", "").split() if tag in LAYOUT_TAGS else []
    )
    return ".".join([tag, *(re.sub("[^a-z]", "", name.lower()) for name in names[:1])])


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes)
    }


def _boilerplate_markers(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return the keywords that mark an element as boilerplate. A heading's id only repeats its text and is ignored."""
    attr_keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    names = [tag] * ("-" in tag) + [
        name for key in attr_keys if key in attrs for name in attrs[key].split()
    ]
    phrases = (" ".join(_NAME_WORD.findall(name)).lower() for name in names)
    markers = {
        word
        for phrase in phrases
        if not _MODIFIER_CLASS_PATTERN.search(phrase)
        for word in phrase.split()
    }
    markers &= _BOILERPLATE_KEYWORDS
    is_hidden = (
        _HIDDEN in attrs or "style" in attrs and _INVISIBLE_STYLE.search(attrs["style"])
    )
    return markers | {_HIDDEN} if is_hidden else markers

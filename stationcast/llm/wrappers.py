"""Wrapper induction with union-free regular expressions over token streams (Crescenzi, Mecca and Merialdo, 2001).

A wrapper starts as one page's token stream and is generalized by aligning it with another. Terms found on only one
side become optional. If such a mismatch is another instance of a nearby term, the span between them becomes a repeated
group. Each ``#`` is a text slot. A wrapper is serialized as a token stream with parentheses and quantifiers::

    !nav ul ( li # / )+ / / !div.ad # / ? article h1 # / ( p # / h2 # / ? )+ /
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from difflib import SequenceMatcher

from stationcast.llm.markup import CLOSE, LAYOUT_TAGS, TEXT, tag_of

# Above this count, siblings of the same shape are treated as a list, even if the count has not varied across pages.
_MAX_FIXED_SIBLINGS = 8


@dataclass(frozen=True, eq=False)
class Term:
    """A text slot or an element. A ``repeated`` term starts a group, unless it is ``joined`` to the preceding one."""

    token: str
    body: tuple[Term, ...] = ()
    optional: bool = False
    repeated: bool = False
    joined: bool = False

    @functools.cached_property
    def shape(self) -> int:
        """Structural hash used to match terms. Unnamed layout elements are distinguished by their children."""
        child_shapes = (
            frozenset(term.shape for term in self.body)
            if self.token in LAYOUT_TAGS
            else None
        )
        return hash((self.token, child_shapes))

    @functools.cached_property
    def size(self) -> int:
        return 1 + sum(term.size for term in self.body)

    @functools.cached_property
    def folded_body(self) -> tuple[Term, ...]:
        """The body with repeated terms grouped. Cached because a merge leaves most of a large wrapper unchanged."""
        return _merge_repeated_terms([fold_repeated_groups(term) for term in self.body])

    def slots(self) -> Iterator[Term]:
        if self.token == TEXT:
            yield self
        for term in self.body:
            yield from term.slots()


def parse_wrapper(expression: str) -> Term:
    """Parse a serialized wrapper or a page's token stream, which is a wrapper matching only that page."""
    stack = [_ParserFrame("")]
    for token in expression.split():
        frame = stack[-1]
        if token == TEXT:
            frame.body.append(Term(TEXT))
        elif token == CLOSE:
            stack[-2].body.append(Term(frame.token, tuple(stack.pop().body)))
        elif token == "?":
            frame.body[-1] = replace(frame.body[-1], optional=True)
        elif token == "(":
            frame.group_start = len(frame.body)
        elif token == ")+":
            _mark_repeated_from(frame.body, frame.group_start)
        else:
            stack.append(_ParserFrame(token))
    return Term("", tuple(stack[0].body))


def render_wrapper(wrapper: Term) -> str:
    def iter_tokens(terms: Sequence[Term]) -> Iterator[str]:
        for term, next_term in zip(terms, [*terms[1:], None]):
            yield from ["("] * (term.repeated and not term.joined)
            yield from (
                [TEXT]
                if term.token == TEXT
                else [term.token, *iter_tokens(term.body), CLOSE]
            )
            yield from ["?"] * term.optional + [")+"] * (
                term.repeated and not (next_term and next_term.joined)
            )

    return " ".join(iter_tokens(wrapper.body))


def generalize(ours: Term, theirs: Term) -> Term:
    """Merge two terms into one that matches everything either of them matches."""
    aligned = _align_terms(ours.body, theirs.body)
    body = [
        generalize(a, b) if a and b else _mark_optional(fold_repeated_groups(a or b))
        for a, b in aligned
    ]
    flags = (
        getattr(ours, flag) or getattr(theirs, flag)
        for flag in ("optional", "repeated", "joined")
    )
    return Term(ours.token, _merge_repeated_terms(body), *flags)


def fold_repeated_groups(term: Term) -> Term:
    """Collapse the repeated groups that can be detected from a single page."""
    return (
        term if term.folded_body == term.body else replace(term, body=term.folded_body)
    )


def match_blocks_to_slots(wrapper: Term, page: Term) -> Iterator[tuple[Term, Term]]:
    """Yield (page block, wrapper slot) pairs, skipping blocks that match no slot."""
    repeated_by_shape = {term.shape: term for term in wrapper.body if term.repeated}
    shape_counts = Counter(term.shape for term in wrapper.body)
    unmatched = []
    for element in page.body:
        if element.shape in repeated_by_shape and shape_counts[element.shape] == 1:
            yield from _match_term(repeated_by_shape[element.shape], element)
        else:
            unmatched.append(element)

    nearest_repeated = {
        key: term
        for term in reversed(wrapper.body)
        if term.repeated
        for key in (term.shape, term.token)
    }
    for term, element in _align_terms(wrapper.body, unmatched) if unmatched else ():
        if term and term.repeated:
            nearest_repeated |= {term.shape: term, term.token: term}
        if element and (
            term := term
            or nearest_repeated.get(element.shape)
            or nearest_repeated.get(element.token)
        ):
            yield from _match_term(term, element)


class _ParserFrame:
    def __init__(self, token: str):
        self.token = token
        self.body = []
        self.group_start = 0


def _mark_optional(term: Term) -> Term:
    return term if term.optional else replace(term, optional=True)


def _match_term(term: Term, element: Term) -> Iterator[tuple[Term, Term]]:
    return (
        iter([(element, term)])
        if term.token == TEXT
        else match_blocks_to_slots(term, element)
    )


def _align_terms(
    ours: Sequence[Term],
    theirs: Sequence[Term],
    match_attrs: Sequence[str] = ("shape", "token"),
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences by shape, then by token within the gaps. Unmatched terms are paired with None."""
    if not (match_attrs and ours and theirs):
        return [(term, None) for term in ours] + [(None, term) for term in theirs]
    our_keys, their_keys = (
        [getattr(term, match_attrs[0]) for term in side] for side in (ours, theirs)
    )
    if our_keys == their_keys:
        return list(zip(ours, theirs))
    pairs = []
    for opcode, i1, i2, j1, j2 in SequenceMatcher(
        None, our_keys, their_keys
    ).get_opcodes():
        pairs += (
            zip(ours[i1:i2], theirs[j1:j2])
            if opcode == "equal"
            else _align_terms(ours[i1:i2], theirs[j1:j2], match_attrs[1:])
        )
    return pairs


def _merge_repeated_terms(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Merge each repeatable term into the previous one of the same shape, unless a fixed layout term separates them."""
    if len(terms) < 2:
        return tuple(terms)
    shape_counts = Counter(term.shape for term in terms)
    repeatable_shapes = {
        term.shape
        for term in terms
        if term.optional or term.repeated or tag_of(term.token) not in LAYOUT_TAGS
    }
    repeatable_shapes |= {
        shape for shape, count in shape_counts.items() if count > _MAX_FIXED_SIBLINGS
    }
    body, index_by_shape = [], {}
    for term in terms:
        if term.shape in index_by_shape:
            index = index_by_shape[term.shape]
            body[index] = replace(
                generalize(body[index], term), joined=body[index].joined
            )
            _mark_repeated_from(body, index)
            if body[-1].joined:
                body[index:] = [
                    replace(member, optional=True) for member in body[index:]
                ]
            continue
        if term.shape in repeatable_shapes:
            index_by_shape[term.shape] = len(body)
        else:
            index_by_shape.clear()
        body.append(
            replace(term, joined=False)
            if term.joined and not (body and body[-1].repeated)
            else term
        )
    return tuple(body)


def _mark_repeated_from(body: list[Term], start: int) -> None:
    body[start:] = [
        replace(term, repeated=True, joined=term.joined or i > 0)
        for i, term in enumerate(body[start:])
    ]

"""Tests for winnowing-based decontamination, checked against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest

from stationcast import runtime
from stationcast.llm import queries, queries_sql
from stationcast.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    winnow,
)
from stationcast.llm.words import LOWERCASE_ALPHANUMERIC_RULE, TokenizedBatch
from tests.llm.support import (
    assert_matches_sql,
    generate_text,
    texts,
    add_extra_columns,
    generate_words,
)
from tests.support import create_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
ITEM_WORDS = generate_words(30, 1)


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(text, items):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        window_size = min(13, len(item))
        windows = {
            tuple(item[start : start + window_size])
            for start in range(len(item) - window_size + 1)
        }
        for start in (
            start
            for start in range(len(doc_words))
            if tuple(doc_words[start : start + window_size]) in windows
        ):
            hit_positions.update(range(start, start + window_size))
            matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        0 < len(doc_words) <= 20 * len(hit_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, 0])
def test_finds_all_matching_windows_with_small_vocabulary(monkeypatch, broadcast_bytes):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_repetitive_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é", "a"]) + rng.choice([" ", ", ", "\n_"])
            for _ in range(n_words)
        )

    items = [(length, generate_repetitive_text(length)) for length in range(6, 30)] + [
        (40, "É"),
        (41, "x y"),
        (None, "z z z"),
    ]
    items += [(42, None), (43, "?!"), (41, "y x x"), items[-1]]
    docs = [
        (
            doc_id,
            generate_repetitive_text(rng.randint(0, 80))
            + rng.choice(["", "É", "x-Y", "z z z z"]),
        )
        for doc_id in range(300)
    ]
    result = mark_contamination(texts(docs), create_df(ITEMS_SCHEMA, items))
    expected = [
        (doc_id, *compute_expected_contamination(text, items)) for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(
            result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_edge_case_rows_are_evaluated_independently():
    window = " ".join(ITEM_WORDS[5:18])
    too_short = " ".join(ITEM_WORDS[5:17])
    at_threshold = f"{generate_text(247, 2)} {window}"
    below_threshold = f"{generate_text(248, 2)} {window}"
    rows = [
        (1, window),
        (1, window),
        (1, too_short),
        (None, window),
        (None, None),
        (2, ""),
        (3, at_threshold),
    ]
    rows += [(4, below_threshold), (5, f"{generate_text(200_000, 3)} {window}")]
    docs = add_extra_columns(texts(rows), "n_hit", "span")
    benchmark = create_df(ITEMS_SCHEMA, [(7, " ".join(ITEM_WORDS))])

    marked_df = mark_contamination(docs, benchmark)
    assert collect_sorted_rows(marked_df, "doc_id", "n_hit", "contaminated") == [
        *[
            (None, 0, False),
            (None, 13, True),
            (1, 0, False),
            (1, 13, True),
            (1, 13, True),
        ],
        *[(2, 0, False), (3, 13, True), (4, 13, False), (5, 13, False)],
    ]
    assert marked_df.filter("doc_id = 5").first().passages == [(200_000, 200_013, [7])]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "n_hit") == [
        (doc_id, "extra") for doc_id in (None, 1, 2, 4, 5)
    ]


def test_handles_empty_benchmark_or_corpus():
    assert collect_sorted_rows(
        mark_contamination(texts([(1, "a b")]), create_df(ITEMS_SCHEMA, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        mark_contamination(texts([]), create_df(ITEMS_SCHEMA, [(1, "a b")])).count()
        == 0
    )


def test_winnowing_selects_about_a_quarter_of_ngrams():
    selected, _ = winnow(
        TokenizedBatch(
            pa.array([generate_text(20_000, 4)]), LOWERCASE_ALPHANUMERIC_RULE
        ),
        13,
    )
    assert len(selected) == pytest.approx(5_000, rel=0.05)


def test_query_matches_reference_sql(sample_dir):
    assert_matches_sql(
        queries.benchmark_contamination, queries_sql.BENCHMARK_HITS, sample_dir
    )

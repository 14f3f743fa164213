"""Tests for the quality rules.

Base metrics are checked against reference SQL and hand-computed values. The log-likelihood ratio is checked
against unhashed n-gram counts and held-out labels.
"""

import math
import re
from collections import Counter

import pytest

from stationcast.llm import queries, queries_sql
from stationcast.llm.quality_rules import SMOOTHING, apply_rules, fit_log_ratios
from stationcast.llm.tables import held_out, read_table
from tests.llm.support import (
    assert_matches_sql,
    generate_text,
    texts,
    add_extra_columns,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


def get_ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_base_metrics_match_reference_sql(sample_dir):
    assert_matches_sql(
        queries.quality_verdicts, queries_sql.BASE_QUALITY_MEASURES, sample_dir
    )


def test_log_ratio_separates_held_out_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels").filter(held_out())
    rows = (
        queries.quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    assert {row.quality for row in rows} == {0, 1}
    assert sum(row.kept == row.quality for row in rows) >= 0.97 * len(rows)


def test_log_ratio_matches_unhashed_counts():
    trusted_texts = [generate_text(40, seed) for seed in range(5)]
    raw_texts = [
        *trusted_texts,
        generate_text(40, 9),
        generate_text(40, 10).replace(" ", "!! "),
        trusted_texts[0],
    ]
    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in get_ngrams(text))
        for corpus in (trusted_texts, raw_texts)
    )

    def compute_log_ratio(ngram):
        expected_count = raw_counts[ngram] * trusted_counts.total() / raw_counts.total()
        return math.log(
            (trusted_counts[ngram] + SMOOTHING) / (expected_count + SMOOTHING)
        )

    docs = texts(enumerate(raw_texts))
    scored_df = apply_rules(
        docs, fit_log_ratios(texts(enumerate(trusted_texts)), docs, buckets=2**22)
    )
    _, log_ratios, kept_flags = zip(
        *collect_sorted_rows(scored_df, "doc_id", "log_ratio", "kept")
    )
    assert log_ratios == pytest.approx(
        [
            sum(map(compute_log_ratio, get_ngrams(text))) / len(get_ngrams(text))
            for text in raw_texts
        ]
    )
    assert kept_flags == (*[True] * 6, False, True)


def test_handles_edge_case_rows_with_empty_trusted_corpus():
    unique_words = [f"w{i:06}" for i in range(200_000)]
    rows = [
        (None, None),
        (1, ""),
        (2, "é# <\n \n \né# <\nÉ# <\né# < "),
        (3, "a a a a a a"),
        (3, "a a a a a a"),
    ]
    rows += [
        (4, " ".join(unique_words[:45] + unique_words[:5])),
        (5, " ".join(unique_words[:44] + unique_words[:5])),
    ]
    rows += [(6, " ".join(unique_words + unique_words[:6]))]
    docs = add_extra_columns(texts(rows), "kept", "measures")
    assert collect_sorted_rows(
        apply_rules(docs, fit_log_ratios(texts([]), docs)), *METRIC_COLUMNS
    ) == [
        (None, 0, 0, 0, 0, 0, True, False),
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 8, 12, 8, 1, 0, True, False),
        *[(3, 6, 6, 0, 0, 6, True, False)] * 2,
        (4, 50, 350, 0, 0, 10, False, True),
        (5, 49, 343, 0, 0, 10, True, False),
        (6, 200_006, 1_400_042, 0, 0, 12, False, True),
    ]


def test_empty_input_returns_no_rows():
    assert (
        apply_rules(texts([]), fit_log_ratios(texts([(1, "a b")]), texts([]))).count()
        == 0
    )

"""Tests for language identification: held-out accuracy and rejection of low-confidence predictions."""

import pytest

from stationcast.llm import queries
from stationcast.llm.language import (
    drop_unidentified,
    fit_dictionaries,
    identify_language,
    bottom_k_hashes,
)
from stationcast.llm.tables import read_table
from stationcast.runtime import materialize
from tests.llm.support import SYLLABLES, generate_text, texts, add_extra_columns
from tests.support import create_df, collect_sorted_rows

LABELLED_SCHEMA = "text STRING, lang STRING"
NOTICE = "All rights reserved by the publisher"
LABELLED_ROWS = [
    (f"{generate_text(80, seed, lang)}\n{NOTICE}", lang)
    for lang in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def dictionaries():
    return fit_dictionaries(create_df(LABELLED_SCHEMA, LABELLED_ROWS), sample_docs=20)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = predictions.filter("held_out").collect()
    assert len(rows) > 150
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
    assert all(
        0 <= row.score <= 1 and row.rejected == (row.score < 0.5) for row in rows
    )


def test_dictionaries_ignore_row_order_duplicates_invalid_rows_and_shared_lines(
    dictionaries,
):
    noisy_rows = [
        *LABELLED_ROWS[::-1],
        *LABELLED_ROWS[:9],
        (None, "north"),
        ("123", "numbers"),
        (generate_text(50, 99), None),
    ]
    assert (
        fit_dictionaries(
            add_extra_columns(
                create_df(LABELLED_SCHEMA, noisy_rows), "draw"
            ).repartition(3),
            sample_docs=20,
        )
        == dictionaries
    )
    assert not any(b"reserved" in content for content in dictionaries.values())


def test_bottom_k_selects_smallest_hashes_per_language_under_skew(spark):
    hashes_df = spark.range(6_000).selectExpr(
        "IF(id < 7, 'rare', 'common') AS lang", "xxhash64(id % 5000) AS draw"
    )
    distinct_rows = sorted(set(collect_sorted_rows(hashes_df)))
    assert (
        collect_sorted_rows(bottom_k_hashes(hashes_df, 50, materialize))
        == distinct_rows[:50] + distinct_rows[-7:]
    )


def test_predicts_from_full_text_and_rejects_low_confidence_rows(dictionaries):
    mostly_south = f"{generate_text(1_000, 70)} {generate_text(100_000, 71, 'south')}"
    rows = [
        (1, mostly_south),
        (2, generate_text(9, 72, "east").upper()),
        (2, generate_text(9, 72, "east").upper()),
        (3, "日本語の文"),
    ]
    rows += [(4, None), (5, ""), (None, "12 + 34 ²")]
    result = identify_language(
        add_extra_columns(texts(rows), "score", "sizes"), dictionaries
    )
    assert collect_sorted_rows(result, "doc_id", "lang_pred", "rejected") == [
        *[
            (None, "und", True),
            (1, "south", False),
            (2, "east", False),
            (2, "east", False),
        ],
        *[(3, "east", True), (4, "und", True), (5, "und", True)],
    ]
    assert set(collect_sorted_rows(result.filter("rejected"), "score", "sizes")) == {
        (0.0, "extra")
    }


def test_filter_preserves_existing_labels_and_fills_nulls(dictionaries):
    docs = create_df(
        LABELLED_SCHEMA,
        [
            (generate_text(30, 80, "south"), None),
            (generate_text(30, 81), "as given"),
            ("...", "north"),
        ],
    )
    assert collect_sorted_rows(drop_unidentified(docs, dictionaries), "lang") == [
        ("as given",),
        ("south",),
    ]


def test_filter_evaluates_udf_once(dictionaries, capsys):
    drop_unidentified(create_df(LABELLED_SCHEMA, LABELLED_ROWS), dictionaries).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_handles_single_language_no_dictionaries_and_empty_input(dictionaries):
    docs = texts([(1, generate_text(50, 90)), (2, "日本語の文")])
    single_language_df = identify_language(docs, {"north": dictionaries["north"]})
    assert collect_sorted_rows(single_language_df, "lang_pred", "rejected") == [
        ("north", False),
        ("north", True),
    ]
    untrained_df = identify_language(
        docs, fit_dictionaries(create_df(LABELLED_SCHEMA, []))
    )
    assert (
        collect_sorted_rows(untrained_df, "lang_pred", "score", "rejected")
        == [("und", 0.0, True)] * 2
    )
    assert identify_language(texts([]), dictionaries).count() == 0

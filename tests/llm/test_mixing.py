"""Tests for source mixing: targets against iterative reallocation, and samples against inclusion probabilities."""

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.mixing import cyclic_weights, plan_mix, explode_copies
from tests.llm.support import generate_text, add_extra_columns
from tests.support import create_df, collect_sorted_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, itertools.cycle((5, 2, 1)))), {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_targets = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }


def assert_meets_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    targets = compute_expected_targets(
        {
            name: sum(row.size for row in source_rows)
            for name, source_rows in rows_by_source.items()
        }
    )
    for name, source_rows in rows_by_source.items():
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[name]] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(row.size for row in source_rows) / 2 + 1
        )
        for row in (row for row in source_rows if row.size):
            assert row.taken == row.copies * row.size <= 3 * row.size
            assert row.copies - row.target // row.source_size in (0, 1)


def test_query_meets_source_targets(spark, sample_dir):
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect())


def test_plan_handles_edge_cases_regardless_of_row_order():
    counts = {"Z": 1, "a": 300, "b": 4, "é": 30, "😀": 9, "￿": 60, None: 20}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(1 + doc_id * 7 % 90, doc_id), name)
        for doc_id, name in enumerate(sources)
    ]
    rows += [
        (None, "no id", "a"),
        (1, None, "blank"),
        (2, " \n", "blank"),
        (3, "", "a"),
        rows[5],
        rows[5],
    ]
    rows += [(9, generate_text(100_000, 9), "a")]

    def build_plan(docs):
        return plan_mix(
            add_extra_columns(docs, "size", "rank", "target", "level"),
            cyclic_weights(docs, (5, 2, 1)),
        )

    plan = build_plan(create_df(DOCS_SCHEMA, rows))
    assert_meets_targets(plan.collect())
    assert (
        collect_sorted_rows(plan.filter("size = 0"), "copies", "rank")
        == [(0, "extra")] * 3
    )
    reordered_plan = build_plan(create_df(DOCS_SCHEMA, rows[::-1]).repartition(5))
    assert collect_sorted_rows(plan, "doc_id", "taken") == collect_sorted_rows(
        reordered_plan, "doc_id", "taken"
    )
    assert explode_copies(plan).count() == plan.agg(F.sum("copies")).first()[0]


def test_weighted_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'x' AS text", "if(id < 24000, 'a', 'unlisted') AS source"
    )
    priority = F.get(F.lit([1, 2, 100]), F.col("doc_id") % 3)
    weights = create_df(
        WEIGHTS_SCHEMA, [("a", 1.0), ("a", 2.0), ("absent", 9.0), ("unlisted", None)]
    )
    plan = plan_mix(docs, weights, share=14 / 30, size=F.lit(1), priority=priority)
    group_stats = plan.groupBy("source", priority).agg(
        F.avg("inclusion"), F.avg("copies"), F.sum("taken")
    )
    _, _, inclusion_probs, observed_rates, sampled_sizes = zip(
        *collect_sorted_rows(group_stats)
    )
    assert inclusion_probs == pytest.approx([0.25, 0.5, 1, 0, 0, 0], abs=0.002)
    assert observed_rates == pytest.approx(inclusion_probs, abs=0.015)
    assert sum(sampled_sizes) == 14_000


def test_meets_targets_when_sample_cutoff_falls_among_duplicates():
    rows = [(7, "said again and again", "a")] * 900 + [(None, "no id", None)] * 700
    docs = create_df(
        DOCS_SCHEMA,
        rows + [(doc_id, generate_text(3, doc_id), "b") for doc_id in range(333)],
    ).repartition(3)
    plan = plan_mix(
        add_extra_columns(docs, "position", "tied", "serial"),
        cyclic_weights(docs, (5, 2, 1)),
    ).collect()
    assert len(plan) == 1933
    assert_meets_targets(plan)


def test_empty_input_returns_no_rows():
    docs = create_df(DOCS_SCHEMA, [])
    assert plan_mix(docs, cyclic_weights(docs, (5, 2, 1))).count() == 0

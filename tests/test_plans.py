"""Tests for the physical plan properties that the library relies on at scale."""

import re

import pytest

from stationcast.cli import QUERIES
from stationcast.operators.rows import join_skewed_aggregate
from stationcast.runtime import temporary_defaults


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""

    def explain(name: str) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with temporary_defaults(spark, settings):
            QUERIES[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "station_registry_audit",
        "hourly_joined_rows",
        "label_gaps",
        "data_checks",
        "compare_saved_models",
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(plan, name):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan(name)
    )


@pytest.mark.parametrize(
    "name", ["training_set", "chart_series", "mixed_version_training_set"]
)
def test_partial_deduplication_runs_before_shuffle(plan, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan(name)
    )


def test_scoring_window_filter_is_pushed_down(plan):
    pushed_filters = r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,2024-11-05\), LessThanOrEqual\(date,2024-11-14\)"
    assert re.search(pushed_filters, plan("forecast_spread"))


@pytest.mark.parametrize("name", ["model_feature_alignment", "station_eligibility"])
def test_model_metadata_queries_prune_forest_column(plan, name):
    assert "forest" not in plan(name)


def test_join_skewed_aggregate_splits_skewed_partition(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 999) AS key"
    )
    with temporary_defaults(spark, settings):
        joined_df = join_skewed_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.toArrow()) == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_exploded_hourly_rows_are_not_shuffled(plan):
    after_explode, _ = plan("hourly_join_loss").split("Generate posexplode")
    assert "Exchange" not in after_explode

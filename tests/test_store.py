"""Tests for persistence and failed-write recovery of tables, views, models and published files."""

import csv
import dataclasses
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stationcast import runtime
from stationcast.folders import StoragePath
from stationcast.schemas import BASELINE_VARIANT, LAG_VARIANT
from stationcast.store import models, tables
from stationcast.store.definitions import (
    LABELS_V1,
    LABELS_V2,
    MERGED_LABELS,
    TRAINING_VIEW,
)
from stationcast.store.root import Store
from tests.odd_network import CITIES, REGISTERED_STATION_IDS
from tests.support import date_from_today, create_df, collect_sorted_rows

PREDICTIONS_SCHEMA = (
    "date DATE, pm2_5_pred DOUBLE, pm2_5_true DOUBLE, city STRING, station_id STRING"
)


def labels(values_by_day: dict):
    return create_df(
        LABELS_V2.schema,
        [
            ("Port", "mill", date_from_today(offset), value)
            for offset, value in values_by_day.items()
        ],
    )


def collect_values_by_day(df) -> dict:
    rows = collect_sorted_rows(df, "date", "pm2_5")
    assert len(rows) == len(dict(rows))
    return {(date - date_from_today(0)).days: value for date, value in rows}


def inject_failure(df, condition: str, column: str):
    """Return a DataFrame that raises an error when ``column`` is evaluated for a row matching ``condition``."""
    failing_column = F.when(
        F.expr(condition), F.raise_error("stopped half-way")
    ).otherwise(F.col(column))
    return df.repartition(3).withColumn(column, failing_column)


def make_single_leaf_models(*specs: tuple[str, str, float]):
    leaf = {
        "roots": [0],
        "feature": [-1],
        "threshold": [0],
        "left_child": [-1],
        "right_child": [-1],
    }
    rows = [
        (station, variant, ["x"], None, 1, None, {**leaf, "value": [value]})
        for station, variant, value in specs
    ]
    return create_df("saved_models", rows)


def test_upsert_updates_inserts_and_reports_change_types(store):
    table = store.table(LABELS_V2)
    table.upsert(labels({-40: 1, 0: 2, 1: 3}))
    before_df = table.read()
    changes_df = table.read_changes(table.upsert(labels({1: None, 2: 5})))
    assert collect_values_by_day(table.read()) == {-40: 1, 0: 2, 1: None, 2: 5}
    assert collect_values_by_day(before_df) == {-40: 1, 0: 2, 1: 3}
    assert collect_sorted_rows(
        changes_df.selectExpr("date", "change", "old.pm2_5")
    ) == [
        (date_from_today(-40), "kept", 1),
        (date_from_today(0), "kept", 2),
        (date_from_today(1), "replaced", 3),
        (date_from_today(2), "inserted", None),
    ]


def test_upsert_of_empty_batch_is_noop(store):
    table = store.table(LABELS_V2)
    assert table.upsert(labels({})) is None
    assert table.is_empty() and collect_values_by_day(table.read()) == {}
    table.upsert(labels({0: 1}))
    assert collect_sorted_rows(
        table.read_changes(table.upsert(labels({}))), "pm2_5", "change"
    ) == [(1, "kept")]


def test_upsert_deduplicates_batch_by_key(store):
    table = store.table(LABELS_V2)
    table.upsert(labels({0: 2}).union(labels({0: 1})))
    assert collect_values_by_day(table.read()) == {0: 1}


def test_late_row_with_lower_precedence_does_not_overwrite(store):
    table = store.table(MERGED_LABELS)
    table.upsert(labels({0: 1}).withColumn("source_version", F.lit(2)))
    table.upsert(labels({0: 8, 1: 9}).withColumn("source_version", F.lit(1)))
    assert collect_values_by_day(table.read()) == {0: 1, 1: 9}


def test_failed_upsert_preserves_data_and_can_be_retried(store):
    table = store.table(LABELS_V2)
    table.upsert(labels({-40: 1, 0: 2}))
    batch_df = labels({-40: 7, 0: 8, 40: 9})
    with pytest.raises(Exception, match="stopped half-way"):
        table.upsert(inject_failure(batch_df, "pm2_5 = 9", "pm2_5"))
    assert collect_values_by_day(table.read()) == {-40: 1, 0: 2}
    table.upsert(batch_df)
    assert collect_values_by_day(table.read()) == {-40: 7, 0: 8, 40: 9}


def test_files_without_manifest_are_ignored(store, monkeypatch):
    table = store.table(LABELS_V2)
    table.upsert(labels({0: 1}))
    with monkeypatch.context() as patch:
        patch.setattr(tables.CommitLog, "finish", lambda *_, **__: None)
        table.upsert(labels({0: 2, 1: 2}))
    table.upsert(labels({2: 3}))
    assert collect_values_by_day(table.read()) == {0: 1, 2: 3}


def test_only_frequently_updated_partitions_are_compacted(store, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AT", 3)
    table = store.table(LABELS_V2)
    table.upsert(labels({-40: 1, 0: 1, 1: 1}))
    for value in range(2, 7):
        table.upsert(labels({0: value}))
    assert collect_values_by_day(table.read()) == {-40: 1, 0: 6, 1: 1}
    assert collect_values_by_day(table.read(["2024-09"])) == {-40: 1}
    assert len(table.read(["2024-11"]).inputFiles()) <= 3
    assert all("commit=1/" in file for file in table.read(["2024-09"]).inputFiles())


def test_read_between_prunes_month_partitions(store):
    table = store.table(LABELS_V2)
    for offset in (-40, -10, 0):
        table.upsert(labels({offset: 1, offset - 1: 2}))
    recent_df = table.read_between(date_from_today(-10), date_from_today(-1))
    assert collect_values_by_day(recent_df) == {-10: 1, -1: 2}
    assert not any("month=2024-09" in file for file in recent_df.inputFiles())


def test_latest_commit_lookup_uses_head_pointer_and_falls_back_to_listing(
    store, monkeypatch
):
    table = store.table(LABELS_V2)
    listed_keys = []
    original_partition_values = StoragePath.partition_values
    table.upsert(labels({0: 1}))
    monkeypatch.setattr(
        StoragePath,
        "partition_values",
        lambda path, name: listed_keys.append(name)
        or original_partition_values(path, name),
    )
    table.upsert(labels({0: 2}))
    assert collect_values_by_day(table.read()) == {0: 2} and "commit" not in listed_keys
    (head_pointer,) = Path(store.checkpoint_path("any")).parents[1].rglob("_head.json")
    head_pointer.write_text("[")
    assert collect_values_by_day(table.read()) == {0: 2} and "commit" in listed_keys


def test_superseded_lists_only_unreferenced_commit_directories(store):
    assert store.superseded() == []
    table = store.table(LABELS_V2)
    report = store.report("labels")
    for values in ({-60: 1.0}, {0: 2.0}, {0: 3.0}):
        table.upsert(labels(values))
    table.compact()
    for station in ("mill", "quay", "quay"):
        model = (station, BASELINE_VARIANT, None)
        store.models.save(
            create_df(
                "station_id STRING, variant STRING, forest STRUCT<roots: ARRAY<INT>>",
                [model],
            )
        )
    for _ in range(2):
        report.write(table.read())
    Path(report.path()).with_name("commit=3").mkdir()

    superseded_dirs = [path.partition("the store/")[2] for path in store.superseded()]
    compacted_dirs = [
        f"tables/{LABELS_V2.name}/v2/commit={commit_id}" for commit_id in (2, 3)
    ]
    assert superseded_dirs == [
        "models/commit=2",
        "reports/labels/commit=1",
        *compacted_dirs,
    ]
    input_files = [
        file
        for df in (table.read(), store.models.load(), report.read())
        for file in df.inputFiles()
    ]
    assert input_files and not [
        file
        for file in input_files
        for directory in superseded_dirs
        if f"{directory}/" in file
    ]


def test_table_versions_are_isolated_and_keep_original_spec(store):
    store.table(LABELS_V2).upsert(labels({0: 1}))
    reopened_table = store.table(
        dataclasses.replace(
            LABELS_V2, primary_key=("station_id",), description="Another."
        )
    )
    assert reopened_table.spec == LABELS_V2 and collect_values_by_day(
        reopened_table.read()
    ) == {0: 1}
    with pytest.raises(ValueError, match="Version 1 of air_quality_daily"):
        store.table(LABELS_V1).upsert(labels({0: 2}))
    assert store.get_table(LABELS_V1.name, 1).is_empty()
    with pytest.raises(LookupError):
        store.get_table(LABELS_V1.name, 3)


def test_view_keeps_original_definition(store):
    store.view(TRAINING_VIEW)
    assert (
        store.view(dataclasses.replace(TRAINING_VIEW, on=("station_id", "date")))
        == TRAINING_VIEW
    )


def test_saving_model_replaces_only_matching_station_and_variant(store, monkeypatch):
    monkeypatch.setattr(models, "COMPACT_AT", 2)
    store.models.save(
        make_single_leaf_models(
            ("mill", BASELINE_VARIANT, 1),
            ("mill", LAG_VARIANT, 2),
            ("MILL", BASELINE_VARIANT, 3),
        )
    )
    for value in (4, 5):
        store.models.save(make_single_leaf_models(("mill", BASELINE_VARIANT, value)))
    with pytest.raises(Exception, match="stopped half-way"):
        unsaved_df = make_single_leaf_models(
            ("mill", BASELINE_VARIANT, 8), ("MILL", BASELINE_VARIANT, 9)
        )
        store.models.save(
            inject_failure(unsaved_df, "station_id = 'MILL'", "train_rows")
        )
    assert collect_sorted_rows(
        store.models.load(BASELINE_VARIANT), "station_id", "forest.value"
    ) == [("MILL", [3]), ("mill", [5])]
    assert collect_sorted_rows(
        store.models.load(LAG_VARIANT), "station_id", "forest.value"
    ) == [("mill", [2])]


def test_fully_superseded_model_commits_are_not_read(store):
    store.models.save(make_single_leaf_models(("mill", LAG_VARIANT, 1)))
    superseded_df = store.models.save(
        make_single_leaf_models(("mill", BASELINE_VARIANT, 2))
    )
    store.models.save(make_single_leaf_models(("mill", BASELINE_VARIANT, 3)))
    assert collect_sorted_rows(store.models.load(), "forest.value") == [([1],), ([3],)]
    assert set(store.models.load().inputFiles()).isdisjoint(superseded_df.inputFiles())


def test_prediction_export_writes_one_csv_per_station_and_replaces_previous_run(store):
    store.predictions.write(
        create_df(PREDICTIONS_SCHEMA, [(date_from_today(0), 1, 1, "Port", "quay")])
    )
    rows = [
        (date_from_today(1), 0.1, math.nan, 'Old, "Town"', "mill"),
        (date_from_today(0), None, 2, "湾", "mill"),
    ]
    store.predictions.write(
        create_df(
            PREDICTIONS_SCHEMA, [*rows, (date_from_today(0), 3, 3, "Port", "MILL")]
        )
    )
    files = {
        file.name: file.read_text("utf-8")
        for file in Path(store.predictions.path()).glob("*.csv")
    }
    assert set(files) == {"mill_predictions.csv", "MILL_predictions.csv"}
    assert list(csv.reader(files["mill_predictions.csv"].splitlines())) == [
        ["date", "pm2_5_pred", "pm2_5_true", "city", "station_id"],
        ["2024-11-05", "", "2.0", "湾", "mill"],
        ["2024-11-06", "0.1", "", 'Old, "Town"', "mill"],
    ]


def test_store_supports_non_local_hadoop_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shared.link./data", tmp_path.as_uri()
    )
    store = Store(spark, "viewfs://shared/data/store")
    store.table(LABELS_V2).upsert(labels({0: 1}))
    assert collect_values_by_day(store.table(LABELS_V2).read()) == {0: 1}

    cities = (*CITIES, "two\r\nlines")
    rows = [
        (date_from_today(offset), 1 / 3, None, city, station)
        for station in REGISTERED_STATION_IDS
        for offset, city in enumerate(cities)
    ]
    predictions_df = create_df(PREDICTIONS_SCHEMA, rows)
    store.predictions.write(predictions_df)
    assert collect_sorted_rows(
        store.predictions.read().drop("line_no")
    ) == collect_sorted_rows(predictions_df)
    stations_df = predictions_df.select("station_id").distinct()
    assert collect_sorted_rows(
        store.predictions.files(stations_df), "station_id"
    ) == collect_sorted_rows(stations_df)


def test_empty_csv_report_is_not_written(store):
    report = store.csv_report("nothing")
    report.write(labels({}), order="date")
    with pytest.raises(FileNotFoundError):
        report.path()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = runtime.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_working_tables_are_deleted_on_context_exit(spark):
    with runtime.working_tables(spark) as materialize:
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert StoragePath(spark, file).exists()
    assert not StoragePath(spark, file).exists()


@pytest.mark.parametrize(("limit", "hinted"), [(2_000, True), (1_000, False)])
def test_broadcast_hint_is_added_only_within_size_limit(limit, hinted):
    df = create_df(
        "nested ARRAY<STRUCT<text: STRING>>", [([{"text": "é" * 500}],), (None,)]
    )
    assert (runtime.broadcast_if_small(df, limit) is not df) == hinted


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        runtime.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )

"""Jobs that write the feature and label tables, starting from the stored tables in the input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.audits import repeated_keys
from stationcast.operators.rows import snap_to_zero, union_batches
from stationcast.plans import backfill, daily
from stationcast.runtime import run_concurrently
from stationcast.schemas import CITY_STATION_DAY_KEY, FEATURES, LABEL_COL
from stationcast.sources.daily import latest_observations, parse_observations
from stationcast.sources.inputs import Inputs
from stationcast.store.definitions import FEATURES_V2, LABELS_V1, LABELS_V2, WEATHER_V1
from stationcast.store.root import Store


def backfill_feature_store(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run the full backfill and report the feature and label days written per station, or why none were written."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    backfill.seed_tables(store, inputs["stored_features"], inputs["stored_labels"])
    return backfill.backfill(
        store, inputs["stations"], inputs["sensor_files"], inputs["hourly_payloads"]
    )


def backfill_daily_features(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert daily features computed from the hourly responses and return the updated feature table."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    backfill.seed_table(
        store, FEATURES_V2, snap_to_zero(inputs["stored_features"], *FEATURES)
    )
    return backfill.backfill_features(
        store, inputs["stations"], inputs["hourly_payloads"]
    ).table.read()


def backfill_daily_labels(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert daily means from the sensor files and return the label table with each row's change type."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    backfill.seed_table(store, LABELS_V2, inputs["stored_labels"])
    return (
        backfill.backfill_labels(store, inputs["stations"], inputs["sensor_files"])
        .changes()
        .drop("old")
    )


def upsert_daily_labels(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert daily means from the raw sensor readings and return the label table with each row's previous value."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    backfill.seed_table(store, LABELS_V2, inputs["stored_labels"])
    changes_df = backfill.upsert_sensor_lines(
        store, inputs["stations"], inputs["sensor_readings"]
    ).changes()
    return changes_df.select(
        *CITY_STATION_DAY_KEY,
        LABEL_COL,
        F.col("old")[LABEL_COL].alias("old_pm2_5"),
        "change",
    )


def daily_ingest(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run the daily ingestion job and return the joined version 1 weather and label tables."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    daily.ingest(store, inputs["stations"], inputs["daily_payloads"])
    return daily.version_1_days(store)


def promote_spot_labels(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Fill missing label days with spot observations so that the models can use data from the daily job."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    observations_df = latest_observations(
        parse_observations(inputs["daily_payloads"]), inputs["stations"]
    )
    return daily.promote_spot_labels(
        store, inputs["stations"], inputs["stored_labels"], observations_df
    )


def feature_table_versions(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Create and populate both versions of the feature and label tables, then read back and describe each one."""
    inputs, store = Inputs(spark, data_dir), store or Store.scratch(spark)
    run_concurrently(
        spark,
        lambda: backfill.seed_tables(
            store, inputs["stored_features"], inputs["stored_labels"]
        ),
        lambda: daily.ingest(store, inputs["stations"], inputs["daily_payloads"]),
    )
    specs = (WEATHER_V1, FEATURES_V2, LABELS_V1, LABELS_V2)
    return union_batches(
        *(store.get_table(spec.name, spec.version).describe() for spec in specs)
    )


def compact_stored_tables(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write both stored tables deduplicated by key and return the keys that had duplicate or conflicting rows."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    backfill.seed_tables(store, inputs["stored_features"], inputs["stored_labels"])
    value_columns = {"stored_features": FEATURES, "stored_labels": (LABEL_COL,)}
    return union_batches(
        *(
            repeated_keys(inputs[name], value_columns[name]).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name in value_columns
        )
    )

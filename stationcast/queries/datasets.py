"""Queries that build training datasets and report on their coverage and quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationcast.forests.catalog import get_model_metadata
from stationcast.functions.expressions import all_not_null
from stationcast.operators import audits, labels, training_data
from stationcast.operators.rows import get_numeric_features
from stationcast.operators.series import time_split
from stationcast.queries.shared import (
    load_baseline_models,
    load_stations_with_sensor,
    load_labelled_days,
    load_stored_tables,
)
from stationcast.queries.snapshot import TODAY
from stationcast.schemas import (
    CITY_STATION_DAY_KEY,
    FEATURES,
    LABEL_COL,
    LAG_COLUMNS,
    STATION_DAY_KEY,
)
from stationcast.sources import daily
from stationcast.sources.inputs import Inputs
from stationcast.store.definitions import TRAINING_VIEW
from stationcast.store.root import Store


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join complete, deduplicated labels and features, with a chronological 80/20 train/test split per station."""
    split_df = time_split(load_labelled_days(Inputs(spark, data_dir)))
    return split_df.selectExpr(
        *CITY_STATION_DAY_KEY, "position", "split", LABEL_COL, *FEATURES
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous three labels as lag features, drop rows without all three and recompute the split."""
    lagged_df = training_data.build_lag_training_set(
        load_labelled_days(Inputs(spark, data_dir))
    )
    return lagged_df.select(
        *CITY_STATION_DAY_KEY, LABEL_COL, *LAG_COLUMNS, "lag3_days", "split"
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with its 1-, 2- and 3-day calendar lags, which are null for missing days."""
    return labels.build_calendar_lags(
        Inputs(spark, data_dir)["stored_labels"]
    ).withColumn("lag_complete", all_not_null(LAG_COLUMNS))


def feature_view_rows(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Save the feature view and return its rows for stations that have a sensor file."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    view_df = store.view(TRAINING_VIEW).rows(
        load_stored_tables(inputs), load_stations_with_sensor(inputs)
    )
    flagged_df = view_df.withColumn("complete", all_not_null([LABEL_COL, *FEATURES]))
    return flagged_df.selectExpr(
        "label_row_id",
        "feature_row_id",
        *CITY_STATION_DAY_KEY,
        "complete",
        LABEL_COL,
        *FEATURES,
    )


def mixed_version_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set from version 2 labels and version 1 weather, which lacks the city join key."""
    inputs = Inputs(spark, data_dir)
    weather_df = daily.latest_weather(
        daily.parse_forecasts(inputs["daily_payloads"]), inputs["stations"]
    )
    labelled_df = training_data.build_labelled_days(
        inputs["stored_labels"], weather_df.drop(*daily.WEATHER_RECENCY)
    )
    return time_split(labelled_df).select(
        *CITY_STATION_DAY_KEY,
        "split",
        LABEL_COL,
        *get_numeric_features(labelled_df, exclude=[LABEL_COL]),
    )


def restore_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the city from the feature rows and restore it from the labels for the same station and date."""
    inputs = Inputs(spark, data_dir)
    restored_df = training_data.restore_city(
        inputs["stored_features"].drop("city"), inputs["stored_labels"]
    )
    return restored_df.select("row_id", *STATION_DAY_KEY, "city")


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's date range and row count for labels, features and their trainable overlap."""
    inputs = Inputs(spark, data_dir)
    return audits.coverage(inputs["stored_labels"], inputs["stored_features"])


def station_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each registered station is eligible for training and model comparison, or why it is not."""
    inputs = Inputs(spark, data_dir)
    baseline_metadata_df = get_model_metadata(load_baseline_models(inputs))
    return audits.eligibility(
        inputs["stations"], load_labelled_days(inputs), baseline_metadata_df
    )


def data_checks(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Check that each registered station has label/feature overlap, a scoring window and seven forecast days."""
    inputs = Inputs(spark, data_dir)
    return audits.data_checks(
        inputs["stations"], inputs["stored_labels"], inputs["stored_features"], today
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label correlation and holdout drift from the training range, per station and feature."""
    return audits.feature_profile(
        time_split(load_labelled_days(Inputs(spark, data_dir)))
    )


def label_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each station's labels, which row-based lags silently skip."""
    inputs = Inputs(spark, data_dir)
    return labels.label_gaps(inputs["stored_labels"], inputs["stored_features"])


def stuck_sensor_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of days on which a station's label is constant, indicating a stuck sensor."""
    return labels.find_constant_label_runs(Inputs(spark, data_dir)["stored_labels"])


def label_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PM2.5 autocorrelation at lags of 1 to 3 days, to show whether lag features can help."""
    return labels.compute_autocorrelation(Inputs(spark, data_dir)["stored_labels"])


def band_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed station-days in each air-quality band, per city and month."""
    return labels.count_band_days_by_month(Inputs(spark, data_dir)["stored_labels"])

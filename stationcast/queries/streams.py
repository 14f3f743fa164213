"""Streaming queries. Each processes all available input files and returns the resulting table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.dates import utc_day
from stationcast.queries.shared import load_baseline_models
from stationcast.queries.snapshot import TODAY
from stationcast.sources.inputs import Inputs
from stationcast.store.definitions import LABELS_V1, WEATHER_V1
from stationcast.store.root import Store
from stationcast.streaming import features, feeds, labels, predictions


def stream_daily_weather(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Stream forecasts into the version 1 weather table, with later revisions replacing earlier ones."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    feeds.stream_forecasts(
        store, inputs["stations"], inputs.stream("daily_payloads")
    ).awaitTermination()
    weather_df = store.table(WEATHER_V1).read()
    return weather_df.withColumn("fetched_on", utc_day(F.col("fetched_at"))).drop(
        "fetched_at", "position"
    )


def stream_observations(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Stream spot observations into the version 1 label table."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    feeds.stream_observations(
        store, inputs["stations"], inputs.stream("daily_payloads")
    ).awaitTermination()
    return store.table(LABELS_V1).read().drop("fetched_at")


def stream_feed_health(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count failures per hour for all four provider feeds as responses arrive."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    hourly_stream = inputs.stream("hourly_payloads")
    daily_stream = inputs.stream("daily_payloads")
    feeds.stream_feed_health(store, hourly_stream, daily_stream).awaitTermination()
    return store.table(feeds.FEED_HEALTH).read()


def stream_daily_features(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally compute the 16 daily features from hourly responses, whose feeds and retries arrive separately."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    features.stream_features(store, inputs["stations"], inputs).awaitTermination()
    return features.live_features(store)


def stream_daily_labels(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally compute daily mean labels from raw sensor readings, handling late and duplicate records."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    labels.stream_labels(
        store, inputs["stations"], inputs.stream("sensor_readings")
    ).awaitTermination()
    return store.table(labels.LIVE_LABELS).read()


def stream_latest_lags(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    today: dt.date = TODAY,
) -> DataFrame:
    """Track each station's three latest labels for its lag model. Labels may arrive out of order."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    labels.stream_newest_labels(
        store, inputs.stream("stored_labels"), today
    ).awaitTermination()
    return labels.latest_lags(store, today)


def stream_scoring(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Score incoming feature rows with the saved baseline models and assign air-quality bands."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    predictions.stream_scores(
        store, inputs.stream("stored_features"), load_baseline_models(inputs)
    ).awaitTermination()
    return store.table(predictions.LIVE_PREDICTIONS).read()


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute each published forecast's error once its label arrives, which can be days later."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    predictions.stream_errors(
        store, inputs.stream("prediction_log"), inputs.stream("stored_labels")
    ).awaitTermination()
    return store.table(predictions.FORECAST_ERRORS).read()

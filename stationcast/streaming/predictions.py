"""Streaming jobs that score incoming features and verify forecasts as their labels arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationcast.forests.scoring import score
from stationcast.functions.bands import aqi_band
from stationcast.operators.rows import deduplicate_by_row_order, union_batches
from stationcast.operators.verification import extract_forecasts
from stationcast.runtime import cached, materialize, run_concurrently
from stationcast.schemas import (
    CITY_STATION_DAY_KEY,
    LABEL_COL,
    PREDICTION_COL,
    STATION_DAY_KEY,
    TRUTH_COL,
)
from stationcast.store.root import Store
from stationcast.store.tables import PARTITIONINGS, TableSpec
from stationcast.streaming.runner import start_stream

LIVE_PREDICTIONS = TableSpec(
    name="live_predictions",
    version=1,
    description="The baseline's prediction and its band for each day, from the day's first stored feature row.",
    schema="station_id STRING, date DATE, row_id BIGINT, pm2_5_pred DOUBLE, band STRING",
    primary_key=("station_id",),
    precedence=("row_id",),
    lowest_wins=True,
)

FORECAST_ERRORS = TableSpec(
    name="forecast_errors",
    version=1,
    description="Every published forecast whose label has arrived, with its error.",
    schema=(
        "station_id STRING, issued_on DATE, date DATE, lead_days INT, "
        "pm2_5_pred DOUBLE, pm2_5_true DOUBLE, abs_error DOUBLE"
    ),
    primary_key=("station_id", "issued_on"),
)

FORECAST_DAYS_SEEN = TableSpec(
    name="forecast_days_seen",
    version=1,
    description="What has arrived for each day: its first stored label, and one forecast per day of issue.",
    schema=(
        "city STRING, station_id STRING, date DATE, row_id BIGINT, pm2_5 DOUBLE, "
        "issues ARRAY<STRUCT<issued_on: DATE, lead_days: INT, pm2_5_pred: DOUBLE>>"
    ),
    primary_key=("city", "station_id"),
)


def stream_scores(
    store: Store, features: DataFrame, baselines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score incoming features and upsert the results into ``LIVE_PREDICTIONS``.

    Models are partitioned by station bucket once, so each batch reads only its buckets and shuffles only its models.
    """
    table = store.table(LIVE_PREDICTIONS)
    bucket = F.expr(PARTITIONINGS["bucket"]).alias("bucket")
    bucketed_models = materialize(
        baselines.select("*", bucket).hint("rebalance", "bucket"),
        partition_by=["bucket"],
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(deduplicate_by_row_order(batch, STATION_DAY_KEY)) as daily_features:
            batch_buckets = [
                row.bucket for row in daily_features.select(bucket).distinct().collect()
            ]
            batch_models = bucketed_models.filter(
                F.col("bucket").isin(batch_buckets)
            ).join(daily_features, "station_id", "left_semi")
            scored_df = (
                score(daily_features, batch_models, (*STATION_DAY_KEY, "row_id"))
                .filter("status != 'no_model'")
                .drop("status")
            )
            # Round to six decimals so that floating-point summation order cannot change the band of a mean of exactly 50.
            table.upsert(
                scored_df.withColumn("band", aqi_band(F.round(PREDICTION_COL, 6)))
            )

    return start_stream(store, "scores", features, process_batch, every)


def stream_errors(
    store: Store, log: DataFrame, labels: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``FORECAST_ERRORS``, regardless of whether a forecast or its label arrives first.

    Without a watermark, a stream-stream join would have unbounded state. This stream is stateless instead: each
    batch is merged with the matching days in ``FORECAST_DAYS_SEEN``, reading only the affected month partitions.
    """
    seen_table = store.table(FORECAST_DAYS_SEEN)
    errors_table = store.table(FORECAST_ERRORS)
    forecast_struct = F.struct("issued_on", "lead_days", PREDICTION_COL)
    forecasts = extract_forecasts(log).select(
        *CITY_STATION_DAY_KEY, forecast_struct.alias("issue")
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch) as cached_batch, cached(
            _merge_forecast_days(cached_batch, seen_table.read_around(cached_batch))
        ) as merged_df:
            run_concurrently(
                store.spark,
                lambda: seen_table.upsert(merged_df),
                lambda: errors_table.upsert(_compute_forecast_errors(merged_df)),
            )

    return start_stream(
        store,
        "forecast_days",
        union_batches(forecasts, labels.dropna(subset=[LABEL_COL])),
        process_batch,
        every,
    )


def _merge_forecast_days(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge a batch with the existing rows for the same station-days. Idempotent, so batches can be replayed."""
    matched_df = existing_df.join(
        batch.select(*CITY_STATION_DAY_KEY).distinct(),
        list(CITY_STATION_DAY_KEY),
        "left_semi",
    )
    combined_df = union_batches(
        batch, matched_df.withColumn("issue", F.explode_outer("issues")).drop("issues")
    )
    return combined_df.groupBy(*CITY_STATION_DAY_KEY).agg(
        F.min("row_id").alias("row_id"),
        F.min_by(LABEL_COL, "row_id").alias(LABEL_COL),
        F.sort_array(F.collect_set("issue")).alias("issues"),
    )


def _compute_forecast_errors(forecast_days: DataFrame) -> DataFrame:
    labeled_df = forecast_days.dropna(subset=[LABEL_COL]).select(
        *STATION_DAY_KEY, F.col(LABEL_COL).alias(TRUTH_COL), F.inline("issues")
    )
    return labeled_df.withColumn(
        "abs_error", F.abs(F.col(PREDICTION_COL) - F.col(TRUTH_COL))
    )

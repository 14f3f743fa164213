"""Station registry auditing and API request planning."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.dates import days_after, station_local_date
from stationcast.functions.expressions import first_matching_status, name_array
from stationcast.operators.rows import join_skewed_aggregate
from stationcast.schemas import DAILY_VARIABLES, HOURLY_FEEDS
from stationcast.settings import FORECAST_DAYS, MAX_PAST_DAYS, MIN_PAST_DAYS
from stationcast.sources.prediction_files import PATH_PREFIX, PATH_SUFFIX


def audit_registry(
    stations: DataFrame, sensor_files: DataFrame, prediction_files: DataFrame
) -> DataFrame:
    """Report each station's label and prediction file status, shared files or API IDs, and case conflicts."""
    path = F.concat(F.lit(PATH_PREFIX), "station_id", F.lit(PATH_SUFFIX))
    registry = stations.withColumns(
        {"path": path, "folded_path": F.lower(path), "folded_id": F.lower("station_id")}
    )
    label_files = sensor_files.selectExpr(
        "path AS sensor_csv", "content IS NOT NULL AS readable"
    )
    exact_paths = prediction_files.selectExpr("path", "true AS exact")
    lowercase_paths = prediction_files.selectExpr(
        "lower(path) AS folded_path", "true AS similar"
    ).distinct()

    audit = registry.join(label_files, "sensor_csv", "left")
    audit = audit.join(exact_paths, "path", "left").join(
        lowercase_paths, "folded_path", "left"
    )
    for key in ("sensor_csv", "api_id", "folded_id"):
        audit = join_skewed_aggregate(
            audit, registry.groupBy(key).agg(F.count(key).alias(f"with_{key}")), [key]
        )
    return audit.select(
        "station_id",
        "city",
        first_matching_status(
            none=F.col("sensor_csv").isNull(),
            missing=F.col("readable").isNull(),
            unreadable=~F.col("readable"),
        ).alias("label_file"),
        F.col("with_sensor_csv").alias("stations_on_file"),
        F.col("with_api_id").alias("stations_on_api_id"),
        (F.col("with_folded_id") - 1).alias("case_twins"),
        first_matching_status(
            "missing", ok=F.col("exact"), miscased=F.col("similar")
        ).alias("prediction_file"),
    )


def compute_backfill_window(
    stations: DataFrame,
    readings: DataFrame,
    now: dt.datetime,
    min_past_days: int = MIN_PAST_DAYS,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Compute each station's local ``today`` and the number of history and forecast days to request next.

    ``readings`` come from the sensor files. ``past_days`` covers the period since the station's last label,
    and ``past_days_full`` the period since its first.
    """
    label_date = F.to_date("local_time")
    label_ranges = readings.groupBy(F.col("path").alias("sensor_csv")).agg(
        F.min(label_date).alias("first_label"), F.max(label_date).alias("last_label")
    )
    stations_with_today = stations.withColumn(
        "today", station_local_date(now, F.col("timezone"))
    )
    return join_skewed_aggregate(
        stations_with_today, label_ranges, ["sensor_csv"], "left"
    ).select(
        "station_id",
        "today",
        "first_label",
        "last_label",
        _days_to_cover("last_label", min_past_days).alias("past_days"),
        _days_to_cover("first_label", min_past_days).alias("past_days_full"),
        F.lit(forecast_days).alias("forecast_days"),
    )


def build_request_plan(stations: DataFrame, windows: DataFrame) -> DataFrame:
    """Build the provider API requests: one row of request parameters per station, feed and attempt.

    ``windows`` is the output of ``compute_backfill_window``. Hourly feeds have two fallbacks, used when the previous
    attempt returns no data: attempt 2 omits history, and attempt 3 also requests only one variable. Dates are
    station-local, and null if the time zone is unknown.
    """
    today = F.col("today")
    null_date = F.lit(None).cast("date")
    start_date = F.date_sub(today, F.col("past_days"))
    end_date = F.date_add(today, F.col("forecast_days") - 1)
    requests = [
        _build_request_struct(
            "daily", 1, DAILY_VARIABLES, days_after(today, -1), days_after(end_date, 1)
        ),
        _build_request_struct("observation", 1, (), null_date, null_date),
    ]
    for feed, variables in HOURLY_FEEDS.items():
        requests += [
            _build_request_struct(feed, 1, variables, start_date, end_date),
            _build_request_struct(feed, 2, variables, today, end_date),
            _build_request_struct(feed, 3, variables[:1], today, end_date),
        ]
    station_columns = ("station_id", "api_id", "lat", "lon", "timezone")
    request_plan = stations.join(windows, "station_id").select(
        *station_columns, F.inline(F.array(*requests))
    )
    return request_plan.filter("feed != 'observation' OR api_id IS NOT NULL")


def _build_request_struct(
    feed: str,
    attempt: int,
    variables: Sequence[str],
    start_date: Column,
    end_date: Column,
) -> Column:
    return F.struct(
        F.lit(feed).alias("feed"),
        F.lit(attempt).alias("attempt"),
        name_array(variables).alias("variables"),
        start_date.alias("start_date"),
        end_date.alias("end_date"),
    )


def _days_to_cover(date_col: str, min_days: int) -> Column:
    """Count the days from ``date_col`` through today, clamped between ``min_days`` and ``MAX_PAST_DAYS``.

    ``greatest`` ignores nulls, so an unknown date or time zone yields the minimum.
    """
    return F.least(
        F.greatest(F.datediff("today", date_col) + 1, F.lit(min_days)),
        F.lit(MAX_PAST_DAYS),
    )

"""Queries over the station registry, sensor files and raw sensor readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import labels, readings, registry
from stationcast.queries.snapshot import NOW
from stationcast.runtime import materialize
from stationcast.schemas import LABEL_COL, STATION_DAY_KEY
from stationcast.settings import FORECAST_DAYS, MIN_PAST_DAYS
from stationcast.sources import daily, sensor_files, sensor_lines
from stationcast.sources.inputs import Inputs
from stationcast.store.root import Store


def station_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each station's label file, provider ID and prediction file for missing, shared or case-mismatched values."""
    inputs = Inputs(spark, data_dir)
    return registry.audit_registry(
        inputs["stations"], inputs["sensor_files"], inputs["prediction_files"]
    )


def backfill_window(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime = NOW,
    back: int = MIN_PAST_DAYS,
    ahead: int = FORECAST_DAYS,
) -> DataFrame:
    """Compute each station's current local date and the lookback its next hourly request needs to cover its labels."""
    inputs = Inputs(spark, data_dir)
    readings_df = sensor_files.parse_file_readings(inputs["sensor_files"])
    return registry.compute_backfill_window(
        inputs["stations"], readings_df, now, back, ahead
    )


def request_plan(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime = NOW,
    back: int = MIN_PAST_DAYS,
    ahead: int = FORECAST_DAYS,
) -> DataFrame:
    """List each station's provider API requests for the next run, with their variables, date ranges and fallbacks."""
    windows_df = backfill_window(spark, data_dir, now, back, ahead)
    return registry.build_request_plan(Inputs(spark, data_dir)["stations"], windows_df)


def sensor_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detected time and PM2.5 columns and the number of valid lines in each sensor file."""
    return sensor_files.summarize_file_layouts(Inputs(spark, data_dir)["sensor_files"])


def sensor_file_readings(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Parse the valid lines of every station's sensor file into one typed DataFrame.

    Unusable files are listed in the ``unusable_sensor_files`` report.
    """
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    layouts_df = materialize(sensor_files.resolve_columns(inputs["sensor_files"]))
    store.report("unusable_sensor_files").write(
        sensor_files.find_unusable_files(layouts_df)
    )
    return sensor_files.parse_station_readings(layouts_df, inputs["stations"]).drop(
        "time"
    )


def parse_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw sensor reading into local time, date, UTC time and PM2.5 value, flagging parse failures."""
    return sensor_lines.parse_lines(Inputs(spark, data_dir)["sensor_readings"])


def daily_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw readings into one daily label per station, with total and valid reading counts."""
    inputs = Inputs(spark, data_dir)
    daily_labels_df = labels.aggregate_daily_labels(
        sensor_lines.dated_readings(inputs["sensor_readings"])
    )
    with_city_df = daily_labels_df.join(inputs["stations"], "station_id", "left")
    return with_city_df.select(
        *STATION_DAY_KEY,
        "city",
        "readings",
        "good_readings",
        LABEL_COL,
        "pm2_5_min",
        "pm2_5_max",
    )


def spot_vs_daily_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily job's single spot observation with the sensor's daily mean, per station."""
    inputs = Inputs(spark, data_dir)
    observations_df = daily.latest_observations(
        daily.parse_observations(inputs["daily_payloads"]), inputs["stations"]
    )
    return labels.compare_spot_to_daily_mean(
        observations_df,
        labels.aggregate_daily_labels(
            sensor_lines.good_readings(inputs["sensor_readings"])
        ),
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each station's raw readings."""
    return readings.estimate_reading_quantiles(
        sensor_lines.good_readings(Inputs(spark, data_dir)["sensor_readings"])
    )


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting stations and those with unhealthy air, per day and trailing week."""
    return readings.estimate_reporting_stations(
        sensor_lines.dated_readings(Inputs(spark, data_dir)["sensor_readings"])
    )

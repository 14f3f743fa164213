"""Queries that parse raw provider responses into rows and report on their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import features
from stationcast.runtime import materialize
from stationcast.sources import daily, hourly
from stationcast.sources.inputs import Inputs
from stationcast.store.root import Store


def first_usable_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first attempt with data for each hourly request and feed, marking those with none as failed."""
    return hourly.first_usable(Inputs(spark, data_dir)["hourly_payloads"])


def hourly_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each usable hourly response into one typed row per hour."""
    return hourly.hourly_rows(Inputs(spark, data_dir)["hourly_payloads"])


def hourly_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request's air-quality and weather feeds by hour into one table of 15 variables."""
    payloads_df = Inputs(spark, data_dir)["hourly_payloads"]
    return features.join_hourly(
        hourly.feed_hours(payloads_df, "air"), hourly.feed_hours(payloads_df, "wx")
    )


def hourly_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which joining the two feeds drops or duplicates hours, which can bias the daily features."""
    return features.join_loss(
        hourly.pair_feeds(Inputs(spark, data_dir)["hourly_payloads"], variables=())
    )


def daily_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily wind direction as an arithmetic mean and a circular mean (350 and 10 degrees give north)."""
    payloads_df = Inputs(spark, data_dir)["hourly_payloads"]
    return features.daily_wind_direction(
        hourly.feed_hours(payloads_df, "wx", ["wind_direction_10m"])
    )


def daily_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw daily forecasts into one row per forecast issue and target date, with its lead time."""
    return _parse_forecast_issues(Inputs(spark, data_dir)["daily_payloads"]).drop(
        "fetched_at"
    )


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later runs revised the daily weather forecast, per station and lead time."""
    payloads_df = Inputs(spark, data_dir)["daily_payloads"].dropna(
        subset=["station_id"]
    )
    return features.weather_revisions(materialize(_parse_forecast_issues(payloads_df)))


def observation_rows(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return each spot observation with its station ID or rejection reason, and write rejected rows to a report."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    observations_df = materialize(
        daily.observation_rows(
            daily.parse_observations(inputs["daily_payloads"]), inputs["stations"]
        )
    )
    store.report("rejected_observations").write(
        observations_df.filter("outcome != 'ok'")
    )
    return observations_df


def _parse_forecast_issues(payloads_df: DataFrame) -> DataFrame:
    return daily.forecast_issues(
        daily.parse_forecasts(payloads_df).dropDuplicates(["payload_id"])
    )

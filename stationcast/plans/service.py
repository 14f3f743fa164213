"""End-to-end pipeline: backfill, train, forecast and refresh the dashboard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stationcast.forests.forecasting import forecast
from stationcast.forests.training import DEFAULT_FOREST, ForestSettings
from stationcast.operators.rows import filter_stations
from stationcast.plans.backfill import backfill
from stationcast.plans.daily import ingest
from stationcast.plans.publish import publish_forecasts, refresh_dashboard
from stationcast.plans.train import train_baselines, train_from_view
from stationcast.schemas import BASELINE_VARIANT, DAILY_VARIABLES, DAILY_FEEDS_VARIANT
from stationcast.settings import FORECAST_DAYS, HINDCAST_DAYS, FORECAST_BUFFER_DAYS
from stationcast.sources.sensor_files import TimeFormats
from stationcast.store.definitions import (
    DAILY_FEED_VIEW,
    FEATURES_V2,
    LABELS_V1,
    LABELS_V2,
    WEATHER_V1,
)
from stationcast.store.root import Store


class ServiceRunResult(NamedTuple):
    """The output of each pipeline stage."""

    backfill: DataFrame
    training: DataFrame
    predictions: DataFrame
    cards: DataFrame


def run_service(
    store: Store,
    stations: DataFrame,
    sensor_files: DataFrame,
    hourly_payloads: DataFrame,
    today: dt.date,
    updated_at: dt.datetime,
    settings: ForestSettings = DEFAULT_FOREST,
    *,
    back: int = HINDCAST_DAYS,
    ahead: int = FORECAST_DAYS,
    time_formats: TimeFormats = (),
) -> ServiceRunResult:
    """Run all four stages in order. Data passes between stages only through the store."""
    backfill_report = backfill(
        store, stations, sensor_files, hourly_payloads, time_formats
    )
    training_summary = train_baselines(
        store,
        store.table(LABELS_V2).read(),
        store.table(FEATURES_V2).read(),
        settings=settings,
    )
    predictions = forecast_from_store(store, stations, today, back, ahead)
    cards = refresh_dashboard(
        store, stations, store.predictions.files(stations), today, updated_at
    )
    return ServiceRunResult(backfill_report, training_summary, predictions, cards)


def run_on_daily_feeds(
    store: Store,
    stations: DataFrame,
    daily_payloads: DataFrame,
    today: dt.date,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Run the pipeline for a network without sensor files: ingest the daily feeds, train on them, and publish.

    Models are saved as a separate variant, so the baselines are not overwritten. Returns the predictions joined
    to each model's training summary.
    """
    ingest(store, stations, daily_payloads)
    training_summary = train_from_view(
        store, DAILY_FEED_VIEW, settings=settings, variant=DAILY_FEEDS_VARIANT
    )
    date_range = _get_scoring_window(today, HINDCAST_DAYS, FORECAST_DAYS)
    weather = store.table(WEATHER_V1).read_between(*date_range)
    models = store.models.load(DAILY_FEEDS_VARIANT)
    labels = (
        store.table(LABELS_V1)
        .read_between(*date_range)
        .join(stations.select("station_id", "city"), "station_id")
    )
    scored = forecast(stations, weather, labels, models, today, inputs=DAILY_VARIABLES)
    predictions = store.report("predictions").write(scored)
    store.predictions.write(predictions)
    return predictions.join(training_summary, "station_id")


def forecast_from_store(
    store: Store,
    stations: DataFrame,
    today: dt.date,
    back: int = HINDCAST_DAYS,
    ahead: int = FORECAST_DAYS,
    allowed: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``publish_forecasts`` on the stored tables and models, reading only the months in the scoring window.

    With an allow-list, other stations' files are left unchanged. Feature rows stored under a station's former
    city name are not scored.
    """
    stations = filter_stations(stations, allowed)
    date_range = _get_scoring_window(today, back, ahead)
    features = (
        store.table(FEATURES_V2)
        .read_between(*date_range)
        .join(stations, ["city", "station_id"], "left_semi")
    )
    labels = store.table(LABELS_V2).read_between(*date_range)
    baselines = store.models.load(BASELINE_VARIANT)
    return publish_forecasts(
        store, stations, features, labels, baselines, today, back, ahead, bool(allowed)
    )


def _get_scoring_window(
    today: dt.date, back: int, ahead: int
) -> tuple[dt.date, dt.date]:
    return today - dt.timedelta(back), today + dt.timedelta(
        ahead + FORECAST_BUFFER_DAYS
    )

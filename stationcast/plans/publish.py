"""Jobs that publish user-facing outputs: forecasts and dashboard data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.forests.forecasting import forecast, forecast_report
from stationcast.functions.expressions import first_matching_status
from stationcast.operators.dashboard import (
    build_station_cards,
    summarize_station_predictions,
)
from stationcast.operators.rows import AllowList, filter_stations
from stationcast.runtime import materialize, run_concurrently
from stationcast.schemas import PREDICTION_COL, STATION_DAY_KEY, TRUTH_COL
from stationcast.settings import FORECAST_DAYS, HINDCAST_DAYS
from stationcast.sources.prediction_files import find_invalid_files, read_predictions
from stationcast.store.root import Store


def publish_forecasts(
    store: Store,
    stations: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    baselines: DataFrame,
    today: dt.date,
    back: int = HINDCAST_DAYS,
    ahead: int = FORECAST_DAYS,
    keep_other_files: bool = False,
) -> DataFrame:
    """Score the hindcast and forecast days, and overwrite the prediction files.

    With ``keep_other_files``, only the given stations' files are replaced.

    Returns the predictions, which are also saved to the ``predictions`` report. The ``forecast_run`` report
    records each station's hindcast error and the reason for any missing or incomplete forecast.
    """
    if keep_other_files:
        features, baselines = (
            df.join(stations, "station_id", "left_semi") for df in (features, baselines)
        )
    predictions = store.report("predictions").write(
        forecast(stations, features, labels, baselines, today, back, ahead)
    )
    publish = store.predictions.update if keep_other_files else store.predictions.write
    run_concurrently(
        store.spark,
        lambda: publish(predictions),
        lambda: store.report("forecast_run").write(
            forecast_report(stations, predictions, baselines, today, ahead)
        ),
    )
    return predictions


def refresh_short_forecasts(
    store: Store,
    stations: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    baselines: DataFrame,
    today: dt.date,
    back: int = HINDCAST_DAYS,
    ahead: int = FORECAST_DAYS,
    allowed: AllowList = None,
) -> DataFrame:
    """Rerun the forecast only for allowed stations missing a prediction for any of the next ``ahead`` days.

    Returns the rows of all prediction files after the refresh, with each file's ``action``: created, replaced or kept.
    """
    existing_files = store.predictions.files()
    upcoming = read_predictions(existing_files).filter(
        F.datediff("date", F.lit(today)).between(0, ahead - 1)
    )
    coverage = (
        upcoming.dropna(subset=[PREDICTION_COL])
        .groupBy("station_id")
        .agg(F.count_distinct("date").alias("days"))
    )
    incomplete_stations = (
        filter_stations(stations, allowed)
        .join(coverage, "station_id", "left")
        .filter(F.zeroifnull("days") < ahead)
    )
    stations_to_refresh = materialize(
        incomplete_stations.join(
            existing_files.selectExpr("station_id", "true AS had_file"),
            "station_id",
            "left",
        )
    )

    predictions = publish_forecasts(
        store,
        stations_to_refresh,
        features,
        labels,
        baselines,
        today,
        back,
        ahead,
        True,
    )
    refreshed_stations = stations_to_refresh.join(
        predictions, "station_id", "left_semi"
    )
    actions = refreshed_stations.select(
        "station_id",
        first_matching_status("created", replaced=F.col("had_file")).alias("action"),
    )
    published_rows = read_predictions(store.predictions.files()).join(
        actions, "station_id", "left"
    )
    return published_rows.fillna("kept", "action").select(
        *STATION_DAY_KEY, "action", PREDICTION_COL, TRUTH_COL
    )


def refresh_dashboard(
    store: Store,
    stations: DataFrame,
    prediction_files: DataFrame,
    today: dt.date,
    updated_at: dt.datetime,
) -> DataFrame:
    """Build, save and return the ``station_cards`` report from the stations' prediction files.

    An invalid file leaves only its own station without metrics, and is listed in ``invalid_prediction_files``.
    """
    cards, _ = store.write_reports(
        station_cards=build_station_cards(
            stations,
            prediction_files,
            summarize_station_predictions(read_predictions(prediction_files), today),
            updated_at,
        ),
        invalid_prediction_files=find_invalid_files(prediction_files),
    )
    return cards

"""Reports on published forecasts and their accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import published, verification
from stationcast.plans.publish import refresh_dashboard
from stationcast.queries.snapshot import NOW, TODAY
from stationcast.schemas import PREDICTION_COL, STATION_DAY_KEY, TRUTH_COL
from stationcast.sources.inputs import Inputs
from stationcast.sources.prediction_files import (
    find_invalid_files,
    read_predictions,
    select_station_files,
)
from stationcast.store.root import Store


def station_dashboard(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = TODAY,
    now: dt.datetime = NOW,
    store: Store | None = None,
) -> DataFrame:
    """Build one dashboard card per registered station from its prediction file.

    Each card shows the hindcast MAE, the seven-day forecast mean and tomorrow's prediction.
    """
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    files_df = select_station_files(inputs["prediction_files"])
    return refresh_dashboard(store, inputs["stations"], files_df, today, now)


def read_prediction_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Parse all published prediction files into one typed DataFrame, using each file's own header.

    Invalid files are listed in the ``invalid_prediction_files`` report.
    """
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    files_df = select_station_files(inputs["prediction_files"])
    store.report("invalid_prediction_files").write(find_invalid_files(files_df))
    return read_predictions(files_df).select(
        *STATION_DAY_KEY, PREDICTION_COL, TRUTH_COL
    )


def export_prediction_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write each station's latest run to its own CSV file and return the rows read back from those files."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    store.predictions.write(published.get_latest_runs(inputs["prediction_log"]))
    return store.predictions.read().select(
        *STATION_DAY_KEY, "line_no", PREDICTION_COL, TRUTH_COL, "city"
    )


def hindcast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hindcast MAE and the hindcast and forecast row counts for each published run."""
    return published.compute_hindcast_mae(
        published.deduplicate_prediction_log(Inputs(spark, data_dir)["prediction_log"])
    )


def forecast_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day forecast of each published run, with air-quality bands."""
    return published.get_forecast_week(
        published.deduplicate_prediction_log(Inputs(spark, data_dir)["prediction_log"])
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each station's hindcast and forecast charts."""
    return published.chart_series(
        published.get_latest_runs(Inputs(spark, data_dir)["prediction_log"])
    )


def city_outlook(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Aggregate the latest station forecasts by city and day, including the station with the highest prediction."""
    return published.build_city_outlook(
        Inputs(spark, data_dir)["prediction_log"], today
    )


def least_accurate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five registered stations per city with the highest hindcast MAE in their latest run."""
    inputs = Inputs(spark, data_dir)
    return published.rank_least_accurate_stations(
        published.get_latest_runs(inputs["prediction_log"]), inputs["stations"]
    )


def error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of past forecasts against observed labels, by city and lead time in days."""
    return verification.compute_error_by_lead_time(
        _load_verified_forecasts(Inputs(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of past errors by city and lead time, for use as error bars on new forecasts."""
    return verification.estimate_error_quantiles(
        _load_verified_forecasts(Inputs(spark, data_dir))
    )


def band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted versus observed air-quality bands."""
    return verification.compute_band_confusion(
        _load_verified_forecasts(Inputs(spark, data_dir))
    )


def rolling_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's next-day error over a rolling seven-day window to detect model degradation."""
    return verification.compute_rolling_error(
        _load_verified_forecasts(Inputs(spark, data_dir))
    )


def _load_verified_forecasts(inputs: Inputs) -> DataFrame:
    return verification.verify_forecasts(
        inputs["prediction_log"], inputs["stored_labels"]
    )

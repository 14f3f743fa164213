"""Metadata, inference and evaluation queries for the saved models. None of them train a model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationcast.forests import catalog, evaluation, forecasting, recursive, scoring
from stationcast.operators.rows import AllowList, get_numeric_features
from stationcast.operators.series import in_truth_window
from stationcast.plans import outlook, train
from stationcast.plans.publish import publish_forecasts, refresh_short_forecasts
from stationcast.queries.shared import (
    load_baseline_models,
    load_lag_models,
    load_labelled_days,
)
from stationcast.queries.snapshot import TODAY
from stationcast.schemas import PREDICTION_COL, STATION_DAY_KEY
from stationcast.sources.inputs import Inputs
from stationcast.sources.prediction_files import select_station_files
from stationcast.store.root import Store


def model_catalog(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Save all models to a model table, reload them and summarize each forest."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    store.models.save(inputs["saved_models"])
    return catalog.describe_models(store.models.load())


def model_feature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model's feature list against the feature table's columns."""
    inputs = Inputs(spark, data_dir)
    return catalog.align_features(
        inputs["saved_models"], get_numeric_features(inputs["stored_features"])
    )


def forecast_stations(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = TODAY,
    store: Store | None = None,
) -> DataFrame:
    """Score each station's last 14 days and upcoming days, join available labels and publish the prediction files."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    tables = inputs["stations"], inputs["stored_features"], inputs["stored_labels"]
    return publish_forecasts(store, *tables, load_baseline_models(inputs), today)


def forecast_run_report(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Dry-run the forecast and report each registered station's hindcast error, or why it lacks a full week."""
    inputs = Inputs(spark, data_dir)
    stations_df = inputs["stations"]
    baseline_models_df = load_baseline_models(inputs)
    predictions_df = forecasting.forecast(
        stations_df,
        inputs["stored_features"],
        inputs["stored_labels"],
        baseline_models_df,
        today,
    )
    return forecasting.forecast_report(
        stations_df, predictions_df, baseline_models_df, today
    )


def forecast_spread(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return each station's seven-day forecast with intervals based on the spread of per-tree predictions."""
    inputs = Inputs(spark, data_dir)
    return forecasting.forecast_spread(
        inputs["stored_features"], load_baseline_models(inputs), today
    )


def recursive_lag_forecast(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Forecast seven days with each station's lag model, using each prediction as a lag feature for the next day."""
    inputs = Inputs(spark, data_dir)
    features_df = inputs["stored_features"]
    labels_df = inputs["stored_labels"]
    return recursive.recursive_forecast(
        features_df, labels_df, load_lag_models(inputs), today
    )


def best_model_forecast(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = TODAY,
    store: Store | None = None,
) -> DataFrame:
    """Select each station's best saved model (baseline or lag) and publish its seven-day forecast."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    train.seed_models(store, inputs["saved_models"])
    tables = (inputs[name] for name in ("stations", "stored_features", "stored_labels"))
    forecasts_df = outlook.forecast_with_best_models(store, *tables, today)
    return forecasts_df.select(
        "station_id", "date", "city", "variant", "reason", "holdout_mae", "pm2_5_pred"
    )


def refresh_station_forecasts(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = TODAY,
    back: int = 30,
    ahead: int = 6,
    allowed: AllowList = None,
    store: Store | None = None,
) -> DataFrame:
    """Regenerate only the missing or incomplete prediction files, then read back all published forecasts."""
    inputs = Inputs(spark, data_dir)
    store = store or Store.scratch(spark)
    store.predictions.seed(select_station_files(inputs["prediction_files"]))
    tables = (inputs[name] for name in ("stations", "stored_features", "stored_labels"))
    return refresh_short_forecasts(
        store, *tables, load_baseline_models(inputs), today, back, ahead, allowed
    )


def score_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored feature row with its station's baseline model, or report why it cannot be scored."""
    inputs = Inputs(spark, data_dir)
    scored_df = scoring.score_history(
        inputs["stored_features"], load_baseline_models(inputs)
    )
    return scored_df.select("row_id", *STATION_DAY_KEY, "status", PREDICTION_COL)


def hindcast_leakage(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Report each station's hindcast error separately for in-sample and out-of-sample days."""
    inputs = Inputs(spark, data_dir)
    past_features_df = inputs["stored_features"].filter(in_truth_window(today))
    baseline_models_df = load_baseline_models(inputs)
    hindcast_df = forecasting.forecast(
        inputs["stations"],
        past_features_df,
        inputs["stored_labels"],
        baseline_models_df,
        today,
    )
    return forecasting.hindcast_leakage(hindcast_df, baseline_models_df)


def saved_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each baseline model's holdout error against the provider's estimate and a persistence forecast."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compare_holdout_to_benchmarks(
        load_labelled_days(inputs), load_baseline_models(inputs)
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's baseline and lag models on the same rows."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compare_saved(
        load_labelled_days(inputs),
        load_baseline_models(inputs),
        load_lag_models(inputs),
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline model's holdout error by tree count, to show how many trees are needed."""
    inputs = Inputs(spark, data_dir)
    return evaluation.error_by_tree_count(
        load_labelled_days(inputs), load_baseline_models(inputs)
    )


def recursive_lag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each lag model to measure how error accumulates over a seven-step recursive forecast."""
    inputs = Inputs(spark, data_dir)
    return recursive.recursive_backtest(
        load_labelled_days(inputs), load_lag_models(inputs)
    )

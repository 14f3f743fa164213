"""Publish week-ahead forecasts using stored model variants beyond the baselines. No models are trained here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.forests.catalog import get_model_metadata
from stationcast.forests.evaluation import compare_saved
from stationcast.forests.forecasting import get_next_week_features
from stationcast.forests.recursive import recursive_forecast
from stationcast.forests.scoring import score
from stationcast.functions.expressions import all_not_null, first_matching_status
from stationcast.operators.labels import get_latest_labels
from stationcast.operators.pooled import PooledModel
from stationcast.operators.rows import ZERO_TOLERANCE, union_batches
from stationcast.operators.training_data import build_labelled_days
from stationcast.runtime import materialize, run_concurrently
from stationcast.schemas import (
    BASELINE_VARIANT,
    FEATURES,
    FEATURES_AND_LAGS,
    LAG_VARIANT,
    LAG_COLUMNS,
    PREDICTION_COL,
    STATION_DAY_KEY,
    TRUTH_COL,
    TUNED_VARIANT,
)
from stationcast.settings import FORECAST_DAYS
from stationcast.store.root import Store


def choose_models(
    store: Store,
    stations: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    today: dt.date,
) -> None:
    """Write each registered station's best stored model, and the reason for it, to the ``model_choices`` report.

    A model is a candidate if it is compatible with the features; a lag model also needs three past labels to seed
    its lags. If both qualify, the lag model is selected only if it has a lower error on the same holdout rows.
    """
    baselines = store.models.load(BASELINE_VARIANT)
    lag_models = store.models.load(LAG_VARIANT)
    stations_with_history = get_latest_labels(labels, today).filter(
        F.col("lag") == len(LAG_COLUMNS)
    )
    lag_metadata = get_model_metadata(lag_models, FEATURES_AND_LAGS).join(
        stations_with_history, "station_id", "left_semi"
    )
    candidates = (
        stations.select("station_id")
        .join(
            get_model_metadata(baselines).selectExpr(
                "station_id", "fits AS has_baseline"
            ),
            "station_id",
            "left",
        )
        .join(
            lag_metadata.selectExpr("station_id", "fits AS has_lag_model"),
            "station_id",
            "left",
        )
        .fillna(False)
        .filter("has_baseline OR has_lag_model")
        .join(
            compare_saved(build_labelled_days(labels, features), baselines, lag_models),
            "station_id",
            "left",
        )
    )
    has_both = F.col("has_baseline") & F.col("has_lag_model")
    reason = first_matching_status(
        "compared", only_model=~has_both, not_compared=F.col("lag_rows").isNull()
    )
    use_lag_model = ~F.col("has_baseline") | has_both & (
        F.col("delta80") < -ZERO_TOLERANCE
    )
    holdout_mae = F.when(use_lag_model, F.col("mae80_lag123")).otherwise(
        F.col("mae80_baseline")
    )
    choices = candidates.select(
        "station_id",
        F.when(use_lag_model, LAG_VARIANT).otherwise(BASELINE_VARIANT).alias("variant"),
        reason.alias("reason"),
        F.when(reason == "compared", holdout_mae).alias("holdout_mae"),
    )
    store.report("model_choices").write(choices)


def forecast_with_best_models(
    store: Store,
    stations: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    today: dt.date,
) -> DataFrame:
    """Select each station's best model and publish its week-ahead forecast."""
    choose_models(store, stations, features, labels, today)
    choices = store.report("model_choices").read()
    baselines, lag_models = (
        store.models.load(variant).join(choices, ["station_id", "variant"], "left_semi")
        for variant in (BASELINE_VARIANT, LAG_VARIANT)
    )
    baseline_forecasts = score(
        get_next_week_features(features, today), baselines, STATION_DAY_KEY
    ).filter("status != 'no_model'")
    forecasts = union_batches(
        baseline_forecasts, recursive_forecast(features, labels, lag_models, today)
    )
    return _publish_weekly_forecasts(
        store,
        stations,
        forecasts.select(*STATION_DAY_KEY, PREDICTION_COL).join(choices, "station_id"),
        choices,
    )


def forecast_whole_network(
    store: Store,
    stations: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    today: dt.date,
) -> DataFrame:
    """Publish a week-ahead forecast for every station.

    Stations with a tuned forest and three past labels use that forest; the rest fall back to the pooled model.
    If there is no pooled model, the result is empty and nothing is published.
    """
    week_features = get_next_week_features(features, today).withColumns(
        {"step": F.col("position"), "complete": all_not_null(FEATURES)}
    )
    metadata = (
        store.report("tuned_models")
        .read()
        .select("station_id", "candidate.lags", "train_min", "train_max")
    )
    recursive_predictions = recursive_forecast(
        features, labels, store.models.load(TUNED_VARIANT), today
    )
    tuned_forecasts = recursive_predictions.select(
        *STATION_DAY_KEY, F.col(PREDICTION_COL).alias("own")
    ).join(metadata, "station_id")

    pooled_report = store.report("pooled_model")
    is_tuned = F.col("lags").isNotNull()
    pooled_prediction = (
        PooledModel.from_table(pooled_report.read()).prediction()
        if pooled_report.exists()
        else F.lit(None)
    )
    forecasts = week_features.join(
        tuned_forecasts, list(STATION_DAY_KEY), "left"
    ).select(
        *(*STATION_DAY_KEY, "step"),
        first_matching_status("pooled", tuned=is_tuned).alias("model"),
        F.zeroifnull("lags").alias("lags"),
        *("complete", "train_min", "train_max"),
        F.when(is_tuned, F.col("own"))
        .when(F.col("complete"), pooled_prediction)
        .alias(PREDICTION_COL),
    )
    return (
        _publish_weekly_forecasts(store, stations, forecasts, stations).drop("city")
        if pooled_report.exists()
        else forecasts.filter(F.lit(False))
    )


def _publish_weekly_forecasts(
    store: Store,
    stations: DataFrame,
    forecasts: DataFrame,
    stations_with_model: DataFrame,
) -> DataFrame:
    """Write the prediction files and the ``short_forecasts`` report.

    The report lists stations with no model or fewer than seven predicted days.
    """
    forecasts = materialize(
        forecasts.join(stations.select("station_id", "city"), "station_id")
    )
    short_forecasts = (
        stations.select("station_id")
        .join(
            stations_with_model.selectExpr("station_id", "true AS has_model"),
            "station_id",
            "left",
        )
        .join(
            forecasts.groupBy("station_id").agg(
                F.count(PREDICTION_COL).alias("predicted_days")
            ),
            "station_id",
            "left",
        )
        .fillna({"has_model": False, "predicted_days": 0})
        .filter(F.col("predicted_days") < FORECAST_DAYS)
    )
    run_concurrently(
        store.spark,
        lambda: store.predictions.write(
            forecasts.withColumn(TRUTH_COL, F.lit(None).cast("double"))
        ),
        lambda: store.report("short_forecasts").write(short_forecasts),
    )
    return forecasts

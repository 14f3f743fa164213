"""Recursive multi-step forecasting with lag models, where each prediction is fed back as a lag for later steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.forests.forecasting import get_next_week_features
from stationcast.forests.scoring import apply_models
from stationcast.forests.tasks import Model
from stationcast.functions.dates import Day
from stationcast.functions.metrics import mae
from stationcast.operators.labels import pivot_lag_columns, get_latest_labels
from stationcast.operators.series import is_test
from stationcast.operators.training_data import build_lag_training_set
from stationcast.schemas import (
    FEATURES,
    FEATURES_AND_LAGS,
    LABEL_COL,
    LAG_COLUMNS,
    PREDICTION_COL,
    STATION_DAY_KEY,
)
from stationcast.settings import FORECAST_DAYS, MIN_LAG_ROWS

_FIRST_LAG_INDEX = len(FEATURES)


def recursive_forecast(
    features: DataFrame, labels: DataFrame, models: DataFrame, today: Day
) -> DataFrame:
    """Forecast the next week for each station with a lag model, seeded with its last three labels of any age."""
    initial_lags = pivot_lag_columns(get_latest_labels(labels, today)).dropna(
        subset=list(LAG_COLUMNS)
    )
    week_features = (
        get_next_week_features(features, today)
        .withColumnRenamed("position", "step")
        .join(initial_lags, "station_id")
    )
    keep_cols = (*STATION_DAY_KEY, "step")
    rollouts = apply_models(
        week_features,
        models,
        _rollout_from_first_row,
        keep_cols,
        FEATURES_AND_LAGS,
        order=["step"],
    )
    result_exprs = (
        f"results[{i}] AS {name}"
        for i, name in enumerate([*LAG_COLUMNS, PREDICTION_COL])
    )
    return rollouts.dropna(subset=["fits"]).selectExpr(*keep_cols, *result_exprs)


def recursive_backtest(daily_df: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the lag model's MAE per station and step, with predicted lags and with observed lags.

    Each test row starts a rollout over the following rows. All steps of all rollouts run in a single pass.
    """
    test_df = build_lag_training_set(daily_df).filter(
        is_test() & (F.col("rows_all") >= MIN_LAG_ROWS)
    )
    keep_cols = ("station_id", LABEL_COL)
    return (
        apply_models(
            test_df,
            models,
            _rollout_from_every_row,
            keep_cols,
            FEATURES_AND_LAGS,
            order=["position"],
        )
        .selectExpr(
            *keep_cols,
            "results[0] AS from_observed",
            "posexplode(results) AS (steps_before, fed_back)",
        )
        .dropna(subset=["fed_back"])
        .groupBy("station_id", F.expr("steps_before + 1 AS step"))
        .agg(
            F.count("*").alias("walks"),
            mae(LABEL_COL, "fed_back").alias("mae_fed_back"),
            mae(LABEL_COL, "from_observed").alias("mae_observed"),
        )
    )


def _rollout_from_first_row(model: Model, inputs: np.ndarray) -> np.ndarray:
    """Run one rollout from the first row and return the lags and prediction at each step."""
    lags, results = inputs[0, _FIRST_LAG_INDEX:], []
    # A model with no lag features does not depend on earlier predictions, so score all rows in one batch.
    batch_preds = (
        model.predict(inputs) if (model.columns < _FIRST_LAG_INDEX).all() else None
    )
    for step, row in enumerate(inputs):
        prediction = (
            model.predict(np.append(row[:_FIRST_LAG_INDEX], lags)[None])[0]
            if batch_preds is None
            else batch_preds[step]
        )
        results.append([*lags, prediction])
        lags = [prediction, *lags[:-1]]
    return np.array(results)


def _rollout_from_every_row(model: Model, inputs: np.ndarray) -> np.ndarray:
    """Return each row's predictions from the rollouts that started 0, 1, 2, ... rows earlier."""
    inputs, predictions = inputs.copy(), np.full((len(inputs), FORECAST_DAYS), np.nan)
    for step in range(min(FORECAST_DAYS, len(inputs))):
        predictions[step:, step] = model.predict(inputs[step:])
        inputs[step + 1 :, _FIRST_LAG_INDEX:] = np.column_stack(
            [predictions[step:-1, step], inputs[step:-1, _FIRST_LAG_INDEX:-1]]
        )
    return predictions

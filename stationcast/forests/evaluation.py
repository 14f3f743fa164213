"""Model evaluation: naive benchmarks, variant comparisons, error by tree count and rolling backtests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.forests.catalog import get_model_metadata
from stationcast.forests.scoring import apply_models, score
from stationcast.forests.tasks import Model
from stationcast.forests.training import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forests,
    held_out_predictions,
    holdout_errors,
)
from stationcast.functions.metrics import error_metrics, mae
from stationcast.operators.rows import snap_to_zero
from stationcast.operators.series import (
    add_lags,
    is_test,
    flag_recent_dates,
    time_split,
)
from stationcast.operators.training_data import (
    build_lag_training_set,
    rolling_origin_split,
)
from stationcast.runtime import materialize
from stationcast.schemas import (
    FEATURES,
    FEATURES_AND_LAGS,
    LABEL_COL,
    LAG_COLUMNS,
    PREDICTION_COL,
)
from stationcast.settings import MIN_LAG_ROWS, MIN_TRAIN_ROWS

# Columns that variant_errors requires on each scored row.
COMPARISON_COLUMNS = ("station_id", "rows_all", "split", "recent", LABEL_COL)


def compare_holdout_to_benchmarks(
    daily_df: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Compare each saved baseline's holdout errors with the provider's estimate and a persistence forecast."""
    keep_cols = ("station_id", "rows_all", LABEL_COL, "pm2_5_mean", LAG_COLUMNS[0])
    errors = (
        score(_select_holdout_rows(add_lags(daily_df)), baselines, keep_cols)
        .filter("status = 'ok'")
        .groupBy("station_id", "rows_all")
        .agg(
            F.count("*").alias("test_rows"),
            *error_metrics(LABEL_COL, PREDICTION_COL),
            mae(LABEL_COL, "pm2_5_mean").alias("provider_mae"),
            mae(LABEL_COL, LAG_COLUMNS[0]).alias("persistence_mae"),
        )
    )
    metric_cols = ("mae", "rmse", "bias", "provider_mae", "persistence_mae")
    with_metadata = snap_to_zero(errors, *metric_cols).join(
        get_model_metadata(baselines), "station_id"
    )
    return with_metadata.select(
        "station_id", "rows_all", "feats", "test_rows", *metric_cols
    )


def error_by_tree_count(daily_df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each saved baseline's holdout MAE using only its first 1, 2, 3, ... trees."""
    return (
        apply_models(
            _select_holdout_rows(daily_df),
            baselines,
            _cumulative_mean_predictions,
            ("station_id", LABEL_COL),
        )
        .filter("fits")
        .select(
            "station_id",
            LABEL_COL,
            F.posexplode("results").alias("index", PREDICTION_COL),
        )
        .groupBy("station_id", (F.col("index") + 1).alias("trees"))
        .agg(mae(LABEL_COL, PREDICTION_COL).alias("mae"))
    )


def select_comparison_rows(split_df: DataFrame) -> DataFrame:
    """Select the rows used to compare variants: the test split plus all rows on each station's last 14 dates."""
    return flag_recent_dates(split_df).filter(is_test() | F.col("recent"))


def variant_errors(scored: DataFrame) -> DataFrame:
    """Compute MAE on the test split (``mae80``) and the last 14 dates (``mae14``) per station with a usable model."""
    return (
        scored.dropna(subset=[PREDICTION_COL])
        .groupBy("station_id", "rows_all")
        .agg(
            F.count_if(is_test()).alias("test_rows"),
            mae(LABEL_COL, PREDICTION_COL, where=is_test()).alias("mae80"),
            F.count_if("recent").alias("rows14"),
            mae(LABEL_COL, PREDICTION_COL, where=F.col("recent")).alias("mae14"),
        )
    )


def join_variant_errors(baseline_errors: DataFrame, lag_errors: DataFrame) -> DataFrame:
    """Join both ``variant_errors`` by station, keeping the baseline's counts. A negative delta favors the lag model."""
    joined = baseline_errors.withColumnsRenamed(
        {"mae80": "mae80_baseline", "mae14": "mae14_baseline"}
    ).join(
        lag_errors.selectExpr(
            "station_id", "mae80 AS mae80_lag123", "mae14 AS mae14_lag123"
        ),
        "station_id",
    )
    return joined.selectExpr(
        "*",
        "mae80_lag123 - mae80_baseline AS delta80",
        "mae14_lag123 - mae14_baseline AS delta14",
    )


def compare_saved(
    daily_df: DataFrame, baselines: DataFrame, lag_models: DataFrame
) -> DataFrame:
    """Compare each station's saved baseline and lag models on the same rows, those with all three lags."""
    eval_df = materialize(
        select_comparison_rows(build_lag_training_set(daily_df)).filter(
            F.col("rows_all") >= MIN_LAG_ROWS
        )
    )
    errors = join_variant_errors(
        variant_errors(score(eval_df, baselines, COMPARISON_COLUMNS)),
        variant_errors(
            score(eval_df, lag_models, COMPARISON_COLUMNS, FEATURES_AND_LAGS)
        ),
    )
    test_metric_cols = ("mae80_baseline", "mae80_lag123", "delta80")
    recent_metric_cols = ("mae14_baseline", "mae14_lag123", "delta14")
    return snap_to_zero(errors, *test_metric_cols, *recent_metric_cols).selectExpr(
        "station_id",
        "rows_all AS lag_rows",
        "test_rows",
        *test_metric_cols,
        "rows14",
        *recent_metric_cols,
    )


def rolling_backtest(
    daily_df: DataFrame,
    origins: Sequence[dt.date],
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """For each station and origin, train a forest on all earlier days and evaluate it on the following week."""
    keys = ("station_id", "origin")
    folds = materialize(
        rolling_origin_split(daily_df, origins).filter(
            f"train_rows >= {MIN_TRAIN_ROWS} AND test_rows > 0"
        )
    )
    blocks = fit_forests(folds, FEATURES, settings, keys=keys, keep_trees=False)
    return (
        held_out_predictions(blocks, folds, keys)
        .groupBy(*keys, "train_rows", "test_rows")
        .agg(*holdout_errors())
    )


def _cumulative_mean_predictions(model: Model, inputs: np.ndarray) -> np.ndarray:
    cumulative_sums = model.votes(inputs).cumsum(axis=1)
    return cumulative_sums / np.arange(1, cumulative_sums.shape[1] + 1)


def _select_holdout_rows(daily_df: DataFrame) -> DataFrame:
    return time_split(daily_df).filter(
        is_test() & (F.col("train_rows") >= MIN_TRAIN_ROWS)
    )

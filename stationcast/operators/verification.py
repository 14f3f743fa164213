"""Verify published forecasts against the labels observed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.bands import OUT_OF_RANGE, aqi_band
from stationcast.functions.metrics import error_metrics
from stationcast.operators.labels import deduplicate_valid_labels
from stationcast.operators.published import deduplicate_prediction_log
from stationcast.operators.readings import QUANTILE_ACCURACY, WEEK_DAYS
from stationcast.operators.rows import snap_to_zero
from stationcast.schemas import (
    CITY_STATION_DAY_KEY,
    LABEL_COL,
    PREDICTION_COL,
    STATION_DAY_KEY,
    TRUTH_COL,
)


def extract_forecasts(prediction_log: DataFrame) -> DataFrame:
    """Return the logged predictions dated on or after their issue date, with ``lead_days``. Duplicates are kept."""
    forecasts = (
        prediction_log.filter("date >= issued_on")
        .dropna(subset=[PREDICTION_COL])
        .drop(TRUTH_COL)
    )
    return forecasts.withColumn("lead_days", F.datediff("date", "issued_on"))


def verify_forecasts(prediction_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate the forecasts and join each day's stored label as ``pm2_5_true``, which is null until one exists."""
    ground_truth = deduplicate_valid_labels(labels).select(
        *CITY_STATION_DAY_KEY, F.col(LABEL_COL).alias(TRUTH_COL)
    )
    return extract_forecasts(deduplicate_prediction_log(prediction_log)).join(
        ground_truth, list(CITY_STATION_DAY_KEY), "left"
    )


def compute_error_by_lead_time(verified: DataFrame) -> DataFrame:
    """Compute the forecast count, the count with ground truth, and error metrics per city and lead time."""
    errors = verified.groupBy("city", "lead_days").agg(
        F.count("*").alias("forecasts"),
        F.count(TRUTH_COL).alias("verified"),
        *error_metrics(TRUTH_COL, PREDICTION_COL),
    )
    return snap_to_zero(errors, "mae", "rmse", "bias")


def estimate_error_quantiles(verified: DataFrame) -> DataFrame:
    """Estimate quantiles of the residual (truth minus prediction) per city and lead time.

    Add them to a forecast to get its prediction interval.
    """
    residual = F.col(TRUTH_COL) - F.col(PREDICTION_COL)
    quantiles = (
        verified.dropna(subset=[TRUTH_COL])
        .groupBy("city", "lead_days")
        .agg(
            F.count("*").alias("verified"),
            F.percentile_approx(residual, [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
    )
    return quantiles.selectExpr(
        "*", "at[0] AS error_p10", "at[1] AS error_p50", "at[2] AS error_p90"
    ).drop("at")


def compute_band_confusion(verified: DataFrame) -> DataFrame:
    """Compute the confusion matrix of observed and predicted AQI bands, with each cell's share of its observed band."""
    counts = (
        verified.dropna(subset=[TRUTH_COL])
        .groupBy(
            aqi_band(F.col(TRUTH_COL), OUT_OF_RANGE).alias("true_band"),
            aqi_band(F.col(PREDICTION_COL), OUT_OF_RANGE).alias("predicted_band"),
        )
        .agg(F.count("*").alias("forecasts"))
    )
    return counts.withColumn(
        "share",
        F.col("forecasts") / F.sum("forecasts").over(Window.partitionBy("true_band")),
    )


def compute_rolling_error(verified: DataFrame, lead_days: int = 1) -> DataFrame:
    """Compute each station's daily error at one lead time, with MAE and bias over the trailing week."""
    errors = (
        verified.filter(F.col("lead_days") == lead_days)
        .dropna(subset=[TRUTH_COL])
        .select(
            *STATION_DAY_KEY, (F.col(PREDICTION_COL) - F.col(TRUTH_COL)).alias("error")
        )
    )
    trailing_week = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    rolling_errors = errors.withColumns(
        {
            "week_days": F.count("*").over(trailing_week),
            "week_mae": F.avg(F.abs("error")).over(trailing_week),
            "week_bias": F.avg("error").over(trailing_week),
        }
    )
    return snap_to_zero(rolling_errors, "error", "week_mae", "week_bias")

"""Hindcasts and forecasts from the saved baseline models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.forests.catalog import get_model_metadata, unknown_features
from stationcast.forests.scoring import score, predict_per_tree
from stationcast.functions.bands import UNHEALTHY_THRESHOLD
from stationcast.functions.dates import Day
from stationcast.functions.expressions import first_matching_status
from stationcast.functions.metrics import mae
from stationcast.operators.published import compute_hindcast_mae
from stationcast.operators.rows import deduplicate_by_row_order
from stationcast.operators.series import (
    get_first_forecast_rows,
    in_scoring_window,
    in_truth_window,
    tag_horizon,
)
from stationcast.schemas import (
    CITY_STATION_DAY_KEY,
    FEATURES,
    LABEL_COL,
    PREDICTION_COL,
    STATION_DAY_KEY,
    TRUTH_COL,
)
from stationcast.settings import FORECAST_DAYS, HINDCAST_DAYS


def forecast(
    stations: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    models: DataFrame,
    today: Day,
    hindcast_days: int = HINDCAST_DAYS,
    forecast_days: int = FORECAST_DAYS,
    inputs: Sequence[str] = FEATURES,
) -> DataFrame:
    """Predict each day in the scoring window for every registered station with a model, and attach known actuals.

    Features are deduplicated to the first stored row per station and day, regardless of city or missing values.
    """
    window_features = deduplicate_by_row_order(
        features.filter(in_scoring_window(today, hindcast_days, forecast_days)),
        STATION_DAY_KEY,
    )
    scored = score(window_features, models, STATION_DAY_KEY, inputs).filter(
        "status != 'no_model'"
    )
    predictions = attach_actuals(
        scored.join(stations.select("station_id", "city"), "station_id"),
        labels,
        today,
        hindcast_days,
    )
    return tag_horizon(predictions, today).select(
        *STATION_DAY_KEY, "city", "horizon", PREDICTION_COL, TRUTH_COL
    )


def attach_actuals(
    predictions: DataFrame,
    labels: DataFrame,
    today: Day,
    hindcast_days: int = HINDCAST_DAYS,
) -> DataFrame:
    """Left join the first stored label for each past day as ``pm2_5_true``. Unmatched rows get null."""
    actuals = deduplicate_by_row_order(
        labels.filter(in_truth_window(today, hindcast_days)), CITY_STATION_DAY_KEY
    )
    return predictions.join(
        actuals.select(*CITY_STATION_DAY_KEY, F.col(LABEL_COL).alias(TRUTH_COL)),
        list(CITY_STATION_DAY_KEY),
        "left",
    )


def forecast_report(
    stations: DataFrame,
    predictions: DataFrame,
    models: DataFrame,
    today: Day,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Report each registered station's hindcast error, hindcast and forecast row counts, and status."""
    run_metrics = compute_hindcast_mae(
        predictions.withColumn("issued_on", F.lit(today))
    ).drop("issued_on")
    metadata = get_model_metadata(models).select(
        "station_id", "fits", unknown_features(FEATURES).alias("unknown_features")
    )
    report = (
        stations.select("station_id")
        .join(run_metrics, "station_id", "left")
        .join(metadata, "station_id", "left")
        .fillna(0, ["hindcast_rows", "truth_rows", "forecast_rows"])
    )
    status = first_matching_status(
        no_model=F.col("fits").isNull(),
        bad_features=~F.col("fits"),
        empty_window=F.col("hindcast_rows") + F.col("forecast_rows") == 0,
        short_forecast=F.col("forecast_rows") < min(forecast_days, FORECAST_DAYS),
    )
    return report.withColumn("status", status).drop("fits")


def get_next_week_features(features: DataFrame, today: Day) -> DataFrame:
    """Return the first stored row for each station's first seven dates from today on, numbered by ``position``."""
    return get_first_forecast_rows(
        deduplicate_by_row_order(
            features.filter(in_scoring_window(today, back=0)), STATION_DAY_KEY
        ),
        today,
    )


def forecast_spread(features: DataFrame, models: DataFrame, today: Day) -> DataFrame:
    """Forecast the next week with P10 and P90 of the per-tree predictions and the fraction that are unhealthy."""
    tree_preds = predict_per_tree(
        get_next_week_features(features, today), models, STATION_DAY_KEY
    )
    sorted_preds = tree_preds.withColumns(
        {"votes": F.sort_array("votes"), "trees": F.size("votes").cast("long")}
    )
    return sorted_preds.select(
        *STATION_DAY_KEY,
        "trees",
        (
            F.aggregate("votes", F.lit(0.0), lambda acc, x: acc + x) / F.col("trees")
        ).alias(PREDICTION_COL),
        F.expr("element_at(votes, int((trees + 9) DIV 10))").alias("pm2_5_low"),
        F.expr("element_at(votes, int((9 * trees + 9) DIV 10))").alias("pm2_5_high"),
        (
            F.size(F.filter("votes", lambda x: x >= UNHEALTHY_THRESHOLD))
            / F.col("trees")
        ).alias("share_unhealthy"),
    )


def hindcast_leakage(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each station's hindcast MAE separately for in-sample and out-of-sample days."""
    sample_type = first_matching_status(
        "unseen",
        unknown=F.col("train_end").isNull(),
        seen=F.col("date") <= F.col("train_end"),
    )
    return (
        predictions.dropna(subset=[PREDICTION_COL, TRUTH_COL])
        .join(get_model_metadata(models), "station_id")
        .groupBy("station_id", sample_type.alias("sample"))
        .agg(F.count("*").alias("days"), mae(TRUTH_COL, PREDICTION_COL).alias("mae"))
    )

"""Views over the log of published predictions. A run is one station's forecast for one issue date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.bands import UNHEALTHY_THRESHOLD, aqi_band
from stationcast.functions.dates import Day
from stationcast.functions.metrics import mae
from stationcast.operators.rows import first_per_key, top_n_per_key
from stationcast.operators.series import get_first_forecast_rows, tag_horizon
from stationcast.schemas import PREDICTION_COL, STATION_DAY_KEY, TRUTH_COL
from stationcast.settings import FORECAST_DAYS, HINDCAST_DAYS

RUN_KEY = ("station_id", "issued_on")


def deduplicate_prediction_log(log_df: DataFrame) -> DataFrame:
    """Keep one row per run and date. Duplicates share a city, and keying on it lets Spark use hash, not sort, aggregation."""
    return log_df.dropDuplicates([*RUN_KEY, "date", "city"])


def get_latest_runs(log_df: DataFrame) -> DataFrame:
    """Return each station's latest run. Superseded and duplicate rows per date are dropped before the first shuffle."""
    recency_rank = F.rank().over(
        Window.partitionBy("station_id").orderBy(F.desc("issued_on"))
    )
    return (
        first_per_key(log_df, STATION_DAY_KEY, F.desc("issued_on"))
        .withColumn("age", recency_rank)
        .filter("age = 1")
        .drop("age")
    )


def compute_hindcast_mae(runs_df: DataFrame) -> DataFrame:
    """Compute each run's MAE over past days with ground truth, along with its hindcast and forecast row counts."""
    is_hindcast = F.col("date") < F.col("issued_on")
    return runs_df.groupBy(*RUN_KEY).agg(
        F.count_if(is_hindcast).alias("hindcast_rows"),
        F.count_if(is_hindcast & F.col(TRUTH_COL).isNotNull()).alias("truth_rows"),
        mae(TRUTH_COL, PREDICTION_COL, where=is_hindcast).alias("mae"),
        F.least(F.count_if(~is_hindcast), F.lit(FORECAST_DAYS)).alias("forecast_rows"),
    )


def get_forecast_week(runs_df: DataFrame) -> DataFrame:
    """Return each run's first seven days on or after its issue date, with their AQI bands."""
    week_df = get_first_forecast_rows(runs_df, F.col("issued_on"), RUN_KEY)
    return week_df.select(
        *RUN_KEY,
        "date",
        "position",
        "city",
        PREDICTION_COL,
        aqi_band(F.col(PREDICTION_COL)).alias("band"),
    )


def chart_series(runs_df: DataFrame) -> DataFrame:
    """Build the data points for the hindcast and forecast charts. Expects one run per station.

    The hindcast includes a ``true`` series alongside ``pred``, unless the run has no ground truth at all.
    """
    chart_window = Window.partitionBy("station_id", "horizon")
    is_hindcast = F.col("horizon") == "hindcast"
    ranked_df = tag_horizon(runs_df, F.col("issued_on")).withColumns(
        {
            "distance": F.row_number().over(
                chart_window.orderBy(F.abs(F.datediff("date", "issued_on")))
            ),
            "has_truth": is_hindcast & (F.count(TRUTH_COL).over(chart_window) > 0),
        }
    )
    visible_df = ranked_df.filter(
        F.col("distance") <= F.when(is_hindcast, HINDCAST_DAYS).otherwise(FORECAST_DAYS)
    )
    points_df = visible_df.unpivot(
        [*STATION_DAY_KEY, "horizon", "has_truth"],
        [F.col(PREDICTION_COL).alias("pred"), F.col(TRUTH_COL).alias("true")],
        "series",
        "value",
    ).filter("series = 'pred' OR has_truth")
    return points_df.select(
        *STATION_DAY_KEY,
        "series",
        "horizon",
        "value",
        aqi_band(F.col("value")).alias("band"),
    )


def build_city_outlook(log_df: DataFrame, today: Day) -> DataFrame:
    """Aggregate the latest predictions by city and upcoming date: mean, maximum, worst station and unhealthy count."""
    upcoming_df = log_df.filter(F.col("date") >= F.lit(today)).dropna(
        subset=[PREDICTION_COL]
    )
    prediction = F.col(PREDICTION_COL)
    return (
        first_per_key(upcoming_df, STATION_DAY_KEY, F.desc("issued_on"))
        .groupBy("city", "date")
        .agg(
            F.count("*").alias("stations"),
            F.avg(prediction).alias("mean_pred"),
            F.max(prediction).alias("max_pred"),
            F.min_by("station_id", F.struct(-prediction, "station_id")).alias(
                "worst_station"
            ),
            F.count_if(prediction >= UNHEALTHY_THRESHOLD).alias("unhealthy_stations"),
        )
    )


def rank_least_accurate_stations(
    runs_df: DataFrame, stations_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each city's ``top_n`` registered stations with the highest hindcast MAE. Expects one run per station."""
    errors_df = (
        runs_df.filter("date < issued_on")
        .dropna(subset=[PREDICTION_COL, TRUTH_COL])
        .groupBy("station_id")
        .agg(F.count("*").alias("days"), mae(TRUTH_COL, PREDICTION_COL).alias("mae"))
    )
    # Round to six decimals so that floating-point summation order cannot affect the ranking.
    order_by = [F.round("mae", 6).desc(), "station_id"]
    ranked_df = top_n_per_key(
        errors_df.join(stations_df, "station_id"), ["city"], order_by, top_n, "place"
    )
    return ranked_df.select(
        "city", "place", "station_id", "display_name", "days", "mae"
    )

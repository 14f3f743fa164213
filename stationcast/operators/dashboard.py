"""Dashboard data, with one card per station."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.dates import Day, days_after
from stationcast.functions.display import metric_text, format_timestamp
from stationcast.functions.metrics import mae
from stationcast.operators.rows import top_n_per_key
from stationcast.schemas import PREDICTION_COL, STATION_KEY, TRUTH_COL
from stationcast.settings import FORECAST_DAYS


def summarize_station_predictions(predictions_df: DataFrame, today: Day) -> DataFrame:
    """Compute ``mae``, ``next7_mean`` and tomorrow's prediction (``tmr``) from each station's prediction file.

    Duplicate dates are kept, in file order. ``next7_mean`` averages the first seven rows dated today or later.
    """
    tomorrow_line_no = F.when(F.col("date") == days_after(today, 1), F.col("line_no"))
    summary_df = predictions_df.groupBy("station_id").agg(
        mae(TRUTH_COL, PREDICTION_COL).alias("mae"),
        F.min_by(PREDICTION_COL, tomorrow_line_no).alias("tmr"),
    )
    upcoming_df = predictions_df.filter(F.col("date") >= F.lit(today))
    week_df = top_n_per_key(
        upcoming_df, STATION_KEY, ["date", "line_no"], FORECAST_DAYS, "position"
    )
    return summary_df.join(
        week_df.groupBy("station_id").agg(F.avg(PREDICTION_COL).alias("next7_mean")),
        "station_id",
        "left",
    )


def build_station_cards(
    stations_df: DataFrame,
    files_df: DataFrame,
    summaries_df: DataFrame,
    updated_at: dt.datetime,
) -> DataFrame:
    """Build one card per registered station, including stations with no prediction file or summary."""
    has_file_df = files_df.select("station_id", F.lit(True).alias("has_file"))
    cards_df = stations_df.join(has_file_df, "station_id", "left").join(
        summaries_df, "station_id", "left"
    )
    return cards_df.fillna(False, "has_file").select(
        "station_id",
        "display_name",
        "has_file",
        "mae",
        "next7_mean",
        "tmr",
        metric_text(F.col("mae")).alias("mae_text"),
        format_timestamp(updated_at).alias("updated_at"),
    )

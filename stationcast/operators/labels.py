"""Build daily PM2.5 labels from sensor readings and profile them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.bands import OUT_OF_RANGE, aqi_band
from stationcast.functions.dates import Day
from stationcast.functions.metrics import correlation, mae
from stationcast.operators.rows import (
    drop_missing,
    first_per_key,
    deduplicate_by_row_order,
    snap_to_zero,
    top_n_per_key,
    union_batches,
)
from stationcast.operators.series import add_calendar_lags, station_time_window
from stationcast.schemas import (
    CITY_STATION_DAY_KEY,
    FEATURES,
    LABEL_COL,
    LAG_COLUMNS,
    STATION_KEY,
    STATION_DAY_KEY,
)
from stationcast.settings import MIN_STUCK_DAYS


def deduplicate_valid_labels(
    labels_df: DataFrame, keys: Sequence[str] = CITY_STATION_DAY_KEY
) -> DataFrame:
    """Drop missing labels and keep the first stored row for each key."""
    return deduplicate_by_row_order(labels_df.dropna(subset=[LABEL_COL]), keys)


def aggregate_daily_labels(
    readings_df: DataFrame, source_col: str = "station_id"
) -> DataFrame:
    """Aggregate readings by source and ``date`` into their mean (``pm2_5``), minimum, maximum and counts."""
    return readings_df.groupBy(source_col, "date").agg(
        F.count("*").alias("readings"),
        F.count(LABEL_COL).alias("good_readings"),
        F.avg(LABEL_COL).alias(LABEL_COL),
        F.min(LABEL_COL).alias("pm2_5_min"),
        F.max(LABEL_COL).alias("pm2_5_max"),
    )


def merge_label_versions(
    daily_means_df: DataFrame, spot_labels_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Merge both label sources, preferring daily means. Spot labels are assigned the station's registered city."""
    spot_df = spot_labels_df.join(
        stations_df.select("station_id", "city"), "station_id"
    )
    combined_df = union_batches(
        daily_means_df.dropna(subset=[LABEL_COL]).withColumn(
            "source_version", F.lit(2)
        ),
        spot_df.withColumn("source_version", F.lit(1)),
    )
    tiebreak_col = "row_id" if "row_id" in combined_df.columns else LABEL_COL
    merged_df = first_per_key(
        combined_df, CITY_STATION_DAY_KEY, F.desc("source_version"), tiebreak_col
    )
    return merged_df.select(*CITY_STATION_DAY_KEY, LABEL_COL, "source_version")


def compare_spot_to_daily_mean(
    spot_labels_df: DataFrame, daily_means_df: DataFrame
) -> DataFrame:
    """Compare each station's spot readings with its daily sensor means on the days that have both."""
    spot_df = spot_labels_df.select(*STATION_DAY_KEY, F.col(LABEL_COL).alias("spot"))
    return (
        spot_df.join(daily_means_df, list(STATION_DAY_KEY))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("days"),
            F.avg("spot").alias("spot_mean"),
            F.avg(LABEL_COL).alias("sensor_mean"),
            mae(LABEL_COL, "spot").alias("mean_abs_diff"),
        )
    )


def build_calendar_lags(labels_df: DataFrame) -> DataFrame:
    """Deduplicate labels by station and date, ignoring city, and add lags for the previous three calendar days."""
    lagged_df = add_calendar_lags(deduplicate_valid_labels(labels_df, STATION_DAY_KEY))
    return lagged_df.select(*STATION_DAY_KEY, "city", LABEL_COL, *LAG_COLUMNS)


def get_latest_labels(labels_df: DataFrame, today: Day) -> DataFrame:
    """Return each station's last three labelled days before ``today``, with ``lag`` 1 as the most recent."""
    history_df = deduplicate_valid_labels(
        labels_df.filter(F.col("date") < F.lit(today)), STATION_DAY_KEY
    )
    return top_n_per_key(
        history_df, STATION_KEY, [F.desc("date")], len(LAG_COLUMNS), "lag"
    )


def pivot_lag_columns(latest_labels_df: DataFrame) -> DataFrame:
    """Pivot ``get_latest_labels`` output to one row per station with three lags and their dates, null if missing."""
    value_cols, date_cols = [], []
    for lag, name in enumerate(LAG_COLUMNS, 1):
        value_cols.append(
            F.max(F.when(F.col("lag") == lag, F.col(LABEL_COL))).alias(name)
        )
        date_cols.append(
            F.max(F.when(F.col("lag") == lag, F.col("date"))).alias(f"lag{lag}_date")
        )
    return latest_labels_df.groupBy("station_id").agg(*value_cols, *date_cols)


def compute_autocorrelation(labels_df: DataFrame) -> DataFrame:
    """Compute each station's label autocorrelation and mean absolute change at lags of one to three calendar days."""
    pairs_df = build_calendar_lags(labels_df).select(
        "station_id",
        LABEL_COL,
        F.posexplode(F.array(*LAG_COLUMNS)).alias("index", "earlier"),
    )
    summary_df = pairs_df.groupBy(
        "station_id", (F.col("index") + 1).alias("lag_days")
    ).agg(
        F.count("earlier").alias("pairs"),
        correlation(F.col(LABEL_COL), F.col("earlier")).alias("correlation"),
        mae(LABEL_COL, "earlier").alias("mean_abs_change"),
    )
    return snap_to_zero(summary_df, "correlation", "mean_abs_change")


def label_gaps(labels_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Find the gaps between each station's labelled days and count the days with complete features in each gap.

    To avoid a range join, the count is the difference in a running total of unlabelled feature days across the gap.
    """
    days_df = union_batches(
        labels_df.dropna(subset=[LABEL_COL]).select(
            *STATION_DAY_KEY, F.lit(True).alias("labelled")
        ),
        drop_missing(features_df, FEATURES).select(
            *STATION_DAY_KEY, F.lit(False).alias("labelled")
        ),
    )
    date_window = station_time_window(["date"])
    labelled_df = (
        days_df.groupBy(*STATION_DAY_KEY)
        .agg(F.max("labelled").alias("labelled"))
        .withColumn("wasted_so_far", F.count_if(~F.col("labelled")).over(date_window))
        .filter("labelled")
    )
    previous_date = F.lag("date").over(date_window)
    return labelled_df.select(
        "station_id",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", previous_date) - 1).alias("days"),
        (F.col("wasted_so_far") - F.lag("wasted_so_far").over(date_window)).alias(
            "feature_days"
        ),
    ).filter("days > 0")


def find_constant_label_runs(
    labels_df: DataFrame, min_days: int = MIN_STUCK_DAYS
) -> DataFrame:
    """Find runs of at least ``min_days`` labelled days with an identical value per station. Gaps do not end a run.

    These days provide no real training signal, and errors measured on them do not reflect model quality.
    """
    date_window = station_time_window(["date"])
    value_changed = ~F.col(LABEL_COL).eqNullSafe(F.lag(LABEL_COL).over(date_window))
    return (
        deduplicate_valid_labels(labels_df, STATION_DAY_KEY)
        .withColumn("changed", value_changed)
        .withColumn("spell", F.count_if("changed").over(date_window))
        .groupBy("station_id", "spell", LABEL_COL)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .select("station_id", "first_date", "last_date", "days", LABEL_COL)
    )


def count_band_days_by_month(labels_df: DataFrame) -> DataFrame:
    """Count observed station-days by city, month and AQI band, with each band's share of the city's monthly total."""
    counts_df = (
        deduplicate_valid_labels(labels_df)
        .groupBy(
            "city",
            F.trunc("date", "month").alias("month"),
            aqi_band(F.col(LABEL_COL), OUT_OF_RANGE).alias("band"),
        )
        .agg(
            F.count("*").alias("station_days"),
            F.count_distinct("station_id").alias("stations"),
        )
    )
    month_total = F.sum("station_days").over(Window.partitionBy("city", "month"))
    return counts_df.withColumn("share", F.col("station_days") / month_total)

"""Window operations over each station's daily time series.

Unless stated otherwise, inputs must already be reduced to one row per station, day and city name. The size
of a window partition therefore depends on the date range, not on the station's raw data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.functions.dates import Day, days_after
from stationcast.operators.rows import top_n_per_key
from stationcast.schemas import LABEL_COL, LAG_COLUMNS, STATION_KEY
from stationcast.settings import (
    FORECAST_DAYS,
    HINDCAST_DAYS,
    FORECAST_BUFFER_DAYS,
    TRAIN_FRACTION,
)

TIME_ORDER = ("date", "city")


def station_time_window(order_by: Sequence[str] = TIME_ORDER) -> WindowSpec:
    """Return a window partitioned by station and ordered oldest first."""
    return Window.partitionBy("station_id").orderBy(*order_by)


def is_train() -> Column:
    """Return a predicate for rows that ``time_split`` assigned to the training set."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return a predicate for rows that ``time_split`` assigned to the test set."""
    return F.col("split") == "test"


def train_size(row_count: Column, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Return the number of training rows out of ``row_count``, rounded down."""
    return F.floor(row_count * F.lit(Decimal(str(train_fraction)))).cast("long")


def time_split(df: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Split each station's rows chronologically, using the oldest for training and the rest for testing.

    Adds ``position`` (1-based), ``split``, ``copies`` (always 1), and the station's ``rows_all`` and ``train_rows``.
    """
    window = station_time_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = df.withColumns(
        {
            "position": F.row_number().over(window),
            "rows_all": F.count("*").over(unbounded_window),
        }
    )
    with_train_size = numbered.withColumn(
        "train_rows", train_size(F.col("rows_all"), train_fraction)
    )
    return with_train_size.withColumns(
        {
            "split": F.expr("IF(position <= train_rows, 'train', 'test')"),
            "copies": F.lit(1),
        }
    )


def add_train_label_stats(
    df: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Add ``train_min``, ``train_mean`` and ``train_max``, computed over each key's training labels."""
    train_label = F.when(is_train(), F.col(LABEL_COL))
    key_window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "train_min": F.min(train_label).over(key_window),
            "train_mean": F.try_divide(
                F.sum(train_label * F.col("copies")).over(key_window), "train_rows"
            ),
            "train_max": F.max(train_label).over(key_window),
        }
    )


def add_lags(df: DataFrame) -> DataFrame:
    """Add the labels of the station's three previous rows. The lags are row-based, so they ignore date gaps."""
    window = station_time_window()
    return df.withColumns(
        {
            name: F.lag(LABEL_COL, offset).over(window)
            for offset, name in enumerate(LAG_COLUMNS, 1)
        }
    )


def add_calendar_lags(df: DataFrame) -> DataFrame:
    """Add the labels from exactly one, two and three days earlier, or null where that day has no row."""
    window = Window.partitionBy("station_id").orderBy(F.unix_date("date"))
    return df.withColumns(
        {
            name: F.max(LABEL_COL).over(window.rangeBetween(-offset, -offset))
            for offset, name in enumerate(LAG_COLUMNS, 1)
        }
    )


def flag_recent_dates(df: DataFrame, num_dates: int = HINDCAST_DAYS) -> DataFrame:
    """Add a ``recent`` flag for each station's latest ``num_dates`` distinct dates, regardless of the current date."""
    newest_first = Window.partitionBy("station_id").orderBy(F.desc("date"))
    return df.withColumn("recent", F.dense_rank().over(newest_first) <= num_dates)


def in_scoring_window(
    today: Day, back: int = HINDCAST_DAYS, ahead: int = FORECAST_DAYS
) -> Column:
    """Return a predicate for the dates a forecast run scores: the hindcast, forecast and buffer days."""
    return F.col("date").between(
        days_after(today, -back), days_after(today, ahead + FORECAST_BUFFER_DAYS)
    )


def in_truth_window(today: Day, back: int = HINDCAST_DAYS) -> Column:
    """Return a predicate for the dates usable as ground truth. Excludes today, whose label is still incomplete."""
    return F.col("date").between(days_after(today, -back), days_after(today, -1))


def tag_horizon(df: DataFrame, today: Day) -> DataFrame:
    """Add ``horizon``: "hindcast" for dates before today, otherwise "forecast"."""
    return df.withColumn(
        "horizon",
        F.when(F.col("date") < F.lit(today), "hindcast").otherwise("forecast"),
    )


def get_first_forecast_rows(
    df: DataFrame,
    today: Day,
    keys: Sequence[str] = STATION_KEY,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return the first ``days`` rows per key from today onward, numbered by ``position``.

    If there are date gaps, the rows can extend beyond the forecast horizon.
    """
    return top_n_per_key(
        df.filter(F.col("date") >= F.lit(today)), keys, ["date"], days, "position"
    )

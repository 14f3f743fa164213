"""Build training and test sets from the label and feature tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.operators.rows import (
    drop_missing,
    deduplicate_by_row_order,
    get_numeric_features,
    require_columns,
)
from stationcast.operators.series import (
    add_lags,
    station_time_window,
    is_test,
    is_train,
    time_split,
)
from stationcast.schemas import (
    CITY_STATION_DAY_KEY,
    LABEL_COL,
    LAG_COLUMNS,
    STATION_DAY_KEY,
)
from stationcast.settings import FORECAST_DAYS

COLLISION_SUFFIX = "_wx"


def join_labels(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Join labels to features on station and date, and also on city if both sides have it.

    Non-key feature columns whose names collide with a label column get the suffix ``_wx``.
    """
    _require_station_day(labels, features)
    keys = [name for name in _get_key_columns(labels) if name in features.columns]
    renames = {
        name: name + COLLISION_SUFFIX
        for name in features.columns
        if name in labels.columns and name not in keys
    }
    return labels.join(features.withColumnsRenamed(renames), keys)


def restore_city(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``city`` from ``labels`` if ``df`` lacks the column.

    Each row appears once per city labelled for its station and day, or with a null city if there is no match.
    """
    if "city" in df.columns:
        return df
    return df.join(
        labels.select(*CITY_STATION_DAY_KEY).distinct(), list(STATION_DAY_KEY), "left"
    )


def get_complete_features(features: DataFrame) -> DataFrame:
    """Return the first stored row per key with no missing features. The features are the table's numeric columns."""
    keys = _get_key_columns(features)
    feature_columns = get_numeric_features(features)
    return deduplicate_by_row_order(
        drop_missing(features, feature_columns), keys
    ).selectExpr(*keys, *feature_columns)


def build_labelled_days(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per city, station and day that has both a label and complete features.

    Incomplete rows are dropped before deduplication, so a complete duplicate is kept over an incomplete first
    row. Both sides are deduplicated before the join to avoid fan-out on duplicate keys.
    """
    _require_station_day(labels, features)
    keys = _get_key_columns(labels)
    deduplicated_labels = deduplicate_by_row_order(
        labels.dropna(subset=[LABEL_COL]), keys
    ).select(*keys, LABEL_COL)
    return join_labels(deduplicated_labels, get_complete_features(features))


def training_set(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Apply a chronological train/test split per station to the output of ``build_labelled_days``."""
    return time_split(build_labelled_days(labels, features))


def build_lag_training_set(labelled_days: DataFrame) -> DataFrame:
    """Add lag features, drop rows with fewer than three preceding rows, and recompute the train/test split.

    ``lag3_days`` is the age of the third lag in days: 3 unless the lags span a date gap.
    """
    lag3_days = F.datediff(
        "date", F.lag("date", len(LAG_COLUMNS)).over(station_time_window())
    )
    return time_split(
        add_lags(labelled_days)
        .withColumn("lag3_days", lag3_days)
        .dropna(subset=["lag3_days"])
    )


def rolling_origin_split(
    labelled_days: DataFrame, origins: Sequence[dt.date], test_days: int = FORECAST_DAYS
) -> DataFrame:
    """Create one split per station and ``origin``: train on all earlier days, test on ``test_days`` starting at it."""
    df = labelled_days.withColumn(
        "origin", F.explode(F.array(*map(F.lit, sorted(set(origins)))))
    )
    df = df.filter(F.datediff("date", "origin") < test_days)
    window = Window.partitionBy("station_id", "origin").orderBy("date", "city")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumn(
        "split", F.expr("IF(date < origin, 'train', 'test')")
    ).withColumns(
        {
            "position": F.row_number().over(window),
            "copies": F.lit(1),
            "train_rows": F.count_if(is_train()).over(unbounded_window),
            "test_rows": F.count_if(is_test()).over(unbounded_window),
        }
    )


def _get_key_columns(df: DataFrame) -> list[str]:
    return [name for name in CITY_STATION_DAY_KEY if name in df.columns]


def _require_station_day(labels: DataFrame, features: DataFrame) -> None:
    require_columns(labels, STATION_DAY_KEY, "labels")
    require_columns(features, STATION_DAY_KEY, "features")

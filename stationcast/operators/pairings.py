"""Train/test splits and metrics for a many-to-many join of labels and features, without materializing the join.

A join key with k label rows and k feature rows produces k * k pairs. These are represented as *cells* instead: a cell
is the cross product of a set of label rows and a set of feature rows, entirely on one side of the split. Each key has
one cell, or up to four if the split falls within its pairs. A cell's ID is the position of its first pair within its
station.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.operators.rows import join_skewed_aggregate, add_row_numbers
from stationcast.operators.series import is_train, train_size
from stationcast.runtime import materialize, run_concurrently
from stationcast.schemas import LABEL_COL, STATION_KEY
from stationcast.settings import TRAIN_FRACTION

CELL_KEY = ("station_id", "cell")
_SPLIT_COLUMNS = ("split", "rows_all", "train_rows")


class PairedSplit(NamedTuple):
    """The distinct labels and distinct feature rows of each cell, with the columns added by ``time_split``.

    Each row represents ``repeats`` identical source rows, which appear in ``copies`` joined pairs. A feature row
    carries the ``position`` of its first pair and the minimum label of its cell. If a train cell has multiple distinct
    labels, its first feature row lists them all in ``label_pool``.
    """

    labels: DataFrame
    features: DataFrame


def split_pairs(
    labels_df: DataFrame,
    features_df: DataFrame,
    join_keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
) -> PairedSplit:
    """Split each station's label-feature pairs, matched on ``join_keys``, chronologically into train and test.

    Pairs are ordered by date, label ``row_id`` and feature ``row_id``; a table without ``row_id`` is ordered by its
    values. Every step scales with the number of input rows, not the number of joined pairs.
    """
    feature_cols = [
        name for name in features_df.columns if name not in (*join_keys, "row_id")
    ]
    matched_df = join_skewed_aggregate(
        labels_df.dropna(subset=list(join_keys)),
        features_df.groupBy(*join_keys).agg(F.count("*").alias("pairs")),
        join_keys,
    )
    label_order = ["date", *_get_order_columns(labels_df, [*join_keys, LABEL_COL])]
    cell_labels_df, numbered_features_df = run_concurrently(
        labels_df.sparkSession,
        lambda: materialize(
            _assign_labels_to_cells(
                add_row_numbers(matched_df, STATION_KEY, label_order, "pairs"),
                join_keys,
                train_fraction,
            )
        ),
        lambda: add_row_numbers(
            features_df, join_keys, _get_order_columns(features_df, feature_cols)
        ).drop("rows_all"),
    )
    return PairedSplit(
        cell_labels_df,
        materialize(
            _assign_features_to_cells(
                cell_labels_df, numbered_features_df, join_keys, feature_cols
            )
        ),
    )


def sum_pairwise_distances(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Sum the absolute ``value`` differences of all left-right pairs per key as ``distance``, weighted by ``repeats``.

    Values from both sides are sorted together, and each gap between adjacent values counts once per pair spanning it.
    """
    combined_df = left_df.selectExpr(
        *keys, "value", "repeats AS lefts", "0L AS rights"
    ).unionByName(
        right_df.selectExpr(*keys, "value", "0L AS lefts", "repeats AS rights")
    )
    value_counts_df = combined_df.groupBy(*keys, "value").agg(
        *(F.sum(side).alias(side) for side in ("lefts", "rights"))
    )
    value_window = Window.partitionBy(*keys).orderBy("value")
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_cumsum = F.sum("lefts").over(value_window)
    right_cumsum = F.sum("rights").over(value_window)
    spanning_pairs = left_cumsum * (
        F.sum("rights").over(full_window) - right_cumsum
    ) + right_cumsum * (F.sum("lefts").over(full_window) - left_cumsum)
    gaps_df = value_counts_df.select(
        *keys,
        (spanning_pairs * (F.lead("value").over(value_window) - F.col("value"))).alias(
            "distance"
        ),
    )
    return gaps_df.groupBy(*keys).agg(
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance")
    )


def _get_order_columns(df: DataFrame, fallback_cols: Sequence[str]) -> list[str]:
    return ["row_id"] if "row_id" in df.columns else list(fallback_cols)


def _assign_labels_to_cells(
    numbered_labels_df: DataFrame, join_keys: Sequence[str], train_fraction: float
) -> DataFrame:
    """Split each label row's pairs into train and test ranges of ``width`` feature rows at offset ``skipped``."""
    ranges_df = numbered_labels_df.withColumns(
        {
            "train_rows": train_size(F.col("rows_all"), train_fraction),
            "earlier": F.expr("position - pairs"),
        }
    ).withColumn("cut", F.expr("greatest(0L, least(pairs, train_rows - earlier))"))
    split_ranges_df = ranges_df.selectExpr(
        "*",
        "stack(2, 'train', 0L, cut, 'test', cut, pairs - cut) AS (split, skipped, width)",
    )
    cell_cols = (*join_keys, *_SPLIT_COLUMNS, "skipped", "width")
    distinct_labels_df = (
        split_ranges_df.filter("width > 0")
        .groupBy(*cell_cols, LABEL_COL)
        .agg(
            F.count("*").alias("repeats"),
            F.expr("min(earlier + skipped + 1) AS position"),
        )
    )
    return distinct_labels_df.withColumns(
        {
            "cell": F.min("position").over(Window.partitionBy(*cell_cols)),
            "copies": F.expr("repeats * width"),
        }
    )


def _assign_features_to_cells(
    cell_labels_df: DataFrame,
    numbered_features_df: DataFrame,
    join_keys: Sequence[str],
    feature_cols: Sequence[str],
) -> DataFrame:
    """Assign each feature row to the cells whose range contains its row number within the join key."""
    cells_df = cell_labels_df.groupBy(
        *join_keys, *_SPLIT_COLUMNS, "skipped", "width", "cell"
    ).agg(F.sum("repeats").alias("label_rows"), F.min(LABEL_COL).alias(LABEL_COL))
    distinct_features_df = (
        join_skewed_aggregate(numbered_features_df, cells_df, join_keys)
        .filter("position - skipped BETWEEN 1 AND width")
        .groupBy(*CELL_KEY, "date", *_SPLIT_COLUMNS, LABEL_COL, *feature_cols)
        .agg(
            F.expr("min(cell + position - skipped - 1) AS position"),
            F.count("*").alias("repeats"),
            F.sum("label_rows").alias("copies"),
        )
    )
    label_pools_df = (
        cell_labels_df.filter(is_train())
        .groupBy("station_id", F.col("cell").alias("position"))
        .agg(
            F.sort_array(F.collect_list(F.struct(LABEL_COL, "repeats"))).alias(
                "label_pool"
            )
        )
        .filter("size(label_pool) > 1")
    )
    return distinct_features_df.join(label_pools_df, ["station_id", "position"], "left")

"""Generic DataFrame helpers for projection, filtering, joins and deduplication."""

from __future__ import annotations

import functools
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from stationcast.functions.expressions import all_not_null
from stationcast.runtime import materialize

AllowList = Collection[str] | DataFrame | None
"""Station IDs, as a collection or a DataFrame with a ``station_id`` column. None or empty allows all stations."""

ZERO_TOLERANCE = 1e-9


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"The {table_name} lack the columns {missing}; they have {df.columns}."
        )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every DOUBLE column."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{field.name}`, NULL) AS `{field.name}`"
                if field.dataType == DoubleType()
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given numeric columns.

    Avoids ``dropna``, which builds a single predicate over all columns. The optimizer then infers a constraint
    for every combination of their aliases, which takes seconds of planning for 16 columns.
    """
    return df.filter(all_not_null(columns))


def snap_to_zero(df: DataFrame, *columns: str) -> DataFrame:
    """Set values within ``ZERO_TOLERANCE`` of zero to 0, removing floating-point noise from sums that should cancel."""
    return df.selectExpr(
        *(
            (
                f"IF(abs(`{name}`) <= {ZERO_TOLERANCE}, 0D, `{name}`) AS `{name}`"
                if name in columns
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown of downstream filters on them.

    Spark pushes a filter through a projection by inlining the expression, so a parse would run once for
    the filter and again for the result. Wrapping the columns in a generator prevents this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def deduplicate_by_row_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by ``row_id`` if present and otherwise by the non-key columns."""
    order_by = (
        ["row_id"]
        if "row_id" in df.columns
        else [name for name in df.columns if name not in keys]
    )
    return first_per_key(df, keys, *order_by)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each key and the key's row count ``rows_all``, tolerating skewed keys.

    If ``weight_col`` is given, each row counts as that many rows and gets the last of their positions.

    A plain window would process all of a key's rows in one task. Instead, a global sort range-partitions the
    rows evenly, and only the counts per key and partition go through a per-key window.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(id_columns))
    row_count = F.sum(weight_col) if weight_col else F.count("*")
    if weight_col:
        sorted_df = sorted_df.withColumn(
            "_serial",
            row_count.over(Window.partitionBy(*keys, "_range").orderBy("_serial")),
        )
    partition_stats = sorted_df.groupBy(*keys, "_range").agg(
        row_count.alias("rows"), F.max("_serial").alias("last")
    )
    key_window = Window.partitionBy(*keys)
    offset = F.sum("rows").over(key_window.orderBy("_range")) - F.col("last")
    offsets = partition_stats.select(
        *keys,
        "_range",
        offset.alias("_shift"),
        F.sum("rows").over(key_window).alias("rows_all"),
    )
    numbered = join_skewed_aggregate(sorted_df, offsets, [*keys, "_range"]).withColumn(
        "position", F.expr("_serial + _shift")
    )
    return numbered.drop(*id_columns, "_shift")


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the same, possibly skewed, keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which
    an aggregate on the join keys does not. Packing the join keys into a struct forces that shuffle.
    The join is null-safe: null keys match each other.
    """
    join_key = F.struct(*keys)
    return (
        df.withColumn("_key", join_key)
        .join(agg_df.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def filter_stations(
    df: DataFrame, allowed: AllowList = None, city: str | None = None
) -> DataFrame:
    """Filter to the allowed stations and, optionally, a single city. Matching is exact and case-sensitive."""
    if city is not None:
        df = df.filter(F.col("city") == city)
    if isinstance(allowed, DataFrame):
        return (
            df
            if allowed.isEmpty()
            else df.join(allowed, "station_id", "left_semi").select(*df.columns)
        )
    return df.filter(F.col("station_id").isin(*allowed)) if allowed else df


def get_numeric_features(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, omitting ``row_id`` and those in ``exclude``."""
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [
        name for name in numeric_columns if name not in exclude and name != "row_id"
    ]


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    )

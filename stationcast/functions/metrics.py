"""Error metrics and other statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(label_col: str, prediction_col: str, where: Column | None = None) -> Column:
    """Aggregate the mean absolute error over rows where both columns are non-null and ``where`` holds."""
    error = F.abs(F.col(label_col) - F.col(prediction_col))
    return F.avg(error if where is None else F.when(where, error))


def weighted_mean(value: Column) -> Column:
    """Aggregate the mean of ``value``, weighted by the ``copies`` column. ``value`` must not be null."""
    return F.sum(value * F.col("copies")) / F.sum("copies")


def error_metrics(label_col: str, prediction_col: str) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``bias`` aggregates. A positive bias indicates overprediction."""
    error = F.col(prediction_col) - F.col(label_col)
    return [
        mae(label_col, prediction_col).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
    ]


def correlation(first: Column, second: Column) -> Column:
    """Aggregate the Pearson correlation over rows where both values are non-null; null if either is constant.

    Spark's ``corr`` divides by zero for a constant column, which raises in ANSI mode.
    """
    x = F.when(second.isNotNull(), first)
    y = F.when(first.isNotNull(), second)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def angle_between(first: Column, second: Column) -> Column:
    """Return the smaller angle between two directions, from 0 to 180 degrees."""
    difference = F.abs(first - second) % 360
    return F.least(difference, 360 - difference)

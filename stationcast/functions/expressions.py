"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` only once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def first_matching_status(otherwise: str | None = "ok", **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(otherwise),
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if none of the given numeric columns is null or NaN."""
    return F.expr(
        " AND ".join(f"nanvl(`{name}`, NULL) IS NOT NULL" for name in columns) or "true"
    )


def name_array(names: Iterable[str]) -> Column:
    """Build an array literal of column names."""
    return F.expr(f"CAST(array({', '.join(map(repr, names))}) AS ARRAY<STRING>)")


def number_array(columns: Iterable[str]) -> Column:
    """Combine the given numeric columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")

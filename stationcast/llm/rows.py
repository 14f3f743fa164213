"""Helpers for passing input rows through an operator despite column name collisions and duplicate ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Writes an intermediate DataFrame to shared scratch storage and reads it back; see ``runtime.working_tables``.
Materializer = Callable[[DataFrame], DataFrame]


def pack_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the operator's working columns alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_rows(
    packed: DataFrame, *column_names: str, **computed_columns: Column
) -> DataFrame:
    """Restore the input columns and append the results. A result replaces any input column with the same name."""
    results = {name: F.col(name) for name in column_names} | computed_columns
    inputs = {
        name: results.pop(name.lower(), F.col("row")[name])
        for name in packed.schema["row"].dataType.names
    }
    return packed.select(
        *(column.alias(name) for name, column in (inputs | results).items())
    )


def row_key(docs: DataFrame) -> Column:
    """Build a composite key from the id and a hash of the text, since ``doc_id`` may be null or duplicated.

    The key is never null, is safe to use as a join key, and sorts by id with null ids last.
    """
    return F.struct(
        docs["doc_id"].isNull().alias("no_id"),
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )

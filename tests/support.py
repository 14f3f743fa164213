"""Test helpers for building small DataFrames, running jobs and comparing results."""

from __future__ import annotations

import datetime as dt
import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.queries.snapshot import TODAY
from stationcast.schemas import INPUT_SCHEMAS


def date_from_today(offset: int) -> dt.date:
    """Return the date `offset` days from `TODAY`."""
    return TODAY + dt.timedelta(offset)


def create_arrow_table(schema: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(
        create_arrow_table(schema, rows), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    return _load_duckdb_tables(data_dir).cursor().sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert _normalize_types(actual) == _normalize_types(expected)
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(zip(*table.select(sort_columns).to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"\n found {actual_row}\nwanted {expected_row}\n    in {sort_columns}"
    assert len(actual_rows) == len(expected_rows)


def get_selected_test_params(
    request: pytest.FixtureRequest, fixture_name: str
) -> list[dict[str, Any]]:
    """Return the parameters of the selected tests in the requesting module that use the given fixture."""
    tests = (test for test in request.session.items if test.module is request.module)
    return [test.callspec.params for test in tests if fixture_name in test.fixturenames]


@contextmanager
def side_by_side(
    function: Callable, calls: Iterable[tuple]
) -> Iterator[dict[tuple, Future]]:
    """Run the calls concurrently in a thread pool, since a single Spark job on small data leaves most cores idle."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {args: pool.submit(function, *args) for args in calls}
    finally:
        pool.shutdown(cancel_futures=True)


@functools.cache
def _load_duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the input tables via Arrow, because DuckDB misses NaN values when it relies on Parquet column statistics."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(name)
    return connection


def _normalize_types(table: pa.Table) -> list[Any]:
    return [
        [data_type.value_type] if pa.types.is_list(data_type) else data_type
        for data_type in table.schema.types
    ]


def _sort_key(row: Sequence[Any]) -> list[tuple]:
    def normalize(value: Any) -> Any:
        return (
            round(value, 7)
            if isinstance(value, float)
            else repr(value) if isinstance(value, list | dict) else value
        )

    return [(value is not None, normalize(value)) for value in row]


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

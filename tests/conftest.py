"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from stationcast.cli import QUERIES
from stationcast.runtime import build_session
from stationcast.store.root import Store
from tests.odd_network import write_edge_case_tables
from tests.support import get_selected_test_params, side_by_side


class QueryResult(NamedTuple):
    """A query's output rows and the store it wrote to."""

    rows: pa.Table
    store: Store


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a Spark session with a non-UTC time zone to expose time zone bugs. Failed tasks are retried once."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # The tests run many short jobs, which finish before the optimizing JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of a sample dataset of about 50 stations with realistic values."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a dataset of edge cases and invalid records, and return its path."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def running_queries(
    request, spark
) -> Iterator[dict[tuple[str, str], Future[QueryResult]]]:
    """Run the queries for a module's selected tests concurrently, and yield their futures."""

    def run_query(name: str, data_dir: str) -> QueryResult:
        store = Store.scratch(spark)
        options = (
            {"store": store}
            if "store" in inspect.signature(QUERIES[name]).parameters
            else {}
        )
        return QueryResult(QUERIES[name](spark, data_dir, **options).toArrow(), store)

    selected_params = get_selected_test_params(request, "outcome")
    keys = [
        (params["name"], request.getfixturevalue(f"{params['data_dir']}_dir"))
        for params in selected_params
    ]
    with side_by_side(run_query, keys) as futures:
        yield futures


@pytest.fixture
def outcome(running_queries, name, data_dir) -> QueryResult:
    """Return the result of the query ``name`` on the dataset in ``data_dir``."""
    return running_queries[name, data_dir].result()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create an empty store."""
    return Store(spark, str(tmp_path / "the store"))

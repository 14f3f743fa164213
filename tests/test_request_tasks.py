"""Tests that daily feature tasks grow in number, rather than in size, as hourly responses increase."""

import json
import re

import pytest
from stationcast.queries.snapshot import NOW, TODAY
from stationcast.store import tables
from tests.support import create_df, collect_sorted_rows

# Synthetic response body, used for both feeds.
RESPONSE_BODY = json.dumps(
    {"hourly": {"time": [f"{TODAY}T00:00", f"{TODAY}T01:00"], "pm2_5": [10, 30]}}
)


@pytest.fixture
def names(spark):
    """Return more station IDs than there are cores."""
    return [
        f"mill-{index}" for index in range(spark.sparkContext.defaultParallelism + 3)
    ]


@pytest.fixture
def stations(names):
    return create_df(
        "station_id STRING, city STRING, sensor_csv STRING",
        [(name, "Port", None) for name in names],
    )


@pytest.fixture
def payloads(names):
    feeds = enumerate((name, feed) for name in names for feed in ("air", "wx"))
    return create_df(
        "hourly_payloads",
        [
            (payload_id, "request", name, feed, 1, NOW, RESPONSE_BODY)
            for payload_id, (name, feed) in feeds
        ],
    )


def get_sorts_and_shuffles(df, capsys) -> list[str]:
    """Return the plan's sorts and shuffle partition counts in execution order."""
    capsys.readouterr()
    df.explain()
    operators = re.findall(
        r"(Sort) \[|Exchange hashpartitioning\(.*, (\d+)\),", capsys.readouterr().out
    )
    return [sort or num_partitions for sort, num_partitions in reversed(operators)]


def test_stored_rows_are_repartitioned_by_row_count_before_sorting(
    store, names, monkeypatch, capsys
):
    schema = "station_id STRING, date DATE, level INT"
    table = store.table(
        tables.TableSpec("levels", 1, "A level per day.", schema, ("station_id",))
    )
    commits = [
        table.upsert(create_df(schema, [(name, TODAY, level) for name in names]))
        for level in (1, 2)
    ]
    plans, original_write = [], table._write

    def write_spy(df, replace):
        plans.append(get_sorts_and_shuffles(df, capsys))
        return original_write(df, replace)

    monkeypatch.setattr(tables, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(table, "_write", write_spy)
    table.compact()
    plans.append(get_sorts_and_shuffles(table.read_changes(commits[1]), capsys))
    assert plans == [[str(len(names)), "Sort"]] * 2
    assert collect_sorted_rows(table.read(), "level") == [(2,)] * len(names)

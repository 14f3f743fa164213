"""Tests that each stream's output matches its reference SQL over the full input, however that input arrives."""

import functools
import itertools
import json
import shutil
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationcast.cli import QUERIES
from stationcast.queries import streams, streams_sql
from stationcast.queries.snapshot import NOW
from stationcast.schemas import INPUT_SCHEMAS
from stationcast.sources.inputs import Inputs
from stationcast.store.commits import CommitLog
from stationcast.store.root import Store
from stationcast.streaming import feeds, predictions
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    date_from_today,
    get_selected_test_params,
    collect_sorted_rows,
    run_sql,
    side_by_side,
)

STATIC_TABLES = ("stations", "saved_models", "sensor_files", "prediction_files")
STREAMING_TABLES = [name for name in INPUT_SCHEMAS if name not in STATIC_TABLES]


class LandingZone:
    """An input directory in which each streaming table is a subdirectory that receives new files."""

    def __init__(self, landing_dir, source_dir):
        self.folder = landing_dir
        self.source = source_dir
        self.files = 0
        for name in STREAMING_TABLES:
            (landing_dir / f"{name}.parquet").mkdir(parents=True)
        for name in STATIC_TABLES:
            shutil.copy(f"{source_dir}/{name}.parquet", landing_dir)

    def land(self, table_name: str, table: pa.Table) -> None:
        self.files += 1
        pq.write_table(
            table,
            self.folder / f"{table_name}.parquet" / f"part [{self.files}] 100%.parquet",
        )

    def land_thirds(self, *split_indices: int) -> None:
        for name in STREAMING_TABLES:
            table = pq.read_table(f"{self.source}/{name}.parquet")
            for split_index in split_indices:
                self.land(name, table.take(list(range(split_index, len(table), 3))))


@pytest.fixture
def landing(tmp_path, odd_dir):
    return LandingZone(tmp_path / "landing", odd_dir)


@pytest.fixture(scope="module")
def disturbed_runs(request, spark, odd_dir, tmp_path_factory):
    """Yield futures for each stream's output table after three runs.

    The second run fails after one commit, and the third receives some rows that were already delivered.
    """
    root = tmp_path_factory.mktemp("streams")
    original_finish = CommitLog.finish
    commit_counters_by_failing_store = {}

    def finish_with_injected_failure(commit_log, commit_id, **manifest):
        commit_counter = commit_counters_by_failing_store.get(
            commit_log.folder.path.partition("/tables/")[0]
        )
        if commit_counter is None or next(commit_counter) == 0:
            original_finish(commit_log, commit_id, **manifest)
        if commit_counter is not None:
            raise OSError("stopped half-way")

    def run_scenario(name):
        landing = LandingZone(root / name / "landing", odd_dir)
        store_path = str(root / name / "store")
        run_stream = functools.partial(
            QUERIES[name], spark, landing.folder, store=Store(spark, store_path)
        )
        landing.land_thirds(2)
        run_stream()

        landing.land_thirds(0)
        commit_counters_by_failing_store[store_path] = itertools.count()
        with pytest.raises(StreamingQueryException, match="stopped half-way"):
            run_stream()
        del commit_counters_by_failing_store[store_path]

        landing.land_thirds(1, 2)
        return run_stream().toArrow()

    call_args = [
        (params["name"],)
        for params in get_selected_test_params(request, "disturbed_runs")
    ]
    with mock.patch.object(
        CommitLog, "finish", finish_with_injected_failure
    ), side_by_side(run_scenario, call_args) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(streams, name)])
def test_stream_matches_reference_sql_after_batching_failure_and_replay(
    disturbed_runs, odd_dir, name
):
    assert_same_rows(
        disturbed_runs[(name,)].result(),
        run_sql(getattr(streams_sql, name.upper()), odd_dir),
    )


def test_days_retracted_by_late_preferred_attempt_fall_back_to_older_request(
    spark, landing, store
):
    def land_response(payload_id, request_id, feed, attempt, day_offsets):
        """Write a synthetic response whose PM2.5 values all equal its payload ID."""
        body = json.dumps(
            {
                "hourly": {
                    "time": [str(date_from_today(n)) for n in day_offsets],
                    "pm2_5": [payload_id] * len(day_offsets),
                }
            }
        )
        row = (payload_id, request_id, "mill", feed, attempt, NOW, body)
        landing.land(
            "hourly_payloads",
            create_arrow_table(INPUT_SCHEMAS["hourly_payloads"], [row]),
        )

    def run_stream():
        return collect_sorted_rows(
            streams.stream_daily_features(spark, landing.folder, store),
            "date",
            "pm2_5_mean",
        )

    land_response(1, "older", "air", 1, [0, 1])
    land_response(2, "older", "wx", 1, [0, 1])
    land_response(3, "newer", "air", 2, [0, 1, 2])
    assert run_stream() == [(date_from_today(0), 1), (date_from_today(1), 1)]
    land_response(4, "newer", "wx", 1, [0, 1, 2])
    assert run_stream() == [
        (date_from_today(0), 3),
        (date_from_today(1), 3),
        (date_from_today(2), 3),
    ]
    land_response(5, "newer", "air", 1, [0])
    assert run_stream() == [(date_from_today(0), 5), (date_from_today(1), 1)]


def test_lag_stream_resumed_on_later_day_matches_fresh_run(spark, landing, store):
    rows = [
        {
            "row_id": n,
            "city": "Port",
            "station_id": "mill",
            "date": date_from_today(n),
            "pm2_5": n,
        }
        for n in range(-5, 3)
    ]
    landing.land(
        "stored_labels",
        pa.Table.from_pylist(
            rows, create_arrow_table(INPUT_SCHEMAS["stored_labels"], []).schema
        ),
    )
    streams.stream_latest_lags(spark, landing.folder, store, date_from_today(0))
    resumed_df = streams.stream_latest_lags(
        spark, landing.folder, store, date_from_today(1)
    )
    assert collect_sorted_rows(resumed_df) == [
        (
            "mill",
            0,
            -1,
            -2,
            date_from_today(0),
            date_from_today(-1),
            date_from_today(-2),
        )
    ]
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        streams.stream_latest_lags(spark, landing.folder, today=date_from_today(1))
    )


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (feeds.stream_feed_health, ("hourly_payloads", "daily_payloads")),
        (predictions.stream_errors, ("prediction_log", "stored_labels")),
    ],
)
def test_two_source_streams_have_no_stateful_operators(
    spark, landing, store, start, tables
):
    landing.land_thirds(0)
    query = start(store, *map(Inputs(spark, landing.folder).stream, tables))
    query.awaitTermination()
    assert query.lastProgress.numInputRows > 0 and not query.lastProgress.stateOperators

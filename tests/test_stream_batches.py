"""Tests for what micro-batches read and persist, including how they handle duplicate and invalid rows."""

import json
import re

import pyarrow.parquet as pq
import pytest

from stationcast.queries import streams
from stationcast.queries.snapshot import NOW
from stationcast.schemas import INPUT_SCHEMAS
from tests.support import create_arrow_table, date_from_today, collect_sorted_rows


@pytest.fixture
def land(tmp_path):
    """Return a function that appends a Parquet file to an input table and returns the input directory.

    Only the station ``mill`` is registered.
    """

    def append_file(table_name: str, rows: list[tuple]) -> str:
        table_dir = tmp_path / "landing" / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[table_name], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return str(table_dir.parent)

    append_file("stations", [("mill", "Port", None, 0.0, 0.0, "UTC", None, None)])
    return append_file


def make_response(
    payload_id, feed, times, attempt=1, request_id="request", station="mill"
) -> tuple:
    """Build a synthetic response row whose PM2.5 values all equal its payload ID."""
    body = json.dumps(
        {"hourly": {"time": times, "pm2_5": [payload_id] * len(times)}}, default=str
    )
    return payload_id, request_id, station, feed, attempt, NOW, body


def test_preferred_attempt_retracts_days_in_months_it_does_not_cover(
    spark, land, store
):
    def run_batch(*payloads):
        features_df = streams.stream_daily_features(
            spark, land("hourly_payloads", list(payloads)), store
        )
        return collect_sorted_rows(features_df, "date", "hours", "pm2_5_mean")

    first_of_month = date_from_today(0).replace(day=1)
    times = [date_from_today(-70), first_of_month, first_of_month, None, "never"]
    responses = [
        make_response(1, "air", times, attempt=3),
        make_response(2, "wx", times),
    ]
    null_station_responses = [
        make_response(3, "air", times, station=None),
        make_response(4, "wx", times, station=None),
    ]
    null_body_response = (5, "request", "mill", "air", 1, NOW, None)
    assert run_batch(
        *responses, *responses, *null_station_responses, null_body_response
    ) == [(date_from_today(-70), 1, 1), (first_of_month, 4, 1)]
    assert run_batch(make_response(6, "air", [first_of_month], attempt=2)) == [
        (first_of_month, 2, 6)
    ]
    assert run_batch() == [(first_of_month, 2, 6)]
    assert run_batch(make_response(7, "air", [])) == []


def make_sensor_reading(
    reading_id, raw_value, time=str(date_from_today(0)), station="mill"
) -> tuple:
    """Build a synthetic sensor reading row."""
    return reading_id, station, time, raw_value, NOW


def test_deduplicates_readings_by_id_and_day_keeping_lowest_value_from_latest_batch(
    spark, land, store
):
    def run_batch(*readings):
        labels_df = streams.stream_daily_labels(
            spark, land("sensor_readings", list(readings)), store
        )
        return collect_sorted_rows(labels_df, "date", "readings", "pm2_5")

    invalid_readings = [
        make_sensor_reading(7, None),
        make_sensor_reading(7, "n/a"),
        make_sensor_reading(8, "1", time=None),
        make_sensor_reading(9, "1", station=None),
    ]
    assert run_batch(*invalid_readings) == []
    duplicates = [
        make_sensor_reading(1, "10"),
        make_sensor_reading(1, "10"),
        make_sensor_reading(1, "99"),
        make_sensor_reading(None, "20"),
        make_sensor_reading(None, "99"),
    ]
    assert run_batch(
        *duplicates, *invalid_readings, make_sensor_reading(2, "1", station="quay")
    ) == [(date_from_today(0), 2, 15)]
    assert run_batch(
        make_sensor_reading(None, "50"),
        make_sensor_reading(1, "4", time=str(date_from_today(1))),
    ) == [(date_from_today(0), 2, 30), (date_from_today(1), 1, 4)]
    assert run_batch(make_sensor_reading(1, "70"), make_sensor_reading(3, "0")) == [
        (date_from_today(0), 3, 40),
        (date_from_today(1), 1, 4),
    ]
    assert run_batch() == [(date_from_today(0), 3, 40), (date_from_today(1), 1, 4)]

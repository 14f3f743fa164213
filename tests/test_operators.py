"""Test operators on small hand-written inputs against manually computed results."""

import itertools
import json
import math

import pytest

from stationcast.operators import labels, registry, series, training_data
from stationcast.operators.pooled import PooledModel
from stationcast.operators.rows import (
    filter_stations,
    add_row_numbers,
    get_numeric_features,
)
from stationcast.queries.snapshot import NOW, TODAY
from stationcast.runtime import temporary_defaults
from stationcast.schemas import LAG_COLUMNS
from stationcast.sources import sensor_files
from tests.support import date_from_today, create_df, collect_sorted_rows

LABELS_SCHEMA = "city STRING, station_id STRING, date DATE, pm2_5 DOUBLE"


def make_response(payload_id, feed, hours, attempt=1, **variables) -> tuple:
    """Build a synthetic hourly response row for `TODAY`."""
    body = json.dumps(
        {"hourly": {"time": [f"{TODAY}T{hour:02}:00" for hour in hours], **variables}}
    )
    return payload_id, "request", "mill", feed, attempt, NOW, body


def test_backfill_window_depends_on_latest_label_age():
    label_ages = {"a": 1, "b": 30, "c": 500, "d": -3}
    stations_df = create_df(
        "stations", [(name, "Port", None, 0, 0, "UTC", None, name) for name in "abcde"]
    )
    files_df = create_df(
        "sensor_files",
        [
            (name, f"date,pm25\n{date_from_today(-age)},5".encode())
            for name, age in label_ages.items()
        ],
    )
    windows_df = registry.compute_backfill_window(
        stations_df, sensor_files.parse_file_readings(files_df), NOW
    )
    assert collect_sorted_rows(windows_df, "station_id", "past_days") == [
        ("a", 14),
        ("b", 31),
        ("c", 360),
        ("d", 14),
        ("e", 14),
    ]


def test_request_plan_narrows_dates_and_variables_on_retry():
    stations_df = create_df(
        "stations", [("mill", "Port", None, 0, 0, "UTC", None, None)]
    )
    empty_readings_df = sensor_files.parse_file_readings(create_df("sensor_files", []))
    windows_df = registry.compute_backfill_window(
        stations_df, empty_readings_df, NOW, min_past_days=30, forecast_days=3
    )
    requests_df = registry.build_request_plan(stations_df, windows_df).filter(
        "feed != 'wx'"
    )
    assert collect_sorted_rows(
        requests_df.selectExpr(
            "feed", "attempt", "size(variables)", "start_date", "end_date"
        )
    ) == [
        ("air", 1, 7, date_from_today(-30), date_from_today(2)),
        ("air", 2, 7, date_from_today(0), date_from_today(2)),
        ("air", 3, 1, date_from_today(0), date_from_today(2)),
        ("daily", 1, 4, date_from_today(-1), date_from_today(3)),
    ]


def test_join_labels_uses_shared_join_keys():
    labels_df = create_df(
        LABELS_SCHEMA, [("Port", "mill", TODAY, 1), ("Old Town", "mill", TODAY, 2)]
    )
    weather_df = create_df(
        "station_id STRING, date DATE, pm2_5 DOUBLE, sky STRING, gusts INT",
        [("mill", TODAY, 9, "fog", 3)],
    )
    joined_df = training_data.join_labels(labels_df, weather_df)
    assert collect_sorted_rows(joined_df, "city", "pm2_5", "pm2_5_wx") == [
        ("Old Town", 2, 9),
        ("Port", 1, 9),
    ]
    assert get_numeric_features(joined_df, exclude=["pm2_5"]) == ["pm2_5_wx", "gusts"]
    with pytest.raises(ValueError, match=r"features lack the columns \['date'\]"):
        training_data.join_labels(labels_df, weather_df.drop("date"))


def test_deduplication_keeps_first_complete_row():
    key = ("Port", "mill", TODAY)
    labels_df = create_df(
        "stored_labels", [(1, *key, math.nan), (3, *key, 30), (2, *key, 20)]
    )
    weather_df = create_df(
        "stored_labels", [(1, *key, None), (2, *key, 5)]
    ).withColumnRenamed("pm2_5", "gusts")
    assert collect_sorted_rows(
        training_data.training_set(labels_df, weather_df), "pm2_5", "gusts", "split"
    ) == [(20, 5, "test")]


def test_row_lags_skip_date_gaps_and_calendar_lags_return_null():
    labels_df = create_df(
        LABELS_SCHEMA,
        [
            ("Port", "mill", date_from_today(offset), 10 * n)
            for n, offset in enumerate([1, 3, 5, 6], 1)
        ],
    )
    assert collect_sorted_rows(
        training_data.build_lag_training_set(labels_df), *LAG_COLUMNS, "lag3_days"
    ) == [(30, 20, 10, 5)]
    assert collect_sorted_rows(
        series.add_calendar_lags(labels_df).filter("pm2_5 = 40"), *LAG_COLUMNS
    ) == [(30, None, 20)]


def test_time_split_train_size_is_exact_for_each_series_length():
    labels_df = create_df(
        LABELS_SCHEMA,
        [
            ("Port", str(n), date_from_today(offset), 1)
            for n in range(1, 61)
            for offset in range(n)
        ],
    )
    train_counts_df = (
        series.time_split(labels_df)
        .filter(series.is_train())
        .groupBy("rows_all")
        .count()
    )
    assert collect_sorted_rows(train_counts_df) == [
        (n, n * 4 // 5) for n in range(2, 61)
    ]


@pytest.mark.parametrize("weight", [None, "pairs"])
def test_add_row_numbers_handles_skewed_date_across_partitions(spark, weight):
    rows = [
        (row_id, "mill", date_from_today(0 if row_id < 2 else 1), 7 + row_id % 2)
        for row_id in range(1_000)
    ]
    skewed_df = create_df(
        "row_id BIGINT, station_id STRING, date DATE, pairs BIGINT",
        [*rows, (-1, "quay", TODAY, 1)],
    )
    with temporary_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(
            skewed_df, ["station_id"], ["date", "row_id"], weight
        )
    positions = list(itertools.accumulate(pairs if weight else 1 for *_, pairs in rows))
    assert collect_sorted_rows(numbered_df, "row_id", "position", "rows_all") == [
        (-1, 1, 1),
        *(
            (row_id, position, positions[-1])
            for row_id, position in enumerate(positions)
        ),
    ]


def test_forecast_run_date_windows():
    labels_df = create_df(
        LABELS_SCHEMA,
        [("Port", "mill", date_from_today(offset), 1) for offset in range(-20, 21)],
    )
    assert collect_sorted_rows(
        labels_df.filter(series.in_scoring_window(TODAY)), "date"
    ) == [(date_from_today(n),) for n in range(-14, 10)]
    assert collect_sorted_rows(
        labels_df.filter(series.in_truth_window(TODAY)), "date"
    ) == [(date_from_today(n),) for n in range(-14, 0)]
    forecast_df = series.get_first_forecast_rows(
        labels_df.filter(labels_df.date != date_from_today(1)), TODAY
    )
    assert collect_sorted_rows(forecast_df, "date") == [
        (date_from_today(n),) for n in (0, 2, 3, 4, 5, 6, 7)
    ]


def test_constant_label_run_spans_date_gaps():
    values = {1: 5, 2: 7, 3: 7, 6: 7, 7: 5, 8: 5}
    labels_df = create_df(
        LABELS_SCHEMA,
        [
            ("Port", "mill", date_from_today(offset), value)
            for offset, value in values.items()
        ],
    )
    assert collect_sorted_rows(labels.find_constant_label_runs(labels_df)) == [
        ("mill", date_from_today(2), date_from_today(6), 3, 7)
    ]


def test_empty_allowlist_keeps_all_stations():
    labels_df = create_df(
        LABELS_SCHEMA, [("Port", "mill", TODAY, 1), ("Old Town", "MILL", TODAY, 2)]
    )
    for allowlist in (["mill"], create_df("station_id STRING", [["mill"], ["mill"]])):
        assert collect_sorted_rows(filter_stations(labels_df, allowlist), "pm2_5") == [
            (1,)
        ]
    for allowlist in (None, [], create_df("station_id STRING", [])):
        assert filter_stations(labels_df, allowlist).count() == 2
    assert collect_sorted_rows(
        filter_stations(labels_df, city="Old Town"), "pm2_5"
    ) == [(2,)]


def test_pooled_model_fits_linear_data_and_round_trips_through_table(spark):
    train_df = create_df(
        "pm2_5 DOUBLE, x DOUBLE, flat DOUBLE", [(3 * x + 1, x, 7) for x in range(20)]
    )
    model = PooledModel.from_table(
        PooledModel.fit(train_df, ["x", "flat"]).as_table(spark)
    )
    predictions_df = create_df(
        "x DOUBLE, flat DOUBLE", [(10, 7), (math.inf, 7)]
    ).select(model.prediction())
    assert collect_sorted_rows(predictions_df) == [
        (29.5,),
        (pytest.approx(31, abs=0.01),),
    ]
    assert PooledModel.fit(train_df.limit(0), ["x"]) is None

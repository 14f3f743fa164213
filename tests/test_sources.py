"""Tests for reading inputs from files on disk. All file contents, including the invalid bytes, are synthetic."""

import datetime as dt
import json
import shutil

import pytest

from stationcast.queries import feeds, reports, sensors, streams, streams_sql
from stationcast.sources import csv_files, prediction_files
from stationcast.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    date_from_today,
    create_df,
    collect_sorted_rows,
    run_sql,
)

REGISTRY_CSV = """station_id,city,display_name,lat,lon,timezone,api_id,sensor_csv
mill,"Old, Town",Mill,1,2,UTC,9007199254740993,north/mill 1.csv
quay,Port,,1,2,UTC,,quay.csv
park,Port,,1,2,UTC,,park.csv
ridge,Port,,1,2,UTC,,gone.csv
"""


def write_files(directory, files) -> str:
    for name, content in {"stations.csv": REGISTRY_CSV, **files}.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def test_sensor_files_are_parsed_using_per_file_headers(spark, tmp_path, store):
    files = {
        "sensor_files/north/mill 1.csv": b"\xef\xbb\xbfDate, Time, PM25\r\n2024/11/3,10:00,1\xff2\r\nsoon,11:00,5\r\n",
        "sensor_files/quay.csv": "PM₂.₅,日期\n7.5,2024-11-04T23:00+08:00\n-,2024-11-04\n",
        "sensor_files/park.csv": "day,value\n2024-11-04,3\n",
    }
    assert collect_sorted_rows(
        sensors.sensor_file_readings(spark, write_files(tmp_path, files), store)
    ) == [
        ("mill", "Old, Town", dt.datetime(2024, 11, 3), 12.0),
        ("quay", "Port", dt.datetime(2024, 11, 4, 23), 7.5),
    ]
    assert collect_sorted_rows(store.report("unusable_sensor_files").read()) == [
        ("park.csv", "no_columns", ["day", "value"])
    ]


def test_prediction_files_are_discovered_by_file_name(spark, tmp_path, store):
    files = {
        "prediction_files/outputs/mill_predictions.csv": "pm2_5_pred,date\n4.5,2024-11-06\n1,never\n",
        "prediction_files/outputs/quay_predictions.csv": "Date,pm2_5_pred\n2024-11-06,1\n",
        "prediction_files/outputs/notes.csv": "date,pm2_5_pred\n2024-11-06,1\n",
    }
    predictions_df = reports.read_prediction_files(
        spark, write_files(tmp_path, files), store
    )
    assert collect_sorted_rows(predictions_df) == [
        ("mill", date_from_today(1), 4.5, None)
    ]
    assert collect_sorted_rows(
        store.report("invalid_prediction_files").read(), "station_id", "status"
    ) == [("quay", "no_columns")]


def test_empty_and_unreadable_files_are_reported(spark, tmp_path, store):
    # A mismatched checksum file makes the corresponding data file unreadable.
    files = {
        "sensor_files/north/mill 1.csv": "",
        "sensor_files/quay.csv": "date,pm25\n2024-11-04,3\n",
        "sensor_files/.quay.csv.crc": b"crc\x00\x00\x00\x02\x00\x00\x00\x00\x00",
        "sensor_files/100% é+.csv": "date,pm25\n2024-11-04,3\n",
        "prediction_files/outputs/mill_predictions.csv": "",
    }
    input_dir = write_files(tmp_path / "my inputs", files)
    expected_statuses = [
        ("100% é+.csv", "ok"),
        ("north/mill 1.csv", "empty"),
        ("quay.csv", "unreadable"),
    ]
    assert (
        collect_sorted_rows(
            sensors.sensor_file_layouts(spark, input_dir), "path", "status"
        )
        == expected_statuses
    )
    assert collect_sorted_rows(
        reports.station_dashboard(spark, input_dir, store=store).filter("has_file"),
        "station_id",
    ) == [("mill",)]
    assert collect_sorted_rows(
        store.report("invalid_prediction_files").read(), "station_id", "status"
    ) == [("mill", "empty")]


def test_station_ids_round_trip_through_exported_files_unless_renamed(
    spark, tmp_path, store
):
    station_ids = ["a b", "são-1", "x" * 200, "100%+*"]
    schema = "date DATE, pm2_5_pred DOUBLE, pm2_5_true DOUBLE, city STRING, station_id STRING"
    store.predictions.write(
        create_df(
            schema,
            [
                (date_from_today(1), 4.5, None, "Port", name)
                for name in [*station_ids, "a/b"]
            ],
        )
    )
    shutil.copytree(store.predictions.path(), tmp_path / "prediction_files" / "outputs")
    ((station_id, file_name),) = collect_sorted_rows(store.predictions.renamed())
    assert station_id == "a/b"
    actual_ids = collect_sorted_rows(
        reports.read_prediction_files(spark, str(tmp_path)), "station_id"
    )
    assert actual_ids == sorted(
        (expected_id,)
        for expected_id in [*station_ids, file_name.removesuffix("_predictions.csv")]
    )


def test_reads_payloads_from_json_lines(spark, tmp_path):
    body = json.dumps(
        {
            "status": "ok",
            "data": {"iaqi": {"pm25": {"v": 31}}, "time": {"s": "2024-11-05 23:00:00"}},
        }
    )
    metadata = {
        "payload_id": 1,
        "api_id": 2**53 + 1,
        "feed": "observation",
        "fetched_at": "2024-11-05T18:00:00Z",
    }
    input_dir = write_files(
        tmp_path,
        {"daily_payloads.json/run-1.json": json.dumps({**metadata, "body": body})},
    )
    assert collect_sorted_rows(feeds.observation_rows(spark, input_dir)) == [
        (1, 2**53 + 1, "mill", "ok", date_from_today(0), 31.0)
    ]


def test_reads_payloads_from_partitioned_directories(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    inputs["stations"].write.parquet(str(tmp_path / "stations.parquet"))
    payloads_df = (
        inputs["hourly_payloads"]
        .selectExpr("*", "pmod(payload_id, 2) AS run")
        .coalesce(1)
    )
    payloads_df.write.partitionBy("run", "feed").parquet(
        str(tmp_path / "hourly_payloads.parquet")
    )
    assert (
        Inputs(spark, str(tmp_path))["hourly_payloads"].schema
        == inputs["hourly_payloads"].schema
    )
    features_df = streams.stream_daily_features(spark, str(tmp_path))
    assert_same_rows(
        features_df.toArrow(), run_sql(streams_sql.STREAM_DAILY_FEATURES, odd_dir)
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table stations"):
        Inputs(spark, str(tmp_path))["stations"]


def test_multi_block_file_preserves_all_lines_and_line_numbers():
    num_lines = 2 * csv_files.LINES_PER_BLOCK + 1
    content = "date,pm2_5_pred\n" + "".join(
        f"2024-11-05,{line_no}\n" for line_no in range(1, num_lines + 1)
    )
    predictions_df = prediction_files.read_predictions(
        create_df("station_id STRING, content STRING", [("mill", content)])
    )
    assert collect_sorted_rows(predictions_df, "line_no", "pm2_5_pred") == [
        (line_no, line_no) for line_no in range(1, num_lines + 1)
    ]

"""Test column expressions on hand-written values. The corrupted bytes and malformed JSON are synthetic."""

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from stationcast.functions import (
    bands,
    csv_text,
    dates,
    display,
    json_text,
    metrics,
    parsing,
)
from stationcast.queries.snapshot import NOW
from tests.support import create_df


def evaluate_column_function(function, data_type, values) -> dict:
    """Apply a column function to each value and return a mapping from input to result."""
    results = (
        create_df(f"value {data_type}", [[value] for value in values])
        .select(function(F.col("value")))
        .toArrow()
    )
    return dict(zip(values, results[0].to_pylist()))


def test_parse_time():
    expected = {
        "2024-11-03": dt.datetime(2024, 11, 3),
        " 2024/1/3 07:05 ": dt.datetime(2024, 1, 3, 7, 5),
        "2024-03-10T02:30": dt.datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59Z": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2024-11-03T01:00+18:00": dt.datetime(2024, 11, 3, 1),
        "0001-01-01": dt.datetime(1, 1, 1),
    }
    invalid = (
        None,
        "",
        "2023-02-29",
        "2024-11",
        "2024-11-03T",
        "2024-11-03 24:00",
        "2024-11-03Z",
        "2024-11-03\n",
    )
    expected |= dict.fromkeys(
        [
            *invalid,
            "0000-01-01",
            "03/11/2024",
            "2024-11-03T01:00+18:01",
            "2024-11-03 1:00",
        ]
    )
    assert evaluate_column_function(parsing.parse_time, "STRING", expected) == expected
    expected_dates = {
        text: timestamp and timestamp.date() for text, timestamp in expected.items()
    }
    assert (
        evaluate_column_function(parsing.local_day, "STRING", expected)
        == expected_dates
    )


def test_parse_time_with_additional_formats():
    expected = {
        " 10.03.2024 02:30": dt.datetime(2024, 3, 10, 2, 30),
        "3 Nov 2099": dt.datetime(2099, 11, 3),
        "2024-11-03": dt.datetime(2024, 11, 3),
        "30.02.2024 00:00": None,
    }
    formats = ["dd.MM.yyyy HH:mm", "d MMM yyyy"]
    assert (
        evaluate_column_function(
            lambda text: parsing.parse_time(text, formats), "STRING", expected
        )
        == expected
    )


def test_utc_naive_applies_utc_offset():
    expected = {
        "2024-11-03T01:00:00+08:00": dt.datetime(2024, 11, 2, 17),
        "2024-11-03 23:45-00:30": dt.datetime(2024, 11, 4, 0, 15),
        "2024-11-03T01:00Z": dt.datetime(2024, 11, 3, 1),
        "2024-11-03": dt.datetime(2024, 11, 3),
        "2024-11-03T01:00+99:00": None,
        "at -08:77": None,
    }
    assert evaluate_column_function(parsing.utc_naive, "STRING", expected) == expected


def test_parse_number():
    expected = {" 10 ": 10.0, "5.": 5.0, ".5": 0.5, "-999": -999.0, "+1E2": 100.0}
    expected |= dict.fromkeys(
        [
            None,
            "",
            " ",
            "-",
            ".",
            "NaN",
            "inf",
            "1d",
            "12,5",
            "<5",
            "1e999",
            "0x10",
            "7\n",
            "７",
        ]
    )
    assert (
        evaluate_column_function(parsing.parse_number, "STRING", expected) == expected
    )


def test_decode_utf8_drops_only_invalid_bytes():
    fragments = [
        b"1",
        b",",
        "é".encode(),
        "�".encode(),
        "\U0001f32b".encode(),
        b"\xff",
        b"\xe2",
        b"\x82",
        b"\xed\xa0",
    ]
    rng = random.Random(0)
    contents = [b"".join(rng.choices(fragments, k=6)) for _ in range(500)]
    assert evaluate_column_function(csv_text.decode_utf8, "BINARY", contents) == {
        raw: raw.decode(errors="ignore") for raw in contents
    }


def test_csv_fields_round_trip():
    rng, expected = random.Random(0), {}
    for _ in range(300):
        fields, line = [
            "".join(rng.choices('a ,"\\', k=rng.randrange(4))) for _ in range(3)
        ], io.StringIO()
        csv.writer(line, lineterminator="").writerow(fields)
        expected[line.getvalue()] = fields
    assert (
        evaluate_column_function(
            lambda line: F.transform(csv_text.split_raw_fields(line), csv_text.unquote),
            "STRING",
            expected,
        )
        == expected
    )


def test_header_and_data_lines_skip_bom_and_empty_lines():
    texts = ['\ufeff\r\n\n"a,b",c\r\n1\n\n 2\n', "a", "\n"]
    assert list(
        evaluate_column_function(csv_text.header_fields, "STRING", texts).values()
    ) == [["a,b", "c"], ["a"], []]
    assert list(
        evaluate_column_function(csv_text.data_lines, "STRING", texts).values()
    ) == [["1", " 2"], [], []]


def test_parse_json_object_requires_single_complete_object():
    expected = {
        '{"a": {"b": 7}}': {"a": {"b": "7"}},
        ' {"a": "text"}\n': {"a": None},
        "{}": {"a": None},
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "null",
            "[{}]",
            "{} x",
            "{},{}",
            '{},"c":1',
            '{"a": {',
            "{'a': {}}",
            "7",
        ]
    )
    expected |= dict.fromkeys(['{}],"x":[1', '{},{"_seal":1}]}', '{}],"body":[{},{}'])
    schema = "STRUCT<a: STRUCT<b: STRING>>"
    assert (
        evaluate_column_function(
            lambda body: json_text.parse_json_object(body, schema), "STRING", expected
        )
        == expected
    )


def test_parse_json_series_nulls_only_invalid_elements():
    expected = {
        '{"s": {"time": ["a", "b"], "x": [1, 2.5]}}': {
            "time": ["a", "b"],
            "x": [1.0, 2.5],
        },
        '{"s": {"time": ["a"], "x": [1, "2", null, true, [3], 4]}}': {
            "time": ["a"],
            "x": [1.0, *[None] * 4, 4.0],
        },
        '{"s": {"time": ["a"], "x": 5}}': {"time": ["a"], "x": None},
        '{"s": []}': None,
        '{"k": 1, "k": 2, "s": {"time": ["a"], "x": ["stray", 3]}}': {
            "time": ["a"],
            "x": [None, 3.0],
        },
        '{"s": {"time": ["a"], "x": [1]}}],"x":[1': None,
    }
    assert (
        evaluate_column_function(
            lambda body: json_text.parse_json_series(body, "s", ["x"])["s"],
            "STRING",
            expected,
        )
        == expected
    )
    has_series = evaluate_column_function(
        lambda body: json_text.parse_json_object(body, "STRUCT<s: STRUCT<>>")[
            "s"
        ].isNotNull(),
        "STRING",
        expected,
    )
    assert has_series == {body: series is not None for body, series in expected.items()}


def test_aqi_band():
    expected = {
        -1: None,
        0: "Good",
        49.9: "Good",
        50: "Moderate",
        100: "Unhealthy for Some",
        150: "Unhealthy",
    }
    expected |= {
        299.9: "Very Unhealthy",
        300: "Hazardous",
        500: "Hazardous",
        501: None,
        None: None,
    }
    assert evaluate_column_function(bands.aqi_band, "DOUBLE", expected) == expected


def test_station_local_date():
    nov_5 = dt.date(2024, 11, 5)
    nov_6 = dt.date(2024, 11, 6)
    expected = {
        "Asia/Kolkata": nov_5,
        "Asia/Kathmandu": nov_6,
        "UTC": nov_5,
        "asia/tokyo": None,
        "Mars/Base": None,
    }
    assert (
        evaluate_column_function(
            lambda timezone: dates.station_local_date(NOW, timezone), "STRING", expected
        )
        == expected
    )


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="time zone"):
        dates.station_local_date(NOW.replace(tzinfo=None), F.lit("UTC"))
    with pytest.raises(ValueError, match="time zone"):
        display.format_timestamp(NOW.replace(tzinfo=None))


def test_metric_text_rounds_half_up():
    expected = {
        77.125: "77.13",
        2.675: "2.68",
        2.6749999999: "2.68",
        2.67499: "2.67",
        1234567: "1234567.00",
        None: "–",
    }
    assert evaluate_column_function(display.metric_text, "DOUBLE", expected) == expected


def test_angle_between_returns_shortest_angular_distance():
    expected = {350: 20, 10: 0, 190: 180, 730: 0}
    assert (
        evaluate_column_function(
            lambda angle: metrics.angle_between(angle, F.lit(10)), "DOUBLE", expected
        )
        == expected
    )

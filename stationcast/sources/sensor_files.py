"""Parsers for downloaded sensor history: CSV files whose column names and order vary by sensor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.expressions import first_matching_status, name_array
from stationcast.functions.parsing import parse_number, parse_time
from stationcast.operators.rows import with_columns_no_pushdown
from stationcast.sources.csv_files import read_lines, with_header

# Accepted header names (trimmed and lowercased) for the timestamp and PM2.5 columns.
TIME_ALIASES = ("time", "timestamp", "datetime", "date", "\u65e5\u671f", "\u65f6\u95f4")
VALUE_ALIASES = (
    "pm2.5",
    "pm2_5",
    "pm25",
    "pm 2.5",
    "pm-2.5",
    "pm\u2082.\u2085",
    "pm\u2082.5",
)

TimeFormats = Sequence[str | Column]


def resolve_columns(files_df: DataFrame) -> DataFrame:
    """Resolve each file's ``time_column`` and ``value_column`` from its ``headers``, and add a ``status``.

    If several headers match, the first one in the file is used.
    """
    headers = F.transform("header", lambda name: F.lower(F.trim(name)))
    resolved_df = with_columns_no_pushdown(
        with_header(files_df), headers=headers
    ).withColumns(
        {
            "time_column": _find_first_matching_header(TIME_ALIASES),
            "value_column": _find_first_matching_header(VALUE_ALIASES),
        }
    )
    status = first_matching_status(
        unreadable=F.col("text").isNull(),
        empty=F.size("headers") == 0,
        no_columns=F.col("time_column").isNull() | F.col("value_column").isNull(),
    )
    return resolved_df.select(
        "path", status.alias("status"), "headers", "time_column", "value_column", "text"
    )


def find_unusable_files(layouts_df: DataFrame) -> DataFrame:
    """Return ``path``, ``status`` and ``headers`` for the files that ``resolve_columns`` marked as invalid."""
    return layouts_df.filter("status != 'ok'").select("path", "status", "headers")


def parse_file_readings(files_df: DataFrame) -> DataFrame:
    """Return ``path``, ``local_time`` and ``pm2_5`` for every line with a valid timestamp and numeric value."""
    return (
        _parse_lines(resolve_columns(files_df).filter("status = 'ok'"))
        .drop("time")
        .dropna()
    )


def parse_station_readings(
    layouts_df: DataFrame, stations_df: DataFrame, time_formats: TimeFormats = ()
) -> DataFrame:
    """Parse each station's readings from ``resolve_columns`` output, keeping the raw ``time`` string.

    ``time_formats`` adds patterns such as ``dd.MM.yyyy HH:mm``. Pass a column of ``stations_df`` for a per-station
    pattern. Stations are joined at the file level to avoid another shuffle of the parsed lines.
    """
    format_cols = {
        f"format{i}": F.lit(pattern) for i, pattern in enumerate(time_formats)
    }
    station_paths_df = stations_df.withColumns(
        {"path": F.col("sensor_csv"), **format_cols}
    ).select("path", "station_id", "city", *format_cols)
    station_files_df = layouts_df.filter("status = 'ok'").join(station_paths_df, "path")
    lines_df = _parse_lines(
        station_files_df,
        ["station_id", "city", *format_cols],
        list(map(F.col, format_cols)),
    )
    return lines_df.drop(*format_cols).dropna(subset=["local_time", "pm2_5"])


def summarize_file_layouts(files_df: DataFrame) -> DataFrame:
    """Return each file's resolved columns, status, and total (``data_lines``) and valid (``good_lines``) counts."""
    layouts_df = resolve_columns(files_df)
    counts_df = (
        _parse_lines(layouts_df)
        .groupBy("path")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(
                F.col("local_time").isNotNull() & F.col("pm2_5").isNotNull()
            ).alias("good_lines"),
        )
    )
    return (
        layouts_df.drop("text")
        .join(counts_df, "path", "left")
        .fillna(0, ["data_lines", "good_lines"])
    )


def _find_first_matching_header(aliases: Sequence[str]) -> Column:
    return F.get(F.array_intersect("headers", name_array(aliases)), 0)


def _parse_lines(
    layouts_df: DataFrame,
    keep_cols: Sequence[str] = ("path",),
    time_formats: TimeFormats = (),
) -> DataFrame:
    lines_df = read_lines(
        layouts_df,
        keep_cols,
        time=F.array_position("headers", F.col("time_column")),
        value=F.array_position("headers", F.col("value_column")),
    )
    parsed_time = parse_time(F.col("time"), time_formats)
    parsed_value = parse_number(F.col("value"))
    return with_columns_no_pushdown(
        lines_df, local_time=parsed_time, pm2_5=parsed_value
    ).select(*keep_cols, "local_time", "pm2_5", "time")

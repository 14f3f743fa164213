"""Published prediction files, one CSV per station, named ``<station_id>_predictions.csv``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.expressions import first_matching_status
from stationcast.functions.parsing import local_day, parse_number
from stationcast.operators.rows import with_columns_no_pushdown
from stationcast.schemas import PREDICTION_COL, TRUTH_COL
from stationcast.sources.csv_files import read_lines, with_header

# A station's file is at <PATH_PREFIX><station_id><PATH_SUFFIX>.
PATH_PREFIX = "outputs/"
PATH_SUFFIX = "_predictions.csv"


def select_station_files(files_df: DataFrame) -> DataFrame:
    """Filter to prediction files and return ``station_id`` (extracted from ``path``) and ``content``."""
    pattern = rf"(?s)\A{re.escape(PATH_PREFIX)}(.*){re.escape(PATH_SUFFIX)}\z"
    matched_df = files_df.filter(F.col("path").rlike(pattern))
    return matched_df.select(
        F.regexp_extract("path", pattern, 1).alias("station_id"), "content"
    )


def find_invalid_files(files_df: DataFrame) -> DataFrame:
    """Return ``station_id``, ``status`` and ``header`` for unreadable or empty files and those missing columns."""
    return (
        _with_status(files_df)
        .filter("status != 'ok'")
        .select("station_id", "status", "header")
    )


def read_predictions(files_df: DataFrame) -> DataFrame:
    """Parse all valid station files, resolving columns from each file's own header.

    Lines without a valid date are dropped. Other malformed values become null, as does a missing ground truth column.
    """
    positions = {
        name: F.array_position("header", name)
        for name in ("date", PREDICTION_COL, TRUTH_COL)
    }
    lines_df = read_lines(
        _with_status(files_df).filter("status = 'ok'"), ["station_id"], **positions
    )
    numeric_cols = {
        name: parse_number(F.col(name)) for name in (PREDICTION_COL, TRUTH_COL)
    }
    return (
        with_columns_no_pushdown(lines_df, date=local_day(F.col("date")))
        .dropna(subset=["date"])
        .withColumns(numeric_cols)
    )


def _with_status(files_df: DataFrame) -> DataFrame:
    status = first_matching_status(
        unreadable=F.col("text").isNull(),
        empty=F.size("header") == 0,
        no_columns=~(
            F.array_contains("header", "date")
            & F.array_contains("header", PREDICTION_COL)
        ),
    )
    return with_header(files_df).withColumn("status", status)

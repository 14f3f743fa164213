"""Strict parsing of timestamp and numeric strings from sensors and providers.

Spark's casts alone are too lenient (they accept ``1d``, ``NaN`` and ``2024-11``), so a regex extracts
the well-formed part first. Malformed input becomes null and never raises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}[-/]\d\d?+[-/]\d\d?+"
_TIME_OF_DAY_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?+"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = rf"^ *+({_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN})?+)(?:\z|(?:(?<=:\d\d)(?:{_OFFSET_PATTERN}))?+ *+\z)"
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_time(text: Column, formats: Sequence[str | Column] = ()) -> Column:
    """Parse a wall-clock timestamp, ignoring any UTC offset. The time of day defaults to midnight.

    Accepts a year-first date separated by ``-`` or ``/``, optionally followed by ``HH:mm[:ss]`` and then
    ``Z`` or ``±HH:mm``. Other text falls back to ``formats``: Spark datetime patterns without a zone.
    """
    parsed = _normalize_date_separators(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    ).try_cast("timestamp_ntz")
    return F.coalesce(
        parsed, *(_parse_with_format(text, pattern) for pattern in formats)
    )


def local_day(text: Column) -> Column:
    """Parse the local date, ignoring any UTC offset: ``2024-11-03T01:00+08:00`` is 3 November."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        _normalize_date_separators(text).try_cast("date"),
    )


def utc_naive(text: Column) -> Column:
    """Parse a timestamp and convert it to UTC using its offset: ``2024-11-03T01:00+08:00`` is 2 November, 17:00."""
    offset = F.nullif(F.regexp_extract(text, r"[+-]\d\d:[0-5]\d", 0), F.lit("")).cast(
        "interval hour to minute"
    )
    return parse_time(text) - F.coalesce(offset, F.expr("INTERVAL '0' MINUTE"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent. Values that overflow to infinity become null."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text.cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def _parse_with_format(text: Column, pattern: str | Column) -> Column:
    """Parse as UTC to avoid DST gaps and overlaps, then drop the time zone."""
    timestamp = F.try_to_timestamp(
        F.concat(F.trim(text), F.lit(" Z")), F.concat(F.lit(pattern), F.lit(" X"))
    )
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def _normalize_date_separators(text: Column) -> Column:
    return F.replace(text, F.lit("/"), F.lit("-"))

"""Expressions that format values for the dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_VALUE = "–"


def metric_text(value: Column) -> Column:
    """Format a value to two decimals, rounding half up, or return an en dash for null.

    Rounding to six decimals first absorbs floating-point error, so 2.674999999 displays as 2.68.
    """
    return F.when(value.isNull(), NO_VALUE).otherwise(
        F.format_string("%.2f", F.round(value, 6))
    )


def format_timestamp(timestamp: dt.datetime) -> Column:
    """Format a timezone-aware datetime as an ISO 8601 UTC string literal with second precision."""
    if timestamp.tzinfo is None:
        raise ValueError("the moment must carry a time zone")
    return F.lit(timestamp.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))

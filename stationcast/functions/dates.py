"""Date expressions in UTC and in a station's local time zone."""

from __future__ import annotations

import datetime as dt
import functools
import zoneinfo
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = dt.date | Column
"""A literal date or a date column."""


def days_after(day: Day, days: int) -> Column:
    """Add ``days``, which may be negative, to ``day``."""
    return F.date_add(F.lit(day), days)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(86_400)) / 3_600).cast("int")


def station_local_date(now: dt.datetime, time_zone: Column) -> Column:
    """Return the date at ``now`` in each row's IANA time zone, or null if the zone is unknown.

    Spark's built-in conversions raise on an unknown zone. Instead, all known zones are grouped by their
    local date at ``now`` (two or three distinct dates), and each row's zone is looked up in those groups.
    """
    if now.tzinfo is None:
        raise ValueError("now must carry a time zone")
    return F.coalesce(
        *(
            F.when(
                F.array_contains(F.split(F.lit(" ".join(zones)), " "), time_zone),
                F.lit(day),
            )
            for day, zones in _zones_by_date(now).items()
        )
    )


@functools.lru_cache(maxsize=1)
def _zones_by_date(now: dt.datetime) -> dict[dt.date, list[str]]:
    zones = defaultdict(list)
    for name in sorted(zoneinfo.available_timezones() - {"localtime", "Factory"}):
        zones[now.astimezone(zoneinfo.ZoneInfo(name)).date()].append(name)
    return zones

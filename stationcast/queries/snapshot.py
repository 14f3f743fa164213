"""Snapshot timestamp of the input tables. Queries default to it and never read the system clock."""

import datetime as dt

NOW = dt.datetime(2024, 11, 5, 18, 20, tzinfo=dt.timezone.utc)
TODAY = NOW.date()

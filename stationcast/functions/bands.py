"""Air-quality bands. Values are classified as is, without converting concentrations to an index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound of each band on the air-quality scale. The last band ends at SCALE_MAX, inclusive.
BANDS = {
    "Good": 0,
    "Moderate": 50,
    "Unhealthy for Some": 100,
    "Unhealthy": 150,
    "Very Unhealthy": 200,
    "Hazardous": 300,
}
SCALE_MAX = 500
UNHEALTHY_THRESHOLD = BANDS["Unhealthy for Some"]
OUT_OF_RANGE = "Out of range"


def aqi_band(value: Column, outside: str | None = None) -> Column:
    """Return the value's band name, ``outside`` if it is out of range, or null if it is null."""
    band = F.when(~value.between(0, SCALE_MAX), F.lit(outside).cast("string"))
    for name, lower_bound in reversed(BANDS.items()):
        band = band.when(value >= lower_bound, name)
    return band

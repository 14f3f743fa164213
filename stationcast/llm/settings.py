"""Configuration shared by the corpus queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.stationcast.surrogates.secret"
_DEFAULT_SURROGATE_KEY = "stationcast"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for surrogates. The default is public, so it allows dictionary attacks."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEFAULT_SURROGATE_KEY)

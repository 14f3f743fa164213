"""Approximate aggregations over raw sensor readings, using sketches that can be merged across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.bands import UNHEALTHY_THRESHOLD
from stationcast.schemas import LABEL_COL

# The relative rank error of a quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2**14 HyperLogLog buckets keep the standard error of a distinct count below 1%.
SKETCH_LG_CONFIG_K = 14

WEEK_DAYS = 7


def estimate_reading_quantiles(readings_df: DataFrame) -> DataFrame:
    """Return each station's reading count and approximate 50th, 90th and 99th percentiles."""
    summary_df = readings_df.groupBy("station_id").agg(
        F.count(LABEL_COL).alias("readings"),
        F.percentile_approx(LABEL_COL, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
    )
    return summary_df.selectExpr(
        "station_id", "readings", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def estimate_reporting_stations(readings_df: DataFrame) -> DataFrame:
    """Estimate the distinct counts of reporting stations and unhealthy stations per day and trailing 7-day window.

    A single scan builds two HyperLogLog sketches per day, which are unaffected by duplicate readings. The 7-day
    counts come from the union of the daily sketches.
    """
    station_hash = F.xxhash64("station_id")
    sketches_df = (
        readings_df.dropna(subset=[LABEL_COL])
        .groupBy("date")
        .agg(
            F.hll_sketch_agg(station_hash, SKETCH_LG_CONFIG_K).alias("stations"),
            F.hll_sketch_agg(
                F.when(F.col(LABEL_COL) >= UNHEALTHY_THRESHOLD, station_hash),
                SKETCH_LG_CONFIG_K,
            ).alias("unhealthy_stations"),
        )
    )
    exploded_df = sketches_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1)))
    )
    sketch_cols = ("stations", "unhealthy_stations")
    estimates_df = exploded_df.groupBy(F.date_add("date", "age").alias("date")).agg(
        *(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate(name))).alias(name)
            for name in sketch_cols
        ),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_7d")
            for name in sketch_cols
        ),
    )
    return estimates_df.dropna(subset=["stations"])

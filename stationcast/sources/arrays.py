"""Parsing for the providers' time series format: parallel arrays, one of timestamps and one per variable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.parsing import parse_time
from stationcast.operators.rows import with_columns_no_pushdown


def explode_series(
    df: DataFrame, series_col: str, variables: Sequence[str], outer: bool = False
) -> DataFrame:
    """Explode the ``series_col`` struct into one row per timestamp: ``position``, ``local_time`` and the variables.

    A value is null if its array is missing or too short. Elements without a valid timestamp are dropped
    unless ``outer`` is set, which preserves every input row.
    """
    keep_cols = [name for name in df.columns if name != series_col]
    arrays_sql = "".join(
        f", coalesce({series_col}.{name}, array()) AS {name}" for name in variables
    )
    zipped = F.arrays_zip(*(f"_arrays.{name}" for name in ("time", *variables)))
    explode = F.posexplode_outer if outer else F.posexplode
    exploded_df = (
        df.selectExpr(
            *keep_cols, f"struct({series_col}.time AS time{arrays_sql}) AS _arrays"
        )
        .select(*keep_cols, explode(zipped).alias("position", "at"))
        .selectExpr(
            *keep_cols,
            "position",
            "at.time",
            *(
                f"IF(abs(at.{name}) < double('inf'), at.{name}, NULL) AS {name}"
                for name in variables
            ),
        )
    )
    parsed_df = with_columns_no_pushdown(
        exploded_df, local_time=parse_time(F.col("time"))
    )
    parsed_df = parsed_df.selectExpr(*keep_cols, "position", "local_time", *variables)
    return parsed_df if outer else parsed_df.dropna(subset=["local_time"])

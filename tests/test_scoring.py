"""Tests for the memory usage of scoring tasks."""

import numpy as np
from pyspark.sql import functions as F

from stationcast.forests.scoring import apply_models
from tests.support import collect_sorted_rows

NUM_NODES = 40_000


def test_scoring_task_deserializes_few_forests_per_batch(spark):
    def count_forests_in_batch(model, inputs):
        return np.full(
            len(inputs),
            model.blocks[0].value.base.nbytes / model.blocks[0].value.nbytes,
        )

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    leaf = {
        "feature": -1,
        "threshold": 0.0,
        "left_child": -1,
        "right_child": -1,
        "value": 5.0,
    }
    node_columns = (
        F.array_repeat(F.lit(value), F.col("nodes")).alias(name)
        for name, value in leaf.items()
    )
    stations_df = spark.range(40).selectExpr(
        "string(id) AS station_id", "1D AS x", f"int({NUM_NODES} + id) AS nodes"
    )
    forest = F.struct(F.array(F.lit(0)).alias("roots"), *node_columns)
    models_df = stations_df.select(
        "station_id", F.array(F.lit("x")).alias("features"), forest.alias("forest")
    )
    batch_sizes = collect_sorted_rows(
        apply_models(
            stations_df, models_df, count_forests_in_batch, ["station_id"], ["x"]
        ).selectExpr("results[0]")
    )
    assert len(batch_sizes) == 40 and max(batch_sizes) < (4,)

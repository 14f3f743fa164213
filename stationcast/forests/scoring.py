"""Batch scoring with per-station saved forests.

Rows and models are co-partitioned in one shuffle and sorted so that each model directly precedes its rows. Each
forest is therefore serialized to Python once rather than once per row, many stations share one Arrow batch, and
the model table, which grows with the number of stations, is never broadcast.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.forests.catalog import to_model_blocks, is_compatible
from stationcast.forests.tasks import (
    Model,
    to_matrix,
    group_bounds,
    to_list_array,
    unpack,
    rebatch_by_group,
)
from stationcast.forests.trees import Trees
from stationcast.functions.expressions import (
    first_matching_status,
    name_array,
    number_array,
)
from stationcast.operators.rows import union_batches
from stationcast.runtime import materialize, apply_default_settings
from stationcast.schemas import FEATURES, PREDICTION_COL, STATION_KEY

# Stations with more rows to score than this are salted into buckets of roughly this size.
ROWS_PER_SALT_BUCKET = 20_000

# Workers hold several copies of a batch while deserializing its forests, so Spark's 64 MB default is too large.
BATCH_BYTES = 2 * 2**20

ModelTask = Callable[[Model, np.ndarray], np.ndarray]
"""A function that maps a model and its input matrix to one scalar or vector per row."""


def apply_models(
    df: DataFrame,
    models: DataFrame,
    task: ModelTask,
    keep_cols: Sequence[str],
    input_cols: Sequence[str] = FEATURES,
    *,
    by: Sequence[str] = STATION_KEY,
    order: Sequence[str] = (),
) -> DataFrame:
    """Run ``task`` on each station's model (of a single variant) and its rows' ``input_cols``, sorted by ``order``.

    Returns ``keep_cols`` for every row, a ``fits`` flag for model compatibility, and the task's output as the
    ``results`` array, with NaN converted to null. For rows with no model, ``fits`` is null and ``results`` is empty.
    """
    apply_default_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )
    feature_indices = F.transform(
        "features", lambda name: F.array_position(name_array(input_cols), name) - 1
    )
    block = F.struct(
        F.when(is_compatible(input_cols), feature_indices)
        .otherwise(F.array())
        .alias("columns"),
        "forest.*",
    )
    combined = union_batches(
        df.select(
            *dict.fromkeys([*by, *order, *keep_cols]),
            number_array(input_cols).alias("inputs"),
        ),
        to_model_blocks(models).select(*by, "first_tree", block.alias("block")),
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, by):
            yield _apply_task_to_groups(
                batch, group_bounds(batch, by), task, keep_cols, len(input_cols)
            )

    schema = combined.selectExpr(
        *keep_cols, "boolean(NULL) AS fits", "CAST(NULL AS ARRAY<DOUBLE>) AS results"
    ).schema
    sorted_df = combined.repartition(*by).sortWithinPartitions(
        *by, F.asc_nulls_last("first_tree"), *order
    )
    return sorted_df.mapInArrow(process_partition, schema)


def score(
    df: DataFrame,
    models: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[str] = FEATURES,
    by: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Return ``keep_cols``, ``pm2_5_pred`` and ``status`` for every row. Intended for one row per station and day.

    The prediction is null unless the status is ok. Other statuses are no_model, bad_features (the model has no
    features, or requires one not in ``input_cols``) and missing_value (the row lacks a required feature value).
    """
    prediction = F.get("results", 0)
    status = first_matching_status(
        no_model=F.col("fits").isNull(),
        bad_features=~F.col("fits"),
        missing_value=prediction.isNull(),
    )
    scored = apply_models(df, models, Model.predict, keep_cols, input_cols, by=by)
    return scored.select(
        *keep_cols, prediction.alias(PREDICTION_COL), status.alias("status")
    )


def score_history(
    features: DataFrame, models: DataFrame, slice_rows: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Apply ``score`` to a stored table that may contain duplicates and be heavily skewed by station.

    Rows of skewed stations are salted by ``row_id``, and the station's model is replicated to each salt bucket.
    """
    bucket_counts = features.groupBy("station_id").agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    hot_keys = materialize(bucket_counts.where("slices > 1"))
    num_buckets = F.coalesce("slices", F.lit(1))
    salted_df = features.join(hot_keys, "station_id", "left").withColumn(
        "slice", F.pmod(F.xxhash64("row_id"), num_buckets)
    )
    replicated_models = models.join(hot_keys, "station_id", "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return score(
        salted_df,
        replicated_models,
        ["row_id", "station_id", "date"],
        by=("station_id", "slice"),
    )


def predict_per_tree(
    df: DataFrame, models: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return per-tree predictions as ``votes``, in tree order. Rows that cannot be scored are dropped."""
    scored = apply_models(df, models, Model.votes, keep_cols)
    return scored.where("get(results, 0) IS NOT NULL").selectExpr(
        *keep_cols, "results AS votes"
    )


def _apply_task_to_groups(
    batch: pa.RecordBatch,
    bounds: list[int],
    task: ModelTask,
    keep_cols: Sequence[str],
    num_features: int,
) -> pa.RecordBatch:
    """Run ``task`` on each group in a batch. Groups must be complete, with model blocks before data rows."""
    feature_indices, *tree_arrays = map(unpack, batch["block"].drop_null().flatten())
    blocks = list(map(Trees, *tree_arrays))
    inputs = to_matrix(batch["inputs"], num_features)
    is_data_row = batch["inputs"].is_valid()
    row_offsets = np.append(0, is_data_row.to_numpy(zero_copy_only=False).cumsum())

    compatible = np.zeros(len(inputs), bool)
    lengths = np.zeros(len(inputs), int)
    results = [np.empty(0)]
    for start, stop in itertools.pairwise(bounds):
        row_slice = slice(row_offsets[start], row_offsets[stop])
        block_slice = slice(start - row_slice.start, stop - row_slice.stop)
        if blocks[block_slice] and len(inputs[row_slice]):
            result = task(
                Model(feature_indices[block_slice.start], blocks[block_slice]),
                inputs[row_slice],
            )
            compatible[row_slice], lengths[row_slice] = (
                len(feature_indices[block_slice.start]) > 0,
                result[0].size,
            )
            results.append(result.ravel())

    scored = (
        batch.select(keep_cols)
        .filter(is_data_row)
        .append_column("fits", pa.array(compatible, mask=lengths == 0))
    )
    return scored.append_column(
        "results",
        to_list_array(pa.array(np.concatenate(results), from_pandas=True), lengths),
    )

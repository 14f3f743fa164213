"""Spark session setup, scratch storage and job execution utilities."""

from __future__ import annotations

import atexit
import functools
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from stationcast.folders import StoragePath

# These settings do not affect query results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Parsing, scoring and file creation cost far more per byte than Spark's default 1 MB minimum assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Recording a Python call site for every column expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job or micro-batch overflows the default codegen cache, which would force recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Maximum size of a broadcast table and its per-row overhead, both in bytes.
BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD = 48

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "stationcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**SESSION_DEFAULTS, **(settings or {})}.items()))
    spark = SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
    apply_default_settings(spark, get_local_defaults(spark))
    return spark


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core instead of Spark's 200. Empty on a cluster."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if _is_local(spark)
        else {}
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the SQL settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set. Use for settings with no per-operation option."""
    with _settings_lock:
        applied_keys = apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def get_cpu_bound_task_count(spark: SparkSession, per_core: int = 3) -> int:
    """Return the task count for a CPU-bound stage that Spark would otherwise coalesce into too few partitions."""
    return max(
        per_core * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count_by_size(df: DataFrame, size: Column, size_per_task: int) -> int:
    """Return the sum of ``size`` divided by ``size_per_task``, rounded up, with a minimum of one task per core."""
    total_size = df.agg(F.sum(size)).first()[0] or 0
    return max(
        math.ceil(total_size / size_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once for multiple consumers.

    The files are in shared scratch storage, so they survive executor loss and each consumer benefits from
    column pruning.
    """
    return _write_and_reload(
        df, new_scratch_path(df.sparkSession, "step"), partition_by
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for intermediate results. Their files are deleted when the block exits."""
    with StoragePath(spark, _get_scratch_root(spark)).temporary_child(
        "work"
    ) as work_dir:
        yield lambda df: _write_and_reload(df, (work_dir / uuid.uuid4().hex).path)


def broadcast_if_small(lookup_df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to the lookup side of a join if its estimated size is at most ``max_bytes``.

    Larger tables fall back to a shuffle join. Pass a materialized table: it is cheap to measure, and
    Spark can then split skewed keys on the other side across tasks.
    """
    row_bytes = _ROW_OVERHEAD + _estimate_size_bytes(F.struct("*"), lookup_df.schema)
    total_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(lookup_df)
        if total_bytes <= (BROADCAST_BYTES if max_bytes is None else max_bytes)
        else lookup_df
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of ``df`` for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` and unpersist it on exit. Leaves no files behind, so it suits micro-batches."""
    df.persist()
    try:
        force_evaluation(df)
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return (root or _get_local_scratch_root()).rstrip("/")


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: 8 bytes plus the contents of strings, binaries, arrays and structs."""
    content_bytes = F.lit(0).cast("long")
    if isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            content_bytes,
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        content_bytes = 8 * F.array_size(value).cast("long")
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            content_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value).cast("long")
    return 8 + F.coalesce(content_bytes, F.lit(0))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@functools.cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="stationcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir

"""Read and parse CSV files with differing headers through a single DataFrame of ``path`` and ``content``."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.folders import StoragePath
from stationcast.functions import csv_text
from stationcast.functions.expressions import let
from stationcast.operators.rows import with_columns_no_pushdown

LINES_PER_BLOCK = 2_000


def read_file_folder(
    spark: SparkSession, folder: str, name_pattern: str = "*.csv"
) -> DataFrame:
    """Recursively read matching files as ``path`` (relative to ``folder``) and binary ``content``.

    Spark's reader skips empty and unreadable files, so they are added back from its file listing. The content is
    zero bytes for an empty file and null for an unreadable one.
    """
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter=name_pattern,
        recursiveFileLookup=True,
        ignoreCorruptFiles=True,
        ignoreMissingFiles=True,
    )
    root = StoragePath(spark, folder)
    prefix = urlsplit(root.uri()).path.rstrip("/") + "/"
    paths = [
        unquote(urlsplit(uri).path).removeprefix(unquote(prefix))
        for uri in files_df.inputFiles()
    ]
    listing_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    relative_path = F.substr("path", F.lit(len(root.qualified_path()) + 2)).alias(
        "path"
    )
    lengths_df = listing_df.join(
        files_df.select(relative_path, "length"), "path", "left"
    )
    contents_df = lengths_df.join(
        files_df.select(relative_path, "content"), "path", "left"
    )
    return contents_df.select(
        "path",
        F.when(F.col("length").isNull(), b"")
        .otherwise(F.col("content"))
        .alias("content"),
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with the decoded ``text`` (null if unreadable) and add the parsed ``header`` fields."""
    decoded_df = with_columns_no_pushdown(
        files_df, text=csv_text.decode_utf8(F.col("content"))
    ).drop("content")
    return with_columns_no_pushdown(
        decoded_df, header=csv_text.header_fields(F.col("text"))
    )


def read_lines(
    files_df: DataFrame, keep_cols: Sequence[str], **field_positions: Column
) -> DataFrame:
    """Explode ``with_header`` output into one row per data line: ``keep_cols``, ``line_no`` and the selected fields.

    ``field_positions`` maps each output column to its 1-based position in the file; null or 0 yields a null field.
    Lines are repartitioned in blocks before parsing, so a large file is distributed across many tasks.
    """
    position_cols = [
        position.cast("int").alias(f"{name}_place")
        for name, position in field_positions.items()
    ]
    blocks_df = files_df.select(
        *keep_cols,
        *position_cols,
        F.posexplode(let(csv_text.data_lines(F.col("text")), _split_into_blocks)).alias(
            "block", "lines"
        ),
    )
    lines_df = blocks_df.repartition(*keep_cols, "block").select(
        "*", F.posexplode("lines").alias("index", "line")
    )
    return lines_df.withColumn(
        "fields", csv_text.split_raw_fields(F.col("line"))
    ).select(
        *keep_cols,
        (F.col("block") * LINES_PER_BLOCK + F.col("index") + 1).alias("line_no"),
        *(
            csv_text.unquote(F.get("fields", F.col(f"{name}_place") - 1)).alias(name)
            for name in field_positions
        ),
    )


def _split_into_blocks(lines: Column) -> Column:
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size(lines), F.lit(1)), F.lit(LINES_PER_BLOCK)
    )
    return F.transform(
        block_starts, lambda start: F.slice(lines, start, LINES_PER_BLOCK)
    )

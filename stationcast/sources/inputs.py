"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stationcast.folders import StoragePath
from stationcast.operators.rows import nan_to_null
from stationcast.schemas import INPUT_SCHEMAS
from stationcast.sources.csv_files import read_file_folder

# Supported file formats in lookup order, with their reader options.
_READ_OPTIONS_BY_FORMAT = {
    "parquet": {},
    "json": {},
    "csv": {"header": True, "enforceSchema": False, "escape": '"'},
}

# Tables with one file per row. They can also be supplied as a directory of raw files.
_FILE_TABLES = ("sensor_files", "prediction_files")

# Tables whose rows are whole documents, which cost far more to parse than to read.
_DOCUMENT_TABLES = ("sensor_files", "hourly_payloads", "daily_payloads")

# Spark's minimum input split size per read task.
_MIN_SPLIT_BYTES = 4 * 2**20


class Inputs:
    """Input tables in one folder, each a file or directory named ``<table>.parquet``, ``.json`` or ``.csv``.

    Tables are read with their declared schema, and NaN values are converted to null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = StoragePath(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        if name in _FILE_TABLES and (self._folder / name).exists():
            return read_file_folder(self._spark, (self._folder / name).path)
        source, file_format = self._find(name)
        return self._prepared(
            _load_table(self._spark.read, source.path, name, file_format), name, source
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up new files as they arrive."""
        source, file_format = self._find(name)
        reader = self._spark.readStream.options(
            **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
        )
        # The streaming file source treats a plain path as a directory, so use a glob to match a single file.
        path = (
            source.path
            if source.is_directory()
            else f"{self._folder.path}/{{{name}.{file_format}}}"
        )
        return self._prepared(
            _load_table(reader, path, name, file_format), name, source
        )

    def _find(self, name: str) -> tuple[StoragePath, str]:
        for file_format in _READ_OPTIONS_BY_FORMAT:
            source = self._folder / f"{name}.{file_format}"
            if source.exists():
                return source, file_format
        raise FileNotFoundError(
            f"{self._folder.path} has no table {name} in any of the formats {list(_READ_OPTIONS_BY_FORMAT)}."
        )

    def _prepared(self, df: DataFrame, name: str, source: StoragePath) -> DataFrame:
        """Repartition document tables that would use at most half the cores; convert NaN to null in other tables."""
        if name not in _DOCUMENT_TABLES:
            return nan_to_null(df)
        num_cores = self._spark.sparkContext.defaultParallelism
        sizes = itertools.islice(source.entry_sizes(), num_cores)
        num_tasks = sum(
            num_cores if size is None else math.ceil(size / _MIN_SPLIT_BYTES)
            for size in sizes
        )
        return df.repartition(num_cores) if 0 < 2 * num_tasks <= num_cores else df


def _load_table(
    reader: DataFrameReader | DataStreamReader, path: str, name: str, file_format: str
) -> DataFrame:
    """Load a table with its declared schema, dropping any extra columns added by partition discovery."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    return reader.load(
        path, file_format, schema, **_READ_OPTIONS_BY_FORMAT[file_format]
    ).selectExpr(*schema.names)

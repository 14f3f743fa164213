"""Outputs that each run fully replaces: reports and published prediction files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.folders import StoragePath
from stationcast.operators.rows import nan_to_null
from stationcast.runtime import (
    force_evaluation,
    get_cpu_bound_task_count,
    run_concurrently,
)
from stationcast.sources.csv_files import read_file_folder
from stationcast.sources.prediction_files import PATH_SUFFIX
from stationcast.store.commits import CommitLog

# Column names and types of a prediction file, in file order.
PREDICTION_FILE_COLUMNS = {
    "date": "DATE",
    "pm2_5_pred": "DOUBLE",
    "pm2_5_true": "DOUBLE",
    "city": "STRING",
    "station_id": "STRING",
}

# File names are limited to 255 bytes. Leave room for the suffix and for the checksum file's longer name.
MAX_ID_BYTES = 220

# IDs that are invalid as file names: Spark ignores names that start with an underscore or a dot, and Hadoop paths
# cannot contain a colon. A leading tilde is reserved for the hashed names that replace these IDs.
_INVALID_ID_PATTERN = r"^[_.~]|^\z|[/\\:\p{Cntrl}]"

_RENAMED_REPORT_PATH = "_reports/renamed"

_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class _VersionedOutput:
    """An output that writes each version to a new directory. Readers see the latest committed version."""

    def __init__(self, folder: StoragePath):
        self._spark = folder.spark
        self._commits = CommitLog(folder)

    def path(self) -> str:
        """Return the directory of the current version, or raise ``FileNotFoundError`` if there is none."""
        return self._commits[self._manifest()["commit"]].path

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._commits.latest())

    def superseded(self) -> list[str]:
        """List the directories of previous versions."""
        return self._commits.superseded(lambda _: ())

    def _manifest(self) -> dict[str, Any]:
        manifest = self._commits.latest()
        if not manifest:
            raise FileNotFoundError(
                f"Nothing has been written to {self._commits.folder.path} yet."
            )
        return manifest

    @contextmanager
    def _new_edition(self, **manifest: Any) -> Iterator[StoragePath]:
        commit_id = self._commits.next_number()
        yield self._commits[commit_id]
        self._commits.finish(commit_id, **manifest)


class Report(_VersionedOutput):
    """A report stored as a Parquet table."""

    def write(self, df: DataFrame) -> DataFrame:
        """Replace the report and return it as written."""
        with self._new_edition(schema=df.schema.jsonValue()) as version_dir:
            df.write.parquet(version_dir.path)
        return self.read()

    def read(self) -> DataFrame:
        """Read the current version of the report."""
        manifest = self._manifest()
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(self._commits[manifest["commit"]].path)


class CsvReport(_VersionedOutput):
    """A human-readable CSV file. A single task writes it, so use it only for final per-station summaries."""

    def write(self, df: DataFrame, order: str) -> None:
        """Replace the file with ``df`` sorted by ``order``. Does nothing if ``df`` is empty."""
        if not df.isEmpty():
            with self._new_edition() as version_dir:
                df.repartition(1).sortWithinPartitions(order).write.csv(
                    version_dir.path, header=True, **_CSV_WRITE_OPTIONS
                )


class PredictionFiles(_VersionedOutput):
    """One CSV file per station, named ``<station_id>_predictions.csv``.

    An id that cannot be a file name gives way to a tilde and its SHA-256, and is listed in ``renamed``.
    """

    def seed(self, files: DataFrame) -> None:
        """Initialize from externally published files (station_id, content). Does nothing if a version exists."""
        if not self.exists():
            with self._new_edition() as version_dir:
                self._put(files, version_dir)

    def write(self, predictions: DataFrame) -> None:
        """Replace all files with one run per station. Rows are sorted by date and missing numbers are left empty."""
        with self._new_edition() as version_dir:
            self._put(self._as_files(predictions), version_dir)

    def update(self, predictions: DataFrame) -> None:
        """Overwrite the files of the stations in ``predictions``, each atomically. Other files are unchanged."""
        if self.exists():
            self._put(
                self._as_files(predictions), StoragePath(self._spark, self.path())
            )
        else:
            self.write(predictions)

    def renamed(self) -> DataFrame:
        """Return each ``station_id`` that is invalid as a file name, with the file ``name`` used instead."""
        reader = self._spark.read.schema("station_id STRING, name STRING")
        return reader.parquet(f"{self.path()}/{_RENAMED_REPORT_PATH}").distinct()

    def read(self) -> DataFrame:
        """Read the five prediction columns from all files, plus ``line_no``, the row's position in its file."""
        schema = ", ".join(map(" ".join, PREDICTION_FILE_COLUMNS.items()))
        options = {
            "header": True,
            "multiLine": True,
            "recursiveFileLookup": True,
            "lineSep": "\n",
            **_CSV_WRITE_OPTIONS,
        }
        lines = self._spark.read.csv(self.path(), schema, **options)
        # Files read in multiLine mode are never split, so IDs increase monotonically within each file.
        indexed_df = lines.fillna("", ["city", "station_id"]).withColumn(
            "line_no", F.monotonically_increasing_id()
        )
        return indexed_df.withColumn(
            "line_no",
            F.row_number().over(Window.partitionBy("station_id").orderBy("line_no")),
        )

    def files(self, stations: DataFrame | None = None) -> DataFrame:
        """Return the files in the dashboard's input format (station_id, content), optionally filtered by station."""
        partition_value = F.url_decode(
            F.replace(
                F.regexp_extract("path", "^name=([^/]*)/", 1), F.lit("+"), F.lit("%2B")
            )
        )
        name = F.when(F.col("path").contains("/"), partition_value).otherwise(
            F.col("path")
        )
        raw_files = read_file_folder(self._spark, self.path(), "*").select(
            name.alias("name"), "content"
        )
        station_id = F.coalesce(
            "station_id", F.left("name", F.length("name") - len(PATH_SUFFIX))
        )
        files = raw_files.join(self.renamed(), "name", "left").select(
            station_id.alias("station_id"), "content"
        )
        return (
            files
            if stations is None
            else files.join(stations, "station_id", "left_semi")
        )

    def _as_files(self, predictions: DataFrame) -> DataFrame:
        line = F.to_csv(F.struct(*PREDICTION_FILE_COLUMNS), _CSV_WRITE_OPTIONS).alias(
            "line"
        )
        lines = F.sort_array(F.collect_list(F.struct("date", line)))["line"]
        text = F.concat_ws(
            "\n", F.lit(",".join(PREDICTION_FILE_COLUMNS)), lines, F.lit("")
        )
        partitioned_df = nan_to_null(predictions).repartition(
            get_cpu_bound_task_count(self._spark, per_core=1), "station_id"
        )
        return partitioned_df.groupBy("station_id").agg(text.alias("content"))

    def _put(self, files: DataFrame, version_dir: StoragePath) -> None:
        named_files = files.withColumn("name", _build_file_name(F.col("station_id")))
        renamed_files = named_files.filter(F.col("name").startswith("~")).select(
            "station_id", "name"
        )
        run_concurrently(
            self._spark,
            lambda: renamed_files.write.mode("append").parquet(
                (version_dir / _RENAMED_REPORT_PATH).path
            ),
            lambda: write_named_files(named_files, version_dir),
        )


def write_named_files(files: DataFrame, folder: StoragePath) -> None:
    """Write each row's ``content`` to the file ``name`` from the executors. Null content produces an empty file.

    Spark's writer cannot set file names, so it is only a fallback for file systems that Arrow cannot open.
    It writes each file to its own ``name=<name>`` partition directory, always with a trailing newline.
    """
    files = files.select(
        "name", F.coalesce(F.col("content").cast("binary"), F.lit(b"")).alias("content")
    )
    try:
        filesystem, path = FileSystem.from_uri(folder.uri())
        filesystem.create_dir(path)
    except (OSError, ValueError, NotImplementedError):
        lines = files.select(
            "name", F.rtrim(F.col("content").cast("string"), F.lit("\n"))
        )
        lines.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("name").text(folder.path)
        return

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                # Write to a temporary file and rename it, so failed or duplicate tasks never publish a partial file.
                temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(file["content"])
                filesystem.move(temp_path, f"{path}/{file['name']}")
            yield batch.select(["name"])

    force_evaluation(files.mapInArrow(write_batches, "name STRING"))


def _build_file_name(station_id: Column) -> Column:
    is_invalid = station_id.rlike(_INVALID_ID_PATTERN) | (
        F.octet_length(station_id) > MAX_ID_BYTES
    )
    hashed_id = F.concat(F.lit("~"), F.sha2(station_id, 256))
    return F.concat(
        F.when(is_invalid, hashed_id).otherwise(station_id), F.lit(PATH_SUFFIX)
    )

"""The storage root for all data that a deployment writes."""

from __future__ import annotations

import dataclasses
import functools
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from stationcast.folders import StoragePath
from stationcast.runtime import new_scratch_path, run_concurrently
from stationcast.store.models import ModelTable
from stationcast.store.outputs import CsvReport, PredictionFiles, Report
from stationcast.store.tables import KeyedTable, TableSpec
from stationcast.store.views import FeatureView

_DEFINITION_FILE = "_definition.json"

Definition = TypeVar("Definition", TableSpec, FeatureView)


class Store:
    """Tables, views, models, reports, published files and stream checkpoints under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = StoragePath(spark, path)
        self.models = ModelTable(self._root / "models")
        self.predictions = PredictionFiles(self._root / "predictions")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def table(self, spec: TableSpec) -> KeyedTable:
        """Get or create a table. An existing table with the same name and version keeps its definition and data."""
        self._folder("tables", spec.name, spec.version).create_json(
            _DEFINITION_FILE, dataclasses.asdict(spec)
        )
        return self.get_table(spec.name, spec.version)

    def get_table(self, name: str, version: int) -> KeyedTable:
        """Return an existing table, or raise ``LookupError``."""
        folder = self._folder("tables", name, version)
        return KeyedTable(folder, _load_definition(folder, TableSpec))

    def view(self, view: FeatureView) -> FeatureView:
        """Get or create a feature view. An existing view with the same name and version keeps its definition."""
        self._folder("views", view.name, view.version).create_json(
            _DEFINITION_FILE, dataclasses.asdict(view)
        )
        return self.get_view(view.name, view.version)

    def get_view(self, name: str, version: int) -> FeatureView:
        """Return an existing feature view, or raise ``LookupError``."""
        return _load_definition(self._folder("views", name, version), FeatureView)

    def view_tables(self, view: FeatureView) -> dict[str, DataFrame]:
        """Read the table versions that a view references, keyed by table name."""
        versions = {
            view.label_table: view.label_version,
            view.feature_table: view.feature_version,
        }
        return {
            name: self.get_table(name, version).read()
            for name, version in versions.items()
        }

    def report(self, name: str) -> Report:
        """Return the Parquet report with the given name."""
        return Report(self._root / "reports" / name)

    def csv_report(self, name: str) -> CsvReport:
        """Return the CSV report with the given name."""
        return CsvReport(self._root / "reports" / f"{name}.csv")

    def write_reports(self, **reports: DataFrame) -> list[DataFrame]:
        """Replace several reports concurrently and return them as written."""
        writes = (
            functools.partial(self.report(name).write, df)
            for name, df in reports.items()
        )
        return run_concurrently(self.spark, *writes)

    def superseded(self) -> list[str]:
        """List the obsolete directories that no new job will read. Deleting them is left to the store's owner."""
        tables_dir = self._root / "tables"
        versions = [
            (name, version)
            for name in tables_dir.names()
            for version in (tables_dir / name).names()
        ]
        folders = (tables_dir / name / version for name, version in versions)
        tables = [
            KeyedTable(folder, _load_definition(folder, TableSpec))
            for folder in folders
            if (folder / _DEFINITION_FILE).exists()
        ]
        reports = map(self.report, (self._root / "reports").names())
        return sorted(
            path
            for dataset in (*tables, self.models, self.predictions, *reports)
            for path in dataset.superseded()
        )

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location of the given stream."""
        return (self._root / "streams" / stream_name).path

    def _folder(self, kind: str, name: str, version: int) -> StoragePath:
        return self._root / kind / name / f"v{version}"


def _load_definition(
    folder: StoragePath, definition_cls: type[Definition]
) -> Definition:
    fields = folder.read_json(_DEFINITION_FILE)
    if fields is None:
        raise LookupError(f"Nothing is defined at {folder.path}.")
    return definition_cls(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }
    )

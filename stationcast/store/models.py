"""The model table: one forest per station and variant, stored as one row per block of trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.folders import StoragePath
from stationcast.schemas import FITTED_BLOCK_SCHEMA, MODEL_KEY
from stationcast.store.commits import COMPACT_AT, CommitLog

MODEL_SCHEMA = (
    f"station_id STRING, variant STRING, uses_lag BOOLEAN, {FITTED_BLOCK_SCHEMA}"
)

# Default SQL expressions for missing or null columns. All other columns default to null.
_DEFAULTS = {
    "features": "array()",
    "uses_lag": "false",
    "first_tree": "0",
    "trees": "size(forest.roots)",
}

# A row can be megabytes and Spark reads one row group at a time, so row groups are kept small. Dictionary
# encoding would double the write time of the node arrays without saving space.
_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


class ModelTable:
    """Model storage. Saving a model replaces all existing blocks for the same station and variant only."""

    def __init__(self, folder: StoragePath):
        self._commits = CommitLog(folder)

    def is_empty(self) -> bool:
        """Return whether the table contains no models."""
        return not self._live_commits()

    def save(self, models: DataFrame) -> DataFrame:
        """Save models atomically and return them as written.

        Accepts ``fit_forests`` blocks or externally trained forests with one row per forest.
        """
        if len(self._live_commits()) >= COMPACT_AT:
            self._write(self.load(), after=[])
        return self._current([self._write(models, after=self._live_commits())]).drop(
            "commit"
        )

    def load(self, variant: str | None = None) -> DataFrame:
        """Load the current models, optionally filtered by variant."""
        models = self._current(self._live_commits()).drop("commit")
        return models if variant is None else models.filter(F.col("variant") == variant)

    def superseded(self) -> list[str]:
        """List the commit directories whose models have all been replaced."""
        return self._commits.superseded(lambda manifest: manifest.get("live", []))

    def _live_commits(self) -> list[int]:
        return self._commits.latest().get("live", [])

    def _current(self, commits: list[int]) -> DataFrame:
        """Return the blocks of the latest version of each model within the given commits."""
        blocks = self._commits.scan(commits, MODEL_SCHEMA)
        if len(commits) <= 1:
            return blocks
        newer_models = (
            self._commits.scan(commits[1:], MODEL_SCHEMA)
            .filter("first_tree = 0")
            .select(*MODEL_KEY, "commit")
        )
        is_superseded = [
            *(blocks[key] == newer_models[key] for key in MODEL_KEY),
            blocks["commit"] < newer_models["commit"],
        ]
        return blocks.join(newer_models, is_superseded, "left_anti")

    def _write(self, models: DataFrame, after: list[int]) -> int:
        commit_id = self._commits.next_number()
        _align_to_model_schema(models).write.options(**_WRITE_OPTIONS).parquet(
            self._commits[commit_id].path
        )
        live_commits = [*after, commit_id]
        if after:
            # Prune commits whose models have all been replaced, so that future reads skip them.
            referenced_commits = (
                self._current(live_commits)
                .filter("first_tree = 0")
                .select("commit")
                .distinct()
            )
            live_commits = sorted(row.commit for row in referenced_commits.collect())
        self._commits.finish(commit_id, live=live_commits)
        return commit_id


def _align_to_model_schema(models: DataFrame) -> DataFrame:
    columns = []
    for field in StructType.fromDDL(MODEL_SCHEMA):
        source_expr = (
            field.name
            if field.name in models.columns
            else f"CAST(NULL AS {field.dataType.simpleString()})"
        )
        columns.append(
            f"coalesce({source_expr}, {_DEFAULTS.get(field.name, 'NULL')}) AS {field.name}"
        )
    return models.selectExpr(*columns)

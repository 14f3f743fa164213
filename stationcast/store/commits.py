"""Atomic writes: each write goes to a new directory and is committed by creating a manifest file."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame

from stationcast.folders import StoragePath

# Data spanning this many commits is compacted into a single commit before the next write.
COMPACT_AT = 16

_MANIFEST_FILE = "_manifest.json"
_HEAD_FILE = "_head.json"


class CommitLog:
    """A single-writer commit log stored as numbered ``commit=<n>`` subdirectories.

    An interrupted job leaves a directory without a manifest, which is ignored. Commits are immutable, so
    readers never see one change mid-read. A head pointer to the latest commit avoids a directory listing.
    """

    def __init__(self, folder: StoragePath):
        self.folder = folder

    def __getitem__(self, commit_id: int) -> StoragePath:
        return self.folder / f"commit={commit_id}"

    def next_number(self) -> int:
        """Return a commit ID greater than all existing ones, including incomplete commits."""
        return self._last_number() + 1

    def finish(self, commit_id: int, **manifest: Any) -> None:
        """Finalize a commit by writing its manifest and updating the head pointer."""
        self[commit_id].create_json(_MANIFEST_FILE, {"commit": commit_id, **manifest})
        self.folder.write_hint(_HEAD_FILE, commit_id)

    def manifest(self, commit_id: int) -> dict[str, Any]:
        """Return a commit's manifest, or an empty dict if the commit is incomplete."""
        return self[commit_id].read_json(_MANIFEST_FILE) or {}

    def latest(self) -> dict[str, Any]:
        """Return the manifest of the latest completed commit, or an empty dict if there is none."""
        return next(
            filter(None, map(self.manifest, range(self._last_number(), 0, -1))), {}
        )

    def superseded(
        self, get_referenced_ids: Callable[[dict[str, Any]], Iterable[int]]
    ) -> list[str]:
        """Return the paths of commits older than the latest completed one that its manifest does not reference.

        Newer commits may still be in progress and are never returned.
        """
        manifest = self.latest()
        older_ids = {
            n
            for n in map(int, self.folder.partition_values("commit"))
            if n < manifest.get("commit", 0)
        }
        return [
            self[commit_id].path
            for commit_id in sorted(older_ids.difference(get_referenced_ids(manifest)))
        ]

    def scan(self, commit_ids: list[int], schema: str) -> DataFrame:
        """Read the Parquet data of the given commits, including the ``commit`` partition column."""
        spark = self.folder.spark
        schema = f"{schema}, commit INT"
        if not commit_ids:
            # limit(0) tells the optimizer that the relation is empty, so it can prune joins against it.
            return spark.createDataFrame([], schema).limit(0)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*(self[n].path for n in commit_ids))
        )

    def _last_number(self) -> int:
        """Return the highest commit ID. Probes past a stale head pointer, or lists the directory if there is none."""
        commit_id = self.folder.read_hint(_HEAD_FILE) or max(
            map(int, self.folder.partition_values("commit")), default=0
        )
        while self[commit_id + 1].exists():
            commit_id += 1
        return commit_id

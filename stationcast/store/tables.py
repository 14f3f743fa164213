"""Keyed Parquet tables with merge-on-read upserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.folders import StoragePath
from stationcast.operators.rows import first_per_key, union_batches
from stationcast.runtime import estimate_task_count_by_size
from stationcast.store.commits import COMPACT_AT, CommitLog

Layout = Mapping[str, Sequence[int]]
"""Maps each partition to the commits that contain its rows."""

STATION_BUCKETS = 16

# Size tasks by row count: the data compresses so well that size on disk is a poor estimate of sort memory.
ROWS_PER_TASK = 500_000

# Supported partitioning schemes, each with the SQL expression that computes a row's partition value.
PARTITIONINGS = {
    "month": "left(string({event_time}), 7)",
    "day": "string({event_time})",
    "bucket": f"string(pmod(xxhash64(station_id), {STATION_BUCKETS}))",
}


@dataclass(frozen=True)
class TableSpec:
    """A table definition, persisted alongside the data.

    The record key (``identity``) is the primary key plus the event time. Among rows with the same record key,
    the one with the highest ``precedence`` values is kept (or the lowest, if ``lowest_wins``). Ties are
    resolved in favor of the latest write.
    """

    name: str
    version: int
    description: str
    schema: str
    primary_key: tuple[str, ...]
    event_time: str | None = "date"
    precedence: tuple[str, ...] = ()
    lowest_wins: bool = False
    partitioning: str = "month"

    @property
    def identity(self) -> tuple[str, ...]:
        """The record key: the columns that uniquely identify a row."""
        return (
            (*self.primary_key, self.event_time)
            if self.event_time
            else self.primary_key
        )


class KeyedTable:
    """A table with one row per record key, partitioned by event month, event day or station hash bucket.

    An upsert writes only the incoming batch. Reads merge the partitions that span multiple commits
    and scan the others directly.
    """

    def __init__(self, folder: StoragePath, spec: TableSpec):
        self.spec = spec
        self._commits = CommitLog(folder)
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(spec.schema)
        }

    def is_empty(self) -> bool:
        """Return whether the table contains no rows."""
        return not self._layout()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to partitions such as ``2024-11``. Later upserts are not visible."""
        layout = self._layout()
        return self._current(
            {
                part: layout[part]
                for part in layout
                if partitions is None or part in partitions
            }
        )

    def read_between(self, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Read the rows with event times in the given inclusive range, pruning other month or day partitions."""
        partitions = [
            part
            for part in self._layout()
            if str(start_date)[: len(part)] <= part <= str(end_date)
        ]
        df = self.read(None if self.spec.partitioning == "bucket" else partitions)
        return df.filter(F.col(self.spec.event_time).between(start_date, end_date))

    def read_around(self, batch: DataFrame, as_if_upserted: bool = False) -> DataFrame:
        """Read the partitions that ``batch`` maps to, which contain every stored row it can match.

        With ``as_if_upserted``, return them as they will be after upserting ``batch``, to avoid reading it back.
        In that case, ``batch`` must match the table schema and have no duplicate record keys.
        """
        partition_rows = (
            []
            if self.is_empty()
            else batch.select(self._partition()).distinct().collect()
        )
        partitions = [part for (part,) in partition_rows]
        return (
            self._merged_with(batch, partitions)
            if as_if_upserted
            else self.read(partitions)
        )

    def describe(self) -> DataFrame:
        """Return a one-row summary: the table definition, row and station counts, and date range."""
        spec = self.spec
        return self.read().agg(
            F.lit(spec.name).alias("name"),
            F.lit(spec.version).alias("version"),
            F.lit(list(spec.primary_key)).alias("primary_key"),
            F.lit(spec.event_time).alias("event_time"),
            F.count("*").alias("row_count"),
            F.count_distinct("station_id").alias("stations"),
            F.min(spec.event_time).alias("first_date"),
            F.max(spec.event_time).alias("last_date"),
        )

    def upsert(self, batch: DataFrame, order_by: str | None = None) -> int | None:
        """Insert or replace rows. Returns the commit ID, or None for an empty batch, which changes no rows.

        The batch is deduplicated by precedence, then by the lowest value of the extra column ``order_by``
        (or of the whole row, if omitted). Raises ``ValueError`` if its other columns do not match the table schema.
        """
        batch_types = {name: dtype for name, dtype in batch.dtypes if name != order_by}
        if batch_types != self._types:
            raise ValueError(
                f"Version {self.spec.version} of {self.spec.name} has {self._types}, not {batch_types}."
            )
        self.compact(COMPACT_AT)
        deduplicated_df = first_per_key(
            batch,
            self.spec.identity,
            *self._by_precedence(),
            order_by or self._whole_row(),
        )
        return self._write(deduplicated_df, replace=False)

    def compact(self, min_commits: int = 2) -> None:
        """Rewrite each partition that spans at least ``min_commits`` commits, so that reading it needs no merge."""
        fragmented_layout = {
            part: commits
            for part, commits in self._layout().items()
            if len(commits) >= min_commits
        }
        if fragmented_layout:
            compacted_df = first_per_key(
                self._by_identity(fragmented_layout),
                self.spec.identity,
                *self._newest_first(),
            )
            self._write(compacted_df, replace=True)

    def superseded(self) -> list[str]:
        """List the commit directories that the current snapshot no longer references."""
        return self._commits.superseded(
            lambda manifest: set().union(*self._layout_in(manifest).values())
        )

    def read_changes(self, commit: int | None) -> DataFrame:
        """Read the snapshot as of ``commit``, with the change that this upsert made to each row.

        ``change`` is inserted, replaced or kept, and the ``old`` struct holds the row's previous values.
        """
        layout = self._layout(commit)
        row_struct = self._whole_row()
        affected_layout = {
            part: commits for part, commits in layout.items() if commit in commits
        }
        unaffected_df = self._current(
            {part: commits for part, commits in layout.items() if commit not in commits}
        )
        key_window = Window.partitionBy(*self.spec.identity).orderBy(
            *self._newest_first()
        )
        is_unchanged = F.col("commit") != F.lit(commit)
        change = (
            F.when(is_unchanged, "kept")
            .when(F.lead("commit").over(key_window).isNull(), "inserted")
            .otherwise("replaced")
        )
        ranked_df = self._by_identity(affected_layout).withColumns(
            {
                "old": F.when(is_unchanged, row_struct).otherwise(
                    F.lead(row_struct).over(key_window)
                ),
                "change": change,
                "_place": F.row_number().over(key_window),
            }
        )
        return union_batches(
            unaffected_df.withColumns({"old": row_struct, "change": F.lit("kept")}),
            ranked_df.filter("_place = 1").drop("_place", "commit"),
        )

    def _layout(self, commit: int | None = None) -> Layout:
        return self._layout_in(
            self._commits.manifest(commit) if commit else self._commits.latest()
        )

    def _layout_in(self, manifest: Mapping[str, Layout]) -> Layout:
        return manifest.get(f"{self.spec.partitioning}s", {})

    def _partition(self) -> Column:
        partition_col = self.spec.partitioning
        return F.expr(
            PARTITIONINGS[partition_col].format(event_time=self.spec.event_time)
        ).alias(partition_col)

    def _whole_row(self) -> Column:
        return F.expr(f"struct({', '.join(self._types)})")

    def _by_precedence(self) -> list[Column]:
        return [
            F.asc(name) if self.spec.lowest_wins else F.desc(name)
            for name in self.spec.precedence
        ]

    def _newest_first(self) -> list[Column]:
        return [*self._by_precedence(), F.desc("commit")]

    def _current(self, layout: Layout) -> DataFrame:
        df = self._scan(
            {part: commits for part, commits in layout.items() if len(commits) == 1}
        )
        fragmented_layout = {
            part: commits for part, commits in layout.items() if len(commits) > 1
        }
        if fragmented_layout:
            df = df.unionByName(
                first_per_key(
                    self._scan(fragmented_layout),
                    self.spec.identity,
                    *self._newest_first(),
                )
            )
        return df.drop("commit")

    def _merged_with(self, batch: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Merge ``batch`` with the given partitions as their latest commit. Rows in new partitions skip the merge."""
        existing_layout = {
            part: commits
            for part, commits in self._layout().items()
            if part in partitions
        }
        in_existing_partition = self._partition().isin(list(existing_layout))
        updates_df = batch.filter(in_existing_partition).withColumn(
            "commit", F.lit(self._commits.next_number())
        )
        merged_df = first_per_key(
            self._scan(existing_layout).unionByName(updates_df),
            self.spec.identity,
            *self._newest_first(),
        )
        return batch.filter(~in_existing_partition).unionByName(
            merged_df.drop("commit")
        )

    def _by_identity(self, layout: Layout) -> DataFrame:
        """Scan and repartition by record key. A commit has at most one row per key, so no key can cause skew."""
        df = self._scan(layout)
        return df.repartition(
            estimate_task_count_by_size(df, F.lit(1), ROWS_PER_TASK),
            *self.spec.identity,
        )

    def _scan(self, layout: Layout) -> DataFrame:
        """Read the unmerged rows of the given partitions and commits, with a ``commit`` column."""
        partition_col = self.spec.partitioning
        df = self._commits.scan(
            sorted(set().union(*layout.values())),
            f"{self.spec.schema}, {partition_col} STRING",
        )
        in_list_sql = ", ".join(
            f"'{commit_id}/{part}'"
            for part, commits in layout.items()
            for commit_id in commits
        )
        return df.filter(
            f"concat(commit, '/', {partition_col}) IN ({in_list_sql or 'NULL'})"
        ).drop(partition_col)

    def _write(self, df: DataFrame, replace: bool) -> int | None:
        commit_id = self._commits.next_number()
        partition_col = self.spec.partitioning
        commit_dir = self._commits[commit_id]
        partitioned_df = (
            df.selectExpr(*self._types)
            .select("*", self._partition())
            .hint("rebalance", partition_col)
        )
        partitioned_df.write.partitionBy(partition_col).parquet(commit_dir.path)
        written_partitions = commit_dir.partition_values(partition_col)
        layout = dict(self._layout())
        for part in written_partitions:
            layout[part] = (
                [commit_id] if replace else [*layout.get(part, ()), commit_id]
            )
        # Finalize empty commits too, so that the latest-commit pointer stays up to date.
        self._commits.finish(commit_id, **{f"{partition_col}s": layout})
        return commit_id if written_partitions else None

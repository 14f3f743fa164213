"""Feature views: named, versioned joins of a label table and a feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationcast.operators.rows import (
    AllowList,
    drop_missing,
    filter_stations,
    get_numeric_features,
    require_columns,
)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class FeatureView:
    """Joins ``labels`` from ``label_table`` to the features of ``feature_table``, using ``on`` as the join key.

    Both tables are pinned to a version. If ``feature_names`` is empty, all numeric columns other than the
    join key and labels are features.
    """

    name: str
    version: int
    description: str
    label_table: str
    feature_table: str
    on: tuple[str, ...]
    labels: tuple[str, ...]
    label_version: int = 2
    feature_version: int = 2
    feature_names: tuple[str, ...] = ()

    def features(self, tables: Tables) -> list[str]:
        """Return the view's feature column names. Inferred features are in table order."""
        return list(
            self.feature_names
            or get_numeric_features(
                tables[self.feature_table], (*self.on, *self.labels)
            )
        )

    def rows(self, tables: Tables, allowed_stations: AllowList = None) -> DataFrame:
        """Inner join labels to features, keeping rows with missing values.

        If the tables have a ``row_id``, ``label_row_id`` and ``feature_row_id`` identify the source rows.
        """
        labels, features = self._sides(tables, allowed_stations)
        features = features.withColumnRenamed("row_id", "feature_row_id")
        return labels.withColumnRenamed("row_id", "label_row_id").join(
            features, list(self.on)
        )

    def complete_sides(
        self, tables: Tables, allowed_stations: AllowList = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unjoined label and feature DataFrames, dropping rows with missing values."""
        labels, features = self._sides(tables, allowed_stations)
        features = drop_missing(
            filter_stations(features, allowed_stations), self.features(tables)
        )
        return drop_missing(labels, self.labels), features

    def _sides(
        self, tables: Tables, allowed_stations: AllowList
    ) -> tuple[DataFrame, DataFrame]:
        labels = self._side(tables[self.label_table], "labels", self.labels)
        features = self._side(
            tables[self.feature_table], "features", self.features(tables)
        )
        return filter_stations(labels, allowed_stations), features

    def _side(
        self, table: DataFrame, side: str, value_cols: Sequence[str]
    ) -> DataFrame:
        require_columns(table, (*self.on, *value_cols), side)
        return table.selectExpr(
            *self.on, *(["row_id"] if "row_id" in table.columns else []), *value_cols
        )

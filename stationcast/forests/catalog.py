"""Model table metadata and compatibility checks against the available features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.forests.trees import LEAF
from stationcast.functions.expressions import first_matching_status, name_array
from stationcast.operators.series import is_train
from stationcast.schemas import FEATURES, LAG_COLUMNS, MODEL_KEY


def to_model_blocks(models: DataFrame) -> DataFrame:
    """Convert models to the model table's block layout. An unsplit forest becomes a single block."""
    return (
        models
        if "first_tree" in models.columns
        else models.withColumn("first_tree", F.lit(0))
    )


def filter_by_variant(models: DataFrame, variant: str) -> DataFrame:
    """Return the models of one variant, at most one per station."""
    return models.filter(F.col("variant") == variant)


def unknown_features(available_features: Sequence[str]) -> Column:
    """Return a sorted array of the distinct model features that are not available."""
    return F.sort_array(F.array_except("features", name_array(available_features)))


def is_compatible(available_features: Sequence[str]) -> Column:
    """Return whether a model has at least one feature and all of its features are available."""
    return F.coalesce(
        (F.size("features") > 0) & (F.size(unknown_features(available_features)) == 0),
        F.lit(False),
    )


def feature_count() -> Column:
    """Return the number of model features, aliased as ``feats``."""
    return F.size("features").cast("long").alias("feats")


def get_model_metadata(
    models: DataFrame, available_features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one metadata row per model, without its trees. ``fits`` flags feature compatibility."""
    first_blocks = (
        to_model_blocks(models)
        .filter("first_tree = 0")
        .withColumn("features", F.coalesce("features", F.array()))
    )
    cols = (
        "features",
        feature_count(),
        "uses_lag",
        "train_rows",
        "train_end",
        is_compatible(available_features).alias("fits"),
    )
    return first_blocks.select(*MODEL_KEY, *cols)


def align_features(models: DataFrame, available_features: Sequence[str]) -> DataFrame:
    """Report each model's ``present`` and ``missing`` features, and the available features it leaves ``unused``.

    The three lag columns also count as available for models with ``uses_lag`` set.
    """
    available = F.when(
        F.col("uses_lag"), name_array([*available_features, *LAG_COLUMNS])
    ).otherwise(name_array(available_features))
    required = F.array_compact("features")
    aligned = get_model_metadata(models).select(
        *MODEL_KEY,
        F.filter(required, lambda name: F.array_contains(available, name)).alias(
            "present"
        ),
        F.sort_array(F.array_except(required, available)).alias("missing"),
        F.array_except(available, required).alias("unused"),
    )
    status = first_matching_status(
        none=F.size("present") == 0, incomplete=F.size("missing") > 0
    )
    return aligned.withColumn("status", status)


def describe_models(blocks: DataFrame) -> DataFrame:
    """Summarize each model in the model table: training metadata, forest size, depth and leaf value range.

    Nodes and leaves are counted as stored, so a leaf shared by several trees counts once.
    """
    leaf_values = F.filter(
        F.col("forest.value"), lambda _, node: F.get("forest.feature", node) == LEAF
    )
    return blocks.groupBy(
        *MODEL_KEY, "features", "uses_lag", "train_rows", "train_end"
    ).agg(
        F.sum("trees").alias("trees"),
        F.sum(F.size("forest.feature")).alias("nodes"),
        F.sum(F.size(leaf_values)).alias("leaves"),
        F.max(_forest_depth(F.col("forest"))).alias("max_depth"),
        F.min(F.array_min(leaf_values)).alias("min_leaf"),
        F.max(F.array_max(leaf_values)).alias("max_leaf"),
    )


def filter_rows_needing_training(
    split_df: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Keep stations whose baseline is missing, incompatible, or not trained through their last training date."""
    last_train_date = F.max(F.when(is_train(), F.col("date"))).over(
        Window.partitionBy("station_id")
    )
    compatible_models = (
        get_model_metadata(baselines)
        .filter("fits")
        .selectExpr("station_id AS owner", "train_end")
    )
    is_up_to_date = F.expr("station_id = owner AND train_end >= last_day")
    return (
        split_df.withColumn("last_day", last_train_date)
        .join(compatible_models, is_up_to_date, "left_anti")
        .drop("last_day")
    )


def _forest_depth(forest: Column) -> Column:
    """Compute the maximum tree depth by breadth-first traversal. The node count bounds the number of iterations."""

    def get_children(node: Column) -> Column:
        children = F.array(forest["left_child"][node], forest["right_child"][node])
        return F.when(forest["feature"][node] == LEAF, F.array()).otherwise(children)

    def descend(acc: Column, _: Column) -> Column:
        next_state = F.struct(
            F.flatten(F.transform(acc["level"], get_children)).alias("level"),
            (acc["depth"] + 1).alias("depth"),
        )
        return F.when(F.size(acc["level"]) == 0, acc).otherwise(next_state)

    initial_state = F.struct(forest["roots"].alias("level"), F.lit(-1).alias("depth"))
    return F.aggregate(forest["feature"], initial_state, descend)["depth"]

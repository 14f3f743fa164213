"""Exact similarity search for the pairs that an LSH forest may have missed in its dense regions.

This uses prefix filtering with a positional bound (Xiao, Wang, Lin and Yu, 2008). Shingles are ordered from rare to
common. The overlap of two sets is bounded by the number of shingles either has from their first shared shingle
onward, so that shingle must be among a set's rarest (its prefix). Each prefix shingle also implies a maximum size
for a matching set, stored as ``reach``.

Sets that collide only because they share a passage have enough unique shingles to be pruned immediately. In a cluster
of near-duplicates, members are first compared with the most central one (the hub); sets connected that way need no
further candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.rows import Materializer
from stationcast.runtime import broadcast_if_small

_SIZE_FILTER = "size <= other_reach AND other_size <= reach"


def get_prefix_shingles(
    sets_df: DataFrame, threshold_percent: int, materializer: Materializer
) -> DataFrame:
    """Return (shingle, node, size, reach) for each shared prefix shingle of ``sets_df`` (node, shingles)."""
    shingles_df = sets_df.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles_df = materializer(
        shingles_df.groupBy("shingle").count().filter("count > 1")
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), F.desc("shingle"))
    )
    return materializer(
        shingles_df.join(broadcast_if_small(shared_shingles_df), "shingle")
        .withColumn("overlap", max_overlap.cast("long"))
        .filter(
            100 * F.col("overlap") >= threshold_percent * F.col("size").cast("long")
        )
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"{100 + threshold_percent} * overlap DIV {threshold_percent} - size AS reach",
        )
    )


def generate_hub_pairs(prefixes_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Pair (a, b) each set with the hub of each of its prefix shingles: the set with the largest ``reach``."""
    hub = F.max(F.struct("reach", "size", "node")).alias("centre")
    hubs_df = prefixes_df.groupBy("shingle").agg(hub).select("shingle", "centre.*")
    hubs_df = broadcast_if_small(
        materializer(hubs_df.toDF("shingle", "other_reach", "other_size", "other"))
    )
    pairs_df = prefixes_df.join(hubs_df, "shingle").filter(
        f"node != other AND {_SIZE_FILTER}"
    )
    return pairs_df.selectExpr("node AS a", "other AS b")


def generate_cross_component_pairs(
    prefixes_df: DataFrame, components_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return every candidate pair (a, b) that could still merge two components of ``components_df`` (node, root).

    For each shingle, only sets outside its largest component probe for matches, and only among sizes that pass the
    size filter. Pairs within one large cluster are therefore never generated, not even as intermediate rows.
    """
    labelled_df = prefixes_df.join(
        broadcast_if_small(components_df), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    counts_by_shingle = (
        labelled_df.groupBy("shingle", "root").count().groupBy("shingle")
    )
    largest_df = counts_by_shingle.agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("components"),
    )
    multi_component_df = materializer(
        labelled_df.join(
            broadcast_if_small(materializer(largest_df.filter("components > 1"))),
            "shingle",
        )
    )

    candidates_df = multi_component_df.selectExpr(
        "shingle",
        "node AS other",
        "root AS other_root",
        "size AS other_size",
        "reach AS other_reach",
    )
    sizes_df = materializer(
        candidates_df.groupBy("shingle", "other_size").agg(
            F.max("other_reach").alias("other_reach")
        )
    )
    probes_df = (
        multi_component_df.filter("root != largest")
        .join(broadcast_if_small(sizes_df), "shingle")
        .filter(_SIZE_FILTER)
    )
    pairs_df = candidates_df.join(
        broadcast_if_small(materializer(probes_df.drop("other_reach"))),
        ["shingle", "other_size"],
    )
    pairs_df = pairs_df.filter(
        f"(other_root = largest OR other_root < root) AND {_SIZE_FILTER}"
    )
    return pairs_df.selectExpr("other AS a", "node AS b").distinct()

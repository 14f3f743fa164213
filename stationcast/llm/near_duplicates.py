"""Near-duplicate detection: LSH forest candidates, verification on full shingle sets, then connected components."""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm import crowds
from stationcast.llm.components import connected_components
from stationcast.llm.lsh_forest import LSHForest
from stationcast.llm.rows import Materializer, pack_rows, row_key, unpack_rows
from stationcast.llm.words import WHITESPACE_LOWER_RULE, TokenizedBatch, make_text_udf
from stationcast.runtime import broadcast_if_small, materialize, working_tables

SHINGLE_WORDS = 5
DEFAULT_FOREST = LSHForest()

_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    forest: LSHForest = DEFAULT_FOREST,
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (doc_id, text).

    Text is split on ASCII whitespace, with A-Z lower-cased. Its shingle set holds the 64-bit hashes of its distinct
    n-grams of ``shingle_words`` words; a shorter text is a single shingle. Two documents are linked if the Jaccard
    similarity of their full sets meets the forest's threshold. ``component_id`` is the smallest doc_id in the
    connected component, and the document with that ID is ``kept``.

    Null text or text without words has no shingles and is never linked. A null doc_id sorts last, so ``component_id``
    is null only if every ID in the component is null. Rows that share a doc_id are each grouped by their own text, and
    duplicate rows get identical results. Empty input gives empty output.
    """
    return _assign_groups(docs, shingle_words, forest).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    forest: LSHForest = DEFAULT_FOREST,
) -> DataFrame:
    """Keep exactly one unchanged row per ``near_duplicate_groups`` group, even if its smallest ID is duplicated."""
    key_counts = (
        _assign_groups(docs, shingle_words, forest)
        .groupBy("key", F.expr("key = first").alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").select("key", "stays")
    )
    rows = pack_rows(docs, key=row_key(docs))
    unique_rows = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    duplicate_rows = rows.join(
        broadcast_if_small(duplicate_keys.filter("stays")), "key", "left_semi"
    )
    deduplicated = duplicate_rows.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unpack_rows(unique_rows.unionByName(deduplicated))


def _assign_groups(docs: DataFrame, shingle_words: int, forest: LSHForest) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and group's ``first`` key. Equal sets share one graph node."""
    sketch_udf = make_text_udf(
        functools.partial(_compute_sketches, shingle_words, forest),
        "struct<size: bigint, digest: binary, signature: binary>",
    )
    texts = docs.select(row_key(docs).alias("key"), "text")
    with working_tables(docs.sparkSession) as materializer:
        sketches = materializer(
            texts.select("key", sketch_udf("text").alias("sketch")).select(
                "key", "sketch.*"
            )
        )
        nodes = materializer(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("key").alias("key"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in ("size", "signature")),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates = materializer(forest.neighbours(nodes))
        sets = materializer(
            _load_shingle_sets(
                texts,
                _filter_by_nodes(nodes, _pair_endpoints(candidates), materializer),
                shingle_words,
                materializer,
            )
        )
        components = broadcast_if_small(
            _find_components(candidates, sets, forest.percent, materializer)
        )

        members = nodes.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        groups = members.groupBy("root").agg(
            F.min("key").alias("first"), F.sum("copies").alias("rows")
        )
        duplicate_groups = materializer(groups.filter("rows > 1"))
        labels = materializer(
            members.join(broadcast_if_small(duplicate_groups), "root").select(
                "digest", "first"
            )
        )
        labelled = sketches.join(broadcast_if_small(labels), "digest", "left")
        return materialize(
            labelled.select("key", "size", F.coalesce("first", "key").alias("first"))
        )


def _find_components(
    candidates: DataFrame, sets: DataFrame, percent: int, materializer: Materializer
) -> DataFrame:
    """Build components by verifying the likeliest pairs, then any pairs of crowded sets that could merge two."""
    crowded_nodes = broadcast_if_small(
        candidates.filter("a = b").select(F.col("a").alias("node"))
    )
    prefix_shingles = crowds.get_prefix_shingles(
        sets.join(crowded_nodes, "node", "left_semi"), percent, materializer
    )
    likely_pairs = _prune_candidate_pairs(
        candidates.filter("a < b"), crowded_nodes
    ).union(crowds.generate_hub_pairs(prefix_shingles, materializer))
    likely_pairs = materializer(
        likely_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    components = connected_components(
        _verify_pairs(likely_pairs, sets, sets, percent), materializer
    )

    remaining_pairs = materializer(
        crowds.generate_cross_component_pairs(prefix_shingles, components, materializer)
    )
    if remaining_pairs.isEmpty():
        return components
    # A few sets on the b side appear in many pairs each, so broadcast them instead of shuffling them once per pair.
    left_sets, right_sets = (
        _filter_by_nodes(sets, remaining_pairs.select(side), materializer)
        for side in "ab"
    )
    edges = _verify_pairs(
        remaining_pairs, left_sets, broadcast_if_small(right_sets), percent
    )
    return connected_components(edges.union(components), materializer)


def _prune_candidate_pairs(pairs: DataFrame, crowded_nodes: DataFrame) -> DataFrame:
    """Among pairs of two crowded sets, keep only each set's closest (``crowds`` covers the rest). Keep all others."""
    for side in "ab":
        pairs = pairs.join(
            crowded_nodes.select(
                F.col("node").alias(side), F.lit(True).alias(f"{side}_crowded")
            ),
            side,
            "left",
        )
    both_crowded = F.coalesce(F.col("a_crowded") & F.col("b_crowded"), F.lit(False))
    pairs_by_node = (
        pairs.filter(both_crowded)
        .withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
    )
    closest_pairs = pairs_by_node.agg(
        F.max(F.struct("closeness", "a", "b")).alias("pair")
    ).select("pair.a", "pair.b")
    return pairs.filter(~both_crowded).select("a", "b").union(closest_pairs)


def _verify_pairs(
    pairs: DataFrame, left_sets: DataFrame, right_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs whose full shingle sets have a Jaccard similarity of at least ``percent`` / 100."""
    with_sets = pairs.join(left_sets.toDF("a", "ours"), "a").join(
        right_sets.toDF("b", "theirs"), "b"
    )
    intersection_size = F.size(F.array_intersect("ours", "theirs")).cast("long")
    is_similar = (100 + percent) * intersection_size >= percent * (
        F.size("ours").cast("long") + F.size("theirs")
    )
    return with_sets.filter(is_similar).select("a", "b")


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, materializer: Materializer
) -> DataFrame:
    """Return (node, shingles) for ``nodes``, computed from one representative text per node."""
    shingle_udf = make_text_udf(
        functools.partial(_shingle_lists, shingle_words), "array<bigint>"
    )
    node_texts = texts.join(
        broadcast_if_small(materializer(nodes.select("key", "node"))), "key"
    ).select("node", "text")
    return node_texts.dropDuplicates(["node"]).select(
        "node", shingle_udf("text").alias("shingles")
    )


def _filter_by_nodes(
    df: DataFrame, nodes: DataFrame, materializer: Materializer
) -> DataFrame:
    return df.join(
        broadcast_if_small(materializer(nodes.toDF("node").distinct())),
        "node",
        "left_semi",
    )


def _pair_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")))


def _shingle_sets(shingle_words: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle sets of ``texts`` as one flat array, and the offsets of their boundaries."""
    words = TokenizedBatch(texts, WHITESPACE_LOWER_RULE)
    is_start = (words.remaining >= shingle_words) | (words.position == 0)
    shingles = words.grams(shingle_words)[is_start]
    text_ids = words.owner[is_start]
    boundary_ids = np.arange(len(texts) + 1)
    for text_shingles in np.split(shingles, np.searchsorted(text_ids, boundary_ids)):
        text_shingles.sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_distinct], np.searchsorted(text_ids[is_distinct], boundary_ids)


def _shingle_lists(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = _shingle_sets(shingle_words, texts)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64))


def _compute_sketches(
    shingle_words: int, forest: LSHForest, texts: pa.Array
) -> pa.Array:
    shingles, offsets = _shingle_sets(shingle_words, texts)
    signatures = iter(forest.signatures(shingles, offsets[:-1][np.diff(offsets) > 0]))
    sketches = [
        (
            len(hashes),
            hashlib.sha256(hashes).digest()[:16],
            next(signatures).tobytes() if len(hashes) else None,
        )
        for hashes in np.split(shingles, offsets[1:])[:-1]
    ]
    return pa.array(sketches, _SKETCH_TYPE)

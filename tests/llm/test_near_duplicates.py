"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from stationcast import runtime
from stationcast.llm import components, crowds, queries, queries_sql
from stationcast.llm.lsh_forest import LSHForest
from stationcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from stationcast.runtime import materialize
from tests.llm.support import (
    assert_matches_sql,
    generate_text,
    texts,
    add_extra_columns,
    generate_words,
)
from tests.support import create_df, collect_sorted_rows


def get_shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def find_similar_pairs(shingle_sets):
    pairs = itertools.combinations(shingle_sets, 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(words, n_edits, rng):
    edited = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + 1] = rng.choice(
            [[], ["the"], [f"w{rng.random()}"]]
        )
    return edited


def build_edge_case_corpus():
    """Build a corpus of hard cases for near-duplicate detection.

    It contains a dense cluster of edited copies without their original, a long chain of overlapping texts,
    pairs near the similarity threshold, and texts that share a passage.
    """
    rng = random.Random(5)
    cluster = [
        apply_random_edits(generate_words(150, 1), rng.randint(1, 6), rng)
        for _ in range(400)
    ]
    chain = [generate_words(600, 2)[start : start + 100] for start in range(0, 500, 10)]
    pairs = [
        apply_random_edits(generate_words(90, seed), n_edits, rng)
        for seed in range(10, 70)
        for n_edits in (0, 2)
    ]
    shared_passage_docs = [
        generate_words(60, 3) + generate_words(rng.randint(1, 40), seed)
        for seed in range(100, 250)
    ]
    corpus = cluster + chain + pairs + shared_passage_docs + cluster[:20]
    rng.shuffle(corpus)
    return {doc_id: " ".join(words) for doc_id, words in enumerate(corpus)}


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, 0])
def test_groups_match_brute_force_for_dense_clusters_chains_and_borderline_pairs(
    monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    corpus = build_edge_case_corpus()
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in corpus.items()}
    labels = find_connected_components(shingle_sets, find_similar_pairs(shingle_sets))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in corpus
    ]
    assert collect_sorted_rows(near_duplicate_groups(texts(corpus.items()))) == expected


def test_prefix_filter_candidates_include_all_similar_pairs():
    shingle_sets = {
        doc_id: get_shingles(text)
        for doc_id, text in build_edge_case_corpus().items()
        if doc_id < 300
    }
    shingle_ids = {
        shingle: shingle_id
        for shingle_id, shingle in enumerate(set().union(*shingle_sets.values()))
    }
    rows = [
        (node, [shingle_ids[shingle] for shingle in shingles])
        for node, shingles in shingle_sets.items()
    ]
    prefix_shingles = crowds.get_prefix_shingles(
        create_df("node BIGINT, shingles ARRAY<BIGINT>", rows), 80, materialize
    )
    candidates = collect_sorted_rows(
        crowds.generate_cross_component_pairs(
            prefix_shingles, create_df("node BIGINT, root BIGINT", []), materialize
        )
    )
    assert set(find_similar_pairs(shingle_sets)) <= {
        tuple(sorted(pair)) for pair in candidates
    }


def test_handles_edge_case_rows():
    long_text = generate_text(150_000, 1)
    base_words = generate_words(14, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO"),
        (6, "one two three"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, long_text),
        (10, f"{long_text} end"),
        (None, "one two"),
        (None, "alone"),
        (4, "One two"),
        (4, "ONE two"),
    ]
    rows += [
        (11, " ".join(base_words)),
        (12, " ".join(base_words[:-2])),
        (13, " ".join(base_words[3:])),
        (5, "another text"),
    ]
    docs = add_extra_columns(texts(rows), "kept", "size", "node", "stays")
    assert collect_sorted_rows(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        *[
            (None, None, True),
            (None, 4, False),
            (1, 1, True),
            (2, 2, True),
            (3, 3, True),
            *[(4, 4, True)] * 3,
        ],
        *[
            (5, 4, False),
            (5, 5, True),
            (6, 6, True),
            (7, 7, True),
            (8, 8, True),
            (9, 9, True),
            (10, 9, False),
        ],
        *[(11, 11, True), (12, 11, False), (13, 13, True)],
    ]
    deduplicated_df = drop_near_duplicates(docs.union(docs.filter("doc_id = 4")))
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 13)
    ]


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(texts([])).count() == 0


def test_query_matches_reference_sql(sample_dir):
    assert_matches_sql(
        queries.near_duplicate_components,
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
        sample_dir,
    )


def test_signature_positions_match_independently_at_jaccard_rate():
    shingle_hashes = np.random.default_rng(0).integers(
        2**64, size=(2000, 100), dtype=np.uint64
    )
    offsets = np.arange(2000) * 90
    first, second = (
        LSHForest().signatures(subset.ravel(), offsets)
        for subset in (shingle_hashes[:, :90], shingle_hashes[:, 10:])
    )
    match_rates = (first == second).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rates.var() == pytest.approx(0.8 * 0.2 / first.shape[1], rel=0.15)


def test_limits_candidates_in_large_buckets_and_emits_all_pairs_in_small_buckets():
    forest, rng = LSHForest(), random.Random(0)
    common_signature, rare_signature = (
        rng.randbytes(2 * forest.trees * forest.min_depth) for _ in range(2)
    )
    rows = [
        (node, 10, common_signature if node >= 5 else rare_signature)
        for node in range(1005)
    ]
    pairs = set(
        collect_sorted_rows(
            forest.neighbours(
                create_df("node BIGINT, size BIGINT, signature BINARY", rows)
            ),
            "a",
            "b",
        )
    )
    assert {(node, node) for node in range(5, 1005)} | set(
        itertools.combinations(range(5), 2)
    ) <= pairs
    assert len(pairs) < 3_000


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 900)),
        (1000, 1001),
        (1001, 1000),
        (5, 5),
    ]

    def materialize_and_repartition(df):
        return materialize(df.repartition(4)).repartition(4)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_sorted_rows(
            components.connected_components(
                create_df("a BIGINT, b BIGINT", edges).repartition(4),
                materialize_and_repartition,
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in labels.items() if node != root
    )

"""Test the vectorized tree routines against brute force, comparing each split with every candidate split."""

import tracemalloc

import numpy as np
import pytest

from stationcast.forests import trees as routines
from stationcast.forests.trees import LEAF, Trees, grow_trees, deduplicate_leaves, walk

pytestmark = pytest.mark.filterwarnings("ignore::RuntimeWarning")


def make_sample_datasets() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=(70, 5))
    discrete = rng.integers(3, size=(70, 4)) * 1.0
    large = rng.normal(size=(1_100, 2))
    adjacent_doubles = 1 + np.arange(20)[:, None] * np.finfo(float).eps
    return {
        "smooth": (continuous, 9 * continuous[:, 0] + rng.normal(size=70)),
        "many ties": (discrete, rng.integers(4, size=70) * 1.0),
        "outlier": (continuous, np.append(rng.normal(size=69), 1e6)),
        "huge offset": (continuous, 1e9 + continuous[:, 1]),
        "exclusive or": (discrete % 2, (discrete[:, 0] + discrete[:, 1]) % 2),
        "constant label": (continuous, np.full(70, 0.1)),
        "constant features": (np.ones((20, 3)), rng.normal(size=20)),
        "adjacent doubles": (adjacent_doubles, rng.normal(size=20)),
        "infinite feature": (
            np.array([[-np.inf], [0.0], [1.0], [np.inf]] * 3),
            np.tile([1.0, 2, 3, 4], 3),
        ),
        "one row": (continuous[:1], np.array([5.0])),
        "wide keys": (large, large[:, 0] + rng.normal(size=1_100)),
    }


def bootstrap(num_trees: int, num_rows: int) -> np.ndarray:
    return np.random.default_rng(1).multinomial(
        num_rows, np.full(num_rows, 1 / num_rows), num_trees
    )


def fit_trees(
    inputs: np.ndarray, labels: np.ndarray, num_trees: int, **hyperparams
) -> tuple[Trees, np.ndarray]:
    return grow_trees(
        inputs,
        labels,
        bootstrap(num_trees, len(labels)),
        np.random.default_rng(1),
        **hyperparams,
    )


def compute_squared_error(labels: np.ndarray) -> float:
    return float(np.var(labels - labels[0]) * len(labels))


def compute_split_gain(labels: np.ndarray, left_mask: np.ndarray) -> float:
    return (
        compute_squared_error(labels)
        - compute_squared_error(labels[left_mask])
        - compute_squared_error(labels[~left_mask])
    )


def assert_valid_subtree(
    trees: Trees, node: int, inputs: np.ndarray, labels: np.ndarray, gains: np.ndarray
) -> None:
    """Assert that each node in the subtree is either an optimal split of its rows or a leaf that cannot be split."""
    candidate_gains = [
        compute_split_gain(labels, column <= value)
        for column in inputs.T
        for value in np.unique(column)[:-1]
    ]
    if trees.feature[node] == LEAF:
        assert not candidate_gains or np.ptp(labels) == 0
        assert trees.value[node] == pytest.approx(labels.mean(), rel=1e-12)
        return
    left_mask = inputs[:, trees.feature[node]] <= trees.threshold[node]
    assert 0 < left_mask.sum() < len(left_mask)
    assert compute_split_gain(labels, left_mask) >= max(
        candidate_gains
    ) - 1e-12 * compute_squared_error(labels)
    gains[trees.feature[node]] += compute_split_gain(labels, left_mask)
    assert_valid_subtree(
        trees, trees.left_child[node], inputs[left_mask], labels[left_mask], gains
    )
    assert_valid_subtree(
        trees, trees.right_child[node], inputs[~left_mask], labels[~left_mask], gains
    )


def assert_valid_trees(
    inputs: np.ndarray, labels: np.ndarray, bootstrap_counts: np.ndarray
) -> None:
    trees, gains = grow_trees(
        inputs, labels, bootstrap_counts, np.random.default_rng(1)
    )
    expected_gains = np.zeros_like(gains)
    for root, counts in zip(trees.roots, bootstrap_counts, strict=True):
        assert_valid_subtree(
            trees,
            root,
            inputs.repeat(counts, axis=0),
            labels.repeat(counts),
            expected_gains,
        )
    assert gains == pytest.approx(expected_gains, rel=1e-9, abs=1e-4)


@pytest.mark.parametrize("sample", make_sample_datasets())
def test_trees_are_fully_grown_with_optimal_splits(sample):
    inputs, labels = make_sample_datasets()[sample]
    assert_valid_trees(inputs, labels, bootstrap(1 + 1_000 // len(labels), len(labels)))


def test_splits_are_optimal_when_growing_many_trees_at_once():
    inputs, labels = make_sample_datasets()["smooth"]
    assert_valid_trees(inputs[:14], labels[:14], bootstrap(400, 14))


def test_splits_are_optimal_with_highly_skewed_sample_weights():
    inputs, labels = make_sample_datasets()["smooth"]
    assert_valid_trees(
        inputs[:20], labels[:20], bootstrap(2, 20) + 50_000 * np.eye(2, 20, dtype=int)
    )


@pytest.mark.parametrize("sample", ["smooth", "many ties"])
@pytest.mark.parametrize("feature_share", [1.0, 0.4])
def test_tree_predictions_are_independent_of_block_size(sample, feature_share):
    inputs, labels = make_sample_datasets()[sample]
    test_inputs = np.random.default_rng(2).normal(1, 1, (200, inputs.shape[1]))

    def fit_predict(block_size):
        def fit_predict_block(first_tree):
            bootstrap_counts = routines.draw_bootstrap_counts(
                np.ones(len(labels), int),
                42,
                range(first_tree, first_tree + block_size),
            )
            return walk(
                grow_trees(
                    inputs,
                    labels,
                    bootstrap_counts,
                    np.random.default_rng(42),
                    2,
                    feature_share,
                    first_tree,
                )[0],
                test_inputs,
            )

        return np.hstack(
            [fit_predict_block(first_tree) for first_tree in range(0, 60, block_size)]
        ).tolist()

    assert fit_predict(1) == fit_predict(12) == fit_predict(60)


@pytest.mark.parametrize(("min_split_rows", "feature_share"), [(2, 1.0), (5, 0.6)])
def test_batched_training_matches_individual_training(min_split_rows, feature_share):
    samples = [
        routines.TrainingSample(
            inputs[:, [0, -1]], labels, bootstrap(20, len(labels)), first_tree
        )
        for first_tree, (inputs, labels) in enumerate(make_sample_datasets().values())
    ]
    batched_results = routines.grow_trees_batched(
        samples, np.random.default_rng(1), min_split_rows, feature_share
    )
    for sample, (trees, gains) in zip(samples, batched_results, strict=True):
        expected_trees, expected_gains = grow_trees(
            *sample[:3],
            np.random.default_rng(1),
            min_split_rows,
            feature_share,
            sample.first_tree,
        )
        assert [column.tolist() for column in (*trees, gains)] == [
            column.tolist() for column in (*expected_trees, expected_gains)
        ]


def test_peak_memory_does_not_scale_with_trees_times_features():
    inputs = np.random.default_rng(0).normal(size=(40, 100))
    bootstrap_counts = bootstrap(1_500, 40)
    tracemalloc.start()
    try:
        grow_trees(inputs, inputs[:, 0], bootstrap_counts, np.random.default_rng(1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * 2**20


def test_identical_features_get_similar_importance():
    inputs, labels = make_sample_datasets()["smooth"]
    _, gains = fit_trees(inputs[:, [0, 0, 0]], labels, 600)
    assert gains / gains.sum() == pytest.approx([1 / 3] * 3, abs=0.06)


def test_hyperparameters_control_tree_size_and_feature_diversity():
    inputs, labels = make_sample_datasets()["smooth"]
    full_trees, full_gains = fit_trees(inputs, labels, 50)
    small_trees, _ = fit_trees(inputs, labels, 50, min_split_rows=10)
    _, subsampled_gains = fit_trees(inputs, labels, 50, feature_share=0.3)
    assert len(small_trees.feature) < len(full_trees.feature) / 3
    assert subsampled_gains[1:].sum() > 3 * full_gains[1:].sum()


def test_deduplicate_leaves_halves_node_count_and_preserves_predictions():
    inputs, labels = make_sample_datasets()["smooth"]
    trees, _ = fit_trees(inputs[:50], labels[:50], 100)
    assert len(deduplicate_leaves(trees).feature) < 0.55 * len(trees.feature)
    assert (walk(deduplicate_leaves(trees), inputs) == walk(trees, inputs)).all()


def test_walk_matches_naive_tree_traversal():
    inputs, labels = make_sample_datasets()["many ties"]
    trees, _ = fit_trees(inputs, labels, 7)
    test_inputs = np.random.default_rng(2).integers(-1, 6, size=(40, 4)) / 2

    def find_leaf_value(node, row):
        while trees.feature[node] != LEAF:
            node = (
                trees.left_child
                if row[trees.feature[node]] <= trees.threshold[node]
                else trees.right_child
            )[node]
        return trees.value[node]

    assert walk(trees, test_inputs).tolist() == [
        [find_leaf_value(root, row) for root in trees.roots] for row in test_inputs
    ]


def test_exact_gain_is_computed_only_for_candidate_best_features(monkeypatch):
    column_counts = []
    original_rate = routines._SortedSplits._rate

    def rate_spy(splits, keys, node):
        column_counts.append(keys.shape[1])
        return original_rate(splits, keys, node)

    monkeypatch.setattr(routines._SortedSplits, "_rate", rate_spy)
    inputs = np.random.default_rng(0).normal(size=(200, 16))
    trees, _ = fit_trees(inputs, inputs[:, 0] + inputs[:, 1], 20, min_split_rows=20)
    assert sum(column_counts) < 2 * (trees.feature != LEAF).sum()


@pytest.mark.parametrize("weight", [1, 100, 1_000])
def test_splits_are_optimal_when_gains_differ_below_estimate_precision(weight):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(30, 12))
    labels = rng.integers(2, size=30) + 1e-9 * rng.normal(size=30)
    assert_valid_trees(inputs, labels, weight * (bootstrap(6, 30) > 0))


def test_small_nodes_are_sorted_only_by_best_feature(monkeypatch):
    column_counts = []
    original_sort = routines._sorted_down

    def sort_spy(keys):
        column_counts.append(keys.shape[1])
        return original_sort(keys)

    monkeypatch.setattr(routines, "_sorted_down", sort_spy)
    inputs, labels = make_sample_datasets()["smooth"]
    trees, _ = fit_trees(inputs[:7], labels[:7], 50)
    assert sum(column_counts) == (trees.feature != LEAF).sum()

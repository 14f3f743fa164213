"""The array routines that tasks run: grow a block of bootstrap trees, and walk rows down trees.

Trees are flat node arrays, as in the ``forest`` column of the model table. The method is Breiman's
("Random Forests", 2001) with squared error as the split criterion.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1

# One step splits the largest open node together with all that have more than this share of its rows.
SIMILAR_SIZE = 0.88

# So many feature values are sorted at a time, and so many cuts rated. Arrays of these sizes stay in the processor's
# cache and are reused by the allocator, where larger ones would be fetched from the system anew for every step.
VALUES_PER_SORT = 800_000
COLUMNS_PER_SORT = 48_000
CUTS_PER_RATING = 32_000

# Cuts are first estimated in 32 bits, if their node's weight takes no more than so many of them.
WEIGHT_BITS = 12

# Up to so many rows, the ways to part a node in two are few enough to be the bits of one integer.
FEW_ROWS = 7

# Far below any rating of a cut that removes some error, and too small to change one.
_HAIR = 1e-60

# Each tree has its own stretch of the generator's cycle: this odd step is 2**128 over the golden ratio.
_STREAM_LENGTH = 0x9E3779B97F4A7C15F39CC0605CEDC835


class Trees(NamedTuple):
    """``roots`` holds each tree's first node; the other arrays have one entry per node."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    value: np.ndarray


class TrainingSample(NamedTuple):
    """What a block of trees grows from: a bootstrap sample per tree in ``times_drawn``, shaped (trees, rows).

    ``labels`` has one value per row, or one per tree and row. The trees are numbered from ``first_tree``.
    """

    inputs: np.ndarray
    labels: np.ndarray
    times_drawn: np.ndarray
    first_tree: int = 0


def walk(trees: Trees, inputs: np.ndarray) -> np.ndarray:
    """The leaf value that each tree gives each row, shaped (rows, trees)."""
    rows, width = inputs.shape
    row_start, node = np.divmod(np.arange(rows * len(trees.roots)), len(trees.roots))
    row_start = row_start * width
    node = trees.roots[node].astype(np.intp)
    (moving,) = (trees.feature[node] != LEAF).nonzero()
    while moving.size:
        at = node[moving]
        goes_left = (
            inputs.take(row_start[moving] + trees.feature[at]) <= trees.threshold[at]
        )
        node[moving] = at = np.where(
            goes_left, trees.left_child[at], trees.right_child[at]
        )
        moving = moving[trees.feature.take(at) != LEAF]
    return trees.value[node].reshape(rows, len(trees.roots))


def draw_bootstrap_counts(
    copies: np.ndarray, seed: int, tree_numbers: range
) -> np.ndarray:
    """How often each of these trees draws each row. A tree's draws follow from the seed and its own number alone."""
    bits = np.random.PCG64DXSM(seed)
    rng = np.random.Generator(bits)
    draws = int(copies.sum())
    chances = copies / copies.sum()
    times_drawn = np.empty((len(tree_numbers), len(copies)), np.int64)
    for place, number in enumerate(tree_numbers):
        bits.state = _initial_rng_state(seed, number)
        times_drawn[place] = rng.multinomial(draws, chances)
    return times_drawn


def grow_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    times_drawn: np.ndarray,
    rng: np.random.Generator,
    min_split_rows: int = 2,
    feature_share: float = 1.0,
    first_tree: int = 0,
) -> tuple[Trees, np.ndarray]:
    """``grow_together`` for a single ``Sample``."""
    return next(
        grow_trees_batched(
            [TrainingSample(inputs, labels, times_drawn, first_tree)],
            rng,
            min_split_rows,
            feature_share,
        )
    )


def grow_trees_batched(
    samples: Sequence[TrainingSample],
    rng: np.random.Generator,
    min_split_rows: int = 2,
    feature_share: float = 1.0,
) -> Iterator[tuple[Trees, np.ndarray]]:
    """For each of these equally wide samples, its trees and the squared error that each feature's splits removed.

    Nodes of similar size, whichever tree and sample they are in, are split together, so Python's steps are shared by
    all. A tree depends on its sample, its number and ``rng``, never on the trees beside it.
    """
    growth = _TreeBuilder(samples, rng, feature_share)
    width = samples[0].inputs.shape[1]
    while (largest := int(growth.size_at.max())) >= min_split_rows:
        (starts,) = (
            growth.size_at > max(int(SIMILAR_SIZE * largest), min_split_rows - 1)
        ).nonzero()
        nodes = max(min(VALUES_PER_SORT // largest, COLUMNS_PER_SORT) // width, 1)
        for some in np.array_split(starts, -(-len(starts) // nodes)):
            growth.split(some)
    return itertools.starmap(growth.trees, enumerate(samples))


def deduplicate_leaves(trees: Trees) -> Trees:
    """The same trees with a single node for all leaves of one value, which halves a fully grown forest."""
    splits = np.flatnonzero(trees.feature != LEAF)
    leaves = np.flatnonzero(trees.feature == LEAF)
    values, value_number = np.unique(trees.value[leaves], return_inverse=True)
    # The extra last entry maps the missing child of a leaf to itself.
    new = np.full(len(trees.feature) + 1, LEAF, np.int32)
    new[splits], new[leaves] = np.arange(len(splits)), len(splits) + value_number
    old = np.empty(len(splits) + len(values), np.intp)
    old[new[:-1]] = np.arange(len(trees.feature))
    feature, threshold, left_child, right_child, value = (
        column[old] for column in trees[1:]
    )
    return Trees(
        new[trees.roots], feature, threshold, new[left_child], new[right_child], value
    )


class _TreeBuilder:
    """Growing trees. The distinct rows that each tree drew, with their weights and labels, fill one array of slots.

    Every node owns a run of slots, and a split is recorded at the first slot right of its cut. One more slot at the end
    holds a row without weight that ranks last in every feature; it pads nodes of different sizes to one dense array.
    """

    def __init__(
        self,
        samples: Sequence[TrainingSample],
        rng: np.random.Generator,
        feature_share: float,
    ):
        lengths = [len(sample.inputs) for sample in samples]
        draws = list(
            map(
                _flatten_bootstrap_draws,
                samples,
                itertools.accumulate(lengths, initial=0),
            )
        )
        rows, weights, labels, luck_at, sizes = zip(*draws)
        self._row, self._weight, self._label = (
            np.concatenate([*parts, [0]]) for parts in (rows, weights, labels)
        )
        self._row[-1], self._longest, self._padding = (
            sum(lengths),
            max(lengths),
            len(self._row) - 1,
        )
        self._draw_at = np.arange(len(self._row))
        self._bounds = [0, *itertools.accumulate(map(len, rows))]

        self._inputs = np.concatenate([sample.inputs for sample in samples])
        self._width = self._inputs.shape[1]
        ranks = [
            *(_ranks(sample.inputs) for sample in samples),
            np.full(self._width, self._longest),
        ]
        self._ranks = np.ascontiguousarray(
            np.vstack(ranks), np.min_scalar_type(self._longest)
        )

        # A node takes the row of ``luck`` that its tree's number, its place in that tree and its size point to.
        self._luck = _FeaturePermutations(rng, self._width, feature_share)
        self._luck_at = np.concatenate(luck_at)

        # At the first slot of a node: its size for as long as it waits to be split, and its entry in ``_child``.
        # A split has the entries 2 * slot and 2 * slot + 1. No split is at a tree's first slot, so the root has that.
        sizes = np.concatenate(sizes)
        self._roots = sizes.cumsum() - sizes
        self.size_at, self._entry_at = np.zeros(
            self._padding, self._ranks.dtype
        ), np.full(self._padding, -1, np.int32)
        self.size_at[self._roots], self._entry_at[self._roots] = sizes, 2 * self._roots
        self._feature, self._child = np.full(self._padding, LEAF, np.int32), np.zeros(
            2 * self._padding, np.int32
        )
        self._threshold, self._gain = np.empty((2, self._padding))

    def split(self, starts: np.ndarray) -> None:
        """Sort the slots of the nodes that start here by each one's best feature, and cut those that can be cut."""
        sizes = self.size_at.take(starts).astype(np.intp)
        place = np.arange(sizes.max())[:, None]
        slots, shortest = starts + place, sizes.min()
        slots[shortest:][place[shortest:] >= sizes] = self._padding
        draws = self._draw_at.take(slots)
        rows = self._row.take(draws)
        weights = self._weight.take(draws)
        residuals, step = _residuals(self._label.take(draws), weights, sizes)

        cuts = (_BitmaskSplits if len(rows) <= FEW_ROWS else _SortedSplits)(
            self._ranks.take(rows, axis=0), residuals, weights
        )
        on = self._luck.best_feature(cuts, self._luck_at.take(starts) + sizes)
        in_order, left_sizes, rating = cuts.best_on(on)
        self._draw_at[slots], self.size_at[starts] = draws.take(in_order), 0
        gain = rating * weights.sum(axis=0) * step**2

        (node,) = (rating > 0).nonzero()
        above = left_sizes.take(node) * len(starts) + node
        beside = rows.take(in_order.take([above - len(starts), above]))
        starts, sizes, left_sizes, on, gain = (
            column.take(node) for column in (starts, sizes, left_sizes, on, gain)
        )
        at = starts + left_sizes
        self._feature[at], self._gain[at] = on, gain
        self._threshold[at] = _split_thresholds(
            *self._inputs.take(beside * self._width + on)
        )
        self._child[self._entry_at.take(starts).astype(np.intp)] = at
        self.size_at[starts], self._entry_at[starts] = left_sizes, 2 * at
        self.size_at[at], self._entry_at[at] = sizes - left_sizes, 2 * at + 1

    def trees(self, number: int, sample: TrainingSample) -> tuple[Trees, np.ndarray]:
        """The grown trees of one sample, with their splits first and then their leaves, and each feature's gain."""
        own = slice(*self._bounds[number : number + 2])
        splits = np.flatnonzero(self._feature[own] != LEAF)
        leaves = np.flatnonzero(self._entry_at[own] >= 0)
        roots = (
            self._roots[slice(*self._roots.searchsorted([own.start, own.stop]))]
            - own.start
        )

        node_at = np.zeros(own.stop - own.start, np.int32)
        node_at[splits] = np.arange(len(splits))
        child = node_at.take(
            self._child[2 * own.start : 2 * own.stop] - own.start, mode="clip"
        )
        child.put(
            self._entry_at[own].take(leaves) - 2 * own.start,
            len(splits) + np.arange(len(leaves)),
        )

        weights = self._weight.take(self._draw_at[own])
        labels = self._label.take(self._draw_at[own])
        means = np.add.reduceat(weights * labels, leaves) / np.add.reduceat(
            weights, leaves
        )
        limits = sample.labels.min(axis=-1), sample.labels.max(axis=-1)
        if sample.labels.ndim > 1:
            limits = np.repeat(
                limits, np.diff(leaves.searchsorted(roots), append=len(leaves)), axis=1
            )

        feature, left_child, right_child = np.full(
            (3, len(splits) + len(leaves)), LEAF, np.int32
        )
        threshold, value = np.zeros((2, len(feature)))
        inner = slice(len(splits))
        feature[inner], threshold[inner] = self._feature[own].take(
            splits
        ), self._threshold[own].take(splits)
        left_child[inner], right_child[inner] = (
            child.reshape(-1, 2).take(splits, axis=0).T
        )
        value[len(splits) :] = means.clip(*limits)
        gains = np.bincount(
            feature[inner], self._gain[own].take(splits), self._width
        ).astype(float)
        return (
            Trees(child[2 * roots], feature, threshold, left_child, right_child, value),
            gains,
        )


class _SortedSplits:
    """All the ways to cut some nodes. ``ranks`` is shaped (size, nodes, features), and the others (size, nodes)."""

    def __init__(self, ranks: np.ndarray, residuals: np.ndarray, weights: np.ndarray):
        size, self._nodes, self._width = ranks.shape
        self._weights, self._totals = _downcast_weights(weights)
        self._residuals = residuals
        self._hair = _HAIR * residuals.any(axis=0)

        # A sort key holds a value's rank above its row's place in the node, in the narrowest integer that fits both.
        self._places = 1 << (size - 1).bit_length()
        keys = ranks.reshape(size, -1).astype(
            np.min_scalar_type((int(ranks.max()) + 1) * self._places)
        )
        keys *= self._places
        keys |= np.arange(size, dtype=keys.dtype)[:, None]
        self._keys = _sorted_down(keys)

    def best_features(self, offered: np.ndarray | None) -> np.ndarray:
        """Which features tie for the best cut, shaped (features, nodes). One not offered counts only if no other cuts.

        Exact ratings are needed only where the estimates leave a node more than one contender.
        """
        tied = self._contenders(offered)
        (undecided,) = (tied.sum(axis=0, dtype=np.int32) > 1).nonzero()
        if undecided.size:
            feature, place = tied.take(undecided, axis=1).nonzero()
            node = undecided.take(place)
            best = np.zeros((self._width, len(undecided)))
            ratings = self._rate(
                self._keys.take(node * self._width + feature, axis=1), node
            )
            best[feature, place] = functools.reduce(
                np.maximum, (some.max(axis=0) for _, some in ratings), 0
            )
            if offered is not None:
                on_offer = best * offered.take(undecided, axis=1)
                best = np.where(on_offer.max(axis=0) > 0, on_offer, best)
            tied[:, undecided] = best == best.max(axis=0)
        return tied

    def best_on(
        self, features: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For one feature per node: the rows in its order, how many are left of its best cut, and that cut's rating."""
        node = np.arange(self._nodes)
        keys = (
            self._keys.take(node * self._width + features, axis=1)
            if self._width > 1
            else self._keys
        )
        in_order, ratings = zip(*self._rate(keys, node))
        in_order = np.concatenate([*in_order, self._in_order(keys[-1:], node)])
        ratings = np.concatenate(ratings)
        best = ratings.max(axis=0)
        right_sizes = np.arange(len(ratings), 0, -1, dtype=keys.dtype)[:, None]
        return (
            in_order,
            len(keys) - ((ratings == best) * right_sizes).max(axis=0).astype(np.intp),
            best,
        )

    def _contenders(self, offered: np.ndarray | None) -> np.ndarray:
        """All features but those whose estimate is too far below the best for rounding to explain it."""
        weight_bits = int(self._totals.max()).bit_length()
        if weight_bits > WEIGHT_BITS:
            return np.ones((self._width, self._nodes), bool)
        estimates = self._estimates(weight_bits)
        if offered is not None:
            estimates *= offered
        # Each row adds at most half a unit to the error of a sum, and no divisor is under the node's weight less 1.
        error = len(self._keys) / 2 / np.sqrt(self._totals - 1.0)
        return estimates >= (0.999 * estimates.max(axis=0) - 2 * error).astype(
            np.float32
        )

    def _estimates(self, weight_bits: int) -> np.ndarray:
        """The root of each feature's best rating, from residuals in coarser units, shaped (features, nodes).

        A row's residual lies above its weight in one integer, so that one look-up and one running sum serve both.
        """
        scale = 2.0 ** (31 - weight_bits) / np.maximum(
            np.abs(self._residuals).sum(axis=0), 1
        )
        packed = np.rint(self._residuals * scale).astype(np.int32)
        packed[0] -= packed.sum(axis=0, dtype=np.int32)
        packed <<= weight_bits
        packed += self._weights
        packed, keys = packed.T.ravel(), self._keys

        first = np.arange(
            0, len(packed), len(keys), dtype=np.min_scalar_type(len(packed))
        ).repeat(self._width)
        # A cut before padding has a sum of 0, and a little extra weight keeps it from being divided by 0.
        totals = (
            (self._totals + 2.0**-WEIGHT_BITS).astype(np.float32).repeat(self._width)
        )
        best = np.zeros_like(totals)
        before = 0
        rows = max(CUTS_PER_RATING // keys.shape[1], 1)
        for start in range(0, len(keys) - 1, rows):
            some = keys[start : start + rows + 1]
            left = packed.take(
                ((some[:-1] & (self._places - 1)) + first).astype(np.intp), mode="wrap"
            )
            left[0] += before
            _cumsum_in_place(left)
            before = left[-1]
            left_weight = (left & ((1 << weight_bits) - 1)).astype(np.float32)
            left_weight *= totals - left_weight
            left_sum = left >> weight_bits
            left_sum *= ((some[:-1] ^ some[1:]) >= self._places).view(np.uint8)
            ratings = left_sum.astype(np.float32)
            np.square(ratings, out=ratings)
            ratings /= left_weight
            np.maximum(
                best, ratings.max(axis=0) if len(ratings) > 1 else ratings[0], out=best
            )
        return np.sqrt(best).reshape(-1, self._width).T.copy()

    def _in_order(self, keys: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Where each key's row is among the residuals, for columns of keys that belong to these nodes."""
        places = np.multiply(
            keys & (self._places - 1),
            self._nodes,
            dtype=np.promote_types(keys.dtype, np.uint32),
        )
        return places.astype(np.intp) + node

    def _rate(
        self, keys: np.ndarray, node: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Some rows at a time: each row of sorted ``keys`` but the last, and the exact rating of a cut after it."""
        differs = (keys[:-1] ^ keys[1:]) >= self._places
        totals = self._totals.take(node)
        hair = self._hair.take(node)
        sum_before = 0
        weight_before = 0
        rows = max(CUTS_PER_RATING // keys.shape[1], 1)
        for start in range(0, len(differs), rows):
            some = self._in_order(keys[:-1][start : start + rows], node)
            left_sum = self._residuals.take(some, mode="wrap")
            left_weight = self._weights.take(some, mode="wrap")
            if start:
                left_sum[0] += sum_before
                left_weight[0] += weight_before
            _cumsum_in_place(left_sum)
            _cumsum_in_place(left_weight)
            sum_before = left_sum[-1]
            weight_before = left_weight[-1]
            pairs = left_weight * (totals - left_weight)
            pairs *= differs[start : start + rows]
            yield some, _split_gains(left_sum, pairs, hair)


class _BitmaskSplits:
    """``_Cuts`` for nodes of few rows, which many features part alike. Each parting is rated once, without sorting.

    The bits of a parting's number are the rows that it takes away from the node's last row. Number 0 parts nothing.
    """

    def __init__(self, ranks: np.ndarray, residuals: np.ndarray, weights: np.ndarray):
        size, self._nodes, self._width = ranks.shape
        self._ranks = ranks.reshape(size, -1)
        self._residuals = residuals
        self._weights = weights
        self._count = 1 << (size - 1)
        self._one = np.min_scalar_type((1 << self._count) - 1).type(1)

    def best_features(self, offered: np.ndarray | None) -> np.ndarray:
        """As ``_Cuts.best_features``."""
        made, ratings = self._made(), self._rate()
        if offered is not None:
            made *= offered | ~(
                (offered & (made > 1)).any(axis=0) & self._residuals.any(axis=0)
            )
        bits = self._one << np.arange(self._count, dtype=made.dtype)[:, None]
        ratings *= (np.bitwise_or.reduce(made, axis=0) & bits) > 0
        return (
            made & np.bitwise_or.reduce((ratings == ratings.max(axis=0)) * bits, axis=0)
        ) > 0

    def best_on(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``_Cuts.best_on``."""
        ranks = self._ranks.take(
            np.arange(self._nodes) * self._width + features, axis=1
        )
        return _SortedSplits(ranks[:, :, None], self._residuals, self._weights).best_on(
            0
        )

    def _made(self) -> np.ndarray:
        """A bit for each parting that a feature's cuts make, shaped (features, nodes). All make number 0."""
        numbers = np.zeros(self._ranks.shape, np.uint8)
        for row in self._ranks[-2::-1]:
            numbers += numbers
            numbers += (row <= self._ranks).view(np.uint8)
        numbers ^= (self._ranks[-1] <= self._ranks).view(np.uint8) * np.uint8(
            self._count - 1
        )
        return (
            np.bitwise_or.reduce(self._one << numbers, axis=0)
            .reshape(-1, self._width)
            .T.copy()
        )

    def _rate(self) -> np.ndarray:
        """The exact rating of every parting, shaped (partings, nodes)."""
        weights, totals = _downcast_weights(self._weights)
        taken = _subset_sums(weights[:-1])
        return _split_gains(
            _subset_sums(self._residuals[:-1]),
            taken * (totals - taken),
            _HAIR * self._residuals.any(0),
        )


class _FeaturePermutations:
    """Random orders of the features, which settle ties, each with the share of the features that it offers."""

    def __init__(self, rng: np.random.Generator, width: int, feature_share: float):
        luck = rng.random((1021, width))
        self._feature_by_rank = luck.argsort(axis=1)
        self._rank = self._feature_by_rank.argsort(axis=1).astype(
            np.min_scalar_type(width)
        )
        self._offered = luck < feature_share if feature_share < 1 else None

    def best_feature(
        self, cuts: _SortedSplits | _BitmaskSplits, lots: np.ndarray
    ) -> np.ndarray:
        """Per node, the luckiest of its equally best features."""
        lots = lots - lots // len(self._rank) * len(self._rank)
        ranks = self._rank.take(lots, axis=0).T.copy()
        ranks *= cuts.best_features(
            None if self._offered is None else self._offered.take(lots, axis=0).T.copy()
        )
        return self._feature_by_rank.take(lots * len(ranks) + ranks.max(axis=0))


def _downcast_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weights and each node's total, in the narrowest type that holds the product of a cut's two sides."""
    totals = weights.sum(axis=0)
    exact = next(
        (
            kind
            for kind in (np.int16, np.int32)
            if totals.max() ** 2 / 4 <= np.iinfo(kind).max
        ),
        float,
    )
    return weights.astype(exact), totals.astype(exact)


def _subset_sums(terms: np.ndarray) -> np.ndarray:
    """Row ``number`` is the sum of those rows of ``terms`` that its bits name."""
    sums = np.zeros((1 << len(terms), terms.shape[1]), terms.dtype)
    for bit, term in enumerate(terms):
        np.add(sums[: 1 << bit], term, out=sums[1 << bit : 2 << bit])
    return sums


def _split_gains(
    left_sum: np.ndarray, pairs: np.ndarray, hair: np.ndarray
) -> np.ndarray:
    """Rate cuts by the error that they remove, using up ``pairs``: the product of the weights on their two sides.

    Every cut of a node with unequal labels rates above 0, but for one that cannot be made, whose ``pairs`` is 0.
    """
    pairs -= pairs == 0
    ratings = np.square(left_sum)
    ratings += hair
    ratings /= pairs
    return ratings


@functools.lru_cache(maxsize=2_048)
def _initial_rng_state(seed: int, number: int) -> dict:
    """The generator's state where a tree's draws begin, which is the same in every forest."""
    return np.random.PCG64DXSM(seed).advance(number * _STREAM_LENGTH).state


def _flatten_bootstrap_draws(
    sample: TrainingSample, first_row: int
) -> tuple[np.ndarray, ...]:
    """The row, weight, label and lot of each distinct draw of each tree, and the number of them per tree."""
    drawn = sample.times_drawn > 0
    cells = np.flatnonzero(drawn)
    sizes = drawn.sum(axis=1)
    trees = np.arange(len(drawn))
    rows = cells - (trees * drawn.shape[1]).repeat(sizes)
    lots = (389 * (sample.first_tree + trees) - 7 * (sizes.cumsum() - sizes)).repeat(
        sizes
    ) + 7 * np.arange(len(rows))
    labels = sample.labels.take(cells if sample.labels.ndim > 1 else rows)
    return (
        first_row + rows,
        sample.times_drawn.take(cells).astype(float),
        labels,
        lots,
        sizes,
    )


def _ranks(inputs: np.ndarray) -> np.ndarray:
    """How many values of its column are below each value."""
    return np.array(
        [
            ordered.searchsorted(column)
            for ordered, column in zip(np.sort(inputs.T), inputs.T)
        ]
    ).T


def _split_thresholds(below: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Midway between the values on both sides of each cut, or the lower one if no number lies between."""
    midway = below / 2 + above / 2
    return np.where(midway < above, midway, below)


def _residuals(
    labels: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's weighted distance from its node's mean, for arrays shaped (size, nodes), and each node's unit.

    The unit is the last bit that a double keeps of the node's largest possible sum. In whole units all sums are exact,
    so two features that part the rows alike tie exactly, in whatever order they list them.
    """
    residuals = weights * (labels - labels[0])
    sums = residuals.copy()
    _cumsum_in_place(sums)
    residuals -= weights * (sums[-1] / weights.sum(axis=0))
    step = np.spacing(np.abs(residuals).max(axis=0) * sizes)
    residuals = np.rint(residuals / step)
    residuals[0] -= residuals.sum(axis=0)
    return residuals, step


def _sorted_down(keys: np.ndarray) -> np.ndarray:
    """Sort along the first axis, using up ``keys``. For many short columns, swapping whole rows beats NumPy's sort."""
    if len(keys) > 256 or keys.shape[1] < 24 * len(keys):
        # On most processors NumPy has a vectorized sort only for 32 bits and more.
        columns = np.ascontiguousarray(keys.T, np.promote_types(keys.dtype, np.uint32))
        columns.sort()
        return np.ascontiguousarray(columns.T, keys.dtype)
    rows, spare = list(keys), np.empty_like(keys[0])
    for upper, lower in _sorting_network_pairs(len(rows)):
        first, second = rows[upper], rows[lower]
        rows[upper], spare = np.minimum(first, second, out=spare), first
        np.maximum(first, second, out=second)
    return np.array(rows)


@functools.lru_cache(maxsize=64)
def _sorting_network_pairs(size: int) -> list[tuple[int, int]]:
    """The pairs of places that Batcher's sorting network puts in order (Knuth, TAOCP 5.2.2, Algorithm M)."""
    pairs = []
    strides = [1 << bit for bit in reversed(range((size - 1).bit_length()))]
    for done, stride in enumerate(strides):
        for distance, side in [
            (stride, 0),
            *((wider - stride, stride) for wider in strides[:done]),
        ]:
            pairs += [
                (place, place + distance)
                for place in range(size - distance)
                if place & stride == side
            ]
    return pairs


def _cumsum_in_place(terms: np.ndarray) -> None:
    """Running sum along the first axis. For many columns, adding whole rows beats NumPy's cumsum."""
    if terms[0].size < 500:
        terms.cumsum(axis=0, out=terms)
        return
    for above, row in zip(terms, terms[1:]):
        row += above

"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with a slice of its signature and is stored as the sorted list of those labels, so sets with a
long common prefix are adjacent. A set's bucket is the shortest prefix shared by only a few sets. The depth is
therefore adaptive: it stays at ``min_depth`` where the corpus is sparse and grows within near-duplicate clusters.

All trees share one range-partitioned sort with the node ID as tie-breaker, so identical labels do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGIT_BYTES = 2


@dataclass(frozen=True)
class LSHForest:
    """An LSH index that finds candidate pairs of sets with Jaccard similarity of at least ``percent`` / 100.

    The number of trees is chosen so that a pair exactly at the threshold fails to share ``min_depth`` digits in any
    tree with probability at most ``miss_rate``. The defaults give 27 trees.
    """

    percent: int = 80
    miss_rate: float = 1e-6
    min_depth: int = 4
    max_depth: int = 10
    region_size: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                "The similarity must be a percentage above 0 and up to 100."
            )

    @property
    def trees(self) -> int:
        tree_miss_rate = 1 - (self.percent / 100) ** self.min_depth
        min_trees = (
            math.log(self.miss_rate) / math.log(tree_miss_rate) if tree_miss_rate else 1
        )
        return math.ceil(max(min_trees, self.max_depth / self.min_depth))

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of 16-bit MinHash digits per set. Set i starts at ``offsets[i]`` in the 64-bit ``hashes``."""
        factors = np.random.default_rng(self.seed).integers(
            2**32, size=self.trees * self.min_depth, dtype=np.uint32
        )
        values = hashes.astype(np.uint32)
        min_hashes = np.column_stack(
            [np.minimum.reduceat(values * factor, offsets) for factor in factors | 1]
        )
        return (min_hashes ^ (min_hashes >> 16)).astype(np.uint16)

    def neighbours(self, sketches: DataFrame) -> DataFrame:
        """Return candidate pairs (a, b, closeness), with a <= b, from ``sketches`` (node, size, signature).

        In each tree, a set is paired with the other sets in its bucket and with its neighbours in sort order, unless
        their sizes rule out a match. ``closeness`` is the sum of common prefix lengths across trees. A self-pair marks
        a set as *crowded*: in some tree, more sets shared its ``min_depth`` prefix than it was paired with. Two sets
        that share such a prefix are always either paired or both crowded.
        """
        start = F.col("tree") * (self.min_depth * _DIGIT_BYTES) + 1
        label = F.substring(
            F.concat("signature", "signature"), start, self.max_depth * _DIGIT_BYTES
        )
        trees = sketches.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        )
        labelled = trees.select(
            F.concat(F.unhex(F.lpad(F.hex("tree"), 4, "0")), label).alias("label"),
            "node",
            "size",
        )
        ordered = labelled.repartitionByRange("label", "node").sortWithinPartitions(
            "label", "node"
        )
        pairs = ordered.mapInArrow(self._scan, "a BIGINT, b BIGINT, prefix BIGINT")
        return pairs.groupBy("a", "b").agg(F.sum("prefix").alias("closeness"))

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield pairs from a sorted partition. Edge buckets may span partitions, so pad them to count as crowded."""
        overlap = None
        for batch in filter(len, batches):
            rows = pa.concat_batches(
                [
                    batch.take([0] * self.region_size) if overlap is None else overlap,
                    batch,
                ]
            )
            overlap = rows[-self.region_size :]
            yield self._pairs(rows)
        if overlap is not None:
            yield self._pairs(
                pa.concat_batches(
                    [overlap, overlap.take([self.region_size - 1] * self.region_size)]
                )
            )

    def _pairs(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        nodes = rows["node"].to_numpy()
        sizes = rows["size"].to_numpy()
        labels = np.frombuffer(
            rows["label"].buffers()[2], np.uint16, len(rows) * (1 + self.max_depth)
        )
        labels = labels.reshape(len(rows), -1)

        # prefixes[k][i] is the common prefix length of rows i and i + k + 1, excluding the label's leading tree index.
        prefixes = [
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        ]
        for step in range(1, self.region_size):
            prefixes.append(np.minimum(prefixes[-1][:-1], prefixes[0][step:]))
        overflow_depth = sliding_window_view(
            np.pad(prefixes[-1], self.region_size), self.region_size + 1
        ).max(axis=1)
        depth = np.maximum(overflow_depth + 1, self.min_depth)

        (crowded,) = (depth > self.min_depth).nonzero()
        candidates = [(crowded, crowded, np.zeros_like(crowded))]
        for step, prefix in enumerate(prefixes, 1):
            (matches,) = (
                prefix >= (self.min_depth if step == 1 else depth[:-step])
            ).nonzero()
            candidates.append((matches, matches + step, prefix[matches]))
        left, right, prefix = map(np.concatenate, zip(*candidates))
        size_mask = 100 * np.minimum(
            sizes[left], sizes[right]
        ) >= self.percent * np.maximum(sizes[left], sizes[right])
        endpoints = nodes[left[size_mask]], nodes[right[size_mask]]
        return pa.record_batch(
            [np.minimum(*endpoints), np.maximum(*endpoints), prefix[size_mask]],
            ["a", "b", "prefix"],
        )

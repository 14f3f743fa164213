"""Executor-side helpers for model inference and for converting between Arrow batches and NumPy arrays."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.forests.trees import Trees, walk

# Traverse the trees in chunks of this many rows so that the working arrays fit in the CPU cache.
ROWS_PER_WALK = 256


class Model(NamedTuple):
    """One station's forest. ``columns`` holds its feature indices in the input matrix, and is empty if incompatible."""

    columns: np.ndarray
    blocks: Sequence[Trees]

    def votes(self, inputs: np.ndarray) -> np.ndarray:
        """Return per-tree predictions with shape (rows, trees), with NaN for rows that cannot be scored."""
        tree_preds = np.full(
            (len(inputs), sum(len(block.roots) for block in self.blocks)), np.nan
        )
        if len(self.columns):
            features = inputs[:, self.columns]
            (valid_indices,) = (~np.isnan(features).any(axis=1)).nonzero()
            for start in range(0, len(valid_indices), ROWS_PER_WALK):
                chunk = valid_indices[start : start + ROWS_PER_WALK]
                tree_preds[chunk] = np.concatenate(
                    [walk(block, features[chunk]) for block in self.blocks], axis=1
                )
        return tree_preds

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Average each row's per-tree predictions, clipping to their range to guard against floating-point error."""
        tree_preds = self.votes(inputs)
        return (tree_preds.sum(axis=1) / tree_preds.shape[1]).clip(
            tree_preds.min(axis=1), tree_preds.max(axis=1)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_bounds(combined, keys)[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    key_changed = functools.reduce(
        pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
    )
    return [
        0,
        *(pc.indices_nonzero(key_changed.fill_null(True)).to_numpy() + 1).tolist(),
        len(batch),
    ]


def unpack(column: pa.ListArray) -> list[np.ndarray]:
    """Convert a list column to one NumPy array per row. Null elements, such as leaf thresholds, become 0."""
    values = column.values.fill_null(0).to_numpy()
    offsets = column.offsets.to_numpy().tolist()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | None = None
) -> pa.ListArray:
    """Split ``values`` into a list column with the given row lengths. Defaults to a single row with all values."""
    offsets = np.append(0, np.cumsum([len(values)] if lengths is None else lengths))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Stack the non-null rows of a list column into a matrix. Null elements become NaN."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, width)

"""Tests for recursive multi-day forecasting."""

import numpy as np
import pytest

from stationcast.forests import recursive, tasks
from stationcast.forests.trees import LEAF, Trees, walk
from stationcast.schemas import FEATURES

STUMP = Trees(
    *map(
        np.array,
        (
            [0],
            [0, LEAF, LEAF],
            [15.0, 0, 0],
            [1, LEAF, LEAF],
            [2, LEAF, LEAF],
            [0.0, 20, 10],
        ),
    )
)


@pytest.mark.parametrize(
    ("column", "expected", "walks"),
    [
        (0, [[1, 2, 3, 20], [20, 1, 2, 20], [20, 20, 1, 10]], [3]),
        (len(FEATURES), [[1, 2, 3, 20], [20, 1, 2, 10], [10, 20, 1, 20]], [1, 1, 1]),
    ],
)
def test_only_models_with_lag_features_are_scored_day_by_day(
    monkeypatch, column, expected, walks
):
    batch_sizes = []

    def walk_spy(trees, inputs):
        batch_sizes.append(len(inputs))
        return walk(trees, inputs)

    monkeypatch.setattr(tasks, "walk", walk_spy)
    daily_inputs = np.array(
        [[value] * len(FEATURES) + [1.0, 2, 3] for value in (0, 5, 30)]
    )
    assert (
        recursive._rollout_from_first_row(
            tasks.Model(np.array([column]), [STUMP]), daily_inputs
        ).tolist()
        == expected
    )
    assert batch_sizes == walks

"""Per-station tuning of the lag count and forest hyperparameters, using a chronological validation split."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.forests.training import ForestSettings, fit_forests, held_out_votes
from stationcast.functions.expressions import name_array
from stationcast.functions.metrics import mae
from stationcast.operators.rows import first_per_key
from stationcast.operators.series import is_train, time_split
from stationcast.schemas import (
    FEATURES,
    FEATURES_AND_LAGS,
    LABEL_COL,
    LAG_COLUMNS,
    PREDICTION_COL,
    STATION_KEY,
)
from stationcast.settings import SEED, NUM_TREES


class Candidate(NamedTuple):
    """One hyperparameter combination in the grid search."""

    lags: int
    feature_share: float = 1.0
    min_split_rows: int = 2


# Earlier candidates win ties, so the baseline comes first.
CANDIDATES = (
    *(
        Candidate(lags, share)
        for lags in range(len(LAG_COLUMNS) + 1)
        for share in (1.0, 0.6)
    ),
    *(Candidate(lags, min_split_rows=5) for lags in (0, len(LAG_COLUMNS))),
)

# Candidates are evaluated with small forests; only the best one is trained at full size.
SEARCH_TREES = 30


def candidate_settings(num_trees: int = NUM_TREES, seed: int = SEED) -> ForestSettings:
    """Return settings that read each forest's hyperparameters from the ``candidate`` struct column."""
    feature_names = F.slice(
        name_array(FEATURES_AND_LAGS), 1, len(FEATURES) + F.col("candidate.lags")
    )
    return ForestSettings(
        num_trees,
        seed,
        F.col("candidate.min_split_rows"),
        F.col("candidate.feature_share"),
        feature_names,
    )


def validate_candidates(
    df: DataFrame, candidates: Sequence[Candidate] = CANDIDATES, seed: int = SEED
) -> DataFrame:
    """Compute ``validation_mae`` per station and candidate from a lag training set. Test rows are excluded.

    The training rows are split chronologically again: each candidate is fit on the older part and validated on the
    newer. Each (station, candidate) pair is a separate forest, so the whole search takes one shuffle.
    """
    grid = F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in c._asdict().items()))
            for c in candidates
        )
    )
    inner_split_df = time_split(df.filter(is_train()))
    keys = ("station_id", "trial")
    trials_df = inner_split_df.select(
        "*", F.posexplode(grid).alias("trial", "candidate")
    )
    blocks_df = fit_forests(
        trials_df,
        FEATURES_AND_LAGS,
        candidate_settings(SEARCH_TREES, seed),
        keys=keys,
        keep_trees=False,
    )
    return (
        held_out_votes(blocks_df, keys)
        .join(inner_split_df, ["station_id", "position"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("validation_rows"),
            mae(LABEL_COL, PREDICTION_COL).alias("validation_mae"),
        )
        .withColumn("candidate", F.get(grid, F.col("trial")))
    )


def select_best_candidates(trials_df: DataFrame) -> DataFrame:
    """Return the trial with the lowest validation MAE for each station."""
    return first_per_key(trials_df, STATION_KEY, F.round("validation_mae", 9), "trial")

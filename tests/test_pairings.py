"""Compare the compact cell representation of duplicate join keys with the fully expanded many-to-many join."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from stationcast.forests.scoring import score
from stationcast.operators.pairings import split_pairs, sum_pairwise_distances
from stationcast.schemas import CITY_STATION_DAY_KEY, LABEL_COL
from tests.support import date_from_today, create_df, collect_sorted_rows

SINGLE_FEATURE_SCHEMA = (
    "row_id BIGINT, city STRING, station_id STRING, date DATE, wind DOUBLE"
)


def test_split_pairs_matches_train_test_split_of_expanded_join():
    choice = random.Random(3).choice
    labels, features = (
        [
            (
                n,
                choice(["Port", "Bay"]),
                choice("abcdefgh"),
                date_from_today(choice(range(3))),
                choice(range(4)),
            )
            for n in range(150)
        ]
        for _ in range(2)
    )
    joined = [
        (left[2], left[3], left[0], right[0], left[4], right[4])
        for left in labels
        for right in features
        if left[1:4] == right[1:4]
    ]
    expected = Counter()
    for station, group in itertools.groupby(sorted(joined), lambda pair: pair[0]):
        pairs = list(group)
        for index, (_, date, _, _, label, wind) in enumerate(pairs):
            expected[
                station,
                date,
                "train" if index < len(pairs) * 4 // 5 else "test",
                len(pairs),
                label,
                wind,
            ] += 1

    pairing = split_pairs(
        create_df("stored_labels", labels),
        create_df(SINGLE_FEATURE_SCHEMA, features),
        CITY_STATION_DAY_KEY,
    )
    wind_df = pairing.features.selectExpr(
        "station_id", "cell", "wind", "repeats AS winds"
    )
    expanded_df = pairing.labels.join(wind_df, ["station_id", "cell"]).selectExpr(
        "*", "repeats * winds AS pairs"
    )
    pair_counts_df = expanded_df.groupBy(
        "station_id", "date", "split", "rows_all", LABEL_COL, "wind"
    ).sum("pairs")
    assert {
        row[:-1]: row[-1] for row in collect_sorted_rows(pair_counts_df)
    } == expected

    features_pdf = pairing.features.toPandas()
    assert not features_pdf.duplicated(["station_id", "position"]).any()
    assert (
        (features_pdf.position <= features_pdf.train_rows)
        == (features_pdf.split == "train")
    ).all()
    assert features_pdf.copies.sum() == len(joined)


def test_sum_pairwise_distances_handles_ties_and_infinities():
    schema = "key STRING, value DOUBLE, repeats BIGINT"
    left_df = create_df(
        schema, [("mixed", 1, 2), ("mixed", 5, 1), ("tied", 3, 4), ("far", np.inf, 1)]
    )
    right_df = create_df(
        schema, [("mixed", 1, 1), ("mixed", 4, 3), ("tied", 3, 2), ("far", 0, 1)]
    )
    assert collect_sorted_rows(sum_pairwise_distances(left_df, right_df, ["key"])) == [
        ("far", np.inf),
        ("mixed", 18 + 4 + 3),
        ("tied", 0),
    ]

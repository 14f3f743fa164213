"""Test Spark training and scoring jobs for outlier robustness, data leakage and invariance to salting and batching."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.forests import scoring, tuning
from stationcast.forests.catalog import describe_models
from stationcast.functions.metrics import mae
from stationcast.operators.pooled import PooledModel
from stationcast.operators.series import is_test, is_train, time_split
from stationcast.operators.training_data import build_lag_training_set
from stationcast.queries import models, models_sql
from stationcast.queries.shared import load_baseline_models, load_labelled_days
from stationcast.runtime import materialize, temporary_defaults
from stationcast.schemas import LABEL_COL, PREDICTION_COL
from stationcast.sources.inputs import Inputs
from tests.support import assert_same_rows, run_sql

PREDICTION_COLUMNS = ("station_id", "position", PREDICTION_COL)


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return materialize(
        time_split(load_labelled_days(Inputs(spark, sample_dir))).where(
            "train_rows >= 10"
        )
    )


def overwrite_test_labels(df):
    return df.withColumn(
        LABEL_COL, F.when(is_test(), -500.0).otherwise(F.col(LABEL_COL))
    )


def predict_with_reference_tree(features, labels, test_features):
    """Recursively fit a fully grown regression tree and return its predictions for `test_features`."""
    order = features.argsort(axis=0)
    values = np.take_along_axis(features, order, axis=0)
    left_counts = np.arange(1, len(labels))[:, None]
    gains = (
        (labels - labels.mean())[order].cumsum(axis=0)[:-1] ** 2
        / (left_counts * left_counts[::-1])
        * (values[:-1] < values[1:])
    )
    if not len(test_features) or np.ptp(labels) == 0 or not gains.any():
        return np.full(len(test_features), labels.mean())
    split_index, feature_index = random.choice(
        np.argwhere(gains >= gains.max() * (1 - 1e-12))
    )
    threshold = values[split_index : split_index + 2, feature_index].mean()
    predictions = np.empty(len(test_features))
    for compare in (np.less_equal, np.greater):
        train_mask = compare(features[:, feature_index], threshold)
        test_mask = compare(test_features[:, feature_index], threshold)
        predictions[test_mask] = predict_with_reference_tree(
            features[train_mask], labels[train_mask], test_features[test_mask]
        )
    return predictions


def test_pooled_model_is_robust_to_label_and_feature_outliers(rows):
    first_station_position = (
        F.col("station_id") == rows.agg(F.min("station_id")).first()[0]
    ).cast("int") * F.col("position")
    corrupted_df = rows.withColumns(
        {
            LABEL_COL: F.when(first_station_position == 1, 99_999.0)
            .when(first_station_position == 2, math.inf)
            .otherwise(F.col(LABEL_COL)),
            "ozone_mean": F.when(first_station_position == 3, math.inf)
            .when(first_station_position == 4, 1e300)
            .otherwise(F.col("ozone_mean")),
        }
    )
    scored_pdf = corrupted_df.withColumn(
        PREDICTION_COL, PooledModel.fit(corrupted_df.where(is_train())).prediction()
    ).toPandas()
    clean_df = rows.where(is_test()).withColumn(
        PREDICTION_COL, PooledModel.fit(rows.where(is_train())).prediction()
    )
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    test_mae = (test_pdf.pm2_5 - test_pdf.pm2_5_pred).abs().mean()
    assert np.isfinite(scored_pdf.pm2_5_pred).all()
    assert test_mae == pytest.approx(
        clean_df.agg(mae(LABEL_COL, PREDICTION_COL)).first()[0], rel=0.05
    )
    assert test_mae < 0.5 * (test_pdf.pm2_5 - test_pdf.pm2_5.mean()).abs().mean()


def test_tuning_does_not_leak_test_labels(spark, sample_dir):
    dataset_df = materialize(
        build_lag_training_set(load_labelled_days(Inputs(spark, sample_dir))).where(
            "rows_all >= 60"
        )
    )
    original_scores, overwritten_scores = (
        tuning.validate_candidates(df, tuning.CANDIDATES[-2:]).toArrow()
        for df in (dataset_df, overwrite_test_labels(dataset_df))
    )
    assert len(original_scores) > 0
    assert_same_rows(original_scores, overwritten_scores)


def test_salting_skewed_stations_preserves_scores(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    expected = run_sql(models_sql.SCORE_FEATURE_HISTORY, odd_dir)
    scored_df = scoring.score_history(
        inputs["stored_features"], load_baseline_models(inputs), slice_rows=10
    )
    assert_same_rows(scored_df.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("batch_rows", [1, 5])
def test_recursive_forecast_handles_stations_spanning_arrow_batches(
    spark, odd_dir, batch_rows
):
    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        forecast = models.recursive_lag_forecast(spark, odd_dir).toArrow()
    assert_same_rows(forecast, run_sql(models_sql.RECURSIVE_LAG_FORECAST, odd_dir))

"""A linear model pooled across all stations, used for those with too few labels to train their own forest."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.dates import Day, days_after
from stationcast.operators.rows import union_batches
from stationcast.operators.series import is_test
from stationcast.operators.training_data import get_complete_features
from stationcast.schemas import FEATURES, LABEL_COL
from stationcast.settings import FORECAST_DAYS, MIN_TRAIN_ROWS

# A small ridge penalty keeps the normal equations solvable when features are collinear.
RIDGE = 1e-3

# Huber loss: residuals above this threshold (ug/m^3) are penalized linearly, not quadratically, which takes a few refits.
HUBER_DELTA = 25.0
NUM_REFITS = 5

# No valid feature is this large in any unit. Rows that exceed it are downweighted so they cannot overflow the sums.
FEATURE_OUTLIER_THRESHOLD = 1e6


@dataclass(frozen=True)
class PooledModel:
    """A linear model with one weight per feature, in the order of ``features``.

    Finite values are never clipped. Rows with an infinite label or feature are excluded from training, and non-finite
    predictions fall back to ``typical``, a robust mean of the training labels.
    """

    features: list[str]
    weights: list[float]
    intercept: float
    typical: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str] = FEATURES
    ) -> PooledModel | None:
        """Fit by iteratively reweighted least squares to limit the effect of outliers. Return None for empty input."""
        if train_df.isEmpty():
            return None
        max_magnitude = F.greatest(
            F.lit(FEATURE_OUTLIER_THRESHOLD), *map(F.abs, feature_cols)
        )
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        regression = LinearRegression(
            labelCol=LABEL_COL, weightCol="weight", regParam=RIDGE, solver="normal"
        )
        model = cls(list(feature_cols), [0.0] * len(feature_cols), 0.0, 0.0)
        for _ in range(NUM_REFITS):
            floored_residual = F.greatest(
                F.abs(F.col(LABEL_COL) - model.prediction()), F.lit(HUBER_DELTA)
            )
            weight = (
                HUBER_DELTA
                / floored_residual
                * (FEATURE_OUTLIER_THRESHOLD / max_magnitude) ** 4
            )
            weighted_df = train_df.select(
                LABEL_COL, *feature_cols, weight.alias("weight")
            ).filter("weight > 0")
            weighted_mean = F.sum(F.col("weight") * F.col(LABEL_COL)) / F.sum("weight")
            robust_mean, has_variance = weighted_df.agg(
                F.coalesce(weighted_mean, F.lit(0.0)),
                F.min(LABEL_COL) < F.max(LABEL_COL),
            ).first()
            if not has_variance:
                return cls(
                    list(feature_cols),
                    [0.0] * len(feature_cols),
                    robust_mean,
                    robust_mean,
                )
            lr_model = regression.fit(assembler.transform(weighted_df))
            model = cls(
                list(feature_cols),
                lr_model.coefficients.toArray().tolist(),
                lr_model.intercept,
                robust_mean,
            )
        return model

    @classmethod
    def from_table(cls, model_df: DataFrame) -> PooledModel:
        """Load a model from the DataFrame produced by ``as_table``."""
        return cls(**model_df.first().asDict())

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        return spark.range(1, numPartitions=1).select(
            *(
                F.lit(value).alias(name)
                for name, value in dataclasses.asdict(self).items()
            )
        )

    def prediction(self) -> Column:
        """Return the prediction as a column expression over the feature columns."""
        weighted_sum_sql = " + ".join(
            f"{weight!r}D * {name}" for name, weight in zip(self.features, self.weights)
        )
        raw_prediction = F.expr(weighted_sum_sql) + self.intercept
        return F.when(F.abs(raw_prediction) < float("inf"), raw_prediction).otherwise(
            self.typical
        )


def build_pooled_scoring_rows(
    stations_df: DataFrame,
    training_set_df: DataFrame,
    features_df: DataFrame,
    today: Day,
) -> DataFrame:
    """Build the rows for the pooled model to score, tagged by ``role``.

    ``holdout`` rows are the test split of ``training_set_df``. ``forecast`` rows cover the upcoming week for each
    registered station with too few training rows for its own forest.
    """
    forest_stations_df = training_set_df.filter(
        (F.col("position") == 1) & (F.col("train_rows") >= MIN_TRAIN_ROWS)
    )
    fallback_stations_df = stations_df.join(
        forest_stations_df, "station_id", "left_anti"
    )
    week_df = get_complete_features(
        features_df.filter(
            F.col("date").between(F.lit(today), days_after(today, FORECAST_DAYS - 1))
        )
    )
    return union_batches(
        training_set_df.filter(is_test()).withColumn("role", F.lit("holdout")),
        week_df.join(fallback_stations_df, "station_id", "left_semi").withColumn(
            "role", F.lit("forecast")
        ),
    )

"""The lag experiment: do the three previous labels improve on a station's saved baseline?"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.forests.catalog import get_model_metadata
from stationcast.forests.evaluation import (
    COMPARISON_COLUMNS,
    select_comparison_rows,
    join_variant_errors,
    variant_errors,
)
from stationcast.forests.scoring import score
from stationcast.forests.training import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forests,
    held_out_predictions,
)
from stationcast.functions.expressions import name_array
from stationcast.operators.audits import eligibility
from stationcast.operators.rows import AllowList, filter_stations
from stationcast.operators.series import is_test, flag_recent_dates
from stationcast.operators.training_data import build_lag_training_set, training_set
from stationcast.plans.train import save_forests
from stationcast.runtime import materialize, run_concurrently
from stationcast.schemas import FEATURES_AND_LAGS, LAG_VARIANT, LAG_COLUMNS
from stationcast.settings import MIN_COMPARE_ROWS
from stationcast.store.root import Store

# The report's columns in order, each with its header in the CSV file.
REPORT_HEADERS = {
    "station_id": "station_id",
    "rows_all": "rows_all",
    "feats_baseline": "feats_baseline",
    "mae80_baseline": "MAE80_baseline",
    "feats_lag123": "feats_lag123",
    "mae80_lag123": "MAE80_lag123",
    "delta80": "delta80(MAE_lag-base)",
    "rows14": "rows14",
    "mae14_baseline": "MAE14_baseline",
    "mae14_lag123": "MAE14_lag123",
    "delta14": "delta14(MAE_lag-base)",
}


def compare_with_lags(
    store: Store,
    labels: DataFrame,
    features: DataFrame,
    baselines: DataFrame,
    allowed: AllowList = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train and save a lag model beside each usable baseline, and return both models' errors per station.

    The lag model takes its baseline's features plus the lags, and has its own split of the rows that have
    all three. The result is kept as the report ``lag_comparison``, as a table and as one CSV file, and
    the stations left out go to ``comparison_skipped``.
    """
    labels, features, baselines = (
        filter_stations(table, allowed) for table in (labels, features, baselines)
    )
    days = materialize(training_set(labels, features))
    facts = get_model_metadata(baselines)
    skipped = eligibility(labels.select("station_id").distinct(), days, facts).filter(
        "compare_status != 'ok'"
    )
    rows = days.filter(F.col("train_rows") >= MIN_COMPARE_ROWS)

    lag_rows = flag_recent_dates(build_lag_training_set(rows))
    fitted = fit_forests(
        lag_rows.join(
            facts.filter("fits").selectExpr(
                "station_id", "features AS baseline_features"
            ),
            "station_id",
        ),
        FEATURES_AND_LAGS,
        dataclasses.replace(
            settings, inputs=F.concat("baseline_features", name_array(LAG_COLUMNS))
        ),
        predict=is_test() | F.col("recent"),
    )
    blocks, baseline_errors, _ = run_concurrently(
        store.spark,
        lambda: save_forests(store, fitted, LAG_VARIANT),
        lambda: materialize(
            variant_errors(
                score(select_comparison_rows(rows), baselines, COMPARISON_COLUMNS)
            )
        ),
        lambda: store.report("comparison_skipped").write(skipped),
    )

    sizes = facts.selectExpr(
        "station_id",
        "feats AS feats_baseline",
        f"feats + {len(LAG_COLUMNS)} AS feats_lag123",
    )
    errors = join_variant_errors(
        baseline_errors, variant_errors(held_out_predictions(blocks, lag_rows))
    )
    report = store.report("lag_comparison").write(
        errors.join(sizes, "station_id").select(*REPORT_HEADERS)
    )
    store.csv_report("lag_comparison").write(
        report.toDF(*REPORT_HEADERS.values()), order="station_id"
    )
    return report

"""DuckDB SQL for the saved-model queries."""

from stationcast.queries.common_sql import (
    FEATURE_LIST,
    DEDUPLICATED_ROWS,
    VALID_LABELS,
    TODAY,
    TRAINING_ROWS,
    render_for_each,
    first_per_key_sql,
    features_compatible_sql,
    score_forest_sql,
    snapped,
)
from stationcast.queries.reports_sql import READ_PREDICTION_FILES
from stationcast.schemas import FEATURES, LAG_COLUMNS

_FEATURES_AND_LAGS = (*FEATURES, *LAG_COLUMNS)
_FORECAST_STEPS = range(1, 8)


def _predictions_sql(days_back: int, days_ahead: int) -> str:
    """Build the CTEs for baseline ``predictions`` from ``days_back`` days before today to ``days_ahead`` days after."""
    return f"""{DEDUPLICATED_ROWS},
    days AS (FROM stored_features WHERE date - {TODAY} BETWEEN -{days_back} AND {days_ahead} {first_per_key_sql("station_id, date")}),
    {score_forest_sql("base", "days", "rf")},
    predictions AS (
        SELECT s.station_id, base.date, s.city, if(base.date < {TODAY}, 'hindcast', 'forecast') AS horizon,
            pred AS pm2_5_pred, if(base.date < {TODAY}, pm2_5, NULL) AS pm2_5_true, train_end
        FROM base JOIN stations s USING (station_id) JOIN saved_models USING (station_id)
        LEFT JOIN first_labels l ON (l.city, l.station_id, l.date) = (s.city, s.station_id, base.date)
        WHERE variant = 'rf'
    )"""


_PREDICTIONS = _predictions_sql(14, 9)

UPCOMING_WEEK = f"""
    coming AS (FROM stored_features WHERE date BETWEEN {TODAY} AND {TODAY} + 9 {first_per_key_sql("station_id, date")}),
    week AS (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date) AS position
        FROM coming QUALIFY position <= 7
    )"""


def _recursive_forecast_sql(feature_table: str, start_table: str) -> str:
    """Build the CTEs for a seven-step recursive forecast.

    Step 1 scores ``start_table``. Each later step scores the next row of ``feature_table``,
    using the previous prediction as its first lag.
    """
    columns = (
        f"r.row_id, r.station_id, r.position, {render_for_each('r.{0}', FEATURES)}"
    )
    ctes = [
        f"rows1 AS MATERIALIZED (SELECT {columns}, {', '.join(LAG_COLUMNS)} FROM {start_table} r)"
    ]
    for step in _FORECAST_STEPS:
        ctes.append(
            score_forest_sql(
                f"step{step}", f"rows{step}", "rf_lag123", _FEATURES_AND_LAGS
            )
        )
        ctes.append(f"""rows{step + 1} AS MATERIALIZED (
                SELECT {columns}, pred AS pm2_5_lag1, p.pm2_5_lag1 AS pm2_5_lag2, p.pm2_5_lag2 AS pm2_5_lag3
                FROM step{step} p JOIN {feature_table} r ON r.station_id = p.station_id AND r.position = p.position + 1
            )""")
    return f"{', '.join(ctes)}, walks AS ({render_for_each('SELECT *, {0} AS step FROM step{0}', _FORECAST_STEPS, ' UNION ALL ')})"


MODEL_CATALOG = """
    WITH RECURSIVE nodes AS (
        SELECT station_id, variant, generate_subscripts(forest.feature, 1) - 1 AS node,
            unnest(forest.feature) = -1 AS leaf, unnest(forest.value) AS value,
            unnest(forest.left_child) AS left_child, unnest(forest.right_child) AS right_child
        FROM saved_models
    ),
    reached AS (
        SELECT station_id, variant, unnest(forest.roots) AS node, 0 AS depth FROM saved_models
        UNION ALL
        SELECT station_id, variant, unnest([left_child, right_child]), depth + 1
        FROM reached JOIN nodes USING (station_id, variant, node) WHERE NOT leaf
    ),
    depths AS (SELECT station_id, variant, max(depth) AS max_depth FROM reached GROUP BY ALL),
    sizes AS (
        SELECT station_id, variant, count(*) AS nodes, count(*) FILTER (leaf) AS leaves,
            min(value) FILTER (leaf) AS min_leaf, max(value) FILTER (leaf) AS max_leaf
        FROM nodes GROUP BY ALL
    )
    SELECT station_id, variant, coalesce(features, []) AS features, coalesce(uses_lag, false) AS uses_lag, train_rows,
        train_end, len(forest.roots) AS trees, nodes, leaves, max_depth, min_leaf, max_leaf
    FROM saved_models JOIN sizes USING (station_id, variant) JOIN depths USING (station_id, variant)"""

MODEL_FEATURE_ALIGNMENT = f"""
    SELECT station_id, variant,
        list_filter(listed, lambda name: list_contains(available, name)) AS present,
        list_sort(list_distinct(list_filter(listed, lambda name: NOT list_contains(available, name)))) AS missing,
        list_filter(available, lambda name: NOT list_contains(listed, name)) AS unused,
        CASE WHEN len(present) = 0 THEN 'none' WHEN len(missing) > 0 THEN 'incomplete' ELSE 'ok' END AS status
    FROM (
        SELECT *, list_filter(coalesce(features, []), lambda name: name IS NOT NULL) AS listed,
            if(uses_lag, {list(_FEATURES_AND_LAGS)}, {list(FEATURES)}) AS available
        FROM saved_models
    )"""

FORECAST_STATIONS = (
    f"WITH RECURSIVE {_PREDICTIONS} SELECT * EXCLUDE train_end FROM predictions"
)

FORECAST_RUN_REPORT = f"""
    WITH RECURSIVE {_PREDICTIONS},
    runs AS (
        SELECT station_id, count(*) FILTER (horizon = 'hindcast') AS hindcast_rows, count(pm2_5_true) AS truth_rows,
            avg(abs(pm2_5_true - pm2_5_pred)) AS mae, least(count(*) FILTER (horizon = 'forecast'), 7) AS forecast_rows
        FROM stations LEFT JOIN predictions USING (station_id) GROUP BY ALL
    )
    SELECT runs.*,
        list_sort(list_filter(features, lambda f: f IS NULL OR f NOT IN {FEATURES}), 'ASC', 'NULLS FIRST')
            AS unknown_features,
        CASE WHEN variant IS NULL THEN 'no_model' WHEN NOT {features_compatible_sql()} THEN 'bad_features'
        WHEN hindcast_rows + forecast_rows = 0 THEN 'empty_window' WHEN forecast_rows < 7 THEN 'short_forecast'
        ELSE 'ok' END AS status
    FROM runs
    LEFT JOIN (SELECT * REPLACE (coalesce(features, []) AS features) FROM saved_models WHERE variant = 'rf')
        USING (station_id)"""

HINDCAST_LEAKAGE = f"""
    WITH RECURSIVE {_PREDICTIONS}
    SELECT station_id,
        CASE WHEN train_end IS NULL THEN 'unknown' WHEN date <= train_end THEN 'seen' ELSE 'unseen' END AS sample,
        count(*) AS days, avg(abs(pm2_5_true - pm2_5_pred)) AS mae
    FROM predictions WHERE pm2_5_true IS NOT NULL AND pm2_5_pred IS NOT NULL GROUP BY ALL"""

FORECAST_SPREAD = f"""
    WITH RECURSIVE {UPCOMING_WEEK}, {score_forest_sql("base", "week", "rf")}
    SELECT station_id, date, count(*) AS trees, avg(vote) AS pm2_5_pred,
        list(vote ORDER BY vote)[ceil(trees / 10)::INT] AS pm2_5_low,
        list(vote ORDER BY vote)[ceil(9 * trees / 10)::INT] AS pm2_5_high,
        avg((vote >= 100)::INT) AS share_unhealthy
    FROM week JOIN base_votes USING (row_id) GROUP BY station_id, date"""

RECURSIVE_LAG_FORECAST = f"""
    WITH RECURSIVE {VALID_LABELS}, {UPCOMING_WEEK},
    history AS (
        SELECT station_id, list(pm2_5 ORDER BY date DESC) AS past FROM station_labels WHERE date < {TODAY} GROUP BY ALL
    ),
    starts AS (
        SELECT *, past[1] AS pm2_5_lag1, past[2] AS pm2_5_lag2, past[3] AS pm2_5_lag3
        FROM week JOIN history USING (station_id) WHERE position = 1 AND len(past) >= 3
    ),
    {_recursive_forecast_sql("week", "starts")}
    SELECT station_id, date, step, {", ".join(LAG_COLUMNS)}, pred AS pm2_5_pred
    FROM walks JOIN week USING (station_id, row_id) JOIN saved_models USING (station_id) WHERE variant = 'rf_lag123'"""

SCORE_FEATURE_HISTORY = f"""
    WITH RECURSIVE {score_forest_sql("base", "stored_features", "rf")}
    SELECT row_id, station_id, date,
        CASE WHEN variant IS NULL THEN 'no_model' WHEN NOT {features_compatible_sql()} THEN 'bad_features'
            WHEN pred IS NULL THEN 'missing_value' ELSE 'ok' END AS status,
        pred AS pm2_5_pred
    FROM base LEFT JOIN (FROM saved_models WHERE variant = 'rf') USING (station_id)"""

SAVED_MODEL_HOLDOUT = f"""
    WITH RECURSIVE {TRAINING_ROWS},
    holdout AS (
        SELECT *, lag(pm2_5) OVER (PARTITION BY station_id ORDER BY position) AS previous
        FROM split_rows QUALIFY split = 'test' AND train_rows >= 10
    ),
    {score_forest_sql("base", "holdout", "rf")}
    SELECT station_id, rows_all, len(features) AS feats, count(*) AS test_rows,
        {snapped("avg(abs(pred - pm2_5))")} AS mae,
        {snapped("sqrt(avg((pred - pm2_5) ** 2))")} AS rmse,
        {snapped("avg(pred - pm2_5)")} AS bias,
        {snapped("avg(abs(pm2_5_mean - pm2_5))")} AS provider_mae,
        {snapped("avg(abs(previous - pm2_5))")} AS persistence_mae
    FROM base JOIN saved_models USING (station_id) WHERE variant = 'rf' AND {features_compatible_sql()} GROUP BY ALL"""

COMPARE_SAVED_MODELS = f"""
    WITH RECURSIVE {TRAINING_ROWS}, {score_forest_sql("base", "lag_rows", "rf")},
    {score_forest_sql("lags", "lag_rows", "rf_lag123", _FEATURES_AND_LAGS)},
    errors AS (
        SELECT b.station_id, b.rows_all, b.split = 'test' AS test, b.recent,
            abs(b.pred - b.pm2_5) AS base_error, abs(l.pred - b.pm2_5) AS lag_error
        FROM base b JOIN lags l USING (row_id) WHERE b.rows_all >= 12 AND b.pred IS NOT NULL AND l.pred IS NOT NULL
    )
    SELECT station_id, rows_all AS lag_rows, count(*) FILTER (test) AS test_rows,
        {snapped("avg(base_error) FILTER (test)")} AS mae80_baseline,
        {snapped("avg(lag_error) FILTER (test)")} AS mae80_lag123,
        {snapped("mae80_lag123 - mae80_baseline")} AS delta80,
        count(*) FILTER (recent) AS rows14,
        {snapped("avg(base_error) FILTER (recent)")} AS mae14_baseline,
        {snapped("avg(lag_error) FILTER (recent)")} AS mae14_lag123,
        {snapped("mae14_lag123 - mae14_baseline")} AS delta14
    FROM errors GROUP BY station_id, rows_all"""

FOREST_SIZE_CURVE = f"""
    WITH RECURSIVE {TRAINING_ROWS},
    holdout AS (FROM split_rows WHERE split = 'test' AND train_rows >= 10),
    {score_forest_sql("base", "holdout", "rf")},
    running AS (SELECT *, avg(vote) OVER (PARTITION BY row_id ORDER BY tree) AS pred FROM base_votes)
    SELECT station_id, tree::INT AS trees, avg(abs(pred - pm2_5)) AS mae
    FROM holdout JOIN running USING (row_id) GROUP BY ALL"""

RECURSIVE_LAG_BACKTEST = f"""
    WITH RECURSIVE {TRAINING_ROWS},
    holdout AS MATERIALIZED (
        SELECT row_id, station_id, position, pm2_5, {FEATURE_LIST}, {", ".join(LAG_COLUMNS)}
        FROM lag_rows WHERE split = 'test' AND rows_all >= 12
    ),
    {_recursive_forecast_sql("holdout", "holdout")}
    SELECT station_id, step, count(*) AS walks, avg(abs(w.pred - pm2_5)) AS mae_fed_back,
        avg(abs(step1.pred - pm2_5)) AS mae_observed
    FROM walks w JOIN holdout USING (station_id, row_id) JOIN step1 USING (station_id, row_id)
    WHERE w.pred IS NOT NULL GROUP BY ALL"""

BEST_MODEL_FORECAST = f"""
    WITH {VALID_LABELS}, {UPCOMING_WEEK},
    startable AS (SELECT station_id FROM station_labels WHERE date < {TODAY} GROUP BY ALL HAVING count(*) >= 3),
    candidates AS (
        SELECT station_id, list(variant) AS variants FROM saved_models
        WHERE variant = 'rf' AND {features_compatible_sql()}
            OR variant = 'rf_lag123' AND {features_compatible_sql(_FEATURES_AND_LAGS)} AND station_id IN (FROM startable)
        GROUP BY ALL
    ),
    choices AS (
        SELECT station_id, city, if(len(variants) = 1, variants[1], if(delta80 < -1e-9, 'rf_lag123', 'rf')) AS variant,
            if(len(variants) = 1, 'only_model', if(lag_rows IS NULL, 'not_compared', 'compared')) AS reason,
            if(reason = 'compared', if(variant = 'rf', mae80_baseline, mae80_lag123), NULL) AS holdout_mae
        FROM candidates JOIN stations USING (station_id) LEFT JOIN ({COMPARE_SAVED_MODELS}) USING (station_id)
    )
    SELECT station_id, date, choices.city, variant, reason, holdout_mae,
        if(variant = 'rf', plain.pm2_5_pred, fed_back.pm2_5_pred) AS pm2_5_pred
    FROM choices JOIN week USING (station_id)
    LEFT JOIN ({FORECAST_STATIONS}) plain USING (station_id, date)
    LEFT JOIN ({RECURSIVE_LAG_FORECAST}) fed_back USING (station_id, date)"""

REFRESH_STATION_FORECASTS = f"""
    WITH RECURSIVE {_predictions_sql(30, 8)},
    published AS ({READ_PREDICTION_FILES}),
    sufficient AS (
        SELECT station_id FROM published WHERE date - {TODAY} BETWEEN 0 AND 5 AND pm2_5_pred IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT date) = 6
    ),
    fresh AS (FROM predictions ANTI JOIN sufficient USING (station_id))
    SELECT station_id, date, if(path IS NULL, 'created', 'replaced') AS action, pm2_5_pred, pm2_5_true
    FROM fresh LEFT JOIN prediction_files ON path = 'outputs/' || station_id || '_predictions.csv'
    UNION ALL
    SELECT station_id, date, 'kept', pm2_5_pred, pm2_5_true FROM published ANTI JOIN fresh USING (station_id)"""

"""DuckDB SQL for the training query columns that do not depend on the forest's random sampling."""

from stationcast.queries.common_sql import (
    HAS_COMPLETE_FEATURES,
    DAILY_RESPONSES,
    FEATURE_LIST,
    TODAY,
    TRAINING_ROWS,
    VIEW_ROWS,
    render_for_each,
    features_compatible_sql,
    score_forest_sql,
    split,
)
from stationcast.queries.models_sql import UPCOMING_WEEK
from stationcast.queries.streams_sql import STREAM_DAILY_FEATURES, STREAM_DAILY_LABELS
from stationcast.queries.tables_sql import (
    BACKFILL_DAILY_FEATURES,
    BACKFILL_DAILY_LABELS,
    PROMOTE_SPOT_LABELS,
)
from stationcast.schemas import DAILY_VARIABLES, FEATURES


def _train_label_stats_sql(relation: str) -> str:
    train_window = "FILTER (split = 'train') OVER (PARTITION BY station_id)"
    return f"""(
        SELECT *, min(pm2_5) {train_window} AS train_min, avg(pm2_5) {train_window} AS train_mean, max(pm2_5) {train_window} AS train_max,
            max(date) {train_window} AS train_end
        FROM {relation}
    )"""


_NAIVE_MAE = "avg(abs(pm2_5 - train_mean)) FILTER (split = 'test') AS naive_mae"

TRAINED_STATIONS = f"""
    WITH {TRAINING_ROWS}
    SELECT station_id, rows_all, train_rows, train_end, 16::BIGINT AS feats, {_NAIVE_MAE}
    FROM {_train_label_stats_sql("split_rows")} WHERE train_rows >= 10 GROUP BY ALL"""

STATIONS_TRAINED_FROM_VIEW = f"""
    WITH {VIEW_ROWS}, split_rows AS ({split("(FROM view_rows WHERE complete)", "date, label_row_id, feature_row_id")})
    SELECT station_id, rows_all, min(date) AS first_date, max(date) AS last_date, train_rows, 16::BIGINT AS feats,
        {_NAIVE_MAE}
    FROM {_train_label_stats_sql("split_rows")} WHERE train_rows >= 10 GROUP BY ALL"""

HOLDOUT_ROWS = f"""
    WITH {TRAINING_ROWS}
    SELECT city, station_id, date, pm2_5, train_min, train_mean, train_max
    FROM {_train_label_stats_sql("split_rows")} WHERE train_rows >= 10 AND split = 'test'"""

LAG_HOLDOUT_ROWS = f"""
    WITH {TRAINING_ROWS}
    SELECT city, station_id, date, pm2_5, pm2_5_lag1, train_rows, train_min, train_mean, train_max
    FROM {_train_label_stats_sql("lag_rows")} WHERE rows_all >= 12 AND split = 'test'"""

TUNED_STATIONS = f"""
    WITH {TRAINING_ROWS}
    SELECT station_id, rows_all, train_rows, {_NAIVE_MAE}
    FROM {_train_label_stats_sql("lag_rows")} WHERE rows_all >= 12 GROUP BY ALL"""

MODELS_AFTER_RETRAINING = f"""
    WITH {TRAINING_ROWS},
    trainable AS (
        SELECT station_id, 'rf' AS variant, count(*) AS train_rows, max(date) AS train_end
        FROM split_rows WHERE split = 'train' AND train_rows >= 10 GROUP BY ALL
    ),
    retrained AS (
        SELECT station_id, variant, if(old.variant IS NULL, 'added', 'replaced') AS action,
            new.train_rows, new.train_end, 400::BIGINT AS trees
        FROM trainable new LEFT JOIN saved_models old USING (station_id, variant)
        WHERE NOT {features_compatible_sql()} OR old.train_end IS NULL OR old.train_end < new.train_end
    )
    FROM retrained
    UNION ALL
    SELECT station_id, variant, 'kept', train_rows, train_end, len(forest.roots)
    FROM saved_models ANTI JOIN retrained USING (station_id, variant)"""

COMPARED_BASELINES = f"""
    WITH RECURSIVE {TRAINING_ROWS}, {score_forest_sql("base", "split_rows", "rf")}
    SELECT station_id, rows_all, len(features) AS feats_baseline,
        avg(abs(pred - pm2_5)) FILTER (split = 'test') AS mae80_baseline, len(features) + 3 AS feats_lag123,
        count(*) FILTER (recent) AS rows14, avg(abs(pred - pm2_5)) FILTER (recent) AS mae14_baseline
    FROM base JOIN saved_models USING (station_id)
    WHERE variant = 'rf' AND {features_compatible_sql()} AND base.train_rows >= 12 GROUP BY ALL"""

POOLED_MODEL_ROWS = f"""
    WITH {TRAINING_ROWS},
    wanted AS (
        SELECT 'holdout' AS role, city, station_id, date, pm2_5 FROM split_rows WHERE split = 'test'
        UNION ALL
        SELECT 'forecast', city, station_id, date, NULL FROM complete_features
        WHERE date BETWEEN {TODAY} AND {TODAY} + 6 AND station_id IN (
            SELECT station_id FROM stations EXCEPT SELECT station_id FROM split_rows WHERE train_rows >= 10
        )
    )
    FROM wanted WHERE EXISTS (FROM split_rows WHERE split = 'train')"""

CONSTANT_FEATURES = f"""
    WITH {TRAINING_ROWS}
    SELECT station_id, feature, train_rows, count(DISTINCT x) = 1 AS is_constant
    FROM (UNPIVOT split_rows ON {FEATURE_LIST} INTO NAME feature VALUE x)
    WHERE train_rows >= 10 AND split = 'train' GROUP BY ALL"""

BACKTEST_WEEKS = f"""
    WITH {TRAINING_ROWS},
    replayed AS (
        SELECT *, if(date < origin, 'train', 'test') AS split,
            avg(pm2_5) FILTER (date < origin) OVER (PARTITION BY station_id, origin) AS train_mean
        FROM (SELECT *, unnest([{TODAY} - 21, {TODAY} - 14, {TODAY} - 7]) AS origin FROM pairs) WHERE date <= origin + 6
    )
    SELECT station_id, origin, count(*) FILTER (split = 'train') AS train_rows,
        count(*) FILTER (split = 'test') AS test_rows, {_NAIVE_MAE}
    FROM replayed GROUP BY ALL HAVING train_rows >= 10 AND test_rows > 0"""

DAYS_SCORED_AFTER_BACKFILL = f"""
    WITH features AS ({BACKFILL_DAILY_FEATURES}), labels AS ({BACKFILL_DAILY_LABELS}),
    pairs AS (FROM labels JOIN features USING (city, station_id, date) WHERE pm2_5 IS NOT NULL AND {HAS_COMPLETE_FEATURES}),
    trained AS (
        SELECT station_id, train_rows, min(pm2_5) AS train_min, max(pm2_5) AS train_max
        FROM ({split("pairs")}) WHERE split = 'train' AND train_rows >= 10 GROUP BY ALL
    )
    SELECT station_id, date, if(date < {TODAY}, 'hindcast', 'forecast') AS horizon,
        if(date < {TODAY}, pm2_5, NULL) AS pm2_5_true, train_rows, train_min, train_max, {HAS_COMPLETE_FEATURES} AS scored
    FROM features JOIN stations USING (city, station_id) JOIN trained USING (station_id)
    LEFT JOIN labels USING (city, station_id, date)
    WHERE date BETWEEN {TODAY} - 14 AND {TODAY} + 9"""

LAG_ROWS = f"WITH {TRAINING_ROWS} FROM lag_rows"

_HAS_WEATHER = render_for_each("{0} IS NOT NULL", DAILY_VARIABLES, " AND ")

DAYS_SCORED_FROM_DAILY_FEEDS = f"""
    WITH {DAILY_RESPONSES},
    pairs AS (SELECT station_id, date, pm2_5 FROM spots JOIN weather USING (station_id, date) WHERE {_HAS_WEATHER}),
    split_rows AS ({split("pairs", "date")}),
    trained AS (
        SELECT station_id, train_rows, train_min, train_mean, train_max
        FROM {_train_label_stats_sql("split_rows")} WHERE position = 1 AND train_rows >= 10
    )
    SELECT station_id, date, if(date < {TODAY}, 'hindcast', 'forecast') AS horizon,
        if(date < {TODAY}, pm2_5, NULL) AS pm2_5_true, train_rows, train_min, train_mean, train_max,
        {_HAS_WEATHER} AS scored
    FROM weather JOIN trained USING (station_id) LEFT JOIN spots USING (station_id, date)
    WHERE date - {TODAY} BETWEEN -14 AND 9"""

STATIONS_TRAINED_ON_LIVE_DATA = f"""
    WITH {TRAINING_ROWS},
    live_labels AS ({STREAM_DAILY_LABELS}), live_features AS ({STREAM_DAILY_FEATURES}),
    promoted AS ({PROMOTE_SPOT_LABELS}),
    fresh_labels AS (
        SELECT city, station_id, date, coalesce(live.pm2_5, promoted.pm2_5) AS pm2_5,
            if(live.pm2_5 IS NULL, source_version, 0) AS source_version
        FROM live_labels live FULL JOIN promoted USING (city, station_id, date)
    ),
    fresh_features AS (
        SELECT city, station_id, date, hours, {render_for_each("coalesce(live.{0}, old.{0}) AS {0}", FEATURES)}
        FROM live_features live FULL JOIN complete_features old USING (city, station_id, date)
    ),
    fresh_pairs AS (FROM fresh_labels JOIN fresh_features USING (city, station_id, date) WHERE {HAS_COMPLETE_FEATURES}),
    fresh_rows AS ({split("fresh_pairs")})
    SELECT station_id, rows_all, count(*) FILTER (source_version = 0) AS streamed_labels,
        count(*) FILTER (source_version = 1) AS spot_labels, count(hours) AS streamed_features,
        train_rows, train_end, {_NAIVE_MAE}
    FROM {_train_label_stats_sql("fresh_rows")} WHERE train_rows >= 10 GROUP BY ALL"""

NETWORK_WEEKS = f"""
    WITH {TRAINING_ROWS}, {UPCOMING_WEEK},
    startable AS (SELECT station_id FROM station_labels WHERE date < {TODAY} GROUP BY ALL HAVING count(*) >= 3),
    tuned AS (
        SELECT station_id, train_min, train_max FROM {_train_label_stats_sql("lag_rows")}
        WHERE position = 1 AND rows_all >= 12 AND station_id IN (FROM startable)
    )
    SELECT station_id, date, position::INT AS step, if(train_min IS NULL, 'pooled', 'tuned') AS model,
        {HAS_COMPLETE_FEATURES} AS complete, train_min, train_max
    FROM week SEMI JOIN stations USING (station_id) LEFT JOIN tuned USING (station_id)"""

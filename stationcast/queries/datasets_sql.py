"""DuckDB SQL for the training datasets and their coverage and quality reports."""

from stationcast.queries.common_sql import (
    HAS_COMPLETE_FEATURES,
    DAILY_LIST,
    DAILY_RESPONSES,
    FEATURE_LIST,
    VALID_LABELS,
    TODAY,
    TRAINING_ROWS,
    VIEW_ROWS,
    band_sql,
    render_for_each,
    first_per_key_sql,
    features_compatible_sql,
    snapped,
    split,
)
from stationcast.schemas import DAILY_VARIABLES

TRAINING_SET = f"""
    WITH {TRAINING_ROWS}
    SELECT city, station_id, date, position, split, pm2_5, {FEATURE_LIST} FROM split_rows"""

LAG_FEATURES = f"""
    WITH {TRAINING_ROWS}
    SELECT city, station_id, date, pm2_5, pm2_5_lag1, pm2_5_lag2, pm2_5_lag3, lag3_days, split FROM lag_rows"""

CALENDAR_LAG_FEATURES = f"""
    WITH {VALID_LABELS}
    SELECT d.station_id, d.date, d.city, d.pm2_5, a.pm2_5 AS pm2_5_lag1, b.pm2_5 AS pm2_5_lag2, c.pm2_5 AS pm2_5_lag3,
        a.date IS NOT NULL AND b.date IS NOT NULL AND c.date IS NOT NULL AS lag_complete
    FROM station_labels d
    LEFT JOIN station_labels a ON a.station_id = d.station_id AND a.date = d.date - 1
    LEFT JOIN station_labels b ON b.station_id = d.station_id AND b.date = d.date - 2
    LEFT JOIN station_labels c ON c.station_id = d.station_id AND c.date = d.date - 3"""

FEATURE_VIEW_ROWS = f"WITH {VIEW_ROWS} SELECT * FROM view_rows"

MIXED_VERSION_TRAINING_SET = f"""
    WITH {DAILY_RESPONSES}, {VALID_LABELS},
    pairs AS (
        SELECT city, station_id, date, pm2_5, {DAILY_LIST} FROM known_labels JOIN weather USING (station_id, date)
        WHERE {render_for_each("{0} IS NOT NULL", DAILY_VARIABLES, " AND ")}
    )
    SELECT city, station_id, date, split, pm2_5, {DAILY_LIST} FROM ({split("pairs")})"""

RESTORE_CITY = """
    SELECT row_id, station_id, date, l.city
    FROM stored_features
    LEFT JOIN (SELECT DISTINCT station_id, date, city FROM stored_labels) l USING (station_id, date)"""

_SIDE_COVERAGE = (
    "count(*) FILTER (side = '{0}') AS {0}_rows, "
    "min(date) FILTER (side = '{0}') AS {0}_first, max(date) FILTER (side = '{0}') AS {0}_last"
)

COVERAGE_REPORT = f"""
    WITH {TRAINING_ROWS},
    sides AS (
        SELECT station_id, date, 'label' AS side FROM stored_labels
        UNION ALL SELECT station_id, date, 'feature' FROM stored_features
        UNION ALL SELECT station_id, date, 'overlap' FROM pairs
    )
    SELECT station_id, {render_for_each(_SIDE_COVERAGE, ("label", "feature", "overlap"))} FROM sides GROUP BY ALL"""

STATION_ELIGIBILITY = f"""
    WITH {TRAINING_ROWS},
    counts AS (SELECT station_id, count(date) AS n FROM stations LEFT JOIN pairs USING (station_id) GROUP BY ALL)
    SELECT station_id, n AS rows_all, n * 4 // 5 AS train_rows, n - n * 4 // 5 AS test_rows,
        greatest(n - 3, 0) AS lag_rows,
        CASE WHEN n = 0 THEN 'no_rows' WHEN n < 13 THEN 'too_few' ELSE 'ok' END AS train_status,
        CASE WHEN n = 0 THEN 'no_rows' WHEN variant IS NULL THEN 'no_model' WHEN NOT {features_compatible_sql()} THEN 'bad_features'
            WHEN n < 15 THEN 'too_few' ELSE 'ok' END AS compare_status
    FROM counts LEFT JOIN (FROM saved_models WHERE variant = 'rf') USING (station_id)"""

DATA_CHECKS = f"""
    WITH {TRAINING_ROWS},
    days AS (FROM stored_features WHERE date BETWEEN {TODAY} - 14 AND {TODAY} + 9 {first_per_key_sql("station_id, date")}),
    counts AS (
        SELECT station_id,
            (SELECT count(*) FROM pairs p WHERE p.station_id = s.station_id) AS overlap_rows,
            (SELECT count(*) FROM days d WHERE d.station_id = s.station_id) AS window_days,
            (SELECT least(count(*), 7) FROM days d WHERE d.station_id = s.station_id AND date >= {TODAY})
                AS forecast_days,
            (SELECT count(*) FROM days d WHERE d.station_id = s.station_id AND NOT {HAS_COMPLETE_FEATURES}) AS incomplete_days,
            (
                SELECT count(*) FROM known_labels l
                WHERE l.station_id = s.station_id AND l.city = s.city AND date BETWEEN {TODAY} - 14 AND {TODAY} - 1
            ) AS truth_days
        FROM stations s
    )
    SELECT *, CASE WHEN overlap_rows = 0 THEN 'no_overlap' WHEN window_days = 0 THEN 'empty_window'
        WHEN forecast_days < 7 THEN 'short_forecast' ELSE 'ok' END AS status
    FROM counts"""

FEATURE_PROFILE = f"""
    WITH {TRAINING_ROWS},
    cells AS (UNPIVOT (FROM split_rows WHERE train_rows >= 10) ON {FEATURE_LIST} INTO NAME feature VALUE x),
    train AS (
        SELECT station_id, feature, avg(x) AS mean, min(x) AS low, max(x) AS high,
            if(low < high AND min(pm2_5) < max(pm2_5), corr(x, pm2_5), NULL) AS correlation
        FROM cells WHERE split = 'train' GROUP BY ALL
    )
    SELECT station_id, feature, {snapped("mean")} AS train_mean, {snapped("low")} AS train_min,
        {snapped("high")} AS train_max, {snapped("avg(x)")} AS test_mean,
        count(*) FILTER (x < low OR x > high) AS test_outside, {snapped("correlation")} AS label_corr
    FROM cells JOIN train USING (station_id, feature) WHERE split = 'test' GROUP BY ALL"""

LABEL_GAPS = f"""
    WITH {TRAINING_ROWS},
    gaps AS (
        SELECT station_id, date + 1 AS gap_start, lead(date) OVER (PARTITION BY station_id ORDER BY date) - 1 AS gap_end
        FROM station_labels QUALIFY gap_end >= gap_start
    )
    SELECT g.station_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS days,
        count(DISTINCT date) AS feature_days
    FROM gaps g LEFT JOIN complete_features f ON f.station_id = g.station_id AND date BETWEEN gap_start AND gap_end
    GROUP BY ALL"""

STUCK_SENSOR_SPELLS = f"""
    WITH {VALID_LABELS},
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date)
            - row_number() OVER (PARTITION BY station_id, pm2_5 ORDER BY date) AS island
        FROM station_labels
    )
    SELECT station_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days, pm2_5
    FROM islands GROUP BY station_id, pm2_5, island HAVING days >= 3"""

LABEL_AUTOCORRELATION = f"""
    WITH {VALID_LABELS},
    summary AS (
        SELECT d.station_id, lag_days, count(e.pm2_5) AS pairs, avg(abs(d.pm2_5 - e.pm2_5)) AS change,
            corr(d.pm2_5, e.pm2_5) AS pearson,
            count(DISTINCT d.pm2_5) FILTER (e.pm2_5 IS NOT NULL) > 1 AND count(DISTINCT e.pm2_5) > 1 AS both_vary
        FROM (SELECT *, unnest([1, 2, 3]) AS lag_days FROM station_labels) d
        LEFT JOIN station_labels e ON e.station_id = d.station_id AND e.date = d.date - lag_days
        GROUP BY ALL
    )
    SELECT station_id, lag_days, pairs, if(both_vary, {snapped("pearson")}, NULL) AS correlation,
        {snapped("change")} AS mean_abs_change
    FROM summary"""

BAND_DAYS_BY_MONTH = f"""
    WITH {VALID_LABELS},
    counts AS (
        SELECT city, date_trunc('month', date)::DATE AS month, {band_sql("pm2_5", "'Out of range'")} AS band,
            count(*) AS station_days, count(DISTINCT station_id) AS stations
        FROM known_labels GROUP BY ALL
    )
    SELECT *, station_days / sum(station_days) OVER (PARTITION BY city, month) AS share FROM counts"""

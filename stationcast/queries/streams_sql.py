"""DuckDB SQL for the final state of each streaming output table after all input has been processed."""

from stationcast.queries.common_sql import (
    DAILY_LIST,
    DAILY_RESPONSES,
    HOURLY_RESPONSES,
    VALID_LABELS,
    READINGS,
    TODAY,
    band_sql,
    first_per_key_sql,
    score_forest_sql,
    to_utc_sql,
)
from stationcast.queries.reports_sql import VERIFIED_FORECASTS

STREAM_DAILY_WEATHER = f"""
    WITH {DAILY_RESPONSES}
    SELECT station_id, date, {DAILY_LIST}, payload_id, {to_utc_sql("fetched_at")}::DATE AS fetched_on FROM weather"""

STREAM_OBSERVATIONS = f"WITH {DAILY_RESPONSES} SELECT * EXCLUDE city FROM spots"

STREAM_FEED_HEALTH = f"""
    WITH {HOURLY_RESPONSES}, {DAILY_RESPONSES},
    classed AS (
        SELECT feed, fetched_at, json, json_type(json, '$.hourly') = 'OBJECT' AS good
        FROM hourly_responses WHERE feed IN ('air', 'wx')
        UNION ALL SELECT feed, fetched_at, json, json_type(json, '$.daily') = 'OBJECT'
        FROM daily_responses WHERE feed = 'daily'
        UNION ALL SELECT feed, fetched_at, json, json_extract_string(json, '$.status') = 'ok'
        FROM daily_responses WHERE feed = 'observation'
    )
    SELECT feed, {to_utc_sql("fetched_at")}::DATE AS fetched_on, hour({to_utc_sql("fetched_at")})::INT AS fetched_hour,
        count(*) AS responses, count(*) - count(json) AS unreadable,
        count(json) - count(*) FILTER (good) AS refused, count(*) FILTER (good) AS answered
    FROM classed GROUP BY ALL"""

STREAM_DAILY_FEATURES = f"WITH {HOURLY_RESPONSES} SELECT * FROM new_features"

STREAM_DAILY_LABELS = f"""
    WITH {READINGS}
    SELECT station_id, date, city, readings, pm2_5 FROM sensor_means JOIN stations USING (station_id)"""

STREAM_LATEST_LAGS = f"""
    WITH {VALID_LABELS},
    history AS (
        SELECT station_id, list(pm2_5 ORDER BY date DESC) AS past, list(date ORDER BY date DESC) AS dates
        FROM station_labels WHERE date < {TODAY} GROUP BY ALL
    )
    SELECT station_id, past[1] AS pm2_5_lag1, past[2] AS pm2_5_lag2, past[3] AS pm2_5_lag3,
        dates[1] AS lag1_date, dates[2] AS lag2_date, dates[3] AS lag3_date
    FROM history"""

STREAM_SCORING = f"""
    WITH RECURSIVE days AS (FROM stored_features {first_per_key_sql("station_id, date")}), {score_forest_sql("base", "days", "rf")}
    SELECT station_id, date, row_id, pred AS pm2_5_pred, {band_sql("round(pred, 6)")} AS band
    FROM base JOIN saved_models USING (station_id) WHERE variant = 'rf'"""

STREAM_FORECAST_ERRORS = f"""
    WITH {VERIFIED_FORECASTS}
    SELECT station_id, issued_on, date, lead_days, pm2_5_pred, truth AS pm2_5_true, abs(error) AS abs_error
    FROM verified"""

"""DuckDB SQL for the jobs that write feature and label tables."""

from stationcast.queries.common_sql import (
    HAS_COMPLETE_FEATURES,
    DAILY_LIST,
    DAILY_RESPONSES,
    FEATURE_LIST,
    DEDUPLICATED_ROWS,
    HOURLY_RESPONSES,
    VALID_LABELS,
    READINGS,
    SENSOR_FILE_LINES,
    snapped,
    value,
)
from stationcast.schemas import FEATURES

_CHANGE_TYPE = "CASE WHEN new.date IS NULL THEN 'kept' WHEN old.date IS NULL THEN 'inserted' ELSE 'replaced' END"

BACKFILL_FEATURE_STORE = f"""
    WITH {HOURLY_RESPONSES}, {SENSOR_FILE_LINES}, {DEDUPLICATED_ROWS},
    feature_counts AS (
        SELECT station_id, count(*) AS days, count(old.date) AS replaced
        FROM new_features LEFT JOIN first_features old USING (city, station_id, date) GROUP BY ALL
    ),
    label_counts AS (
        SELECT station_id, count(*) AS days, count(old.date) AS replaced
        FROM new_labels LEFT JOIN first_labels old USING (city, station_id, date) GROUP BY ALL
    )
    SELECT station_id, city,
        CASE WHEN station_id NOT IN (SELECT station_id FROM hourly_payloads) THEN 'no_request'
            WHEN f.days IS NULL THEN 'failed' ELSE 'ok' END AS feature_status,
        coalesce(f.days, 0) AS feature_days, coalesce(f.replaced, 0) AS feature_days_replaced,
        CASE WHEN sensor_csv IS NULL THEN 'no_file' WHEN content IS NULL THEN 'missing'
            WHEN time_column IS NULL OR value_column IS NULL THEN 'no_columns'
            WHEN l.days IS NULL THEN 'no_readings' ELSE 'ok' END AS label_status,
        coalesce(l.days, 0) AS label_days, coalesce(l.replaced, 0) AS label_days_replaced
    FROM stations LEFT JOIN feature_counts f USING (station_id) LEFT JOIN label_counts l USING (station_id)
    LEFT JOIN layouts ON path = sensor_csv"""

BACKFILL_DAILY_FEATURES = f"""
    WITH {HOURLY_RESPONSES}, {DEDUPLICATED_ROWS}
    SELECT city, station_id, date, {FEATURE_LIST} FROM new_features
    UNION ALL
    SELECT city, station_id, date, {", ".join(map(snapped, FEATURES))}
    FROM first_features ANTI JOIN new_features USING (city, station_id, date)"""

BACKFILL_DAILY_LABELS = f"""
    WITH {SENSOR_FILE_LINES}, {DEDUPLICATED_ROWS}
    SELECT city, station_id, date, coalesce(new.pm2_5, old.pm2_5) AS pm2_5, {_CHANGE_TYPE} AS change
    FROM new_labels new FULL JOIN first_labels old USING (city, station_id, date)"""

UPSERT_DAILY_LABELS = f"""
    WITH {READINGS}, {DEDUPLICATED_ROWS}
    SELECT city, station_id, date, coalesce(new.pm2_5, old.pm2_5) AS pm2_5, old.pm2_5 AS old_pm2_5, {_CHANGE_TYPE} AS change
    FROM (FROM sensor_means JOIN stations USING (station_id)) new
    FULL JOIN first_labels old USING (city, station_id, date)"""

DAILY_INGEST = f"""
    WITH {DAILY_RESPONSES}
    SELECT station_id, date, weather.date IS NOT NULL AS has_weather, {DAILY_LIST},
        spots.date IS NOT NULL AS has_label, pm2_5
    FROM weather FULL JOIN spots USING (station_id, date)"""

PROMOTE_SPOT_LABELS = f"""
    WITH {DAILY_RESPONSES}, {VALID_LABELS}
    SELECT city, station_id, date, coalesce(means.pm2_5, spots.pm2_5) AS pm2_5,
        if(means.pm2_5 IS NULL, 1, 2) AS source_version
    FROM known_labels means FULL JOIN spots USING (city, station_id, date)"""


def _describe_table_sql(
    name: str, version: int, primary_key: list[str], relation: str
) -> str:
    return f"""
    SELECT '{name}' AS name, {version} AS version, {primary_key} AS primary_key, 'date' AS event_time,
        count(*) AS row_count, count(DISTINCT station_id) AS stations, min(date) AS first_date, max(date) AS last_date
    FROM {relation}"""


FEATURE_TABLE_VERSIONS = f"""
    WITH {DAILY_RESPONSES}, {DEDUPLICATED_ROWS}
    {_describe_table_sql("weather_daily_forecast", 1, ["station_id"], "weather")}
    UNION ALL {_describe_table_sql("weather_daily_forecast", 2, ["city", "station_id"], "first_features")}
    UNION ALL {_describe_table_sql("air_quality_daily", 1, ["station_id"], "spots")}
    UNION ALL {_describe_table_sql("air_quality_daily", 2, ["city", "station_id"], "first_labels")}"""


def _duplicate_keys_sql(
    table: str, value_cols: tuple[str, ...], is_complete_sql: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, city, station_id, date, count(*) AS copies, min(row_id) AS kept_row_id,
        count(DISTINCT [{", ".join(map(value, value_cols))}]) AS distinct_versions,
        bool_or({is_complete_sql}) AND NOT arg_min({is_complete_sql}, row_id) AS loses_complete_row
    FROM {table} GROUP BY ALL HAVING copies > 1"""


COMPACT_STORED_TABLES = f"""
    {_duplicate_keys_sql("stored_features", FEATURES, HAS_COMPLETE_FEATURES)}
    UNION ALL {_duplicate_keys_sql("stored_labels", ("pm2_5",), f"{value('pm2_5')} IS NOT NULL")}"""

"""DuckDB SQL for the queries over the station registry, sensor files and raw sensor readings."""

from stationcast.queries.common_sql import (
    DAILY_RESPONSES,
    READINGS,
    SENSOR_FILE_LINES,
    offset_minutes_sql,
)
from stationcast.schemas import AIR_VARIABLES, DAILY_VARIABLES, WEATHER_VARIABLES

STATION_REGISTRY_AUDIT = """
    SELECT station_id, city,
        CASE WHEN sensor_csv IS NULL THEN 'none' WHEN f.path IS NULL THEN 'missing'
            WHEN f.content IS NULL THEN 'unreadable' ELSE 'ok' END AS label_file,
        (SELECT count(*) FROM stations o WHERE o.sensor_csv = s.sensor_csv) AS stations_on_file,
        (SELECT count(*) FROM stations o WHERE o.api_id = s.api_id) AS stations_on_api_id,
        (SELECT count(*) - 1 FROM stations o WHERE lower(o.station_id) = lower(s.station_id)) AS case_twins,
        CASE WHEN own_path IN (SELECT path FROM prediction_files) THEN 'ok'
            WHEN lower(own_path) IN (SELECT lower(path) FROM prediction_files) THEN 'miscased'
            ELSE 'missing' END AS prediction_file
    FROM (SELECT *, 'outputs/' || station_id || '_predictions.csv' AS own_path FROM stations) s
    LEFT JOIN sensor_files f ON f.path = sensor_csv"""

BACKFILL_WINDOW = f"""
    WITH {SENSOR_FILE_LINES},
    zones AS (
        SELECT name AS timezone, timezone(name, TIMESTAMPTZ '2024-11-05 18:20:00+00')::DATE AS today
        FROM pg_timezone_names()
    ),
    spans AS (
        SELECT path, min(local_time)::DATE AS first_label, max(local_time)::DATE AS last_label
        FROM file_readings GROUP BY ALL
    )
    SELECT station_id, today, first_label, last_label,
        least(greatest(coalesce(today - last_label + 1, 14), 14), 360)::INT AS past_days,
        least(greatest(coalesce(today - first_label + 1, 14), 14), 360)::INT AS past_days_full,
        7 AS forecast_days
    FROM stations LEFT JOIN zones USING (timezone) LEFT JOIN spans ON path = sensor_csv"""

_HOURLY_CALLS = ", ".join(
    f"""('{feed}', 1, {list(variables)}, today - past_days, today + 6),
        ('{feed}', 2, {list(variables)}, today, today + 6), ('{feed}', 3, ['{fallback}'], today, today + 6)"""
    for feed, variables, fallback in (
        ("air", AIR_VARIABLES, "pm2_5"),
        ("wx", WEATHER_VARIABLES, "temperature_2m"),
    )
)

REQUEST_PLAN = f"""
    SELECT station_id, api_id, lat, lon, timezone, calls.*
    FROM stations JOIN ({BACKFILL_WINDOW}) USING (station_id), LATERAL (
        VALUES {_HOURLY_CALLS}, ('daily', 1, {list(DAILY_VARIABLES)}, today - 1, today + 7),
            ('observation', 1, [], NULL, NULL)
    ) calls (feed, attempt, variables, start_date, end_date)
    WHERE feed != 'observation' OR api_id IS NOT NULL"""

SENSOR_FILE_LAYOUTS = f"""
    WITH {SENSOR_FILE_LINES}
    SELECT path,
        CASE WHEN content IS NULL THEN 'unreadable' WHEN len(lines) = 0 THEN 'empty'
            WHEN time_column IS NULL OR value_column IS NULL THEN 'no_columns' ELSE 'ok' END AS status,
        headers, time_column, value_column, greatest(len(lines) - 1, 0) AS data_lines,
        (SELECT count(*) FROM file_readings r WHERE r.path = layouts.path) AS good_lines
    FROM layouts"""

SENSOR_FILE_READINGS = f"""
    WITH {SENSOR_FILE_LINES}
    SELECT station_id, city, local_time, pm2_5 FROM stations JOIN file_readings ON path = sensor_csv"""

PARSE_SENSOR_READINGS = f"""
    WITH {READINGS}
    SELECT reading_id, station_id, local_time, date,
        local_time - to_minutes({offset_minutes_sql("time_text")}) AS utc_time, pm2_5,
        CASE WHEN date IS NULL THEN 'bad_time' WHEN pm2_5 IS NULL THEN 'bad_value' ELSE 'ok' END AS status
    FROM readings"""

DAILY_SENSOR_MEANS = f"""
    WITH {READINGS}
    SELECT station_id, date, city, count(*) AS readings, count(r.pm2_5) AS good_readings,
        avg(r.pm2_5) AS pm2_5, min(r.pm2_5) AS pm2_5_min, max(r.pm2_5) AS pm2_5_max
    FROM readings r LEFT JOIN stations USING (station_id)
    WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""

SPOT_VS_DAILY_LABEL = f"""
    WITH {READINGS}, {DAILY_RESPONSES}
    SELECT station_id, count(*) AS days, avg(s.pm2_5) AS spot_mean, avg(m.pm2_5) AS sensor_mean,
        avg(abs(s.pm2_5 - m.pm2_5)) AS mean_abs_diff
    FROM spots s JOIN sensor_means m USING (station_id, date) GROUP BY ALL"""

# Exact reference values for the two approximate queries.
SORTED_READINGS = f"""
    WITH {READINGS}
    SELECT station_id, list(pm2_5 ORDER BY pm2_5) AS sorted_values FROM good_readings GROUP BY ALL"""

EXACT_REPORTING_STATIONS = f"""
    WITH {READINGS},
    peaks AS (SELECT station_id, date, max(pm2_5) >= 100 AS unhealthy FROM good_readings GROUP BY ALL)
    SELECT d.date,
        count(*) FILTER (p.date = d.date) AS stations,
        count(*) FILTER (p.date = d.date AND unhealthy) AS unhealthy_stations,
        count(DISTINCT station_id) AS stations_7d,
        count(DISTINCT station_id) FILTER (unhealthy) AS unhealthy_stations_7d
    FROM (SELECT DISTINCT date FROM peaks) d JOIN peaks p ON p.date BETWEEN d.date - 6 AND d.date GROUP BY ALL"""

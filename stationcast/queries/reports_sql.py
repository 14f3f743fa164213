"""DuckDB SQL for the reports on published forecasts."""

from stationcast.queries.common_sql import (
    VALID_LABELS,
    TODAY,
    band_sql,
    csv_fields_sql,
    csv_lines_sql,
    first_per_key_sql,
    local_time_sql,
    number,
    snapped,
    value,
)

_FILE_LINES = f"""
    files AS (
        SELECT path[9:-17] AS station_id, {csv_lines_sql("content")} AS lines, {csv_fields_sql("lines[1]")} AS header
        FROM prediction_files WHERE starts_with(path, 'outputs/') AND ends_with(path, '_predictions.csv')
    ),
    cells AS (
        SELECT *, {csv_fields_sql("line")} AS fields
        FROM (SELECT station_id, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
        WHERE line_no > 1 AND list_has_all(header, ['date', 'pm2_5_pred'])
    ),
    file_lines AS (
        SELECT station_id, line_no, {local_time_sql("fields[list_position(header, 'date')]")}::DATE AS date,
            {number("fields[list_position(header, 'pm2_5_pred')]")} AS pm2_5_pred,
            {number("fields[list_position(header, 'pm2_5_true')]")} AS pm2_5_true
        FROM cells WHERE date IS NOT NULL
    )"""

_RUNS = f"""
    runs AS (
        SELECT DISTINCT * REPLACE ({value("pm2_5_pred")} AS pm2_5_pred, {value("pm2_5_true")} AS pm2_5_true)
        FROM prediction_log
    ),
    newest AS (FROM runs QUALIFY issued_on = max(issued_on) OVER (PARTITION BY station_id))"""

VERIFIED_FORECASTS = f"""{_RUNS}, {VALID_LABELS},
    forecasts AS (
        SELECT city, station_id, issued_on, date, (date - issued_on)::INT AS lead_days, pm2_5_pred,
            pm2_5 AS truth, pm2_5_pred - pm2_5 AS error
        FROM runs LEFT JOIN known_labels USING (city, station_id, date)
        WHERE date >= issued_on AND pm2_5_pred IS NOT NULL
    ),
    verified AS (FROM forecasts WHERE truth IS NOT NULL)"""

STATION_DASHBOARD = f"""
    WITH {_FILE_LINES},
    errors AS (SELECT station_id, avg(abs(pm2_5_true - pm2_5_pred)) AS mae FROM file_lines GROUP BY ALL),
    week AS (
        FROM file_lines WHERE date >= {TODAY}
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date, line_no) <= 7
    ),
    means AS (SELECT station_id, avg(pm2_5_pred) AS next7_mean FROM week GROUP BY ALL),
    tomorrow AS (FROM file_lines WHERE date = {TODAY} + 1 {first_per_key_sql("station_id", "line_no")})
    SELECT station_id, display_name, station_id IN (SELECT station_id FROM files) AS has_file, mae, next7_mean,
        pm2_5_pred AS tmr, coalesce(mae::DECIMAL(38, 6)::DECIMAL(38, 2)::VARCHAR, '–') AS mae_text,
        '2024-11-05T18:20:00Z' AS updated_at
    FROM stations LEFT JOIN errors USING (station_id) LEFT JOIN means USING (station_id)
    LEFT JOIN tomorrow USING (station_id)"""

READ_PREDICTION_FILES = f"WITH {_FILE_LINES} SELECT * EXCLUDE line_no FROM file_lines"

EXPORT_PREDICTION_FILES = f"""
    WITH {_RUNS}
    SELECT station_id, date, row_number() OVER (PARTITION BY station_id ORDER BY date)::INT AS line_no,
        pm2_5_pred, pm2_5_true, city
    FROM newest"""

HINDCAST_MAE = f"""
    WITH {_RUNS}
    SELECT station_id, issued_on, count(*) FILTER (date < issued_on) AS hindcast_rows,
        count(pm2_5_true) FILTER (date < issued_on) AS truth_rows,
        avg(abs(pm2_5_true - pm2_5_pred)) FILTER (date < issued_on) AS mae,
        least(count(*) FILTER (date >= issued_on), 7) AS forecast_rows
    FROM runs GROUP BY ALL"""

FORECAST_WEEK = f"""
    WITH {_RUNS}
    SELECT station_id, issued_on, date,
        row_number() OVER (PARTITION BY station_id, issued_on ORDER BY date)::INT AS position,
        city, pm2_5_pred, {band_sql("pm2_5_pred")} AS band
    FROM runs WHERE date >= issued_on QUALIFY position <= 7"""

CHART_SERIES = f"""
    WITH {_RUNS},
    hindcast AS (
        FROM newest WHERE date < issued_on QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC) <= 14
    ),
    forecast AS (
        FROM newest WHERE date >= issued_on QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date) <= 7
    ),
    points AS (
        SELECT station_id, date, 'pred' AS series, 'hindcast' AS horizon, pm2_5_pred AS value FROM hindcast
        UNION ALL SELECT station_id, date, 'pred', 'forecast', pm2_5_pred FROM forecast
        UNION ALL SELECT station_id, date, 'true', 'hindcast', pm2_5_true FROM hindcast
        WHERE station_id IN (SELECT station_id FROM newest WHERE date < issued_on AND pm2_5_true IS NOT NULL)
    )
    SELECT *, {band_sql("value")} AS band FROM points"""

CITY_OUTLOOK = f"""
    WITH {_RUNS},
    coming AS (
        FROM runs WHERE date >= {TODAY} AND pm2_5_pred IS NOT NULL {first_per_key_sql("station_id, date", "issued_on DESC")}
    )
    SELECT city, date, count(*) AS stations, avg(pm2_5_pred) AS mean_pred, max(pm2_5_pred) AS max_pred,
        first(station_id ORDER BY pm2_5_pred DESC, station_id) AS worst_station,
        count(*) FILTER (pm2_5_pred >= 100) AS unhealthy_stations
    FROM coming GROUP BY ALL"""

LEAST_ACCURATE_STATIONS = f"""
    WITH {_RUNS},
    errors AS (
        SELECT station_id, count(*) AS days, avg(abs(pm2_5_true - pm2_5_pred)) AS mae FROM newest
        WHERE date < issued_on AND pm2_5_true IS NOT NULL AND pm2_5_pred IS NOT NULL GROUP BY ALL
    )
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY round(mae, 6) DESC, station_id)::INT AS place,
        station_id, display_name, days, mae
    FROM errors JOIN stations USING (station_id) QUALIFY place <= 5"""

ERROR_BY_LEAD_TIME = f"""
    WITH {VERIFIED_FORECASTS}
    SELECT city, lead_days, count(*) AS forecasts, count(truth) AS verified, {snapped("avg(abs(error))")} AS mae,
        {snapped("sqrt(avg(error ** 2))")} AS rmse, {snapped("avg(error)")} AS bias
    FROM forecasts GROUP BY ALL"""

BAND_CONFUSION = f"""
    WITH {VERIFIED_FORECASTS},
    counts AS (
        SELECT {band_sql("truth", "'Out of range'")} AS true_band, {band_sql("pm2_5_pred", "'Out of range'")} AS predicted_band,
            count(*) AS forecasts
        FROM verified GROUP BY ALL
    )
    SELECT *, forecasts / sum(forecasts) OVER (PARTITION BY true_band) AS share FROM counts"""

ROLLING_FORECAST_ERROR = f"""
    WITH {VERIFIED_FORECASTS},
    next_day AS (FROM verified WHERE lead_days = 1)
    SELECT d.station_id, d.date, {snapped("d.error")} AS error, count(*) AS week_days,
        {snapped("avg(abs(w.error))")} AS week_mae, {snapped("avg(w.error)")} AS week_bias
    FROM next_day d JOIN next_day w ON w.station_id = d.station_id AND w.date BETWEEN d.date - 6 AND d.date
    GROUP BY d.station_id, d.date, d.error"""

# Exact reference values for the approximate error quantiles.
SORTED_ERRORS = f"""
    WITH {VERIFIED_FORECASTS}
    SELECT city, lead_days, list(-error ORDER BY -error) AS sorted_values FROM verified GROUP BY ALL"""

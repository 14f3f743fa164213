"""DuckDB SQL for the queries over raw provider responses."""

from stationcast.queries.common_sql import (
    DAILY_LIST,
    DAILY_RESPONSES,
    HOURLY_RESPONSES,
    first_per_key_sql,
    to_utc_sql,
)
from stationcast.schemas import HOURLY_VARIABLES

FIRST_USABLE_PAYLOAD = f"""
    WITH {HOURLY_RESPONSES},
    counts AS (
        SELECT station_id, request_id, feed, count(*) AS responses,
            count(*) FILTER (payload_id IN (SELECT payload_id FROM usable)) AS usable_responses
        FROM hourly_responses GROUP BY ALL
    )
    SELECT counts.*, payload_id, attempt,
        CASE WHEN attempt IS NULL THEN 'failed' WHEN attempt = 1 THEN 'full' WHEN attempt = 2 THEN 'no_history'
            ELSE 'one_variable' END AS outcome
    FROM counts LEFT JOIN chosen USING (station_id, request_id, feed)"""

HOURLY_PAYLOAD_ROWS = f"""
    WITH {HOURLY_RESPONSES}
    SELECT payload_id, position, station_id, feed, local_time, {", ".join(HOURLY_VARIABLES)} FROM hours"""

HOURLY_JOINED_ROWS = f"WITH {HOURLY_RESPONSES} SELECT * EXCLUDE (fetched_at, payload_id) FROM joined_hours"

HOURLY_JOIN_LOSS = f"""
    WITH {HOURLY_RESPONSES},
    times AS (
        SELECT station_id, request_id, date, local_time,
            count(*) FILTER (feed = 'air') AS air, count(*) FILTER (feed = 'wx') AS wx
        FROM chosen_hours WHERE feed IN ('air', 'wx') GROUP BY ALL
    )
    SELECT station_id, request_id, date, count(*) FILTER (air > 0) AS air_hours, count(*) FILTER (wx > 0) AS wx_hours,
        count(*) FILTER (air > 0 AND wx > 0) AS shared_hours, count(*) FILTER (air > 1 OR wx > 1) AS repeated_hours
    FROM times GROUP BY ALL HAVING shared_hours < 24 OR repeated_hours > 0"""

DAILY_WIND_DIRECTION = f"""
    WITH {HOURLY_RESPONSES},
    vectors AS (
        SELECT station_id, request_id, date, count(*) AS hours, avg(wind_direction_10m) AS plain_mean,
            avg(sin(radians(wind_direction_10m))) AS east, avg(cos(radians(wind_direction_10m))) AS north,
            sqrt(east * east + north * north) AS length
        FROM chosen_hours WHERE feed = 'wx' AND wind_direction_10m IS NOT NULL GROUP BY ALL
    )
    SELECT station_id, request_id, date, hours, plain_mean,
        if(length < 1e-9, NULL, round((degrees(atan2(east, north)) + 360) % 360, 6) % 360) AS circular_mean,
        if(length < 1e-9, 0, length) AS steadiness
    FROM vectors"""

DAILY_FORECAST_ROWS = f"""
    WITH {DAILY_RESPONSES}
    SELECT payload_id, position, station_id, date, (date - {to_utc_sql("fetched_at")}::DATE)::INT AS lead_days, {DAILY_LIST}
    FROM issues"""

WEATHER_REVISIONS = f"""
    WITH {DAILY_RESPONSES},
    finals AS (FROM issues {first_per_key_sql("station_id, date", "fetched_at DESC, payload_id DESC, position DESC")})
    SELECT station_id, (date - {to_utc_sql("i.fetched_at")}::DATE)::INT AS lead_days, count(*) AS issues,
        avg(abs(i.temperature_2m_mean - f.temperature_2m_mean)) AS temperature_change,
        avg(abs(i.precipitation_sum - f.precipitation_sum)) AS precipitation_change,
        avg(abs(i.wind_speed_10m_max - f.wind_speed_10m_max)) AS wind_speed_change,
        avg(180 - abs(180 - abs(i.wind_direction_10m_dominant - f.wind_direction_10m_dominant) % 360))
            AS wind_direction_change
    FROM issues i JOIN finals f USING (station_id, date)
    WHERE (i.payload_id, i.position) != (f.payload_id, f.position) GROUP BY ALL"""

OBSERVATION_ROWS = f"""
    WITH {DAILY_RESPONSES}
    SELECT payload_id, api_id, station_id, coalesce(fault, if(station_id IS NULL, 'unknown_station', 'ok')) AS outcome,
        if(outcome = 'ok', observed_at::DATE, NULL) AS date, if(outcome = 'ok', o.pm2_5, NULL) AS pm2_5
    FROM observations o LEFT JOIN stations USING (api_id)"""

"""SQL expressions and common table expressions (CTEs) shared by the DuckDB queries.

The queries specify the expected results, favouring clarity over performance, and read from views
named after the input tables. They share only column names with the Spark implementation.
"""

from collections.abc import Iterable

from stationcast.schemas import (
    AIR_VARIABLES,
    DAILY_VARIABLES,
    FEATURES,
    HOURLY_VARIABLES,
    WEATHER_VARIABLES,
)

TODAY = "DATE '2024-11-05'"

_TIME_PATTERN = (
    r"(\d{4}[-/]\d{1,2}[-/]\d{1,2})"
    r"(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)(?:Z|([+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)))?)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def value(column: str) -> str:
    """Return SQL that replaces NaN with null in a column."""
    return f"if(isnan({column}), NULL, {column})"


def snapped(number: str) -> str:
    """Return SQL that rounds values within floating-point tolerance of zero to 0."""
    return f"if(abs({number}) <= 1e-9, 0, {number})"


def local_time_sql(text: str) -> str:
    """Return SQL that parses a local timestamp, ignoring any UTC offset. Invalid input yields null."""
    date_part, time_part = (
        f"regexp_extract({text}, '^ *{_TIME_PATTERN} *$', {group})" for group in (1, 2)
    )
    timestamp = f"try_cast(trim(replace({date_part}, '/', '-') || ' ' || {time_part}) AS TIMESTAMP)"
    return f"if(starts_with({date_part}, '0000'), NULL, {timestamp})"


def offset_minutes_sql(text: str) -> str:
    """Return SQL that extracts a timestamp string's UTC offset in minutes, defaulting to 0."""
    offset = f"nullif(regexp_extract({text}, '^ *{_TIME_PATTERN} *$', 3), '')"
    return f"coalesce(if({offset}[1] = '-', -1, 1) * (60 * {offset}[2:3]::INT + {offset}[5:6]::INT), 0)"


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double. Invalid input yields null."""
    parsed = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, ' *{_NUMBER_PATTERN} *') AND isfinite({parsed}), {parsed}, NULL)"


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def band_sql(pm2_5: str, out_of_range: str = "NULL") -> str:
    """Return SQL that maps a PM2.5 value to its air-quality band."""
    return f"""CASE WHEN {pm2_5} < 0 OR {pm2_5} > 500 THEN {out_of_range} WHEN {pm2_5} < 50 THEN 'Good'
        WHEN {pm2_5} < 100 THEN 'Moderate' WHEN {pm2_5} < 150 THEN 'Unhealthy for Some'
        WHEN {pm2_5} < 200 THEN 'Unhealthy' WHEN {pm2_5} < 300 THEN 'Very Unhealthy'
        WHEN {pm2_5} <= 500 THEN 'Hazardous' END"""


def first_per_key_sql(keys: str, order_by: str = "row_id") -> str:
    """Return a ``QUALIFY`` clause that deduplicates by key, keeping the first row in ``order_by`` order."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def features_compatible_sql(available_features: Iterable[str] = FEATURES) -> str:
    """Return a predicate that checks a model's feature list is a non-empty subset of ``available_features``."""
    matched_features = (
        f"list_filter(features, lambda name: name IN {tuple(available_features)})"
    )
    return f"coalesce(len(features) > 0 AND len({matched_features}) = len(features), false)"


def csv_lines_sql(text: str) -> str:
    """Return SQL that splits file content into non-empty lines, stripping any byte order mark."""
    return rf"list_filter(regexp_split_to_array(regexp_replace({text}, '^\x{{FEFF}}', ''), '\r?\n'), lambda l: l != '')"


def csv_fields_sql(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted field values."""
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""list_transform({raw_fields}, lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def explode_series_sql(source: str, key: str, variables: Iterable[str]) -> str:
    """Return a query that explodes the parallel arrays under ``key`` in ``source.json``, one row per valid time."""
    array_columns = render_for_each(
        f"json_extract(json, '$.{key}.{{0}}[*]') AS {{0}}", variables
    )
    unnested_columns = render_for_each("unnest({0}) AS {0}", variables)
    numeric_columns = ", ".join(
        f"{number(f'{name}::VARCHAR')} AS {name}" for name in variables
    )
    return f"""
        SELECT * REPLACE ({numeric_columns}), {local_time_sql("time")} AS local_time, local_time::DATE AS date
        FROM (
            SELECT * REPLACE (unnest(time) AS time, {unnested_columns}), generate_subscripts(time, 1)::INT - 1 AS position
            FROM (SELECT * EXCLUDE json, json_extract_string(json, '$.{key}.time[*]') AS time, {array_columns} FROM {source})
        )
        WHERE local_time IS NOT NULL"""


def _parse_responses_sql(table: str) -> str:
    json_expr = "CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END"
    return f"SELECT * EXCLUDE body, {json_expr} AS json FROM (SELECT DISTINCT * FROM {table})"


FEATURE_LIST = ", ".join(FEATURES)
DAILY_LIST = ", ".join(DAILY_VARIABLES)
HAS_COMPLETE_FEATURES = (
    "(" + " AND ".join(f"{value(name)} IS NOT NULL" for name in FEATURES) + ")"
)

SENSOR_FILE_LINES = f"""
    sensor_texts AS (SELECT path, content, {csv_lines_sql("decode(content, 'ignore')")} AS lines FROM sensor_files),
    layouts AS (
        SELECT *,
            coalesce(list_transform({csv_fields_sql("lines[1]")}, lambda h: lower(trim(h, ' '))), []) AS headers,
            list_filter(headers, lambda h: h IN ('time', 'timestamp', 'datetime', 'date', '日期', '时间'))[1]
                AS time_column,
            list_filter(headers, lambda h: h IN ('pm2.5', 'pm2_5', 'pm25', 'pm 2.5', 'pm-2.5', 'pm₂.₅', 'pm₂.5'))[1]
                AS value_column
        FROM sensor_texts
    ),
    sensor_cells AS (
        SELECT path, {csv_fields_sql("line")} AS fields,
            fields[list_position(headers, time_column)] AS time_text,
            fields[list_position(headers, value_column)] AS value_text
        FROM (SELECT path, headers, time_column, value_column, unnest(lines[2:]) AS line FROM layouts)
    ),
    file_readings AS (
        SELECT path, {local_time_sql("time_text")} AS local_time, {number("value_text")} AS pm2_5 FROM sensor_cells
        WHERE local_time IS NOT NULL AND pm2_5 IS NOT NULL
    ),
    new_labels AS (
        SELECT city, station_id, local_time::DATE AS date, avg(pm2_5) AS pm2_5
        FROM stations JOIN file_readings ON sensor_csv = path GROUP BY ALL
    )"""

READINGS = f"""
    readings AS (
        SELECT *, {local_time_sql("time_text")} AS local_time, local_time::DATE AS date, {number("pm25_text")} AS pm2_5
        FROM (SELECT DISTINCT * FROM sensor_readings)
    ),
    good_readings AS (FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL AND pm2_5 IS NOT NULL),
    sensor_means AS (
        SELECT station_id, date, count(*) AS readings, avg(pm2_5) AS pm2_5 FROM good_readings GROUP BY ALL
    )"""

_AGGREGATE_TEMPLATES = {
    "mean": "avg({0})",
    "max": "max({0})",
    "sum": "coalesce(sum({0}), 0)",
}
_DAILY_FEATURES = ", ".join(
    f"{snapped(_AGGREGATE_TEMPLATES[statistic].format(variable))} AS {variable}_{statistic}"
    for variable, statistic in (name.rsplit("_", 1) for name in FEATURES)
)

HOURLY_RESPONSES = f"""
    hourly_responses AS ({_parse_responses_sql("hourly_payloads")}),
    usable AS (FROM hourly_responses WHERE json_type(json, '$.hourly') = 'OBJECT'),
    hours AS ({explode_series_sql("usable", "hourly", HOURLY_VARIABLES)}),
    chosen AS (FROM usable {first_per_key_sql("station_id, request_id, feed", "attempt, payload_id")}),
    chosen_hours AS (FROM hours SEMI JOIN chosen USING (payload_id)),
    joined_hours AS (
        SELECT station_id, request_id, local_time, air.date,
            {render_for_each("air.{0}", AIR_VARIABLES)}, {render_for_each("wx.{0}", WEATHER_VARIABLES)}, air.fetched_at, air.payload_id
        FROM chosen_hours air JOIN chosen_hours wx USING (station_id, request_id, local_time)
        WHERE air.feed = 'air' AND wx.feed = 'wx'
    ),
    request_days AS (
        SELECT station_id, date, request_id, fetched_at, payload_id, count(*) AS hours, {_DAILY_FEATURES}
        FROM joined_hours GROUP BY ALL
    ),
    new_features AS (
        SELECT station_id, date, city, request_id, hours, {FEATURE_LIST}
        FROM request_days JOIN stations USING (station_id)
        {first_per_key_sql("station_id, date", "fetched_at DESC, payload_id DESC")}
    )"""

DAILY_RESPONSES = f"""
    daily_responses AS ({_parse_responses_sql("daily_payloads")}),
    issues AS ({explode_series_sql("(FROM daily_responses WHERE feed = 'daily')", "daily", DAILY_VARIABLES)}),
    weather AS (
        FROM issues SEMI JOIN stations USING (station_id)
        {first_per_key_sql("station_id, date", "fetched_at DESC, payload_id DESC, position DESC")}
    ),
    observations AS (
        SELECT payload_id, api_id, fetched_at,
            {local_time_sql("json_extract_string(json, '$.data.time.s')")} AS observed_at,
            {number("json_extract_string(json, '$.data.iaqi.pm25.v')")} AS pm2_5,
            CASE WHEN json IS NULL THEN 'bad_body'
                WHEN json_extract_string(json, '$.status') IS DISTINCT FROM 'ok' THEN 'not_ok'
                WHEN observed_at IS NULL THEN 'bad_time' WHEN pm2_5 IS NULL THEN 'bad_value' END AS fault
        FROM daily_responses WHERE feed = 'observation'
    ),
    spots AS (
        SELECT station_id, observed_at::DATE AS date, city, pm2_5, observed_at, payload_id
        FROM observations JOIN stations USING (api_id) WHERE fault IS NULL
        {first_per_key_sql("station_id, date", "fetched_at DESC, payload_id DESC")}
    )"""

DEDUPLICATED_ROWS = f"""
    first_features AS (
        SELECT city, station_id, date, {", ".join(f"{value(name)} AS {name}" for name in FEATURES)}
        FROM stored_features {first_per_key_sql("city, station_id, date")}
    ),
    first_labels AS (
        SELECT city, station_id, date, {value("pm2_5")} AS pm2_5 FROM stored_labels {first_per_key_sql("city, station_id, date")}
    )"""

VALID_LABELS = f"""
    valued_labels AS (FROM stored_labels WHERE NOT isnan(pm2_5)),
    known_labels AS (FROM valued_labels {first_per_key_sql("city, station_id, date")}),
    station_labels AS (FROM valued_labels {first_per_key_sql("station_id, date")})"""


def split(source: str, order_by: str = "date, city") -> str:
    """Return a query that assigns an 80/20 train/test split per station, in ``order_by`` order."""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {order_by})::INT AS position,
            count(*) OVER (PARTITION BY station_id) AS rows_all, rows_all * 4 // 5 AS train_rows,
            if(position <= train_rows, 'train', 'test') AS split,
            dense_rank() OVER (PARTITION BY station_id ORDER BY date DESC) <= 14 AS recent
        FROM {source}"""


TRAINING_ROWS = f"""{VALID_LABELS},
    complete_features AS (FROM stored_features WHERE {HAS_COMPLETE_FEATURES} {first_per_key_sql("city, station_id, date")}),
    pairs AS (
        SELECT f.row_id, city, station_id, date, pm2_5, {FEATURE_LIST}
        FROM known_labels JOIN complete_features f USING (city, station_id, date)
    ),
    split_rows AS ({split("pairs")}),
    lagged AS (
        SELECT *, lag(pm2_5, 1) OVER w AS pm2_5_lag1, lag(pm2_5, 2) OVER w AS pm2_5_lag2,
            lag(pm2_5, 3) OVER w AS pm2_5_lag3, (date - lag(date, 3) OVER w)::INT AS lag3_days
        FROM pairs WINDOW w AS (PARTITION BY station_id ORDER BY date, city) QUALIFY row_number() OVER w > 3
    ),
    lag_rows AS ({split("lagged")})"""

VIEW_ROWS = f"""
    allowed AS (SELECT station_id FROM stations WHERE sensor_csv IS NOT NULL),
    view_rows AS (
        SELECT l.row_id AS label_row_id, f.row_id AS feature_row_id, city, station_id, date,
            {value("pm2_5")} IS NOT NULL AND {HAS_COMPLETE_FEATURES} AS complete,
            {", ".join(f"{value(name)} AS {name}" for name in ("pm2_5", *FEATURES))}
        FROM stored_labels l JOIN stored_features f USING (city, station_id, date)
        WHERE station_id IN (FROM allowed) OR NOT EXISTS (FROM allowed)
    )"""


def score_forest_sql(
    cte_name: str, source: str, variant: str, input_columns: Iterable[str] = FEATURES
) -> str:
    """Return CTEs for ``WITH RECURSIVE`` that score each row of ``source`` by traversing its station's forest.

    ``source`` must have a unique ``row_id``. ``<cte_name>_votes`` holds each tree's prediction as ``vote``.
    ``<cte_name>`` holds every source row plus ``pred``, which is null if there is no model or it cannot score the row.
    """
    feature_cases = render_for_each(
        "WHEN '{0}' THEN if(isnan({0}), NULL, {0})", input_columns, " "
    )
    return f"""
    {cte_name}_nodes AS (
        SELECT station_id, generate_subscripts(forest.feature, 1) - 1 AS node, unnest(forest.feature) AS feature,
            unnest(forest.threshold) AS threshold, unnest(forest.left_child) AS left_child,
            unnest(forest.right_child) AS right_child, unnest(forest.value) AS vote
        FROM saved_models WHERE variant = '{variant}'
    ),
    {cte_name}_inputs AS (
        SELECT row_id, station_id, forest.roots, list_transform(features, lambda f: CASE f {feature_cases} END) AS inputs
        FROM {source} JOIN saved_models USING (station_id)
        WHERE variant = '{variant}' AND len(inputs) > 0 AND list_count(inputs) = len(inputs)
    ),
    {cte_name}_walk AS (
        SELECT row_id, station_id, inputs, generate_subscripts(roots, 1) AS tree, unnest(roots) AS node
        FROM {cte_name}_inputs
        UNION ALL
        SELECT row_id, station_id, inputs, tree, if(inputs[feature + 1] <= threshold, left_child, right_child)
        FROM {cte_name}_walk JOIN {cte_name}_nodes USING (station_id, node) WHERE feature != -1
    ),
    {cte_name}_votes AS (
        SELECT row_id, tree, vote FROM {cte_name}_walk JOIN {cte_name}_nodes USING (station_id, node) WHERE feature = -1
    ),
    {cte_name} AS (
        FROM {source} LEFT JOIN (SELECT row_id, avg(vote) AS pred FROM {cte_name}_votes GROUP BY ALL) USING (row_id)
    )"""

"""Column names and the declared schemas of the input tables."""

LABEL_COL = "pm2_5"
PREDICTION_COL = "pm2_5_pred"
TRUTH_COL = "pm2_5_true"

STATION_KEY = ("station_id",)
STATION_DAY_KEY = ("station_id", "date")
CITY_STATION_DAY_KEY = ("city", "station_id", "date")
MODEL_KEY = ("station_id", "variant")

# Variables in the provider's two hourly feeds and its daily feed, named as in the API responses.
AIR_VARIABLES = (
    "pm2_5",
    "pm10",
    "ozone",
    "nitrogen_dioxide",
    "carbon_monoxide",
    "sulphur_dioxide",
    "us_aqi",
)
WEATHER_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "wind_speed_10m",
    "wind_direction_10m",
    "precipitation",
    "pressure_msl",
    "visibility",
)
DAILY_VARIABLES = (
    "temperature_2m_mean",
    "precipitation_sum",
    "wind_speed_10m_max",
    "wind_direction_10m_dominant",
)

HOURLY_FEEDS = {"air": AIR_VARIABLES, "wx": WEATHER_VARIABLES}
HOURLY_VARIABLES = AIR_VARIABLES + WEATHER_VARIABLES

# Model features in table column order, each named <hourly variable>_<daily aggregate>.
FEATURES = (
    "pm2_5_mean",
    "pm2_5_max",
    "pm10_mean",
    "ozone_mean",
    "nitrogen_dioxide_mean",
    "carbon_monoxide_mean",
    "sulphur_dioxide_mean",
    "us_aqi_mean",
    "temperature_2m_mean",
    "relative_humidity_2m_mean",
    "dew_point_2m_mean",
    "wind_speed_10m_mean",
    "wind_direction_10m_mean",
    "precipitation_sum",
    "pressure_msl_mean",
    "visibility_mean",
)
LAG_COLUMNS = ("pm2_5_lag1", "pm2_5_lag2", "pm2_5_lag3")
FEATURES_AND_LAGS = FEATURES + LAG_COLUMNS

# Model variants: the 16 base features only, with three lag features, and with tuned hyperparameters.
BASELINE_VARIANT = "rf"
LAG_VARIANT = "rf_lag123"
TUNED_VARIANT = "rf_tuned"
DAILY_FEEDS_VARIANT = "rf_daily"

FOREST_TYPE = (
    "STRUCT<roots: ARRAY<INT>, feature: ARRAY<INT>, threshold: ARRAY<DOUBLE>, "
    "left_child: ARRAY<INT>, right_child: ARRAY<INT>, value: ARRAY<DOUBLE>>"
)

# One block of trees from a trained forest. split_gains has one entry per feature. held_out has one entry per
# row scored during training, with the sum of the block's tree predictions for that row.
FITTED_BLOCK_SCHEMA = (
    f"features ARRAY<STRING>, train_rows BIGINT, train_end DATE, first_tree INT, trees INT, forest {FOREST_TYPE}, "
    "split_gains ARRAY<DOUBLE>, held_out ARRAY<STRUCT<position: BIGINT, vote_sum: DOUBLE>>"
)


def double_columns_ddl(names: tuple[str, ...]) -> str:
    """Return a DDL string that declares each name as a DOUBLE column."""
    return ", ".join(f"{name} DOUBLE" for name in names)


INPUT_SCHEMAS = {
    "stations": (
        "station_id STRING, city STRING, display_name STRING, lat DOUBLE, lon DOUBLE, timezone STRING, "
        "api_id BIGINT, sensor_csv STRING"
    ),
    "sensor_files": "path STRING, content BINARY",
    "sensor_readings": (
        "reading_id BIGINT, station_id STRING, time_text STRING, pm25_text STRING, received_at TIMESTAMP"
    ),
    "hourly_payloads": (
        "payload_id BIGINT, request_id STRING, station_id STRING, feed STRING, attempt INT, "
        "fetched_at TIMESTAMP, body STRING"
    ),
    "daily_payloads": (
        "payload_id BIGINT, station_id STRING, api_id BIGINT, feed STRING, fetched_at TIMESTAMP, body STRING"
    ),
    "stored_features": f"row_id BIGINT, city STRING, station_id STRING, date DATE, {double_columns_ddl(FEATURES)}",
    "stored_labels": "row_id BIGINT, city STRING, station_id STRING, date DATE, pm2_5 DOUBLE",
    "saved_models": (
        "station_id STRING, variant STRING, features ARRAY<STRING>, uses_lag BOOLEAN, train_rows BIGINT, "
        f"train_end DATE, forest {FOREST_TYPE}"
    ),
    "prediction_files": "path STRING, content STRING",
    "prediction_log": (
        "station_id STRING, city STRING, issued_on DATE, date DATE, pm2_5_pred DOUBLE, pm2_5_true DOUBLE"
    ),
}

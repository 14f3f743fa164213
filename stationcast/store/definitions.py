"""Table and feature view definitions for the feature store."""

from stationcast.schemas import (
    CITY_STATION_DAY_KEY,
    DAILY_VARIABLES,
    FEATURES,
    LABEL_COL,
    STATION_DAY_KEY,
    double_columns_ddl,
)
from stationcast.sources.daily import OBSERVATION_RECENCY, WEATHER_RECENCY
from stationcast.store.tables import TableSpec
from stationcast.store.views import FeatureView

WEATHER_V1 = TableSpec(
    name="weather_daily_forecast",
    version=1,
    description="Four weather variables per day from the daily run, with the response that gave them.",
    schema=(
        f"station_id STRING, date DATE, {double_columns_ddl(DAILY_VARIABLES)}, "
        "fetched_at TIMESTAMP, payload_id BIGINT, position INT"
    ),
    primary_key=("station_id",),
    precedence=WEATHER_RECENCY,
)

FEATURES_V2 = TableSpec(
    name="weather_daily_forecast",
    version=2,
    description="The 16 model inputs, summarised per day from the hourly air and weather feeds.",
    schema=f"city STRING, station_id STRING, date DATE, {double_columns_ddl(FEATURES)}",
    primary_key=("city", "station_id"),
)

LABELS_V1 = TableSpec(
    name="air_quality_daily",
    version=1,
    description="One spot PM2.5 observation per day from the daily run, with the response that gave it.",
    schema=(
        "station_id STRING, date DATE, pm2_5 DOUBLE, observed_at TIMESTAMP_NTZ, "
        "fetched_at TIMESTAMP, payload_id BIGINT"
    ),
    primary_key=("station_id",),
    precedence=OBSERVATION_RECENCY,
)

LABELS_V2 = TableSpec(
    name="air_quality_daily",
    version=2,
    description="The sensor's mean PM2.5 per day, which the models learn.",
    schema="city STRING, station_id STRING, date DATE, pm2_5 DOUBLE",
    primary_key=("city", "station_id"),
)

MERGED_LABELS = TableSpec(
    name="air_quality_merged",
    version=1,
    description="Daily means (source_version 2), and spot observations (source_version 1) on days without one.",
    schema=f"{LABELS_V2.schema}, source_version INT",
    primary_key=("city", "station_id"),
    precedence=("source_version",),
)

REJECTED_FORECASTS = TableSpec(
    name="rejected_forecasts",
    version=1,
    description="Weather responses of the daily run that gave no station anything, and why.",
    schema="payload_id BIGINT, feed STRING, fetched_at TIMESTAMP, fetched_on DATE, sender STRING, reason STRING",
    primary_key=("payload_id",),
    event_time="fetched_on",
)

REJECTED_OBSERVATIONS = TableSpec(
    name="rejected_observations",
    version=1,
    description="Observation responses of the daily run that gave no station anything, and why.",
    schema=REJECTED_FORECASTS.schema,
    primary_key=("payload_id",),
    event_time="fetched_on",
)

TRAINING_VIEW = FeatureView(
    name="labelled_features",
    version=1,
    description="Each daily PM2.5 label beside the features of the same station and day.",
    label_table=LABELS_V2.name,
    feature_table=FEATURES_V2.name,
    on=CITY_STATION_DAY_KEY,
    labels=(LABEL_COL,),
    label_version=LABELS_V2.version,
    feature_version=FEATURES_V2.version,
)

DAILY_FEED_VIEW = FeatureView(
    name="spot_labelled_weather",
    version=1,
    description="Each day's spot observation beside the four weather variables of the daily run.",
    label_table=LABELS_V1.name,
    feature_table=WEATHER_V1.name,
    on=STATION_DAY_KEY,
    labels=(LABEL_COL,),
    label_version=LABELS_V1.version,
    feature_version=WEATHER_V1.version,
    feature_names=DAILY_VARIABLES,
)

"""Streaming ingestion and health monitoring of raw provider responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationcast.functions.dates import utc_day, utc_hour
from stationcast.functions.expressions import first_matching_status, let
from stationcast.functions.json_text import parse_json_object
from stationcast.plans.daily import ingest_forecasts, ingest_observations
from stationcast.runtime import cached
from stationcast.schemas import HOURLY_FEEDS
from stationcast.store.root import Store
from stationcast.store.tables import TableSpec
from stationcast.streaming.runner import start_stream

FEED_HEALTH = TableSpec(
    name="feed_health",
    version=1,
    description="Responses per feed and UTC hour: unreadable ones, refusals, and answers.",
    schema=(
        "feed STRING, fetched_on DATE, fetched_hour INT, "
        "responses BIGINT, unreadable BIGINT, refused BIGINT, answered BIGINT"
    ),
    primary_key=("feed", "fetched_hour"),
    event_time="fetched_on",
)

RESPONSE_KINDS = TableSpec(
    name="response_kinds",
    version=1,
    description="Every landed response once, without its body, and its kind. Copies of a response share their day.",
    schema="source STRING, payload_id BIGINT, feed STRING, fetched_on DATE, fetched_hour INT, kind STRING",
    primary_key=("source", "payload_id"),
    event_time="fetched_on",
    partitioning="day",
)


def stream_forecasts(
    store: Store, stations: DataFrame, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream forecasts into the version 1 weather table. Stateless, since the table resolves the latest forecast."""
    return start_stream(
        store, "forecasts", payloads, partial(ingest_forecasts, store, stations), every
    )


def stream_observations(
    store: Store, stations: DataFrame, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream observations into the version 1 label table, quarantining invalid responses and unknown provider IDs."""
    return start_stream(
        store,
        "observations",
        payloads,
        partial(ingest_observations, store, stations),
        every,
    )


def stream_feed_health(
    store: Store,
    hourly_payloads: DataFrame,
    daily_payloads: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the response counts in ``FEED_HEALTH``.

    The stream is stateless. Each batch is upserted into ``RESPONSE_KINDS``, and counts for the affected days are
    recomputed from that table. Responses are classified first, so their bodies are never shuffled.
    """
    responses_table = store.table(RESPONSE_KINDS)
    health_table = store.table(FEED_HEALTH)
    hourly = _classify_responses(
        hourly_payloads.filter(F.col("feed").isin(*HOURLY_FEEDS)), "hourly"
    )
    daily = _classify_responses(
        daily_payloads.filter(F.col("feed").isin("daily", "observation")), "daily"
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch) as cached_batch:
            responses_table.upsert(cached_batch)
            health_table.upsert(
                _count_responses_by_hour(responses_table.read_around(cached_batch))
            )

    return start_stream(
        store, "response_kinds", hourly.unionByName(daily), process_batch, every
    )


def _count_responses_by_hour(responses: DataFrame) -> DataFrame:
    kind_counts = (
        F.count_if(F.col("kind") == name).alias(name)
        for name in ("unreadable", "refused", "answered")
    )
    return responses.groupBy("feed", "fetched_on", "fetched_hour").agg(
        F.count("*").alias("responses"), *kind_counts
    )


def _classify_responses(payloads: DataFrame, source: str) -> DataFrame:
    def classify(body: Column) -> Column:
        is_successful = (
            F.when(F.col("feed") == "daily", body["daily"].isNotNull())
            .when(F.col("feed") == "observation", body["status"] == "ok")
            .otherwise(body["hourly"].isNotNull())
        )
        return first_matching_status(
            "refused", unreadable=body.isNull(), answered=is_successful
        )

    parsed_body = parse_json_object(
        F.col("body"), "STRUCT<hourly: STRUCT<>, daily: STRUCT<>, status: STRING>"
    )
    return payloads.select(
        F.lit(source).alias("source"),
        "payload_id",
        "feed",
        utc_day(F.col("fetched_at")).alias("fetched_on"),
        utc_hour(F.col("fetched_at")).alias("fetched_hour"),
        let(parsed_body, classify).alias("kind"),
    )

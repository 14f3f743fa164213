"""Test helpers for generating synthetic text and comparing corpus queries with their reference SQL."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.tables import SCHEMAS
from tests.support import assert_same_rows, create_df

# Syllables for three synthetic test languages.
SYLLABLES = {
    "north": "sk tr or um bj ng ald ve rk st",
    "south": "ca li mo zza ne ri to lla pi ño",
    "east": "жи ко ра ны ва ст по ле щу до",
}


def generate_words(num_words: int, seed: int, lang: str = "north") -> list[str]:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, lang: str = "north") -> str:
    """Generate ``num_words`` random words, split into nine-word sentences."""
    return " ".join(
        word + "." * (i % 9 == 8)
        for i, word in enumerate(generate_words(num_words, seed, lang))
    )


def texts(rows: Iterable[Sequence]) -> DataFrame:
    return create_df("doc_id BIGINT, text STRING", rows)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that could collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in (*names, "row", "key", "odd.name")),
    )


def assert_matches_sql(
    query: Callable[[SparkSession, str], DataFrame], sql: str, data_dir: str
) -> None:
    """Assert that the query matches the reference SQL run in DuckDB, comparing only the columns the SQL returns."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        query(SparkSession.active(), data_dir).select(expected.column_names).toArrow(),
        expected,
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

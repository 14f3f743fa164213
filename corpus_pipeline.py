"""Build a training data mix from raw documents in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All but the last return exactly the ``documents`` columns. Every stage accepts nulls in any column,
empty or very long texts, duplicate rows and empty input; see each stage and its operator for how these are handled.

    python corpus_pipeline.py --inputs /data/corpus --out /data/mix
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import decontamination, language, mixing, near_duplicates, pii
from stationcast.llm.settings import SOURCE_WEIGHTS, get_surrogate_key
from stationcast.llm.tables import held_out, read_table
from stationcast.runtime import build_session, materialize, working_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no clear language, including null texts and texts without letters, and fill null ``lang``.

    The dictionaries are fitted on the input's own labels, so the result is empty if no document is labeled.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return language.drop_unidentified(
        docs, language.fit_dictionaries(docs.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest doc_id. Texts with no words never match."""
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts. No rows are dropped."""
    replaced = pii.replace_personal_data(
        docs.select(DOCUMENT_COLUMNS), get_surrogate_key(spark)
    )
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return replaced.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering repeats in ``copy``. Texts with no words are dropped."""
    docs = docs.select(DOCUMENT_COLUMNS)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.explode_copies(plan).select(*DOCUMENT_COLUMNS, "copy")


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as checkpoint:
        for stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--inputs",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the mix as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.inputs).write.parquet(args.out)


if __name__ == "__main__":
    main()

"""Queries that apply each corpus operator to a full table, all with the signature ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import (
    chat,
    decontamination,
    html_extraction,
    language,
    mixing,
    near_duplicates,
    pii,
    quality_classifier,
    quality_rules,
    token_counts,
)
from stationcast.llm.settings import SOURCE_WEIGHTS, get_surrogate_key
from stationcast.llm.tables import held_out, read_table
from stationcast.runtime import broadcast_if_small


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from benchmark items, and list the matching items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.mark_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        *("contaminated", "item_ids", "passages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source-weighted mix of the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using dictionaries fitted without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language.fit_dictionaries(docs.filter(~held_out()))
    return language.identify_language(
        docs.select("doc_id", "text"), dictionaries
    ).select(
        "doc_id",
        held_out().eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posterior quality and toxicity probabilities, and whether it is kept.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    classifier = quality_classifier.fit_classifier(
        docs, labels.filter(~held_out()), ("quality", "toxic")
    )
    is_good = F.col("has_text") & (F.col("quality.posterior") >= 0.5)
    is_toxic = F.col("toxic.posterior") > 0.5
    return quality_classifier.classify(
        docs, classifier, docs["source"], docs["lang"]
    ).select(
        "doc_id",
        (is_good & ~is_toxic).alias("kept"),
        F.col("quality.posterior").alias("quality_score"),
        is_good.alias("is_good"),
        F.col("toxic.posterior").alias("toxic_score"),
        is_toxic.alias("is_toxic"),
        *(
            "host",
            "path",
            "quality.text_probability",
            "quality.host_rate",
            "quality.path_rate",
        ),
        held_out().eqNullSafe(True).alias("held_out"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on four-word shingles."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of token lengths, with totals, quantiles and retention at each context limit."""
    return token_counts.length_histogram(read_table(spark, data_dir, "documents"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training example, with digests of the content parsed back from it."""
    return chat.audit_formatting(read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using documents labelled good and not toxic as the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_labels = read_table(spark, data_dir, "labels").filter(
        ~held_out() & F.expr("quality = 1 AND NOT toxic <=> 1")
    )
    trusted_docs = docs.join(
        broadcast_if_small(trusted_labels.select("doc_id")), "doc_id", "left_semi"
    )
    return quality_rules.apply_rules(
        docs, quality_rules.fit_log_ratios(trusted_docs, docs)
    ).drop("text")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report the number and kinds of replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, get_surrogate_key(spark))

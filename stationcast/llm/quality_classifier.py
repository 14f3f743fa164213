"""Document quality classifier: logistic regression on text features, combined with priors from ``site_priors``."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.expressions import let
from stationcast.llm.site_priors import add_posterior
from stationcast.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    working_tables,
)

SAMPLE_ROWS = 10_000
VOCABULARY_SIZE = 5_000

_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
_STEM_CHARS = 5
_MIN_DOC_FREQUENCY = 4
_MIN_CHI_SQUARE = 20
_STYLE_PATTERNS = {
    "shouting": r"(?<!\S)\p{Lu}{2}",
    "symbols": r"[#*$%&|<>!=~^]+",
    "stuttering": r"(?<!\S)(\S++)\s++(?=\1(?!\S))",
}

# Standardization is disabled because it would favour rare tokens. The few style features are scaled up instead.
_STYLE_SCALE = 4
_L1_PENALTY = 0.7


@dataclass(frozen=True)
class Classifier:
    """The vocabulary plus each label's base rate and model. A model is None if the sample lacked either class."""

    vocabulary: Sequence[str]
    base_rates: Mapping[str, float]
    regressions: Mapping[str, LogisticRegressionModel | None]


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_names: Sequence[str] = ("quality",),
    sample_rows: int = SAMPLE_ROWS,
) -> Classifier:
    """Fit a model per binary column ``label_names`` of ``labels`` (doc_id, ...) on ``docs`` (doc_id, text).

    The training sample is the ``sample_rows`` labelled ids with the smallest hashes. Texts are not truncated, and null
    ids, texts and labels are ignored. Rows are deduplicated by id, keeping the minimum text and the majority label,
    with ties resolved to 1.
    """
    majority_votes = (
        F.round(F.avg((F.col(name) > 0).cast("int"))).alias(name)
        for name in label_names
    )
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.struct(*majority_votes).alias("labels"))
    )
    with working_tables(docs.sparkSession) as checkpoint:
        doc_labels = broadcast_if_small(
            checkpoint(doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows))
        )
        texts = (
            docs.select("doc_id", "text")
            .filter("text IS NOT NULL")
            .join(doc_labels, "doc_id")
        )
        sample = checkpoint(
            _extract_features(
                texts.groupBy("doc_id", "labels").agg(F.min("text").alias("text"))
            )
        )
        label_counts = sample.agg(
            *(
                F.struct(F.count(label), F.count_if(label == 1))
                for label in _labels(label_names)
            )
        ).first()
        base_rates = {
            name: (positives + 1) / (rows + 2)
            for name, (rows, positives) in zip(label_names, label_counts)
        }
        vocabulary = _select_vocabulary(sample, base_rates)
        vectors = _vectorize(sample, vocabulary)
        fit_tasks = (
            functools.partial(_fit, vectors, label, *counts)
            for label, counts in zip(_labels(label_names), label_counts)
        )
        return Classifier(
            vocabulary,
            base_rates,
            dict(zip(label_names, run_concurrently(docs.sparkSession, *fit_tasks))),
        )


def classify(
    docs: DataFrame, classifier: Classifier, host: Column, path: Column
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text), returning doc_id, ``host``, ``path`` and one struct per label.

    Each struct has the fields from ``site_priors.add_posterior``: text_probability, host_rate, path_rate and posterior.
    For web pages, derive ``host`` and ``path`` with ``url_host`` and ``url_section``.

    A null or blank text has ``has_text`` set to false and contributes no evidence. Labels without a fitted model get
    no evidence either. In both cases the posterior falls back to the site's rate. Ids are only passed through, so they
    may be null or duplicated.
    """
    docs_with_site = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), "text"
    )
    scored = _vectorize(_extract_features(docs_with_site), classifier.vocabulary)
    has_text, evidence = F.size("tokens") > 0, []
    for i, (name, model) in enumerate(classifier.regressions.items()):
        base_rate = classifier.base_rates[name]
        log_ratio = F.lit(0.0)
        if model:
            scored = model.transform(scored, {model.rawPredictionCol: f"margins{i}"})
            log_ratio = vector_to_array(F.col(f"margins{i}"))[1] - math.log(
                base_rate / (1 - base_rate)
            )
        evidence.append(F.when(has_text, log_ratio).alias(name))

    rows = scored.select(
        "doc_id",
        "host",
        "path",
        has_text.alias("has_text"),
        F.struct(*evidence).alias("evidence"),
    )
    rows = materialize(rows)
    for name, base_rate in classifier.base_rates.items():
        with_posterior = add_posterior(
            rows, F.col("evidence")[name], F.col("host"), F.col("path"), base_rate
        )
        rows = with_posterior.select(
            *rows.columns,
            F.struct(*with_posterior.columns[len(rows.columns) :]).alias(name),
        )
    return rows.drop("evidence")


def _select_vocabulary(sample: DataFrame, base_rates: Mapping[str, float]) -> list[str]:
    """Select the tokens with the highest chi-square score against the base rate of any label."""

    def chi_square(label: Column, base_rate: float) -> Column:
        return F.try_divide(
            F.sum(label - base_rate) ** 2, F.count(label) * base_rate * (1 - base_rate)
        )

    by_token = sample.select(F.explode("tokens").alias("token"), "labels").groupBy(
        "token"
    )
    max_chi_square = F.greatest(
        F.lit(0.0), *map(chi_square, _labels(base_rates), base_rates.values())
    )
    token_scores = by_token.agg(
        F.round(max_chi_square, 6).alias("departure"), F.count("*").alias("documents")
    )
    token_scores = token_scores.filter(
        f"documents >= {_MIN_DOC_FREQUENCY} AND departure >= {_MIN_CHI_SQUARE}"
    )
    return [
        row.token
        for row in token_scores.orderBy(F.desc("departure"), "token")
        .limit(VOCABULARY_SIZE)
        .collect()
    ]


def _fit(
    vectors: DataFrame, label: Column, rows: int, positives: int
) -> LogisticRegressionModel | None:
    """Fit a logistic regression with L1 penalty, since few tokens are predictive. Larger samples are penalized less."""
    if not 0 < positives < rows:
        return None
    estimator = LogisticRegression(
        regParam=_L1_PENALTY / rows,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=40,
    )
    labelled = vectors.select("features", label.alias("label")).filter(
        "label IS NOT NULL"
    )
    return estimator.setProbabilityCol("").setPredictionCol("").fit(labelled)


def _labels(label_names: Iterable[str]) -> list[Column]:
    return [F.col("labels")[name] for name in label_names]


def _extract_features(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``tokens`` (distinct tokens and stems) and ``style`` (match rate per style pattern)."""
    text = F.coalesce("text", F.lit(""))

    def with_stems(tokens: Column) -> Column:
        return F.array_union(
            tokens,
            F.transform(tokens, lambda token: F.substring(token, 1, _STEM_CHARS)),
        )

    def build_features(tokens: Column) -> Column:
        rates = (
            _STYLE_SCALE * F.regexp_count(text, F.lit(pattern)) / (F.size(tokens) + 1)
            for pattern in _STYLE_PATTERNS.values()
        )
        return F.struct(
            let(F.array_distinct(tokens), with_stems).alias("tokens"),
            F.array(*rates).alias("style"),
        )

    features = let(
        F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0), build_features
    )
    return texts.select("*", F.inline(F.array(features))).drop("text")


def _vectorize(features: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    vectorizer = CountVectorizerModel.from_vocabulary(
        [*vocabulary, " "], "tokens", "present", binary=True
    )
    vectors = vectorizer.transform(features).withColumn(
        "style", array_to_vector(F.col("style"))
    )
    assembler = VectorAssembler(inputCols=["style", "present"], outputCol="features")
    with_size_hint = vectors.withMetadata(
        "style", {"ml_attr": {"num_attrs": len(_STYLE_PATTERNS)}}
    )
    # Clear the per-feature names that the assembler adds to the column metadata, so they are not sent with every task.
    return assembler.transform(with_size_hint).withMetadata("features", {})

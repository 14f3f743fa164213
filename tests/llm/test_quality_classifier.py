"""Tests for the quality classifier's held-out accuracy, and for site priors on synthetic sites with known rates."""

import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.quality_classifier import classify, fit_classifier
from stationcast.llm.site_priors import add_posterior, url_host, url_section
from stationcast.llm.tables import read_table
from tests.llm.support import generate_text, add_extra_columns
from tests.support import create_df, collect_sorted_rows

SITE_EVIDENCE_SCHEMA = "host STRING, path STRING, evidence DOUBLE, good BOOLEAN"
PAGES_SCHEMA = "doc_id BIGINT, text STRING, url STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def compute_posteriors(rows):
    evidence_df = add_extra_columns(create_df(SITE_EVIDENCE_SCHEMA, rows), "n")
    return add_posterior(
        evidence_df, F.col("evidence"), F.col("host"), F.col("path")
    ).collect()


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    # Use sf0.1: the smaller sample has too few non-English toxic documents to train on, and holds out only six.
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions = queries.document_quality(spark, larger_dir).filter("held_out")
    rows = predictions.join(read_table(spark, larger_dir, "labels"), "doc_id").collect()
    assert sum(row.is_good == row.quality for row in rows) >= 0.97 * len(rows)
    assert sum(row.is_toxic == row.toxic for row in rows) >= 0.95 * len(rows)
    assert all(row.kept == (row.is_good and not row.is_toxic) for row in rows)


def test_site_priors_improve_accuracy_with_weak_evidence():
    rng, rows = random.Random(0), []
    for host in range(40):
        host_rate = rng.betavariate(1, 1)
        for path in range(4):
            rate = rng.betavariate(4 * host_rate + 0.1, 4 * (1 - host_rate) + 0.1)
            labels = [rng.random() < rate for _ in range(40)]
            rows += [
                (str(host), str(path), rng.gauss(0.5 if is_good else -0.5), is_good)
                for is_good in labels
            ]
    scored_rows = compute_posteriors(rows)
    text_only_accuracy, posterior_accuracy = (
        sum((row[column] > 0.5) == row.good for row in scored_rows) / len(scored_rows)
        for column in ("text_probability", "posterior")
    )
    assert posterior_accuracy > text_only_accuracy + 0.02


def test_sparse_site_shrinkage_matches_true_prior_strength():
    rng, rows = random.Random(1), []
    for host in range(600):
        rate = rng.betavariate(5, 5)
        rows += [
            (str(host), None, 30.0 if rng.random() < rate else -30.0, None)
            for _ in range(20)
        ]
    rows += [("sparse", "/", 30.0, None)] * 10 + [("dense", "/", 30.0, None)] * 90
    rows += [(host, "/", None, True) for host in ("sparse", "dense", "new", None)]
    rates = {
        row.host: (row.host_rate, row.posterior)
        for row in compute_posteriors(rows)
        if row.good
    }
    for host, expected in {
        "sparse": 15 / 20,
        "dense": 95 / 100,
        "new": 0.5,
        None: 0.5,
    }.items():
        assert rates[host] == pytest.approx((expected, expected), abs=0.03)


def test_posterior_equals_text_probability_for_identical_sites():
    rows = [
        (host, path, evidence, None)
        for host in "abc"
        for path in "xy"
        for evidence in (-1.0, 1.0)
    ]
    for row in compute_posteriors(rows):
        assert row.posterior == pytest.approx(1 / (1 + math.exp(-row.evidence)))


def test_handles_edge_case_pages():
    def generate_spam(seed):
        return generate_text(40, seed).upper().replace(" ", "!! ")

    rows = [
        (
            n,
            generate_spam(n) if n % 2 else generate_text(40, n),
            f"https://Site{n % 2}.example/news/{n}",
        )
        for n in range(40)
    ]
    rows += [
        (50, None, "//site0.example:80/a?b/"),
        (51, " ", None),
        (None, generate_spam(60), "no url"),
        rows[0],
    ]
    rows += [(52, generate_text(100_000, 61), "site0.example/news/1")]
    labels = [(n, 1 - n % 2) for n in range(30)] + [
        (None, 1),
        (0, 1),
        (1, None),
        (50, 0),
        (99, 1),
    ]
    docs = add_extra_columns(
        create_df(PAGES_SCHEMA, rows), "features", "tokens", "labels"
    )
    classifier = fit_classifier(
        docs,
        add_extra_columns(create_df(LABELS_SCHEMA, labels), "text"),
        sample_rows=25,
    )
    predictions = classify(
        docs, classifier, url_host(docs["url"]), url_section(docs["url"])
    ).collect()

    assert len(predictions) == len(rows)
    assert all(
        (row.quality.posterior > 0.5) == (row.host == "site0.example")
        for row in predictions
        if row.has_text
    )
    blank_docs = {row.doc_id: row for row in predictions if not row.has_text}
    assert {n: (row.host, row.path) for n, row in blank_docs.items()} == {
        50: ("site0.example", ""),
        51: (None, None),
    }
    assert (
        blank_docs[50].quality.posterior > 0.8 > blank_docs[51].quality.posterior > 0.3
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text", "a.example")]])
def test_posterior_is_uninformative_without_training_data(rows):
    docs = create_df(PAGES_SCHEMA, rows)
    predictions = classify(
        docs,
        fit_classifier(docs, create_df(LABELS_SCHEMA, [])),
        docs["url"],
        docs["url"],
    )
    assert collect_sorted_rows(predictions, "quality.posterior") == [(0.5,)] * len(rows)

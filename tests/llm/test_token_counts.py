"""Compare the token length histogram with counts from encoding each text directly."""

import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationcast.llm import queries
from stationcast.llm.tables import read_table
from stationcast.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from stationcast.runtime import materialize
from tests.llm.support import generate_text, texts, add_extra_columns
from tests.support import create_df, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "same",
    "same",
    "<|endoftext|> <s>",
    "日本語 😀\x00\n\n x",
    generate_text(6_000, 1),
    generate_text(40_000, 2),
]


def vocabulary(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def compute_expected_token_counts(input_texts):
    """Count tokens with an independent tokenizer library, using the JSON version of the default vocabulary."""
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(encoded)
        for encoded in tokenizer.encode_batch(
            [text or "" for text in input_texts], False, False
        )
    ]


def build_length_histogram(lengths):
    def build_row(length):
        tail_lengths = [other for other in lengths if other >= length]
        quantile = sum(other <= length for other in lengths) / len(lengths)
        truncated = sum(min(other, length) for other in lengths)
        return (
            length,
            lengths.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            len(lengths),
            sum(lengths),
            quantile,
            truncated,
        )

    return [build_row(length) for length in sorted(set(lengths))]


def test_histogram_query_matches_reference_counts(spark, sample_dir):
    corpus = [row.text for row in read_table(spark, sample_dir, "documents").collect()]
    assert collect_sorted_rows(
        queries.token_length_histogram(spark, sample_dir)
    ) == build_length_histogram(compute_expected_token_counts(corpus))


def test_grouped_histograms_support_truncation_limits_and_quantiles():
    rows = [(text, band) for text in EDGE_CASE_TEXTS for band in (None, "b")]
    docs = add_extra_columns(
        create_df("text STRING, band STRING", rows), "n_tokens", "group"
    )
    histogram = materialize(length_histogram(docs, by=["band"]))
    lengths = sorted(compute_expected_token_counts(EDGE_CASE_TEXTS))
    assert collect_sorted_rows(histogram) == [
        (band, *row) for band in (None, "b") for row in build_length_histogram(lengths)
    ]

    limits = [0, 1, 5, 4096, lengths[-2], 10**9]
    excess_by_limit = {
        limit: [length - limit for length in lengths if length > limit]
        for limit in limits
    }
    expected = [
        (None, limit, len(excess), sum(lengths) - sum(excess), sum(excess))
        for limit, excess in excess_by_limit.items()
    ]
    assert (
        collect_sorted_rows(
            truncated_totals(histogram, limits, ["band"]).filter("band IS NULL")
        )
        == expected
    )
    quantiles = length_quantiles(histogram, [0, 0.5, 0.8, 1], ["band"]).filter(
        "band = 'b'"
    )
    assert collect_sorted_rows(quantiles, "n_tokens") == [
        (lengths[index],) for index in (0, 4, 7, 8)
    ]


def test_token_counts_are_exact_for_long_whitespace_and_letter_runs():
    long_texts = ["a" + " \n" * 550_000 + " b", "c" + "\n" * 100_001, "ab" * 300_000]
    assert collect_sorted_rows(
        count_tokens(texts(enumerate(long_texts))), "doc_id", "n_tokens"
    ) == list(enumerate(compute_expected_token_counts(long_texts)))


def test_count_tokens_supports_other_vocabulary_formats():
    short_texts = EDGE_CASE_TEXTS[:-1]
    pieces = SentencePieceProcessor(
        model_file=vocabulary("piece_bpe_32k.model")
    ).encode([text or "" for text in short_texts])
    for name, lengths in {
        "byte_bpe_50k.json": compute_expected_token_counts(short_texts),
        "piece_bpe_32k.model": map(len, pieces),
    }.items():
        counts_df = count_tokens(
            texts(enumerate(short_texts)).coalesce(1), vocabulary(name)
        )
        assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
            enumerate(lengths)
        )
    with pytest.raises(ValueError, match="not a vocabulary"):
        count_tokens(texts([]), "words.txt")


def test_empty_input_returns_empty_histogram():
    assert length_histogram(texts([])).count() == 0

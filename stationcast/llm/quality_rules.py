"""Rule-based quality filtering: length and repetition thresholds, and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted texts and one on the
raw corpus (as in Xie, Santurkar, Ma and Liang, 2023). A document is kept if its mean log ratio per n-gram reaches a
fixed threshold. There is no sampling: every n-gram of every document is counted, and every document is scored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.expressions import let
from stationcast.llm.rows import pack_rows, unpack_rows
from stationcast.llm.words import (
    WHITESPACE_RULE,
    SPACED_WORD,
    WORDS_AND_PUNCTUATION_RULE,
    TokenizedBatch,
    iter_batch_slices,
    make_text_udf,
    configure_arrow_batch_size,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
BUCKETS = 2**18

# In nats per n-gram. Trusted texts score around or above 0, so this leaves a margin for short and unusual ones.
MIN_LOG_RATIO = -0.3

# Added to each bucket's trusted count and its expected count from the raw corpus, to dampen rare buckets.
SMOOTHING = 2.0

_METRIC_NAMES = ("n_words", "word_chars", "n_repeat_words", "log_ratio")


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Compute each hash bucket's log probability ratio of ``trusted`` texts to ``raw`` texts.

    Both inputs need a ``text`` column and are not deduplicated. If either contains no words, all ratios are 0.
    """
    trusted_counts = _bucket_counts(trusted, buckets)
    raw_counts = _bucket_counts(raw, buckets)
    expected_counts = (
        raw_counts * (trusted_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else trusted_counts
    )
    return np.log((trusted_counts + SMOOTHING) / (expected_counts + SMOOTHING))


def apply_rules(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and filter flags to ``docs`` (text). Words are case-sensitive and split on ASCII whitespace.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in five-word windows
    that occur more than once) and ``log_ratio``. ``base_failed`` flags documents with fewer than ten words or over 20%
    repeated words. ``kept`` flags those that pass both checks and have a ratio of at least ``min_log_ratio``.

    A null or empty text scores 0 on every metric and fails. Long texts are not truncated, and each row is evaluated
    on its own text only.
    """
    log_ratios_broadcast = docs.sparkSession.sparkContext.broadcast(log_ratios)
    metrics_udf = make_text_udf(
        functools.partial(_compute_metrics, log_ratios_broadcast),
        "struct<n_words: bigint, word_chars: bigint, n_repeat_words: bigint, log_ratio: double>",
    )
    with_metrics = pack_rows(
        docs,
        text=F.coalesce(docs["text"], F.lit("")),
        measures=metrics_udf(docs["text"]),
    )
    n_words, word_chars, n_repeat_words, log_ratio = (
        F.col("measures")[name] for name in _METRIC_NAMES
    )
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return unpack_rows(
        with_metrics,
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
        n_dup_lines=_count_repeated_lines(F.col("text")),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (log_ratio >= min_log_ratio),
        log_ratio=log_ratio,
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per bucket. Tasks pre-aggregate, so the bucket count bounds the data shuffled and collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for texts in (
            batch["text"][batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            counts += np.bincount(_hashed_ngrams(texts, buckets)[0], minlength=buckets)
        (nonzero_buckets,) = counts.nonzero()
        yield pa.record_batch(
            [nonzero_buckets, counts[nonzero_buckets]], ["bucket", "n"]
        )

    configure_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def _hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of each unigram and bigram. A run of punctuation is a separate token."""
    tokens = TokenizedBatch(texts, WORDS_AND_PUNCTUATION_RULE)
    starts_bigram = tokens.remaining > 1
    hashes = np.concatenate([tokens.hashes, tokens.grams(2)[starts_bigram]])
    return (((hashes >> 32) * buckets) >> 32).view(np.int64), np.concatenate(
        [tokens.owner, tokens.owner[starts_bigram]]
    )


def _compute_metrics(log_ratios: Broadcast, texts: pa.Array) -> pa.Array:
    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts))

    words = TokenizedBatch(texts, WHITESPACE_RULE)
    # Whitespace is ASCII, so every UTF-8 continuation byte belongs to a word.
    continuation_bytes = (
        pc.subtract(pc.binary_length(texts), pc.utf8_length(texts))
        .fill_null(0)
        .to_numpy()
    )
    word_chars = (
        sum_per_text(words.owner, words.stops - words.starts).astype(np.int64)
        - continuation_bytes
    )
    buckets, text_indices = _hashed_ngrams(texts, len(log_ratios.value))
    log_ratio = sum_per_text(text_indices, log_ratios.value[buckets]) / np.maximum(
        sum_per_text(text_indices), 1
    )
    metrics = [
        words.counts,
        word_chars,
        sum_per_text(words.owner[_repeated_word_mask(words)]),
        log_ratio,
    ]
    return pa.StructArray.from_arrays(metrics, _METRIC_NAMES)


def _repeated_word_mask(words: TokenizedBatch) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    (starts,) = (words.remaining >= REPEAT_WINDOW).nonzero()
    window_hashes = (words.grams(REPEAT_WINDOW) + words.owner.view(np.uint64))[starts]
    order = window_hashes.argsort()
    (duplicates,) = (np.diff(window_hashes[order]) == 0).nonzero()
    mask = np.zeros(len(words.owner), bool)
    mask[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return mask


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")

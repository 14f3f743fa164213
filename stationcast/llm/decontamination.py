"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides select the k-gram with the smallest hash from every window of ``span`` words, so texts that share such a
window also share a fingerprint. Each fingerprint row includes its surrounding words, so a match can be extended by
comparing actual words without shuffling the full document text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.llm.rows import pack_rows, row_key, unpack_rows
from stationcast.llm.words import (
    LOWERCASE_ALPHANUMERIC_RULE,
    TokenizedBatch,
    iter_batch_slices,
    configure_arrow_batch_size,
)
from stationcast.runtime import broadcast_if_small, materialize, working_tables

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Benchmark fingerprints are summarized in a fixed-size 8 MB Bloom filter, so tasks can drop document fingerprints
# that cannot match before the join. A fuller filter has more false positives but never changes the result.
BLOOM_FILTER_BITS = 2**26

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FINGERPRINT_SCHEMA = (
    "span INT, fingerprint BIGINT, context_start BIGINT, context ARRAY<STRING>"
)


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Annotate ``docs_df`` (doc_id, text) with each document's overlap with ``benchmark_df`` (item_id, text).

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A document word matches if it
    is part of an occurrence of ``window_size`` consecutive words of an item, or of an entire shorter item. The added
    columns are ``n_words``, ``n_hit`` (matched words), the sorted matching ``item_ids``, the matched ``passages``
    (start, stop, item_ids; zero-based word offsets, stop exclusive), and ``contaminated``, which is true when at least
    one word and at least ``threshold_percent`` percent of all words match.

    A null or empty text has no words, on either side. Texts are never truncated. Rows with a null or duplicate doc_id
    are each evaluated on their own text. Rows that share an item_id count as one item; an item with a null ID still
    matches words but is not listed. An empty benchmark produces no matches.
    """
    hits_df = broadcast_if_small(
        _find_contamination_hits(docs_df, benchmark_df, window_size)
    )
    joined_df = pack_rows(docs_df, key=row_key(docs_df)).join(hits_df, "key", "left")
    n_words = _word_count(F.col("row.text"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return unpack_rows(
        joined_df,
        n_words=n_words,
        n_hit=n_hit,
        item_ids=F.coalesce("item_ids", F.array()),
        passages=F.coalesce("passages", F.array()),
        contaminated=(n_hit > 0) & (100 * n_hit >= threshold_percent * n_words),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return the rows that ``mark_contamination`` does not flag, unchanged."""
    packed_df = pack_rows(docs_df, doc_id=docs_df["doc_id"], text=docs_df["text"])
    return unpack_rows(
        mark_contamination(
            packed_df, benchmark_df, window_size, threshold_percent
        ).filter("NOT contaminated")
    )


def winnow(words: TokenizedBatch, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of the minimum-hash k-gram in each window of ``span`` words (leftmost on ties)."""
    hashes = words.grams(_kgram_size(span))
    (window_starts,) = (words.remaining >= span).nonzero()
    if not len(window_starts):
        return window_starts, hashes[window_starts]
    indices = (
        window_starts
        + sliding_window_view(hashes, span - _kgram_size(span) + 1).argmin(axis=1)[
            window_starts
        ]
    )
    indices = indices[np.diff(indices, prepend=-1) > 0]
    return indices, hashes[indices]


def _find_contamination_hits(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int
) -> DataFrame:
    """Materialize one row per distinct document that contains a benchmark window."""
    items_df = benchmark_df.select(F.col("item_id").alias("key"), "text")
    lengths_df = items_df.select(
        F.least(_word_count(F.col("text")), F.lit(window_size)).alias("span")
    )
    spans = sorted(
        row.span for row in lengths_df.filter("span > 0").distinct().collect()
    )
    with working_tables(docs_df.sparkSession) as materializer:
        item_fingerprints_df = materializer(
            _compute_fingerprints(items_df, spans).distinct()
        )
        doc_fingerprints_df = _compute_fingerprints(
            docs_df.select(row_key(docs_df).alias("key"), "text"),
            spans,
            _build_bloom_filter(item_fingerprints_df),
        )
        item_fingerprints_df = item_fingerprints_df.selectExpr(
            "span", "fingerprint", "key AS item_id", "context AS item_context"
        )
        matches_df = _extend_matches(
            doc_fingerprints_df.join(
                broadcast_if_small(item_fingerprints_df), ["span", "fingerprint"]
            )
        )
        passages_by_doc = _merge_spans(matches_df).groupBy("key")
        return materialize(
            passages_by_doc.agg(
                F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
                F.sort_array(
                    F.array_distinct(F.flatten(F.collect_set("item_ids")))
                ).alias("item_ids"),
                F.sort_array(
                    F.collect_list(F.struct("start", "stop", "item_ids"))
                ).alias("passages"),
            )
        )


def _compute_fingerprints(
    texts_df: DataFrame, spans: Sequence[int], bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Compute winnowing fingerprints for (key, text) rows.

    Documents, which are passed with a ``bloom_filter``, use every span; a benchmark item uses only its own span.
    """
    schema = StructType(
        [texts_df.schema["key"], *StructType.fromDDL(_FINGERPRINT_SCHEMA)]
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            words = TokenizedBatch(chunk["text"], LOWERCASE_ALPHANUMERIC_RULE)
            for span in spans:
                indices, hashes = winnow(words, span)
                if bloom_filter is None:
                    mask = (
                        np.minimum(words.counts[words.owner[indices]], spans[-1])
                        == span
                    )
                else:
                    bit_index = hashes % BLOOM_FILTER_BITS
                    mask = (
                        bloom_filter.value[bit_index // 64] >> (bit_index % 64)
                    ) & 1 == 1
                indices = indices[mask]
                margin = span - _kgram_size(span)
                if len(indices):
                    fingerprint_cols = [
                        np.full(len(indices), span, np.int32),
                        hashes[mask].view(np.int64),
                    ]
                    context_cols = [
                        words.position[indices] - margin,
                        words.around(indices, -margin, span + margin),
                    ]
                    yield pa.record_batch(
                        [
                            chunk["key"].take(words.owner[indices]),
                            *fingerprint_cols,
                            *context_cols,
                        ],
                        schema.names,
                    )

    configure_arrow_batch_size(texts_df.sparkSession)
    return texts_df.mapInArrow(fingerprint_batches, schema)


def _build_bloom_filter(fingerprints_df: DataFrame) -> Broadcast:
    bits_df = fingerprints_df.select(
        F.pmod("fingerprint", F.lit(BLOOM_FILTER_BITS)).cast("int").alias("bit")
    )
    cells_df = bits_df.groupBy(F.expr("bit DIV 64").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits")
    )
    cells = cells_df.toArrow()
    bitmap = np.zeros(BLOOM_FILTER_BITS // 64, np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return fingerprints_df.sparkSession.sparkContext.broadcast(bitmap)


def _extend_matches(candidates_df: DataFrame) -> DataFrame:
    """Extend each fingerprint match over the words both contexts share, and keep those that cover a full span."""
    match_flags = F.zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: F.when(doc_word == item_word, "=").otherwise("x"),
    )
    return (
        candidates_df.withColumn("agreement", F.array_join(match_flags, ""))
        .withColumn("run", F.expr("instr(agreement, repeat('=', span))"))
        .filter("run > 0")
        .withColumn("start", F.expr("context_start + run - 1"))
        .withColumn(
            "stop",
            F.expr("start + length(substring_index(substr(agreement, run), 'x', 1))"),
        )
        .select("key", "item_id", "start", "stop")
        .distinct()
    )


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matched spans within each document."""
    doc_window = Window.partitionBy("key").orderBy("start", "stop", "item_id")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = matches_df.withColumn(
        "opens", F.when(prev_max_stop >= F.col("start"), 0).otherwise(1)
    )
    numbered_df = numbered_df.withColumn("passage", F.sum("opens").over(doc_window))
    return numbered_df.groupBy("key", "passage").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _kgram_size(span: int) -> int:
    return (span + 1) // 2


def _word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")

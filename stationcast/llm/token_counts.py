"""Exact token counts, stored as a histogram of document lengths.

Each document is tokenized once. The histogram has one row per length, and its suffix sums give totals, quantiles
and the tokens retained under any context limit without rescanning the corpus.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.rows import pack_rows, unpack_rows
from stationcast.llm.words import configure_arrow_batch_size

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern expected by byte-level BPE vocabularies in rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Suffix sums are computed within length buckets of this width, so no task holds an entire histogram.
_LENGTH_BUCKET_WIDTH = 4096

# The lookahead in SPLIT_PATTERN overflows the encoder's stack on very long whitespace runs.
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{_LONG_WHITESPACE_CHARS},}})(?![\S\x1c-\x1f])"
)


def count_tokens(docs_df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add an ``n_tokens`` column with the untruncated token count of the ``text`` column.

    ``vocabulary`` is the path to a ``.tiktoken`` rank file, a tokenizers ``.json`` or a SentencePiece ``.model``. It
    defaults to ``DEFAULT_VOCABULARY`` in the TOKENIZER_DIR directory and only needs to exist on the driver.
    No special tokens are added, and special-token strings in the input are encoded as ordinary text. Null or empty
    texts have 0 tokens, and duplicate rows are each counted.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.suffix not in _COUNTERS:
        raise ValueError(
            f"{path.name} is not a vocabulary of one of the kinds {sorted(_COUNTERS)}."
        )
    make_counter = _COUNTERS[path.suffix]
    vocab_bc = docs_df.sparkSession.sparkContext.broadcast({"file": path.read_bytes()})

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse broadcast values across tasks, so caching the encoder there builds it once per worker.
        count_fn = vocab_bc.value["count"] = vocab_bc.value.get(
            "count"
        ) or make_counter(vocab_bc.value["file"])
        for texts in batches:
            yield pa.array([count_fn(text.as_py() or "") for text in texts], pa.int64())

    configure_arrow_batch_size(docs_df.sparkSession)
    return unpack_rows(
        pack_rows(docs_df, n_tokens=count_tokens_udf(docs_df["text"])), "n_tokens"
    )


def length_histogram(
    docs_df: DataFrame, vocabulary: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``by`` group and distinct token count (``n_tokens``) of the ``text`` column.

    Each row has ``n_docs``, the suffix sums ``docs_at_least`` and ``tokens_at_least`` over this and greater lengths,
    ``total_docs`` and ``total_tokens``, ``quantile`` (the fraction of documents at or below this length), and
    ``truncated_tokens`` (the tokens retained when truncating to this length). Nulls in ``by`` form their own group,
    null texts count as length 0, and empty input returns no rows.
    """
    lengths_df = count_tokens(
        docs_df.select(F.struct(*by, F.lit(0)).alias("group"), "text"), vocabulary
    )
    counts_df = lengths_df.groupBy("group", "n_tokens").agg(
        F.count("*").alias("n_docs")
    )
    counts_df = counts_df.withColumns(
        {
            "tokens": F.expr("n_docs * n_tokens"),
            "band": F.expr(f"n_tokens DIV {_LENGTH_BUCKET_WIDTH}"),
        }
    )

    group_window = Window.partitionBy("group")
    higher_buckets_window = group_window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets_df = (
        counts_df.groupBy("group", "band")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("tokens").alias("tokens"))
        .select(
            F.struct("group", "band").alias("place"),
            F.coalesce(F.sum("n_docs").over(higher_buckets_window), F.lit(0)).alias(
                "docs_above"
            ),
            F.coalesce(F.sum("tokens").over(higher_buckets_window), F.lit(0)).alias(
                "tokens_above"
            ),
            F.sum("n_docs").over(group_window).alias("total_docs"),
            F.sum("tokens").over(group_window).alias("total_tokens"),
        )
    )
    suffix_window = Window.partitionBy("place").orderBy(F.desc("n_tokens"))
    suffix_sums_df = counts_df.withColumn("place", F.struct("group", "band")).join(
        bucket_offsets_df, "place"
    )
    suffix_sums_df = suffix_sums_df.withColumns(
        {
            "docs_at_least": F.col("docs_above") + F.sum("n_docs").over(suffix_window),
            "tokens_at_least": F.col("tokens_above")
            + F.sum("tokens").over(suffix_window),
        }
    )
    return suffix_sums_df.select(
        *(F.col("group")[name].alias(name) for name in by),
        *(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            "total_docs",
            "total_tokens",
        ),
        F.expr("(total_docs - docs_at_least + n_docs) / total_docs AS quantile"),
        F.expr(
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens"
        ),
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exploded_df = histogram_df.withColumn(
        "share", F.explode(F.lit([float(p) for p in probabilities]))
    )
    return (
        exploded_df.filter("quantile >= share")
        .groupBy(*by, "share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(
    histogram_df: DataFrame, context_limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` when truncating documents to each ``context_limit``."""
    exploded_df = histogram_df.withColumn(
        "context_limit", F.explode(F.lit(list(context_limits)).cast("array<bigint>"))
    )
    tokens_lost = F.greatest(
        F.max(F.expr("tokens_at_least - context_limit * docs_at_least")), F.lit(0)
    )
    return exploded_df.groupBy(*by, "context_limit").agg(
        F.max(F.expr("if(n_tokens > context_limit, docs_at_least, 0)")).alias(
            "docs_cut"
        ),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def _rank_file_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    entries = (line.split(b" ") for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    @functools.cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count_text_tokens(text: str) -> int:
        """Count tokens, encoding each very long whitespace run as the single piece ``SPLIT_PATTERN`` would produce."""
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_CHARS
            else [text]
        )
        patterns = (SPLIT_PATTERN, r"\s+")
        return sum(
            len(get_encoding(patterns[i % 2]).encode_ordinary(part))
            for i, part in enumerate(parts)
        )

    return count_text_tokens


def _tokenizers_counter(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
    )


def _sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


# Tokenizer libraries are imported lazily, so executors only need the one for the vocabulary format in use.
_COUNTERS = {
    ".tiktoken": _rank_file_counter,
    ".json": _tokenizers_counter,
    ".model": _sentencepiece_counter,
}

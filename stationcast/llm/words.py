"""Vectorized word tokenization and hashing of text batches, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stationcast.runtime import apply_default_settings

SPACED_WORD = r"[^\x20\x09-\x0D]+"

# Tasks process about this many bytes of text at a time, which bounds memory use and keeps arrays in the CPU cache.
SLICE_BYTES = 2**19

# Spark defaults to 64 MB. Batches are held off-heap in both the JVM and Python, and idle workers retain that memory.
BATCH_BYTES = 4 * SLICE_BYTES

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordRule(NamedTuple):
    """A word is a run of UTF-8 bytes of the same class; class 0 marks delimiters. ``lower`` lowercases A-Z first."""

    classes: bytes
    lower: bool


def _make_word_rule(*patterns: str, lower: bool) -> WordRule:
    def classify_byte(byte: int) -> int:
        return next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, chr(byte))
            ),
            0,
        )

    return WordRule(bytes(map(classify_byte, range(256))), lower)


WHITESPACE_RULE = _make_word_rule(SPACED_WORD, lower=False)
WHITESPACE_LOWER_RULE = _make_word_rule(SPACED_WORD, lower=True)
LOWERCASE_ALPHANUMERIC_RULE = _make_word_rule(
    r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]", lower=True
)
WORDS_AND_PUNCTUATION_RULE = _make_word_rule(
    r"[0-9A-Za-z\x80-\xFF]", SPACED_WORD, lower=False
)


class TokenizedBatch:
    """The words of a batch of texts, stored as flat arrays.

    ``counts`` holds the word count of each text. The per-word arrays hold the 64-bit hash (``hashes``), the index of
    the source text (``owner``), the ``position`` in that text, and the words ``remaining`` in it, including this one.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        padded = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        padded = pc.ascii_lower(padded) if rule.lower else padded
        offsets = np.frombuffer(padded.buffers()[1], np.int32, len(texts) + 1)
        self._bytes = padded.buffers()[2][: offsets[-1]].to_pybytes() + b" " * 8

        byte_classes = np.frombuffer(self._bytes.translate(rule.classes), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        (start_indices,) = byte_classes[boundaries].nonzero()
        self.starts = boundaries[start_indices]
        self.stops = boundaries[start_indices + 1]

        word_offsets = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(word_offsets)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.position = np.arange(len(self.starts)) - word_offsets[self.owner]
        self.remaining = self.counts[self.owner] - self.position
        self.hashes = self._hash()

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word, truncated at the end of its text."""
        hashes = self.hashes.copy()
        for offset in range(1, length):
            hashes *= _GOLDEN_RATIO
            hashes[:-offset] += self.hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return _splitmix64_finalize(hashes)

    def around(
        self, word_indices: np.ndarray, start_offset: int, length: int
    ) -> pa.ListArray:
        """Return ``length`` words starting ``start_offset`` after each given word, with nulls outside its text."""
        offsets = np.arange(start_offset, start_offset + length)
        out_of_bounds = (offsets < -self.position[word_indices, None]) | (
            offsets >= self.remaining[word_indices, None]
        )
        boundaries = np.append(0, np.column_stack([self.starts, self.stops])).astype(
            np.int32
        )
        gaps_and_words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self._bytes)
        )
        context_words = gaps_and_words.take(
            pa.array(
                2 * (word_indices[:, None] + offsets).ravel() + 1,
                mask=out_of_bounds.ravel(),
            )
        )
        return pa.ListArray.from_arrays(
            np.arange(len(word_indices) + 1, dtype=np.int32) * length, context_words
        )

    def _hash(self) -> np.ndarray:
        """Hash each word in 8-byte chunks, mixing each chunk with its distance from the end of the word."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        chunk_counts = (self.stops - self.starts + 7) >> 3
        first_chunk = np.cumsum(chunk_counts) - chunk_counts
        chunk_starts = np.repeat(
            self.starts - 8 * first_chunk, chunk_counts
        ) + 8 * np.arange(chunk_counts.sum())
        bytes_left = np.repeat(self.stops, chunk_counts) - chunk_starts
        values = (
            uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        ) + bytes_left.view(np.uint64) * _GOLDEN_RATIO
        return np.add.reduceat(_splitmix64_finalize(values), first_chunk)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES``, without splitting individual texts."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to a text column one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values

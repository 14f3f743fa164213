"""Compare the vectorized word tokenizer with regex reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import words
from stationcast.llm.words import TokenizedBatch

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB1 \n\x00.,é€😀\xa0", max_size=40), max_size=5
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_regex_tokenization(texts):
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for text in texts
    ]
    all_words = [word for text_words in expected for word in text_words]
    tokenized = TokenizedBatch(
        pa.array([None, *texts], pa.string())[1:], words.LOWERCASE_ALPHANUMERIC_RULE
    )
    assert tokenized.counts.tolist() == [len(text_words) for text_words in expected]
    assert (
        tokenized.around(np.arange(len(all_words)), 0, 1).flatten().to_pylist()
        == all_words
    )
    assert (
        len(set(all_words))
        == len(set(tokenized.hashes))
        == len(set(zip(all_words, tokenized.hashes)))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_ngrams_and_hashes_map_one_to_one(texts, ngram_size):
    words_per_text = [re.findall(words.SPACED_WORD, text or "") for text in texts]
    ngrams = [
        tuple(text_words[start : start + ngram_size])
        for text_words in words_per_text
        for start in range(len(text_words))
    ]
    hashes = TokenizedBatch(pa.array(texts, pa.string()), words.WHITESPACE_RULE).grams(
        ngram_size
    )
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(
        ["a" * words.SLICE_BYTES * 3, None, "b", "c" * words.SLICE_BYTES, ""]
    )
    chunks = [texts[batch_slice] for batch_slice in words.iter_batch_slices(texts)]
    assert len(chunks) > 1
    assert pa.concat_arrays(chunks) == texts


def test_arrow_batches_respect_size_limit_and_preserve_row_count(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes], "texts": [len(batch)]})

    words.configure_arrow_batch_size(spark)
    texts_df = spark.range(1_000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    batch_stats = texts_df.mapInArrow(
        measure_batches, "size BIGINT, texts BIGINT"
    ).collect()
    assert sum(batch.texts for batch in batch_stats) == 1_000
    assert max(batch.size for batch in batch_stats) < 1.1 * words.BATCH_BYTES

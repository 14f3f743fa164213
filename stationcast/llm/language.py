"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from sentences in labelled documents. A text is compressed
with each dictionary and assigned the language with the smallest output. If the runner-up is nearly as small, the text
is rejected as mixed, in an unknown language, or too short to classify.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.rows import Materializer, pack_rows, unpack_rows
from stationcast.llm.words import configure_arrow_batch_size
from stationcast.operators.rows import top_n_per_key
from stationcast.runtime import broadcast_if_small, working_tables

UNDETERMINED = "und"
SAMPLE_DOCS = 500
DICTIONARY_BYTES = 2**16
MAX_LANGUAGES = 500
MIN_MARGIN = 0.005

# Texts are compressed in chunks of this size. In one long frame, back-references would displace dictionary matches.
_CHUNK_BYTES = 2048

# Shorter chunks are padded, because the compressor stores very small inputs raw regardless of the dictionary.
_MIN_CHUNK_SIZE = 96


def fit_dictionaries(
    labelled_df: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a dictionary of at most ``dictionary_bytes`` per language from ``labelled_df`` (text, lang).

    Sentences are taken from anywhere in the language's ``sample_docs`` distinct texts with the smallest hashes, so the
    result is independent of row order and duplicates. Sentences that also occur in another language's sample, such as
    licence lines, are used only if a language has no others. Rows with a null lang or no letters are ignored, and
    empty input produces no dictionaries. More than ``MAX_LANGUAGES`` distinct labels raise ``ValueError``.
    """
    valid_df = labelled_df.select("lang", "text", F.xxhash64("text").alias("draw"))
    valid_df = valid_df.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    with working_tables(labelled_df.sparkSession) as materializer:
        sampled_hashes_df = bottom_k_hashes(
            valid_df.select("lang", "draw"), sample_docs, materializer
        )
        sample_df = valid_df.join(
            broadcast_if_small(sampled_hashes_df), ["lang", "draw"], "left_semi"
        )
        dictionary_rows = _build_dictionary_contents(
            _extract_sentences(sample_df), dictionary_bytes
        ).collect()
    return dict(sorted((row.lang, bytes(row.content)) for row in dictionary_rows))


def identify_language(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Predict the language of each row of ``docs_df`` (text) from its full text, ignoring case and non-letters.

    The added columns are ``lang_pred``; ``margin``, the relative saving in compressed size over the runner-up;
    ``score``, which rises from 0 to 1 with the margin and is 0.5 at ``min_margin``; and ``rejected``, which is true
    when the margin is below ``min_margin``.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every text if there are
    no dictionaries. A single language is compared against a no-dictionary baseline. On a tie, the first language by
    name is predicted and the row is rejected. No other column is read, so identical texts get identical results.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages] + [b""] * (
        2 - len(languages)
    )
    broadcast_contents = docs_df.sparkSession.sparkContext.broadcast(contents)

    @F.arrow_udf("array<bigint>")
    def compressed_sizes_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _make_compressor(content) for content in broadcast_contents.value
        ]
        for texts in batches:
            yield pa.array(
                [_compressed_sizes(text.as_py(), compressors) for text in texts],
                pa.list_(pa.int64()),
            )

    is_classifiable = _has_letter(docs_df["text"]) & F.lit(bool(languages))
    sizes = compressed_sizes_udf(
        F.when(is_classifiable, _normalize_text(docs_df["text"])).cast("binary")
    )
    # Predicate pushdown would inline a plain column into a later filter and run the UDF twice. Generators are not inlined.
    sizes_df = pack_rows(docs_df, sizes=F.explode(F.array(sizes)))
    language_sizes = F.slice("sizes", 1, len(languages))
    best_index = (
        F.array_position(language_sizes, F.array_min(language_sizes)).cast("int") - 1
    )
    margin = F.coalesce(
        1 - F.array_min(language_sizes) / F.get(F.sort_array("sizes"), 1), F.lit(0.0)
    )
    return unpack_rows(
        sizes_df,
        lang_pred=F.coalesce(
            F.get(F.lit([*languages, UNDETERMINED]), best_index), F.lit(UNDETERMINED)
        ),
        score=F.when(margin > 0, margin / (margin + min_margin)).otherwise(0.0),
        margin=margin,
        rejected=(margin < min_margin) | (margin == 0),
    )


def drop_unidentified(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return the rows (text, lang) that ``identify_language`` accepts, filling a null lang with the prediction."""
    accepted_df = identify_language(
        pack_rows(docs_df, text=docs_df["text"]), dictionaries, min_margin
    ).filter("NOT rejected")
    return unpack_rows(accepted_df, lang=F.coalesce("row.lang", "lang_pred"))


def bottom_k_hashes(
    hashes_df: DataFrame, k: int, materializer: Materializer
) -> DataFrame:
    """Return the ``k`` smallest distinct 64-bit hashes per language in ``hashes_df`` (lang, draw).

    Hashes are first counted per log2 bucket (``octave``): the bit length of their offset from the minimum possible
    hash. Only the buckets needed to fill the sample are ranked, which is at most about twice the sample size,
    regardless of how many rows the language has.
    """
    hashes_df = materializer(hashes_df.distinct()).withColumn(
        "octave", F.length(F.bin(F.col("draw").bitwiseXOR(-(2**63))))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("octave")
    ) - F.col("count")
    buckets_df = materializer(
        hashes_df.groupBy("lang", "octave")
        .count()
        .withColumn("before", preceding_count)
        .filter(F.col("before") < k)
    )
    if buckets_df.filter("before = 0").count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    candidates_df = hashes_df.join(
        broadcast_if_small(buckets_df), ["lang", "octave"], "left_semi"
    )
    return materializer(
        top_n_per_key(candidates_df, ["lang"], ["draw"], k, "place").select(
            "lang", "draw"
        )
    )


def _extract_sentences(sample_df: DataFrame) -> DataFrame:
    """Return each language's distinct sentences, deduplicating words within each so repetitive text takes little space."""
    raw_sentences_df = sample_df.select(
        "lang", F.explode(F.split("text", r"[.!?]\s|[\n。]")).alias("piece")
    )
    words = F.array_distinct(F.split(F.trim(_normalize_text(F.col("piece"))), " +"))
    sentences_df = raw_sentences_df.filter(_has_letter(F.col("piece"))).select(
        "lang", F.array_join(words, " ").alias("sentence")
    )
    return (
        sentences_df.distinct()
        .withColumn("languages", F.count("*").over(Window.partitionBy("sentence")))
        .withColumn("fewest", F.min("languages").over(Window.partitionBy("lang")))
        .filter("languages = fewest")
    )


def _build_dictionary_contents(
    sentences_df: DataFrame, dictionary_bytes: int
) -> DataFrame:
    length = F.octet_length("sentence") + 1
    start_offset = (
        F.sum(length).over(
            Window.partitionBy("lang").orderBy(F.xxhash64("sentence"), "sentence")
        )
        - length
    )
    selected_df = sentences_df.withColumn("start", start_offset).filter(
        F.col("start") < dictionary_bytes
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "sentence")))["sentence"], " "
    )
    return selected_df.groupBy("lang").agg(
        F.substring(content.cast("binary"), 1, dictionary_bytes).alias("content")
    )


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor that omits optional frame header fields and allows syllable-length matches."""
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(len(content) + 8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    text: bytes | None, compressors: list[zstandard.ZstdCompressor]
) -> list[int] | None:
    if text is None:
        return None
    offsets = range(0, len(text), _CHUNK_BYTES)
    chunks = [
        (b" " + text[offset : offset + _CHUNK_BYTES]).ljust(_MIN_CHUNK_SIZE)
        for offset in offsets
    ]
    return [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]


def _normalize_text(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " "))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")

"""Extract the main text of web pages using per-host wrapper induction.

1. Each page is parsed into a token stream (``markup``), and streams are deduplicated per host.
2. A host's streams are aligned into one union-free expression (``wrappers``) by tree aggregation over small groups.
   A host with too many layouts for one expression gets several, each covering a range of layouts.
3. Each block is matched to a slot, and slot statistics are aggregated over all pages of the host.
4. Each page's text is extracted from the slots that hold article content on its host (``main_content``).
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm import wrappers
from stationcast.llm.main_content import SlotStats, select_article_blocks
from stationcast.llm.markup import LAYOUT_TAGS, TEXT, Page, parse_page
from stationcast.llm.rows import pack_rows, unpack_rows
from stationcast.llm.site_priors import url_host
from stationcast.llm.words import configure_arrow_batch_size
from stationcast.runtime import broadcast_if_small, materialize, working_tables

# Layout key prefix length for each merge round. The first round merges streams; later rounds merge their wrappers.
_KEY_PREFIX_LENGTHS = (6, 4, 2, 0)

# A layout that would grow a wrapper beyond this size starts a new wrapper for the host.
MAX_WRAPPER_TERMS = 5000

_BLOCK_TYPE = pa.struct({"hash": pa.int64(), "chars": pa.int32(), "linked": pa.int32()})
_OUTLINE_TYPE = pa.struct({"stream": pa.string(), "blocks": pa.list_(_BLOCK_TYPE)})


def extract_main_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Add the article ``text`` and its length ``n_chars`` to ``pages_df`` (url, html).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order. Hidden elements count as boilerplate. ``wrappers_df`` is the output of ``infer_wrappers``;
    by default it is inferred from the same pages.

    Null, empty or boilerplate-only html produces an empty text. Malformed markup and pages of any length are parsed in
    full. A page with no host, or whose host has no wrapper, is evaluated on its own. Duplicate rows get identical
    texts, and empty input produces empty output.
    """
    configure_arrow_batch_size(pages_df.sparkSession)
    wrappers_df = infer_wrappers(pages_df) if wrappers_df is None else wrappers_df
    lookup_df = wrappers_df.select(
        "host", "start", "wrapper", F.to_json("slots").alias("slots")
    )
    df = pack_rows(pages_df, host=url_host(pages_df["url"]))
    ranges_df = _get_wrapper_key_ranges(wrappers_df)
    if ranges_df.isEmpty():
        df = df.withColumn("start", F.lit(""))
    else:
        # Only pages whose host has multiple wrappers are parsed an extra time.
        multi_wrapper_hosts_df = ranges_df.select(
            "host", F.lit(True).alias("divided")
        ).distinct()
        stream = F.arrow_udf(_extract_streams, "string")(
            F.when(F.col("divided"), F.col("row.html"))
        )
        df = _with_range_start(
            df.join(
                broadcast_if_small(multi_wrapper_hosts_df), "host", "left"
            ).withColumn("stream", stream),
            ranges_df,
        )
    df = df.join(broadcast_if_small(lookup_df), ["host", "start"], "left")
    text = F.arrow_udf(_extract_article_texts, "string")("row.html", "wrapper", "slots")
    return unpack_rows(
        df.withColumn("text", text), "text", n_chars=F.length("text").cast("long")
    )


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Infer each ``wrapper`` and the statistics of its ``slots`` from all of a host's pages in ``pages_df`` (url, html).

    A wrapper covers the layout keys from its ``start`` up to the ``start`` of the host's next wrapper. Most hosts need
    only the first, whose ``start`` is empty. The result is independent of row order and partitioning.
    """
    configure_arrow_batch_size(pages_df.sparkSession)
    outline_udf = F.arrow_udf(
        _extract_outlines,
        "stream string, blocks array<struct<hash: bigint, chars: int, linked: int>>",
    )
    host_pages_df = pages_df.select(
        url_host(pages_df["url"]).alias("host"), "html"
    ).filter("host IS NOT NULL")
    with working_tables(pages_df.sparkSession) as materializer:
        outlines_df = materializer(
            host_pages_df.select("host", outline_udf("html").alias("outline")).select(
                "host", "outline.*"
            )
        )
        streams_df = outlines_df.selectExpr("host", "stream AS wrapper").distinct()
        merged_df = streams_df.select(
            "host", _layout_key("wrapper").alias("start"), "wrapper"
        )
        for prefix_length in _KEY_PREFIX_LENGTHS:
            partitioned_df = merged_df.withColumn(
                "part", F.substring("start", 1, prefix_length)
            ).repartition("host", "part")
            merged_df = partitioned_df.sortWithinPartitions(
                "host", "part", "start"
            ).mapInArrow(_merge_into_wrappers, merged_df.schema)
        merged_df = materializer(
            merged_df.withColumn(
                "paths", F.arrow_udf(_extract_slot_paths, "array<bigint>")("wrapper")
            )
        )
        routed_df = _with_range_start(outlines_df, _get_wrapper_key_ranges(merged_df))
        slot_stats_df = _aggregate_slot_stats(
            routed_df.join(
                broadcast_if_small(merged_df.drop("paths")), ["host", "start"]
            )
        )
        slots_df = (
            merged_df.select(
                "host", "start", F.posexplode("paths").alias("slot", "path")
            )
            .join(slot_stats_df, ["host", "path"])
            .groupBy("host", "start")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("slot", "use"))).alias(
                    "slots"
                )
            )
        )
        return materialize(merged_df.drop("paths").join(slots_df, ["host", "start"]))


def _layout_key(stream_col: str) -> Column:
    """Hash a stream, prefixed with three digits of its element set's hash so that a template's streams sort together."""
    elements = F.array_join(
        F.sort_array(F.array_distinct(F.split(stream_col, " "))), " "
    )
    return F.concat(F.substring(F.md5(elements), 1, 3), F.md5(stream_col))


def _get_wrapper_key_ranges(wrappers_df: DataFrame) -> DataFrame:
    """Return the layout key range (``start``, ``end``) of each wrapper but a host's first. The last has a null end."""
    starts_df = wrappers_df.select("host", "start").filter("start != ''")
    return starts_df.withColumn(
        "end", F.lead("start").over(Window.partitionBy("host").orderBy("start"))
    )


def _with_range_start(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Add to ``df`` (host, stream) the ``start`` of the wrapper whose key range contains the stream's layout key."""
    key = F.col("layout")
    join_condition = (
        (F.col("host") == F.col("owner"))
        & (key >= F.col("start"))
        & (F.isnull("end") | (key < F.col("end")))
    )
    lookup_df = broadcast_if_small(ranges_df.withColumnRenamed("host", "owner"))
    joined_df = df.withColumn("layout", _layout_key("stream")).join(
        lookup_df, join_condition, "left"
    )
    return joined_df.select(*df.columns, F.coalesce("start", F.lit("")).alias("start"))


def _aggregate_slot_stats(outlines_df: DataFrame) -> DataFrame:
    """Compute ``SlotStats`` fields per host and slot ``path``. Duplicate texts are combined before each shuffle."""
    assignments = F.arrow_udf(
        _assign_blocks_to_slots, "array<struct<path: bigint, opens: boolean>>"
    )("wrapper", "stream")
    blocks_df = outlines_df.select(
        "host",
        F.inline(
            F.arrays_zip(F.col("blocks").alias("block"), assignments.alias("place"))
        ),
    )
    texts_by_slot = (
        blocks_df.groupBy(
            "host", "place.path", "block.hash", "block.chars", "block.linked"
        )
        .agg(F.count("*").alias("blocks"), F.count_if("place.opens").alias("pages"))
        .groupBy("host", "path")
    )
    stats = F.array(
        F.try_divide(F.sum(F.col("chars") - F.col("linked")), F.sum("pages")),
        F.sum("linked") / F.sum("chars"),
        F.count("*") / F.sum("blocks"),
    )
    return texts_by_slot.agg(stats.alias("use"))


def _extract_streams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([parse_page(html.as_py()).stream for html in batch], pa.string())


def _extract_outlines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def build_outline(page: Page) -> tuple:
        return page.stream, [
            (zlib.crc32(text.encode()), len(text), link_chars)
            for text, link_chars in zip(page.texts, page.linked)
        ]

    for batch in batches:
        yield pa.array(
            [build_outline(parse_page(html.as_py())) for html in batch], _OUTLINE_TYPE
        )


def _merge_into_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each (host, part) group into wrappers for consecutive key ranges, building one wrapper at a time."""

    def merge_group(host: str, start: str, group: Iterator[dict]) -> Iterator[tuple]:
        terms = (
            (
                row["start"],
                wrappers.fold_repeated_groups(wrappers.parse_wrapper(row["wrapper"])),
            )
            for row in group
        )
        _, wrapper = next(terms)
        for key, other in terms:
            generalized = wrappers.generalize(wrapper, other)
            if generalized.size <= max(MAX_WRAPPER_TERMS, wrapper.size, other.size):
                wrapper = generalized
            else:
                yield host, start, wrappers.render_wrapper(wrapper)
                start, wrapper = key, other
        yield host, start, wrappers.render_wrapper(wrapper)

    rows = (row for batch in batches for row in batch.to_pylist())
    groups = itertools.groupby(rows, lambda row: (row["host"], row["part"]))
    for results in itertools.batched(
        (result for key, group in groups for result in merge_group(*key, group)), 1000
    ):
        yield pa.record_batch(list(zip(*results)), ["host", "start", "wrapper"])


def _slot_paths(term: wrappers.Term, path: bytes = b"") -> Iterator[int]:
    """Yield a hash of each slot's path from the root. A host's wrappers share statistics for slots with the same path.

    Unnamed layout elements are identified only by position, so their sibling count must match as well.
    """
    if term.token == TEXT:
        yield int.from_bytes(path, signed=True)
    unnamed_counts = Counter(
        child.token for child in term.body if child.token in LAYOUT_TAGS
    )
    seen_counts = Counter()
    for child in term.body:
        seen_counts[child.token] += 1
        segment = (
            f"{child.token} {seen_counts[child.token]} {unnamed_counts[child.token]}"
        )
        yield from _slot_paths(
            child, hashlib.blake2b(path + segment.encode(), digest_size=8).digest()
        )


def _extract_slot_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array(
            [
                list(_slot_paths(wrappers.parse_wrapper(wrapper.as_py())))
                for wrapper in batch
            ],
            pa.list_(pa.int64()),
        )


def _assign_blocks_to_slots(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield each block's slot path, and whether it is the page's first block in that slot."""
    find_slots = _make_slot_finder()

    @functools.lru_cache(128)
    def get_slot_paths(wrapper: str) -> dict[int, int]:
        return dict(enumerate(_slot_paths(wrappers.parse_wrapper(wrapper))))

    def assign_blocks(wrapper: str, stream: str) -> list[tuple]:
        slots = find_slots(wrapper, stream)
        paths = get_slot_paths(wrapper)
        first_block_by_slot = {
            slot: block for block, slot in reversed(list(enumerate(slots)))
        }
        return [
            (paths.get(slot), first_block_by_slot[slot] == block)
            for block, slot in enumerate(slots)
        ]

    result_type = pa.list_(pa.struct({"path": pa.int64(), "opens": pa.bool_()}))
    for columns in batches:
        yield pa.array(
            [
                assign_blocks(wrapper.as_py(), stream.as_py())
                for wrapper, stream in zip(*columns)
            ],
            result_type,
        )


def _extract_article_texts(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    find_slots = _make_slot_finder()

    @functools.lru_cache(256)
    def parse_slot_stats(slots_json: str) -> dict[int, SlotStats]:
        return {
            int(slot): SlotStats(*stats)
            for slot, stats in json.loads(slots_json).items()
        }

    @functools.lru_cache(1024)
    def get_article_mask(stream: str, block_stats: tuple[SlotStats, ...]) -> list[bool]:
        page = wrappers.parse_wrapper(stream)
        article_blocks = select_article_blocks(
            page, dict(zip(page.slots(), block_stats))
        )
        return [block in article_blocks for block in page.slots()]

    def extract_article(
        html: str | None, wrapper: str | None, slots_json: str | None
    ) -> str:
        page = parse_page(html)
        stats_by_slot = parse_slot_stats(slots_json or "{}")
        blocks = zip(
            find_slots(wrapper or "", page.stream), map(len, page.texts), page.linked
        )
        block_stats = tuple(
            stats_by_slot.get(slot)
            or SlotStats(chars - link_chars, link_chars / chars, 1.0)
            for slot, chars, link_chars in blocks
        )
        return "\n".join(
            itertools.compress(page.texts, get_article_mask(page.stream, block_stats))
        )

    for columns in batches:
        yield pa.array(
            [
                extract_article(*(value.as_py() for value in row))
                for row in zip(*columns)
            ],
            pa.string(),
        )


def _make_slot_finder() -> Callable[[str, str], list[int | None]]:
    """Return a function that maps a wrapper and a stream to each block's slot index, caching recent layouts."""

    @functools.lru_cache(128)
    def index_slots(wrapper: str) -> tuple[wrappers.Term, dict[wrappers.Term, int]]:
        term = wrappers.parse_wrapper(wrapper)
        return term, {slot: index for index, slot in enumerate(term.slots())}

    @functools.lru_cache(1024)
    def find_slots(wrapper: str, stream: str) -> list[int | None]:
        (term, index_by_slot), page = index_slots(wrapper), wrappers.parse_wrapper(
            stream
        )
        slot_by_block = dict(wrappers.match_blocks_to_slots(term, page))
        return [index_by_slot.get(slot_by_block.get(block)) for block in page.slots()]

    return find_slots

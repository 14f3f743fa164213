"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with whole copies of all its documents. The remainder is a fixed-size sample,
measured in the mix's size unit, with unequal inclusion probabilities. Each document is ranked by the odds of a uniform
draw divided by its inclusion odds, and the lowest ranks are selected.

Each source's cutoff rank is found from histograms, so even a source with a third of the corpus causes no task skew.
Only duplicate rows that tie exactly at the cutoff rank are sorted and numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.rows import Materializer, pack_rows, unpack_rows
from stationcast.llm.words import word_count
from stationcast.operators.rows import add_row_numbers
from stationcast.runtime import broadcast_if_small, materialize, working_tables

MAX_COPIES = 3

# Histogram cells per unit of log rank, for each successive pass of the cutoff rank search.
_CELLS_PER_UNIT = (2**8, 2**20)

# A log rank lower than any draw can produce, for documents with inclusion probability 1.
_ALWAYS_INCLUDED_RANK = -1000.0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), repeating ``cycle`` over the sources in code point order, with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.get(
        F.array(*(F.lit(float(weight)) for weight in cycle)), source_index % len(cycle)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row of ``docs`` (doc_id, text, source) with the number of times it appears in the mix.

    ``weights`` (source, weight) allocate ``share`` of the corpus's total ``size`` (word count by default) across
    sources. Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed by weight.
    Within a source, inclusion probabilities are proportional to ``priority`` (log size by default), so fragments are
    sampled less often than full documents. With a size of 1, each sample has a fixed row count.

    Adds ``size``, the source's ``source_size`` and ``target``, ``inclusion`` (the probability of one extra copy beyond
    the source's whole copies), ``copies``, and ``taken`` (copies times size). A source's sampled size differs from its
    target by at most half the size of the document at the cutoff. The result is deterministic for a given seed.

    A null source is treated as its own source. Sources without a positive weight are not sampled, and duplicate
    weights resolve to the largest. Null or empty text has size 0 and is never sampled; a null or non-positive priority
    is treated as the lowest. Rows with the same doc_id (including null) and text tie in rank; if the cutoff falls
    among them, only as many as needed are selected. Empty input gives empty output.
    """
    prepared = _with_size_and_priority(
        docs, word_count(docs["text"]) if size is None else size, priority, seed
    )
    with working_tables(docs.sparkSession) as materializer:
        units = materializer(prepared.drop("row"))
        targets = materializer(
            _compute_source_targets(units, weights, share, max_copies)
        )
        ranked = _with_sampling_rank(
            units.filter("size > 0").join(broadcast_if_small(targets), "stratum")
        )
        sample_design = materialize(
            targets.join(_find_cutoff_ranks(ranked, materializer), "stratum", "left")
        )

    is_sampled = F.expr(
        "rank < last_rank OR rank = last_rank AND position - size / 2 <= needed"
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + F.when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    plan = _with_sampling_rank(
        prepared.join(broadcast_if_small(sample_design), "stratum")
    ).withColumn("position", F.col("size"))
    if not sample_design.filter("tied").isEmpty():
        plan = _with_tie_positions(plan)
    return unpack_rows(
        plan,
        "size",
        "source_size",
        "target",
        "inclusion",
        copies=copies,
        taken=copies * F.col("size"),
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times, adding a zero-based ``copy`` index."""
    return plan.withColumn(
        "copy",
        F.explode(
            F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
        ),
    )


def _with_size_and_priority(
    docs: DataFrame, size: Column, priority: Column | None, seed: int
) -> DataFrame:
    """Pack rows with their sampling inputs. Priorities are rounded to 1% steps to keep their cardinality low."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 12
    )
    packed = pack_rows(
        docs,
        stratum=F.struct(docs["source"].alias("source")),
        size=F.greatest(size.cast("long"), F.lit(0)),
        priority=F.lit(priority).cast("double"),
        draw=(hash_bits + 0.5) / 2**52,
    )
    raw_priority = (
        F.log1p("size") if priority is None else F.nanvl("priority", F.lit(0.0))
    )
    clamped_priority = F.least(F.greatest(raw_priority, F.lit(1e-100)), F.lit(1e100))
    return packed.withColumn(
        "priority", F.exp(F.rint(100 * F.log(clamped_priority)) / 100)
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, whole copies, sample size, and inclusion probability per unit of priority."""
    priority_buckets = units.groupBy("stratum", "priority").agg(
        F.sum("size").alias("size")
    )
    weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        F.struct("source").alias("stratum")
    )
    sources = (
        priority_buckets.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.agg(F.max("weight").cast("double").alias("weight")),
            "stratum",
            "left",
        )
        .withColumn("total", share * F.sum("source_size").over(Window.partitionBy()))
        .withColumn(
            "cap",
            F.when(
                F.col("weight").isNotNull(), max_copies * F.col("source_size")
            ).otherwise(0),
        )
    )
    targets = (
        _with_water_fill_level(sources)
        .select(
            "stratum",
            "source_size",
            F.least("cap", F.col("level") * F.col("weight")).alias("target"),
        )
        .withColumn(
            "whole_copies",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn(
            "sample_size",
            F.expr("CAST(round(target) AS BIGINT) - whole_copies * source_size"),
        )
    )
    weighted_buckets = priority_buckets.join(targets, "stratum").withColumns(
        {
            "total": F.col("sample_size"),
            "cap": F.col("size"),
            "weight": F.col("size") * F.col("priority"),
        }
    )
    return (
        _with_water_fill_level(weighted_buckets, "stratum")
        .select(*targets.columns, "level")
        .distinct()
    )


def _with_water_fill_level(df: DataFrame, *group_cols: str) -> DataFrame:
    """Add the water-filling ``level`` at which each group's sum of min(cap, level * weight) equals its ``total``.

    Rows reach their cap in order of cap / weight. Each candidate split into capped and uncapped rows gives a lower
    bound on the level, and the correct split gives it exactly, so the level is the maximum over all splits.
    """
    group_window = Window.partitionBy(*group_cols)
    uncapped_window = group_window.orderBy(F.try_divide("cap", "weight").desc())
    capped_total = F.sum("cap").over(group_window) - F.sum("cap").over(uncapped_window)
    candidates = df.withColumn(
        "level",
        F.try_divide(
            F.col("total") - capped_total, F.sum("weight").over(uncapped_window)
        ),
    )
    return candidates.withColumn("level", F.max("level").over(group_window))


def _with_sampling_rank(units: DataFrame) -> DataFrame:
    """Add the ``inclusion`` probability and ``rank``, the log of the draw's odds divided by the inclusion odds."""
    inclusion = F.least(
        F.coalesce(F.col("level") * F.col("priority"), F.lit(0.0)), F.lit(1.0)
    )
    rank = F.when(inclusion == 1, _ALWAYS_INCLUDED_RANK).otherwise(
        _log_odds(F.col("draw")) - _log_odds(inclusion)
    )
    return units.withColumns({"inclusion": inclusion, "rank": rank})


def _find_cutoff_ranks(ranked: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each source's cutoff rank, the size still ``needed`` at that rank, and whether rows are ``tied`` there."""
    candidates = ranked.select(
        "stratum", "rank", "size", F.col("sample_size").alias("needed")
    )
    for cells_per_unit in _CELLS_PER_UNIT:
        binned = candidates.withColumn("cell", F.floor(F.col("rank") * cells_per_unit))
        cutoff_cells = materializer(
            _find_cutoff_cell(binned).select("stratum", "cell", "needed")
        )
        candidates = binned.drop("needed").join(
            broadcast_if_small(cutoff_cells), ["stratum", "cell"]
        )
    cutoffs = _find_cutoff_cell(candidates.withColumn("cell", F.col("rank")))
    return cutoffs.selectExpr(
        "stratum", "cell AS last_rank", "needed", "rows > 1 AS tied"
    )


def _with_tie_positions(ranked: DataFrame) -> DataFrame:
    """Set ``position`` to the cumulative size of rows tied at the cutoff rank. Unique IDs spread them across tasks."""
    is_tied = F.expr("(tied AND rank = last_rank) <=> true")
    sort_keys = {
        "content": F.xxhash64(F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    tied = materialize(ranked.filter(is_tied).withColumns(sort_keys))
    return ranked.filter(~is_tied).union(
        add_row_numbers(tied, ["stratum"], list(sort_keys), "size").select(
            ranked.columns
        )
    )


def _find_cutoff_cell(binned: DataFrame) -> DataFrame:
    """Return the cell where each source's cumulative size reaches ``needed``, and the size needed from that cell."""
    histogram = binned.groupBy("stratum", "needed", "cell").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("stratum").orderBy("cell")
    ) - F.col("size")
    return histogram.withColumn("needed", F.col("needed") - preceding_size).filter(
        "needed BETWEEN 1 AND size"
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)

"""Hierarchical empirical Bayes priors that combine a document's text score with its host and path.

A path's label rate is drawn from a Beta distribution centred on its host's rate, and a host's rate from one centred
on the corpus rate. Each prior's strength, in pseudo-documents, is estimated from the data by the method of moments
(Bühlmann and Straub, 1970). Sites with few documents are shrunk toward their parent, as are all sites if they
differ only by chance. All aggregates are grouped sums, so map-side aggregation handles heavily skewed hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.rows import pack_rows, unpack_rows
from stationcast.runtime import broadcast_if_small, materialize, working_tables

# Bounds on prior strength, in pseudo-documents. The upper bound is used when sites do not differ.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e9

# Clamp priors away from 0 and 1 so that a document's own text can outweigh even a completely uniform site.
_MIN_RATE = 0.01


def url_host(url: Column) -> Column:
    """Extract the lowercased host from a URL, or null if it has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[^:/?#]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
        ),
        F.lit(""),
    )


def url_section(url: Column) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(url, r"^\s*+(?:[^:/?#]*:?//)?+[^/?#]*/([^/?#]*)/", 1)


def add_posterior(
    df: DataFrame, evidence: Column, host: Column, path: Column, base_rate: float = 0.5
) -> DataFrame:
    """Combine each row's ``evidence``, a log likelihood ratio, with that of other rows on the same host and path.

    Adds ``text_probability`` (the evidence with ``base_rate`` as its prior), the posterior rates ``host_rate`` and
    ``path_rate``, and ``posterior`` (the evidence with the path rate as its prior). Both rates are leave-one-out
    estimates, so a row's own evidence is not double-counted.

    Null evidence is treated as 0. Rows with a null host get the corpus rate, while a null path forms its own group.
    Rows are not deduplicated. Empty input produces empty output.
    """
    packed = pack_rows(
        df,
        evidence=F.coalesce(evidence, F.lit(0.0)),
        host=F.struct(host.alias("name")),
        path=F.struct(path.alias("name")),
    ).withColumn("text_probability", _bayes_update(F.lit(base_rate), F.col("evidence")))

    with working_tables(df.sparkSession) as checkpoint:
        row_stats = packed.selectExpr(
            "host",
            "path",
            "1 AS n",
            "text_probability AS total",
            "total * total AS squares",
        )
        path_stats = checkpoint(_sum_group_stats(row_stats, ["host", "path"]))
        host_stats = checkpoint(_sum_group_stats(path_stats, ["host"]))
        corpus_rate = (
            _sum_group_stats(host_stats, []).selectExpr("total / n").first()[0]
            or base_rate
        )
        has_host = F.col("host.name").isNotNull()
        host_strength = _prior_strength(host_stats.filter(has_host), [])
        path_strength = _prior_strength(path_stats.filter(has_host), ["host"])
        host_totals = broadcast_if_small(
            host_stats.filter(has_host).selectExpr(
                "host", "n AS host_n", "total AS host_total"
            )
        )
        path_totals = path_stats.selectExpr(
            "host", "path", "n AS path_n", "total AS path_total"
        )
        site_totals = materialize(path_totals.join(host_totals, "host"))

    def shrink_rate(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_total = F.col(f"{level}_total") - F.col("text_probability")
        return F.coalesce(
            (leave_one_out_total + strength * prior)
            / (F.col(f"{level}_n") - 1 + strength),
            prior,
        )

    with_rates = (
        packed.join(broadcast_if_small(site_totals), ["host", "path"], "left")
        .withColumn("host_rate", shrink_rate("host", F.lit(corpus_rate), host_strength))
        .withColumn("path_rate", shrink_rate("path", F.col("host_rate"), path_strength))
    )
    posterior = _bayes_update(F.col("path_rate"), F.col("evidence"))
    return unpack_rows(
        with_rates, "text_probability", "host_rate", "path_rate", posterior=posterior
    )


def _sum_group_stats(group_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    return group_stats.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )


def _prior_strength(group_stats: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the ratio of within-group variance to variance between groups of the same parent, by nested ANOVA."""
    per_parent = group_stats.groupBy(*parent_keys).agg(
        F.expr("sum(squares - total * total / n) AS within"),
        F.expr("sum(n - 1) AS within_freedom"),
        F.expr("sum(total * total / n) - pow(sum(total), 2) / sum(n) AS between"),
        F.expr("count(*) - 1 AS between_freedom"),
        F.expr("sum(n) - sum(pow(n, 2)) / sum(n) AS weight"),
    )
    sums = per_parent.agg(
        *(F.sum(name).alias(name) for name in per_parent.columns[len(parent_keys) :])
    ).first()
    if not sums.within_freedom or not sums.between_freedom:
        return STRONGEST_PRIOR
    within_var = sums.within / sums.within_freedom
    between_var = (sums.between - sums.between_freedom * within_var) / sums.weight
    return (
        min(max(within_var / between_var, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if between_var > 0
        else STRONGEST_PRIOR
    )


def _bayes_update(rate: Column, evidence: Column) -> Column:
    """Apply Bayes' rule to a clamped prior ``rate``, given ``evidence`` as a log likelihood ratio."""
    prior = F.least(F.greatest(rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    return prior / (prior + (1 - prior) * F.exp(-evidence))

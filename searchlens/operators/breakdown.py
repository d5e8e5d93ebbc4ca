"""The four headline metrics broken down by dimension, with roll-ups.

Each metric family is first aggregated on its own grain to (window, group)
partial counts: searches by search time, results by result time, nDCG searches
by their earliest result. The partial tables are then merged with a union and a
second small aggregation, so no join ever runs between the large inputs. Ratios
are recomputed from summed numerators and denominators at every level; ratios
are never averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.stats import safe_ratio
from searchlens.operators.metrics import count_if

COUNTS = ("knownSearches", "zeroResultSearches", "viewed", "clicked", "searches", "successful", "scored")

OUTPUT = (
    "knownSearches", "zeroResultSearches", "zeroResultRate",
    "viewed", "clicked", "ctr",
    "searches", "successful", "successRate",
    "scored", "ndcg",
)


def family_counts(
    flagged_searches: DataFrame,
    enriched: DataFrame,
    ndcg_searches: DataFrame,
    group: Sequence[str],
) -> DataFrame:
    """Merged partial counts per ``group`` (which may include window columns).

    ``flagged_searches``: one row per search with results and successful;
    ``enriched``: attributed result rows with a time; ``ndcg_searches``: one row
    per search with ``ndcg``. Each already carries the group columns.
    """
    group = list(group)
    s = flagged_searches.groupBy(*group).agg(
        F.count("results").alias("knownSearches"),
        count_if(F.col("results") == 0).alias("zeroResultSearches"),
        F.count(F.lit(1)).alias("searches"),
        count_if(F.col("successful")).alias("successful"),
    )
    e = enriched.groupBy(*group).agg(
        count_if(F.col("isViewed")).alias("viewed"),
        count_if(F.col("isViewed") & F.col("isClicked")).alias("clicked"),
        F.count(F.lit(1)).alias("_results"),
    )
    n = ndcg_searches.groupBy(*group).agg(
        F.count("ndcg").alias("scored"),
        F.sum("ndcg").alias("ndcgSum"),
    )
    merged = s.unionByName(e, allowMissingColumns=True).unionByName(n, allowMissingColumns=True)
    return merged.groupBy(*group).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        F.sum("ndcgSum").alias("ndcgSum"),
    )


def with_ratios(counts: DataFrame, leading: Sequence[str]) -> DataFrame:
    """Adds the four ratios and orders the columns."""
    return counts.select(
        *leading,
        "knownSearches",
        "zeroResultSearches",
        safe_ratio(F.col("zeroResultSearches"), F.col("knownSearches")).alias("zeroResultRate"),
        "viewed",
        "clicked",
        safe_ratio(F.col("clicked"), F.col("viewed")).alias("ctr"),
        "searches",
        "successful",
        safe_ratio(F.col("successful"), F.col("searches")).alias("successRate"),
        "scored",
        F.when(F.col("scored") > 0, F.col("ndcgSum") / F.col("scored")).alias("ndcg"),
    )


def rollup_counts(counts: DataFrame, fixed: Sequence[str], dims: Sequence[str]) -> DataFrame:
    """Roll ``dims`` up from the right within each ``fixed`` group, summing counts.

    level 0 keeps every dimension, level k rolls up the last k; the top level is
    the total of the fixed group. ``level`` tells a rolled-up NULL from a NULL
    group. The input is already aggregated, so the expansion is small.
    """
    fixed, dims = list(fixed), list(dims)
    cube = counts.rollup(*fixed, *dims).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
        F.sum("ndcgSum").alias("ndcgSum"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: the last dimension is bit 0. Rows that roll up a fixed
    # column are dropped; level = number of rolled-up dimensions.
    levels = {(1 << k) - 1: k for k in range(len(dims) + 1)}
    keep = cube.where(F.col("_gid").isin(*levels.keys()))
    level = F.lit(None).cast("int")
    for gid, k in levels.items():
        level = F.when(F.col("_gid") == gid, F.lit(k)).otherwise(level)
    return keep.withColumn("level", level.cast("int")).drop("_gid")

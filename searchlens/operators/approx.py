"""Approximate daily statistics for dashboards at scale (sketches, not exact sorts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import normalize_query
from searchlens.functions.time import event_date
from searchlens.operators.metrics import distinct_searches

# HyperLogLog++ relative standard deviation; the daily error stays well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the day's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_searchers_daily(searches: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact searches and a HyperLogLog estimate of distinct searching shoppers per day."""
    s = distinct_searches(searches, "userId")
    return s.groupBy(event_date("recordedAt").alias("date")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.approx_count_distinct("userId", rsd).alias("searchers"),
    )


def normalized_queries(searches: DataFrame) -> DataFrame:
    """Distinct searches with a non-empty normalized query ``q`` and their date."""
    s = distinct_searches(searches, "query")
    return s.withColumn("q", normalize_query(F.col("query"))).where(F.col("q").isNotNull()).withColumn(
        "date", event_date("recordedAt")
    )


def approx_distinct_queries_daily(searches: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact searches with a query and an estimate of distinct normalized queries per day."""
    q = normalized_queries(searches)
    return q.groupBy("date").agg(
        F.count(F.lit(1)).alias("searches"),
        F.approx_count_distinct("q", rsd).alias("queries"),
    )


def approx_top_queries(searches: DataFrame, share: float = 0.01) -> DataFrame:
    """Per day, the normalized queries that make up at least ``share`` of searches.

    Counts per (date, query) are combined per task before the shuffle, so a hot
    query costs one row per task; the daily totals are a tiny table joined back.
    The counts are exact, which is within any error allowance.
    """
    q = normalized_queries(searches)
    per = q.groupBy("date", "q").agg(F.count(F.lit(1)).alias("estimatedSearches"))
    totals = q.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per.join(totals, "date")
        .where(F.col("estimatedSearches") >= F.col("_n") * F.lit(share))
        .select("date", F.col("q").alias("query"), "estimatedSearches")
    )


def approx_ingestion_lag_quantiles(delays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact record counts and approximate p50/p90/p99 of ingestion delay per day."""
    qs = F.percentile_approx("delaySeconds", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("date").agg(F.count(F.lit(1)).alias("records"), qs.alias("_q")).select(
        "date",
        "records",
        F.col("_q")[0].alias("p50Seconds"),
        F.col("_q")[1].alias("p90Seconds"),
        F.col("_q")[2].alias("p99Seconds"),
    )

"""Hours whose search quality breaks from the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.stats import safe_ratio
from searchlens.operators.metrics import count_if

DAY_SECONDS = 24 * 3600
GROUP = ("hour", "pageType", "metric")


def _hourly(rows: DataFrame, metric: str, numerator: Column, denominator: Column) -> DataFrame:
    hour = F.date_trunc("hour", "recordedAt").alias("hour")
    return rows.groupBy(hour, "pageType").agg(count_if(numerator).alias("numerator"), count_if(denominator).alias("denominator")).select(
        "hour", "pageType", F.lit(metric).alias("metric"), "numerator", "denominator"
    )


def hourly_rates(flagged_searches: DataFrame, enriched: DataFrame) -> DataFrame:
    """Zero-result, click-through and success counts per hour and page type, one row per metric.

    ``flagged_searches`` are distinct searches with ``successful``.
    """
    viewed = F.col("isViewed")
    return (
        _hourly(flagged_searches, "zeroResultRate", F.col("results") == 0, F.col("results").isNotNull())
        .union(_hourly(flagged_searches, "successRate", F.col("successful"), F.lit(True)))
        .union(_hourly(enriched.where("recordedAt IS NOT NULL"), "ctr", viewed & F.col("isClicked"), viewed))
    )


def search_quality_alerts(rates: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compares each hour's rate with the 24 hours before by a two-proportion z-test.

    ``rates`` are hourly counts; hours without rows add nothing to the day before, and hours
    whose denominator is 0 give no row. z is NULL, and no alert is raised, without anything
    to compare with or when neither period varies.
    """
    seconds = F.unix_timestamp("hour")
    day_before = Window.partitionBy("pageType", "metric").orderBy(seconds).rangeBetween(-DAY_SECONDS, -1)
    c, n = F.col("numerator"), F.col("denominator")
    before_c, before_n = F.col("_before_c"), F.col("_before_n")
    rows = rates.select(
        "*",
        F.coalesce(F.sum(c).over(day_before), F.lit(0)).alias("_before_c"),
        F.coalesce(F.sum(n).over(day_before), F.lit(0)).alias("_before_n"),
    ).where(n > 0)
    rate, baseline, pooled = safe_ratio(c, n), safe_ratio(before_c, before_n), safe_ratio(c + before_c, n + before_n)
    error = F.sqrt(pooled * (1 - pooled) * (safe_ratio(F.lit(1), n) + safe_ratio(F.lit(1), before_n)))
    return rows.select(
        *GROUP, "numerator", "denominator",
        rate.alias("rate"),
        baseline.alias("baselineRate"),
        safe_ratio(rate - baseline, error).alias("z"),
    ).withColumn("alert", F.coalesce(F.abs("z") >= threshold, F.lit(False)))

"""Search-quality metrics over decoded and attributed events.

Ratios always come with their numerator and denominator and are NULL when the
denominator is 0. Windows are tumbling event-time windows aligned to UTC (epoch)
boundaries, [start, end). Everything is built-in aggregation, so Spark runs a
partial aggregate before each shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.stats import safe_ratio
from searchlens.functions.time import event_date
from searchlens.session import written

DAY = "1 day"
MINUTE = "1 minute"


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def with_window(df: DataFrame, time_col: str, length: str) -> DataFrame:
    """Adds window_start and window_end of the tumbling window holding time_col."""
    w = F.window(F.col(time_col), length)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")


def distinct_searches(searches: DataFrame, *cols: str) -> DataFrame:
    """Searches with non-NULL id and time, copies collapsed, projected to ``cols``."""
    keep = list(dict.fromkeys(("id", "recordedAt") + cols))
    return searches.where(F.col("id").isNotNull() & F.col("recordedAt").isNotNull()).select(*keep).distinct()


# ---------------------------------------------------------------- event counts


def event_counts(envelopes: DataFrame, length: str = MINUTE) -> DataFrame:
    """Records per window and eventType (as spelled; NULL type is one group)."""
    return (
        with_window(envelopes.where(F.col("recordedAt").isNotNull()), "recordedAt", length)
        .groupBy("window_start", "window_end", "eventType")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def zero_result_counts(zero_result_searches: DataFrame, length: str = MINUTE) -> DataFrame:
    """Zero-result searches per window; a window with none has no row."""
    return (
        with_window(zero_result_searches.where(F.col("recordedAt").isNotNull()), "recordedAt", length)
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("count"))
    )


# ---------------------------------------------------------------- rates


def zero_result_rate(searches: DataFrame, length: str = DAY) -> DataFrame:
    """Share of searches (with known results) that returned nothing, per window."""
    s = with_window(distinct_searches(searches, "results"), "recordedAt", length)
    return (
        s.groupBy("window_start", "window_end")
        .agg(
            F.count("results").alias("searches"),
            count_if(F.col("results") == 0).alias("zeroResultSearches"),
        )
        .withColumn("zeroResultRate", safe_ratio(F.col("zeroResultSearches"), F.col("searches")))
    )


def click_through_rate(enriched: DataFrame, length: str = DAY) -> DataFrame:
    """Share of viewed results that were clicked, per window of the result's time."""
    e = with_window(enriched.where(F.col("recordedAt").isNotNull()), "recordedAt", length)
    return (
        e.groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("results"),
            count_if(F.col("isViewed")).alias("viewed"),
            count_if(F.col("isViewed") & F.col("isClicked")).alias("clicked"),
        )
        .withColumn("ctr", safe_ratio(F.col("clicked"), F.col("viewed")))
    )


def success_rate(flagged_searches: DataFrame, length: str = DAY) -> DataFrame:
    """Share of searches with a purchase within the horizon, per window of search time.

    ``flagged_searches`` is the output of ``flag_successful_searches``.
    """
    s = with_window(flagged_searches, "recordedAt", length)
    return (
        s.groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("searches"), count_if(F.col("successful")).alias("successful"))
        .withColumn("successRate", safe_ratio(F.col("successful"), F.col("searches")))
    )


def cart_abandonment_rate(enriched: DataFrame) -> DataFrame:
    """Daily share of carted results that were not purchased within the horizon."""
    e = enriched.where(F.col("recordedAt").isNotNull()).withColumn("date", event_date("recordedAt"))
    return (
        e.groupBy("date")
        .agg(
            count_if(F.col("isAddedToCart")).alias("carted"),
            count_if(F.col("isAddedToCart") & ~F.col("isPurchased")).alias("abandoned"),
        )
        .withColumn("abandonmentRate", safe_ratio(F.col("abandoned"), F.col("carted")))
    )


# ---------------------------------------------------------------- nDCG


def _discount(position: Column) -> Column:
    return F.log2(position.cast("double") + F.lit(1.0))


def click_relevance(rows: DataFrame) -> Column:
    """1 when the result was viewed and clicked, else 0."""
    return F.when(F.col("isViewed") & F.col("isClicked"), 1.0).otherwise(0.0)


def product_ctr_in_window(rows: DataFrame) -> DataFrame:
    """Each product's CTR over the results of searches in a window; 0 when never viewed."""
    return rows.groupBy("window_start", "productId").agg(
        F.coalesce(
            safe_ratio(count_if(F.col("isViewed") & F.col("isClicked")), count_if(F.col("isViewed"))),
            F.lit(0.0),
        ).alias("_ctr")
    )


def ideal_dcg_binary(relevant: Column) -> Column:
    """IDCG of a search with ``relevant`` results of gain 1: sum of 1 / log2(i + 1), i = 1..k.

    With 0/1 gains the ideal order needs only the count, so no sort is needed.
    """
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(relevant.cast("int"), F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(i <= relevant, F.lit(1.0) / F.log2(i.cast("double") + 1.0)).otherwise(0.0),
    )


def _ranked(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("recordedAt").isNotNull() & F.col("searchId").isNotNull() & (F.col("rank") >= 1))


def _per_search(rows: DataFrame, length: str, extra_first: Iterable[str], *sums: Column) -> DataFrame:
    """One row per search with the window of its earliest result; ``extra_first`` columns are that result's."""
    firsts = [F.min_by(F.col(c), F.struct(F.col("recordedAt"), F.col("id"))).alias(c) for c in extra_first]
    return with_window(rows.groupBy("searchId").agg(F.min("recordedAt").alias("firstAt"), *sums, *firsts), "firstAt", length)


def _with_ndcg(searches: DataFrame) -> DataFrame:
    return searches.withColumn("ndcg", F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg")))


def _click_ndcg_searches(enriched: DataFrame, length: str, extra_first: Iterable[str] = ()) -> DataFrame:
    """Click-relevance nDCG per search in one grouped aggregation, without sorting."""
    rows = _ranked(enriched)
    rel = click_relevance(rows)
    dcg = F.sum(rel / _discount(F.col("rank"))).alias("dcg")
    per = _per_search(rows, length, extra_first, dcg, F.sum(rel).alias("_relevant"))
    ideal = F.when(F.col("_relevant") > 0, ideal_dcg_binary(F.col("_relevant"))).otherwise(F.lit(0.0))
    return _with_ndcg(per.withColumn("idcg", ideal).drop("_relevant"))


# Positions whose discounts are summed in one row.
_BLOCK = 1000


def dcg_of_gains(rows: DataFrame) -> DataFrame:
    """``dcg`` and ``idcg`` per search from its results' ``rank`` and ``gain``.

    Results of one gain stand together in the ideal order, so it is enough to count them:
    their share of the ideal score is the gain times the discounts of the positions they
    take. Only a search's distinct gains are put in order, never its results. Searches
    without any gain give no row.
    """
    gains = rows.where("gain > 0").groupBy("searchId", "gain").agg(
        F.count("*").alias("n"), F.sum(F.col("gain") / _discount(F.col("rank"))).alias("dcg")
    )
    better = Window.partitionBy("searchId").orderBy(F.desc("gain")).rowsBetween(Window.unboundedPreceding, -1)
    gains = gains.withColumn("better", F.coalesce(F.sum("n").over(better), F.lit(0)))
    last = F.col("better") + F.col("n")
    blocks = gains.select("*", F.explode(F.sequence(F.col("better"), last - 1, F.lit(_BLOCK))).alias("start"))
    positions = F.sequence(F.col("start") + 1, F.least(F.col("start") + _BLOCK, last))
    discounts = F.aggregate(positions, F.lit(0.0), lambda total, position: total + 1 / _discount(position))
    return blocks.groupBy("searchId").agg(
        F.sum(F.when(F.col("start") == F.col("better"), F.col("dcg"))).alias("dcg"),
        F.sum(F.col("gain") * discounts).alias("idcg"),
    )


def _ctr_ndcg_searches(enriched: DataFrame, length: str, extra_first: Iterable[str] = ()) -> DataFrame:
    """nDCG per search with each product's click-through rate in the window as its gain.

    Searches and rates are written before results are joined with them, so that a huge
    search or a sponsored product can be split over tasks.
    """
    rows = _ranked(enriched)
    searches = written(_per_search(rows, length, extra_first), "searches")
    rows = rows.select("searchId", "productId", "rank", "isViewed", "isClicked").join(searches.select("searchId", "window_start"), "searchId")
    rates = written(product_ctr_in_window(rows.where("productId IS NOT NULL")), "product-rates")
    scores = dcg_of_gains(rows.join(rates.withColumnRenamed("_ctr", "gain"), ["window_start", "productId"]))
    scored = searches.join(scores, "searchId", "left")
    return _with_ndcg(scored.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("dcg", "idcg")}))


def ndcg_searches(enriched: DataFrame, relevance: str = "click", length: str = DAY, extra_first=()) -> DataFrame:
    """Per-search nDCG rows (searchId, window, dcg, idcg, ndcg) for either relevance mode."""
    if relevance == "click":
        return _click_ndcg_searches(enriched, length, extra_first)
    if relevance == "ctr":
        return _ctr_ndcg_searches(enriched, length, extra_first)
    raise ValueError(f"unknown relevance mode {relevance!r}")


def mean_ndcg(per_search: DataFrame) -> DataFrame:
    """Mean nDCG per window over scored searches."""
    return (
        per_search.groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count("ndcg").alias("scored"),
            F.avg("ndcg").alias("ndcg"),
        )
    )


def ndcg(enriched: DataFrame, relevance: str = "click", length: str = DAY) -> DataFrame:
    """Mean nDCG per window (click or ctr relevance)."""
    return mean_ndcg(ndcg_searches(enriched, relevance, length))


# ---------------------------------------------------------------- breakdowns


def ctr_by_rank(enriched: DataFrame) -> DataFrame:
    """Position curve: CTR of results per rank over the whole input."""
    e = enriched.where(F.col("rank").isNotNull())
    return (
        e.groupBy("rank")
        .agg(
            F.count(F.lit(1)).alias("results"),
            count_if(F.col("isViewed")).alias("viewed"),
            count_if(F.col("isViewed") & F.col("isClicked")).alias("clicked"),
        )
        .withColumn("ctr", safe_ratio(F.col("clicked"), F.col("viewed")))
    )


def product_ctr(enriched: DataFrame) -> DataFrame:
    """CTR of every product over the whole input."""
    e = enriched.where(F.col("productId").isNotNull())
    return (
        e.groupBy("productId")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            count_if(F.col("isViewed")).alias("viewed"),
            count_if(F.col("isViewed") & F.col("isClicked")).alias("clicked"),
        )
        .withColumn("ctr", safe_ratio(F.col("clicked"), F.col("viewed")))
    )


def product_funnel_daily(enriched: DataFrame) -> DataFrame:
    """Per product and day: impressions and each funnel flag on its own."""
    e = enriched.where(F.col("productId").isNotNull() & F.col("recordedAt").isNotNull())
    return e.groupBy(event_date("recordedAt").alias("date"), "productId").agg(
        F.count(F.lit(1)).alias("impressions"),
        count_if(F.col("isViewed")).alias("viewed"),
        count_if(F.col("isClicked")).alias("clicked"),
        count_if(F.col("isAddedToCart")).alias("addedToCart"),
        count_if(F.col("isPurchased")).alias("purchased"),
    )


def search_funnel_counts(searches: DataFrame, enriched: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per search: its results field, attributed result events by flag, and success.

    ``searches`` are typed searches, ``flagged`` the output of
    ``flag_successful_searches`` over searches with a time. Per-search result
    counts are aggregated before the join, so the join is one-to-one.
    """
    base = searches.where(F.col("id").isNotNull()).select("id", "recordedAt", "results").distinct()
    per = enriched.where(F.col("searchId").isNotNull()).groupBy(F.col("searchId").alias("id")).agg(
        F.count(F.lit(1)).alias("resultEvents"),
        count_if(F.col("isViewed")).alias("viewed"),
        count_if(F.col("isClicked")).alias("clicked"),
        count_if(F.col("isAddedToCart")).alias("addedToCart"),
        count_if(F.col("isPurchased")).alias("purchased"),
    )
    # Success is known per (id, time); results may be NULL, so it is no join key.
    ok = flagged.groupBy("id", "recordedAt").agg(F.bool_or("successful").alias("successful"))
    out = base.join(per, "id", "left").join(ok, ["id", "recordedAt"], "left")
    return out.select(
        "id",
        "recordedAt",
        "results",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("resultEvents", "viewed", "clicked", "addedToCart", "purchased")],
        F.coalesce(F.col("successful"), F.lit(False)).alias("successful"),
    )


def funnel_conversion_daily(searches: DataFrame, enriched: DataFrame) -> DataFrame:
    """Daily funnel by pageType: searches, results and each flag.

    Both sides are aggregated to (date, pageType) first and then merged by a
    union and a second tiny aggregation, not a join.
    """
    s = distinct_searches(searches, "pageType").groupBy(
        event_date("recordedAt").alias("date"), "pageType"
    ).agg(F.count(F.lit(1)).alias("searches"))
    e = enriched.where(F.col("recordedAt").isNotNull()).groupBy(
        event_date("recordedAt").alias("date"), "pageType"
    ).agg(
        F.count(F.lit(1)).alias("results"),
        count_if(F.col("isViewed")).alias("viewed"),
        count_if(F.col("isClicked")).alias("clicked"),
        count_if(F.col("isAddedToCart")).alias("addedToCart"),
        count_if(F.col("isPurchased")).alias("purchased"),
    )
    counts = ["searches", "results", "viewed", "clicked", "addedToCart", "purchased"]
    both = s.unionByName(e, allowMissingColumns=True)
    return both.groupBy("date", "pageType").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def time_to_first_click_stats(delays: DataFrame) -> DataFrame:
    """Daily mean, lower median, p90 and max of seconds to the first attributed click.

    The quantiles are exact order statistics at positions ceil(q n). Delays are
    first counted per (date, delay value), a partial aggregate whose size is
    bounded by the distinct delays within the one-minute horizon, so no task
    ever sorts a whole day of clicks.
    """
    d = delays.withColumn("date", event_date("recordedAt"))
    hist = d.groupBy("date", "delaySeconds").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("date").orderBy("delaySeconds").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumn("_cum", F.sum("_n").over(running)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy("date"))
    )
    med = F.ceil(F.col("_total") * F.lit(0.5))
    p90 = F.ceil(F.col("_total") * F.lit(0.9))
    return hist.groupBy("date").agg(
        F.sum("_n").alias("clickedResults"),
        (F.sum(F.col("delaySeconds") * F.col("_n")) / F.sum("_n")).alias("meanSeconds"),
        F.min(F.when(F.col("_cum") >= med, F.col("delaySeconds"))).alias("medianSeconds"),
        F.min(F.when(F.col("_cum") >= p90, F.col("delaySeconds"))).alias("p90Seconds"),
        F.max("delaySeconds").alias("maxSeconds"),
    )


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first k rows of each group by ``order``, with rank 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so only k rows per group and map task cross the network.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_clicked_products_daily(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k products with the most clicked results; ties by productId."""
    e = enriched.where(F.col("isClicked") & F.col("productId").isNotNull() & F.col("recordedAt").isNotNull())
    counts = e.groupBy(event_date("recordedAt").alias("date"), "productId").agg(F.count(F.lit(1)).alias("clicks"))
    top = top_k_per_group(counts, "date", [F.col("clicks").desc(), F.col("productId")], k)
    return top.select("date", F.col("rank").cast("int").alias("rank"), "productId", "clicks")


def result_count_histogram(searches: DataFrame) -> DataFrame:
    """Searches per (date, results value); NULL results form their own bucket."""
    s = distinct_searches(searches, "results")
    return s.groupBy(event_date("recordedAt").alias("date"), "results").agg(F.count(F.lit(1)).alias("searches"))


def distinct_searchers_daily(searches: DataFrame) -> DataFrame:
    """Daily searches, exact distinct searching shoppers, and guest searches."""
    s = distinct_searches(searches, "userId")
    return s.groupBy(event_date("recordedAt").alias("date")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("userId").alias("searchers"),
        count_if(F.col("userId").isNull()).alias("guestSearches"),
    )


def top_searching_users(searches: DataFrame, k: int = 10) -> DataFrame:
    """The k shoppers with the most searches, with their share of all searches.

    The total is a scalar subquery; the top k is a global take-ordered, which
    keeps k rows per task before merging.
    """
    s = distinct_searches(searches, "userId", "results")
    total = s.select(F.count(F.lit(1))).scalar()
    per_user = s.where(F.col("userId").isNotNull()).groupBy("userId").agg(
        F.count(F.lit(1)).alias("searches"),
        count_if(F.col("results") == 0).alias("zeroResultSearches"),
    )
    top = per_user.orderBy(F.col("searches").desc(), F.col("userId")).limit(k)
    w = Window.orderBy(F.col("searches").desc(), F.col("userId"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "userId",
        "searches",
        "zeroResultSearches",
        safe_ratio(F.col("searches"), total).alias("share"),
    )

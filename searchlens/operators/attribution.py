"""Attributing interactions to the search results and searches that led to them.

A view, click, cart addition or purchase credits a result when it names the same
(searchId, productId) and happens within the horizon after the result, both ends
included. The joins are equi-joins on those keys with the time range as an extra
condition, so Spark plans a shuffle (or runtime broadcast) hash/sort-merge join
rather than a nested loop. Result copies collapse first (a partial aggregate in
every task, so even a record delivered millions of times costs one row per task),
and the reduction to one row per result groups by columns that contain the join
keys, which lets it reuse the join's partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions.time import HORIZON, seconds_between, within_horizon

# Flag column set for each interaction type.
FLAGS = {
    "isViewed": schemas.VIEW,
    "isClicked": schemas.CLICK,
    "isAddedToCart": schemas.CART,
    "isPurchased": schemas.PURCHASE,
}

def _keyed(df: DataFrame, time_col: str = "recordedAt") -> F.Column:
    return F.col("searchId").isNotNull() & F.col("productId").isNotNull() & F.col(time_col).isNotNull()


def flag_results(
    results: DataFrame,
    interactions: DataFrame,
    flags: Mapping[str, str] = FLAGS,
    horizon: str = HORIZON,
) -> DataFrame:
    """One row per distinct result with a BOOLEAN column per flag.

    ``results`` are typed result rows (copies allowed: they collapse here) and
    ``interactions`` typed interaction rows with eventType. A flag is true when an
    interaction of its type has the result's keys and a time in
    [result time, result time + horizon]. Results with a NULL key match nothing;
    they are joined on their own id instead, as NULL keys would pile into one
    shuffle partition. Copies of an interaction collapse before the join too.
    """
    result_cols = results.columns
    # Copies collapse before the join, in a partial aggregate per task: a record
    # delivered many times must not multiply the join's output.
    res = results.where(F.col("id").isNotNull()).distinct()
    types = sorted(set(flags.values()))
    inter = interactions.where(F.col("eventType").isin(*types) & _keyed(interactions)).select(
        F.col("searchId").alias("_sid"),
        F.col("productId").alias("_pid"),
        F.col("eventType").alias("_type"),
        F.col("recordedAt").alias("_t"),
    ).distinct()
    has_keys = F.col("searchId").isNotNull() & F.col("productId").isNotNull()
    res = res.withColumn("_has_keys", has_keys).withColumn("_skey", F.when(has_keys, F.col("searchId")).otherwise(F.col("id")))
    res = res.withColumn("_pkey", F.coalesce("productId", F.lit("")))
    cond = (
        (res["_skey"] == inter["_sid"])
        & (res["_pkey"] == inter["_pid"])
        & res["_has_keys"]
        & within_horizon(inter["_t"], res["recordedAt"], horizon)
    )
    # The grouping columns include the join keys, so this aggregate reuses the join's
    # hash partitioning.
    return (
        res.join(inter, cond, "left")
        .groupBy("_skey", "_pkey", *result_cols)
        .agg(*[F.coalesce(F.bool_or(F.col("_type") == t), F.lit(False)).alias(name) for name, t in flags.items()])
        .drop("_skey", "_pkey")
    )


def enrich_results(results: DataFrame, interactions: DataFrame, horizon: str = HORIZON) -> DataFrame:
    """Every result with isViewed, isClicked, isAddedToCart and isPurchased."""
    return flag_results(results, interactions, FLAGS, horizon)


def attribute_clicks(results: DataFrame, interactions: DataFrame, horizon: str = HORIZON) -> DataFrame:
    """Every result with isClicked; views, carts and purchases play no part."""
    out = flag_results(results, interactions, {"isClicked": schemas.CLICK}, horizon)
    return out.select("id", "searchId", "productId", "rank", "recordedAt", "isClicked")


def attribute_views(results: DataFrame, interactions: DataFrame, horizon: str = HORIZON) -> DataFrame:
    """Every result with isViewed."""
    out = flag_results(results, interactions, {"isViewed": schemas.VIEW}, horizon)
    return out.select("id", "searchId", "productId", "rank", "recordedAt", "isViewed")


def first_event_per_result(interactions: DataFrame, event_type: str = schemas.CLICK) -> DataFrame:
    """Earliest time and number of events of one type per (searchId, productId), no horizon."""
    return (
        interactions.where(
            (F.col("eventType") == event_type) & F.col("searchId").isNotNull() & F.col("productId").isNotNull()
        )
        .groupBy("searchId", "productId")
        .agg(F.min("recordedAt").alias("firstAt"), F.count(F.lit(1)).alias("events"))
    )


def flag_successful_searches(searches: DataFrame, interactions: DataFrame, horizon: str = HORIZON) -> DataFrame:
    """Distinct searches with ``successful``: a purchase in the search within the horizon.

    The product does not matter and several purchases count once. The join is on
    the search id alone; the reduction groups by the search columns, reusing the
    join's partitioning.
    """
    cols = searches.columns
    purchases = interactions.where(
        (F.col("eventType") == schemas.PURCHASE) & F.col("searchId").isNotNull() & F.col("recordedAt").isNotNull()
    ).select(F.col("searchId").alias("_sid"), F.col("recordedAt").alias("_t")).distinct()
    cond = (searches["id"] == purchases["_sid"]) & within_horizon(purchases["_t"], searches["recordedAt"], horizon)
    return (
        searches.join(purchases, cond, "left")
        .groupBy(*cols)
        .agg(F.coalesce(F.bool_or(F.col("_sid").isNotNull()), F.lit(False)).alias("successful"))
    )


def first_click_delays(results: DataFrame, interactions: DataFrame, horizon: str = HORIZON) -> DataFrame:
    """Clicked results with the seconds from the result to its earliest attributed click."""
    res = (
        results.where(F.col("id").isNotNull() & _keyed(results))
        .select("id", "searchId", "productId", "recordedAt")
        .distinct()
    )
    clicks = interactions.where((F.col("eventType") == schemas.CLICK) & _keyed(interactions)).select(
        F.col("searchId").alias("_sid"), F.col("productId").alias("_pid"), F.col("recordedAt").alias("_t")
    ).distinct()
    cond = (
        (res["searchId"] == clicks["_sid"])
        & (res["productId"] == clicks["_pid"])
        & within_horizon(clicks["_t"], res["recordedAt"], horizon)
    )
    return (
        res.join(clicks, cond, "inner")
        .groupBy("id", "searchId", "productId", "recordedAt")
        .agg(F.min("_t").alias("firstClickAt"))
        .withColumn("delaySeconds", seconds_between(F.col("firstClickAt"), F.col("recordedAt")))
    )


def unattributed_interactions(
    interactions: DataFrame, enriched: DataFrame, horizon: str = HORIZON
) -> DataFrame:
    """Interactions that credit no result, with the first reason that applies.

    Reasons: no_time (own time NULL), no_result (no result with its keys and a
    time), early (every such result is later), late (otherwise).
    """
    inter = interactions.where(F.col("id").isNotNull()).select(
        "id", "eventType", "searchId", "productId", "recordedAt"
    ).distinct()
    cands = (
        enriched.where(_keyed(enriched))
        .select(F.col("searchId").alias("_sid"), F.col("productId").alias("_pid"), F.col("recordedAt").alias("_r"))
        .distinct()
    )
    # Interactions without both keys match nothing. They are joined on their own id, as
    # NULL keys would all go to one task.
    has_keys = F.col("searchId").isNotNull() & F.col("productId").isNotNull()
    inter = inter.withColumn("_has_keys", has_keys).withColumn("_skey", F.when(has_keys, F.col("searchId")).otherwise(F.col("id")))
    joined = inter.join(
        cands, (inter["_skey"] == cands["_sid"]) & inter["productId"].eqNullSafe(cands["_pid"]) & inter["_has_keys"], "left"
    )
    t = F.col("recordedAt")
    per = joined.groupBy("id", "eventType", "searchId", "productId", "recordedAt").agg(
        F.coalesce(F.bool_or(within_horizon(t, F.col("_r"), horizon)), F.lit(False)).alias("_credited"),
        F.count("_r").alias("_cands"),
        F.coalesce(F.bool_and(F.col("_r") > t), F.lit(True)).alias("_allLater"),
    )
    reason = (
        F.when(t.isNull(), "no_time")
        .when(F.col("_cands") == 0, "no_result")
        .when(F.col("_allLater"), "early")
        .otherwise("late")
    )
    return per.where(~F.col("_credited")).select(
        "id", "eventType", "searchId", "productId", "recordedAt", reason.alias("reason")
    )

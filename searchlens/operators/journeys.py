"""The searches that led to a purchase, credited to the page types they were made on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.ranges import in_ranges, latest_before, next_after, total_before

LOOKBACK = "7 days"
# What stands at one instant, in this order: a lookback opens, touches happen, a purchase closes it.
OPEN, TOUCH, CLOSE = 0, 1, 2


def purchase_journeys(touches: DataFrame, purchases: DataFrame, lookback: str = LOOKBACK) -> DataFrame:
    """Per page type: purchases it touched, opened and closed, and its share of the credit.

    ``touches`` are distinct searches with a click, ``purchases`` distinct purchases; rows
    without id, time or user are left out. A purchase is touched by the searches of its
    shopper in the ``lookback`` before it, both ends included, and shares one unit of
    credit evenly among them. Touches are ordered by time, then id, then page type. A NULL
    page type is a page type of its own. Purchases without a touch count nowhere.

    Purchases never meet their touches in a join, which a busy shopper would make quadratic.
    Each purchase asks twice per page type of its shopper, where its lookback opens and
    where it closes, how many touches came before; the difference is what it had.
    """
    known = "id IS NOT NULL AND recordedAt IS NOT NULL AND userId IS NOT NULL"
    # A struct is never NULL, so that searches without a page type can be grouped and joined.
    touches = touches.where(known).select("userId", F.struct("pageType").alias("page"), F.col("recordedAt").alias("at"), "id")
    # Purchases of one instant have the same touches.
    bought = purchases.where(known).groupBy("userId", F.col("recordedAt").alias("boughtAt")).agg(F.count("*").alias("purchases"))
    asked = bought.join(touches.select("userId", "page").distinct(), "userId")
    ends = F.array(
        F.struct((F.col("boughtAt") - F.expr(f"INTERVAL {lookback}")).alias("at"), F.lit(OPEN).alias("step")),
        F.struct(F.col("boughtAt").alias("at"), F.lit(CLOSE).alias("step")),
    )
    rows = touches.withColumn("step", F.lit(TOUCH)).unionByName(asked.select("*", F.inline(ends)), allowMissingColumns=True)

    keys, order = ["userId", "page"], ["at", "step", "id"]
    is_touch = F.col("step") == TOUCH
    touch = F.when(is_touch, F.struct("at", "id", "page"))
    rows = total_before(in_ranges(rows, "at"), "_before", is_touch.cast("long"), keys, order)
    rows = latest_before(rows, "_last", touch, keys, order)
    rows = next_after(rows, "_first", touch, keys, order)
    per_page = (
        rows.where(~is_touch)
        .groupBy("userId", "boughtAt", "page")
        .agg(
            F.first("purchases").alias("purchases"),
            F.sum(F.when(F.col("step") == CLOSE, F.col("_before")).otherwise(-F.col("_before"))).alias("touches"),
            F.max(F.when(F.col("step") == OPEN, F.col("_first"))).alias("first"),
            F.max(F.when(F.col("step") == CLOSE, F.col("_last"))).alias("last"),
        )
        .where("touches > 0")
    )
    journey = Window.partitionBy("userId", "boughtAt")
    shares = per_page.select(
        "page",
        "purchases",
        (F.col("first") == F.min("first").over(journey)).alias("opens"),
        (F.col("last") == F.max("last").over(journey)).alias("closes"),
        (F.col("touches") / F.sum("touches").over(journey)).alias("share"),
    )
    return shares.groupBy("page").agg(
        F.sum("purchases").alias("touched"),
        F.sum(F.when(F.col("opens"), F.col("purchases")).otherwise(0)).alias("firstTouches"),
        F.sum(F.when(F.col("closes"), F.col("purchases")).otherwise(0)).alias("lastTouches"),
        F.sum(F.col("purchases") * F.col("share")).alias("credit"),
    ).select("page.pageType", "touched", "firstTouches", "lastTouches", "credit")

"""Funnel tables: merging event sources, and stand-in results and interactions.

The stand-in operators derive a search funnel from searches alone, the way the
traffic simulator does: every search expands into its ranked results, and each
funnel stage keeps a fraction of the stage before. Decisions come from a hash of
the stage and the row id, so reruns, retries and any partitioning give the same
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.operators.metrics import distinct_searches

# Funnel rates of the traffic simulator: view given result, click given view,
# purchase given click.
VIEW_RATE = 0.7
CLICK_RATE = 0.3
PURCHASE_RATE = 0.1

UNIFIED_COLUMNS = (
    "source", "eventType", "id", "searchId", "productId", "rank", "results", "recordedAt", "userId", "query",
)

_TWO_53 = float(1 << 53)


def unit_hash(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53).cast("long")).cast("double") / F.lit(_TWO_53)


def expand_results(searches: DataFrame) -> DataFrame:
    """One stand-in result per rank 1..results of each search with results > 0.

    ``sequence(1, 0)`` would count down, so zero-result searches are filtered
    first. The product id is a stable hash of the search and rank.
    """
    s = distinct_searches(searches, "results").where(F.col("results") > 0)
    r = s.select(
        F.col("id").alias("searchId"),
        F.col("recordedAt"),
        F.explode(F.sequence(F.lit(1), F.col("results"))).alias("rank"),
    )
    product = F.format_string("P%07d", F.pmod(F.xxhash64(F.col("searchId"), F.col("rank")), F.lit(250000)))
    return r.select(
        F.concat(F.col("searchId"), F.lit("-"), F.col("rank").cast("string")).alias("id"),
        "searchId",
        product.alias("productId"),
        F.col("rank").cast("int").alias("rank"),
        "recordedAt",
    )


def sample_funnel(
    results: DataFrame,
    view_rate: float = VIEW_RATE,
    click_rate: float = CLICK_RATE,
    purchase_rate: float = PURCHASE_RATE,
) -> DataFrame:
    """Stand-in views, clicks and purchases by staged sampling of results.

    A click needs the result's view and a purchase its click. Each stage waits a
    hash-derived 1 to 20 seconds after the one before.
    """
    rid = F.col("id")
    viewed = unit_hash(F.lit("view"), rid) < view_rate
    clicked = viewed & (unit_hash(F.lit("click"), rid) < click_rate)
    purchased = clicked & (unit_hash(F.lit("purchase"), rid) < purchase_rate)

    def delay(tag: str) -> Column:
        return (F.pmod(F.xxhash64(F.lit(tag), rid), F.lit(20)) + 1).cast("int")

    t_view = F.col("recordedAt") + F.make_interval(secs=delay("dv"))
    t_click = t_view + F.make_interval(secs=delay("dc"))
    t_buy = t_click + F.make_interval(secs=delay("dp"))
    stages = F.array(
        F.when(viewed, F.struct(F.lit(schemas.VIEW).alias("eventType"), F.lit("v").alias("p"), t_view.alias("t"))),
        F.when(clicked, F.struct(F.lit(schemas.CLICK).alias("eventType"), F.lit("c").alias("p"), t_click.alias("t"))),
        F.when(purchased, F.struct(F.lit(schemas.PURCHASE).alias("eventType"), F.lit("b").alias("p"), t_buy.alias("t"))),
    )
    e = results.select("id", "searchId", "productId", F.explode(F.filter(stages, lambda x: x.isNotNull())).alias("_s"))
    return e.select(
        F.col("_s.eventType").alias("eventType"),
        F.concat(F.col("_s.p"), F.lit("-"), F.col("id")).alias("id"),
        F.col("id").alias("resultId"),
        "searchId",
        "productId",
        F.col("_s.t").alias("recordedAt"),
    )


def unify_event_sources(topic_events: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """One canonical typed event table from both sources, one row per (source, id).

    ``topic_events`` and ``legacy_events`` hold typed payload columns plus
    eventType. Rows without id or time are dropped; copies collapse.
    """
    cols = [c for c in UNIFIED_COLUMNS if c != "source"]
    t = topic_events.select(F.lit("topic").alias("source"), *cols)
    lg = legacy_events.select(F.lit("legacy").alias("source"), *cols)
    both = t.unionByName(lg).where(F.col("id").isNotNull() & F.col("recordedAt").isNotNull())
    return both.dropDuplicates(["source", "id"])

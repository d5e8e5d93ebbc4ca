"""Visits of shoppers, and what they searched for next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions.text import normalize_query
from searchlens.operators.metrics import count_if
from searchlens.operators.ranges import in_ranges, latest_before, next_after

PAUSE = "30 minutes"


def search_sessions(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """One row per visit: a shopper's events, none of which comes more than ``pause`` after the one before.

    ``events`` are distinct typed searches and interactions; those without id, time or user
    are left out. A visit may cross midnight and has no greatest length.
    """
    known = F.col("id").isNotNull() & F.col("recordedAt").isNotNull() & F.col("userId").isNotNull()
    rows = in_ranges(events.where(known).select("userId", "recordedAt", "eventType", "results", "query"))
    rows = latest_before(rows, "_last", F.col("recordedAt"), ["userId"], ["recordedAt"])
    opens = F.col("_last").isNull() | (F.col("recordedAt") > F.col("_last") + F.expr(f"INTERVAL {pause}"))
    rows = latest_before(rows, "sessionStart", F.when(opens, F.col("recordedAt")), ["userId"], ["recordedAt"], own=True)
    is_search = F.col("eventType") == schemas.SEARCH
    return rows.groupBy("userId", "sessionStart").agg(
        F.max("recordedAt").alias("sessionEnd"),
        count_if(is_search).alias("searches"),
        count_if(is_search & (F.col("results") == 0)).alias("zeroResultSearches"),
        F.count_distinct(F.when(is_search, normalize_query(F.col("query")))).alias("queries"),
        *[
            count_if(F.col("eventType") == kind).alias(name)
            for name, kind in zip(("views", "clicks", "carts", "purchases"), schemas.INTERACTION_TYPES)
        ],
    )


def query_rewrites(searches: DataFrame, clicked: DataFrame, pause: str = PAUSE) -> DataFrame:
    """What shoppers searched for next, with a click, after a text that found nothing.

    ``searches`` are distinct searches with id and time; ``clicked`` holds the ids of
    searches with a clicked result, each once, as ``searchId``. The next search counts if it
    comes within ``pause`` and has another text (case and spacing aside). ``failures`` counts
    all searches for the first text that found nothing, also those of guests.
    """
    searches = searches.withColumn("_q", normalize_query(F.col("query")))
    failed = F.col("results") == 0
    failures = searches.where(failed & F.col("_q").isNotNull()).groupBy(F.col("_q").alias("failedQuery")).agg(F.count("*").alias("failures"))

    hits = clicked.select(F.col("searchId").alias("_hit"))
    rows = searches.where("userId IS NOT NULL").join(hits, F.col("id") == F.col("_hit"), "left")
    rows = in_ranges(rows.select("userId", "recordedAt", "id", "results", "_q", F.col("_hit").isNotNull().alias("_clicked")))
    this = F.struct("recordedAt", "id", "_q", "_clicked")
    rows = next_after(rows, "_next", this, ["userId"], ["recordedAt", "id", "_q", "_clicked"])
    in_time = F.col("_next.recordedAt") <= F.col("recordedAt") + F.expr(f"INTERVAL {pause}")
    recovered = rows.where(failed & in_time & F.col("_next._clicked") & (F.col("_next._q") != F.col("_q")))
    return (
        recovered.groupBy(F.col("_q").alias("failedQuery"), F.col("_next._q").alias("nextQuery"))
        .agg(F.count("*").alias("recoveries"), F.count_distinct("userId").alias("shoppers"))
        .join(failures, "failedQuery")
    )

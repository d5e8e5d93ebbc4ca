"""Streaming transformations with event-time watermarks and append output.

Every stateful step is watermarked so that its state expires: window counts
close one watermark delay after the window ends, interval joins drop rows once
the horizon has passed, and deduplication forgets keys after the delay. Chained
stateful steps (join, then per-result grouping, then windows) rely on Spark's
watermark propagation between operators; no second watermark is ever set
downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions.time import HORIZON, within_horizon
from searchlens.operators import decode, legacy
from searchlens.operators.attribution import FLAGS
from searchlens.operators.metrics import count_if, ideal_dcg_binary
from searchlens.functions.stats import safe_ratio

WATERMARK = "1 minute"
WINDOW = "1 minute"
EVENT_TIME = "_eventTime"
SPAN = "_span"
MICROSECOND = pd.Timedelta(microseconds=1)


def _flat_window(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *cols)


def event_counts(records: DataFrame, watermark: str = WATERMARK, length: str = WINDOW) -> DataFrame:
    """Records per window and eventType; each window is emitted once, when closed."""
    env = decode.decode_envelopes(records).withWatermark("recordedAt", watermark)
    agg = env.groupBy(F.window("recordedAt", length), "eventType").agg(F.count(F.lit(1)).alias("count"))
    return _flat_window(agg, "eventType", "count")


def zero_result_counts(records: DataFrame, watermark: str = WATERMARK, length: str = WINDOW) -> DataFrame:
    """Zero-result searches per window.

    The watermark is set after the zero-result filter on the payload time, as
    the live job does: only zero-result searches move it.
    """
    zero = decode.zero_result_searches(decode.decode_searches(decode.decode_envelopes(records)))
    agg = zero.withWatermark("recordedAt", watermark).groupBy(F.window("recordedAt", length)).agg(
        F.count(F.lit(1)).alias("count")
    )
    return _flat_window(agg, "count")


def flat_event_counts(lines: DataFrame, watermark: str = WATERMARK, length: str = WINDOW) -> DataFrame:
    """Legacy flat lines per window and inline type, read without a schema."""
    f = legacy.json_fields(lines, ("type", "recordedAt")).withWatermark("time", watermark)
    agg = f.groupBy(F.window("time", length), "type").agg(F.count(F.lit(1)).alias("count"))
    return _flat_window(agg, "type", "count")


def watermarked_envelopes(records: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Envelopes with one watermark on the envelope time, set before splitting by type.

    The time is kept as ``_eventTime`` next to the typed fields, so every branch
    shares the watermark and a rare event type never holds output back.

    The optimizer would move later filters below the watermark, and then only the rows
    that pass them would advance it. It never moves a filter past a column that depends on
    the partition, so the event type passes through one.
    """
    env = decode.decode_envelopes(records).withColumnRenamed("recordedAt", EVENT_TIME)
    env = env.where(F.col(EVENT_TIME).isNotNull()).withWatermark(EVENT_TIME, watermark)
    return env.withColumn("eventType", F.when(F.spark_partition_id() >= 0, F.col("eventType")))


def _typed(env: DataFrame, types, fields) -> DataFrame:
    chosen = env.where(F.col("eventType").isin(*types))
    return decode.parse_payloads(chosen, fields, keep=["eventType", EVENT_TIME])


def enrich_results(
    records: DataFrame, watermark: str = WATERMARK, horizon: str = HORIZON, fields: Sequence[str] = schemas.RESULT_FIELDS
) -> DataFrame:
    """Each result once, with final view, click, cart and purchase flags.

    Events of one search and product meet in spans of twice the horizon, one starting every
    horizon. A result belongs to the span whose first half holds it, which then holds all
    interactions that can credit it. Of the interactions of a type a span keeps two times:
    the latest in its first half, which credits the results up to it, and the earliest in
    its second half, which credits the results at most the horizon before it. The log is
    parsed once and no join keeps events. The result is emitted when the watermark passes
    the end of its span, which stays in the rows as the time for later windows.

    ``fields`` are the result fields that later steps read. Others than these and the ids
    are neither parsed nor kept in the state.
    """
    ids = ("id", "searchId", "productId")
    others = [c for c in fields if c not in ids]
    env = watermarked_envelopes(records, watermark)
    events = _typed(env, [schemas.RESULT, *schemas.INTERACTION_TYPES], [*ids, *others])
    is_result = F.col("eventType") == schemas.RESULT
    has_keys = F.col("searchId").isNotNull() & F.col("productId").isNotNull()
    events = events.where(F.when(is_result, F.col("id").isNotNull()).otherwise(has_keys))
    events = events.withColumn(SPAN, F.window(EVENT_TIME, f"{horizon} {horizon}", horizon))
    length = F.expr(f"INTERVAL {horizon}")
    in_first_half = F.col(EVENT_TIME) < F.col(SPAN)["start"] + length
    events = events.where(in_first_half | ~is_result)

    def time_of(event_type: str, half: Column) -> Column:
        return F.when((F.col("eventType") == event_type) & half, F.col(EVENT_TIME))

    latest = [F.max(time_of(t, in_first_half)).alias(f"_latest_{n}") for n, t in FLAGS.items()]
    earliest = [F.min(time_of(t, ~in_first_half)).alias(f"_earliest_{n}") for n, t in FLAGS.items()]
    # Results without both keys match nothing. They are grouped by their own id, as NULL
    # keys would all go to one state partition.
    own_id = F.when(~has_keys, F.col("id")).alias("_own_id")
    result = F.struct("id", EVENT_TIME, *others)
    spans = events.groupBy(SPAN, "searchId", "productId", own_id).agg(
        F.array_sort(F.collect_set(F.when(is_result, result))).alias("_results"), *latest, *earliest
    )

    def is_first_copy(found: Column, i: Column) -> Column:
        before = F.get(F.col("_results"), i - 1)
        return (i == 0) | (found["id"] != before["id"]) | (found[EVENT_TIME] != before[EVENT_TIME])

    def is_credited(flag: str) -> Column:
        at = F.col("_result")[EVENT_TIME]
        return F.coalesce((at <= F.col(f"_latest_{flag}")) | (F.col(f"_earliest_{flag}") <= at + length), F.lit(False)).alias(flag)

    found = spans.withColumn("_result", F.explode(F.filter("_results", is_first_copy)))
    return found.select("_result.*", "searchId", "productId", SPAN, *[is_credited(flag) for flag in FLAGS])


def _earlier_window(column: str, length: str, *delays: str) -> tuple[Column, Column]:
    """Windows over times that are too late by the sum of ``delays``, and that sum to take off their bounds."""
    delay = sum((pd.Timedelta(d) for d in delays), pd.Timedelta(0))
    start = f"{delay % pd.Timedelta(length) // MICROSECOND} microseconds"
    window = F.window(column, length, length, start).alias("window")
    return window, F.expr(f"INTERVAL {delay // MICROSECOND} microseconds")


def _flat_earlier_window(df: DataFrame, delay: Column, *cols: str) -> DataFrame:
    start, end = F.col("window.start") - delay, F.col("window.end") - delay
    return df.select(start.alias("window_start"), end.alias("window_end"), *cols)


def click_through_rate(enriched: DataFrame, length: str = WINDOW, horizon: str = HORIZON) -> DataFrame:
    """CTR per window of result time, chained after ``enrich_results``.

    ``length`` is a multiple of the ``horizon`` of the enrichment.
    """
    # The time of a span is its last microsecond, in the half after the result's.
    window, delay = _earlier_window(SPAN, length, horizon)
    agg = enriched.groupBy(window).agg(
        F.count(F.lit(1)).alias("results"),
        count_if(F.col("isViewed")).alias("viewed"),
        count_if(F.col("isViewed") & F.col("isClicked")).alias("clicked"),
    )
    return _flat_earlier_window(agg, delay, "results", "viewed", "clicked").withColumn(
        "ctr", safe_ratio(F.col("clicked"), F.col("viewed"))
    )


def _distinct_searches(env: DataFrame) -> DataFrame:
    s = _typed(env, [schemas.SEARCH], ("id", "results", "recordedAt")).where(F.col("id").isNotNull())
    # Copies share the id and the event time, so the state of this
    # deduplication expires with the watermark.
    return s.dropDuplicates(["id", EVENT_TIME])


def zero_result_rate(records: DataFrame, watermark: str = WATERMARK, length: str = WINDOW) -> DataFrame:
    """Zero-result rate per window, copies counted once."""
    s = _distinct_searches(watermarked_envelopes(records, watermark))
    agg = s.groupBy(F.window(EVENT_TIME, length)).agg(
        F.count("results").alias("searches"),
        count_if(F.col("results") == 0).alias("zeroResultSearches"),
    )
    return _flat_window(agg, "searches", "zeroResultSearches").withColumn(
        "zeroResultRate", safe_ratio(F.col("zeroResultSearches"), F.col("searches"))
    )


def success_rate(
    records: DataFrame, watermark: str = WATERMARK, horizon: str = HORIZON, length: str = WINDOW
) -> DataFrame:
    """Success rate per window: a search succeeds with a purchase within the horizon."""
    env = watermarked_envelopes(records, watermark)
    s = _distinct_searches(env)
    p = _typed(env, [schemas.PURCHASE], ("searchId",)).select(
        F.col("searchId").alias("_sid"), F.col(EVENT_TIME).alias("_t")
    )
    cond = (s["id"] == p["_sid"]) & within_horizon(p["_t"], s[EVENT_TIME], horizon)
    per = s.join(p, cond, "leftOuter").groupBy("id", EVENT_TIME).agg(
        F.coalesce(F.bool_or(F.col("_sid").isNotNull()), F.lit(False)).alias("successful")
    )
    agg = per.groupBy(F.window(EVENT_TIME, length)).agg(
        F.count(F.lit(1)).alias("searches"), count_if(F.col("successful")).alias("successful")
    )
    return _flat_window(agg, "searches", "successful").withColumn(
        "successRate", safe_ratio(F.col("successful"), F.col("searches"))
    )


def ndcg(enriched: DataFrame, gap: str = "1 minute", length: str = WINDOW, horizon: str = HORIZON) -> DataFrame:
    """Mean click-relevance nDCG per window, chained after ``enrich_results``.

    Results are grouped per search by a session window on the end of their spans, so a
    search is scored whole even across a window edge and its state closes after ``gap`` of
    silence. The windowed mean then groups the per-search rows by their session window,
    which keeps the watermark; a search counts in the window holding its last result.
    ``length`` is a multiple of the ``horizon`` of the enrichment.
    """
    rows = enriched.where(F.col("searchId").isNotNull() & (F.col("rank") >= 1)).withColumn("_closed", F.window_time(SPAN))
    rel = F.when(F.col("isViewed") & F.col("isClicked"), 1.0).otherwise(0.0)
    per = rows.groupBy("searchId", F.session_window("_closed", gap).alias("session")).agg(
        F.sum(rel / F.log2(F.col("rank").cast("double") + 1.0)).alias("dcg"),
        F.sum(rel).alias("relevant"),
    )
    per = per.withColumn("ndcg", F.when(F.col("relevant") > 0, F.col("dcg") / ideal_dcg_binary(F.col("relevant"))))
    window, delay = _earlier_window("session", length, horizon, gap)
    agg = per.groupBy(window).agg(
        F.count(F.lit(1)).alias("searches"), F.count("ndcg").alias("scored"), F.avg("ndcg").alias("ndcg")
    )
    return _flat_earlier_window(agg, delay, "searches", "scored", "ndcg")


def dedupe_events(records: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Each envelope key passes once: the first delivery to arrive within the watermark."""
    env = decode.decode_envelopes(records).where(F.col("key").isNotNull() & F.col("recordedAt").isNotNull())
    return env.withWatermark("recordedAt", watermark).dropDuplicatesWithinWatermark(["key"])


def first_event_per_result(
    records: DataFrame, event_type: str = schemas.CLICK, gap: str = "5 minutes", watermark: str = WATERMARK
) -> DataFrame:
    """Earliest event of a type per (searchId, productId) and burst of activity.

    A session window closes after ``gap`` without events, so state stays
    bounded; a later burst on the same result starts a new row.
    """
    env = watermarked_envelopes(records, watermark)
    ev = _typed(env, [event_type], ("searchId", "productId", "recordedAt")).where(
        F.col("searchId").isNotNull() & F.col("productId").isNotNull()
    )
    agg = ev.groupBy("searchId", "productId", F.session_window(EVENT_TIME, gap).alias("burst")).agg(
        F.min("recordedAt").alias("firstAt"), F.count(F.lit(1)).alias("events")
    )
    return agg.select(
        "searchId", "productId",
        F.col("burst.start").alias("burstStart"), F.col("burst.end").alias("burstEnd"),
        "firstAt", "events",
    )


def archive_rows(records: DataFrame) -> DataFrame:
    """Envelopes with the archive's date column (UTC date of recordedAt)."""
    env = decode.decode_envelopes(records)
    return env.withColumn("date", F.to_date("recordedAt"))

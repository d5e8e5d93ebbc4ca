"""Ingestion checks: repeated deliveries, validation with reasons, offsets and lateness."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions.json import parse_object
from searchlens.functions.stats import safe_ratio
from searchlens.functions.time import event_date, parse_event_time, seconds_between
from searchlens.operators.metrics import count_if
from searchlens.session import written


def dedupe_events(envelopes: DataFrame) -> DataFrame:
    """One row per non-NULL envelope key with the number of deliveries.

    Copies are identical, so any copy's values stand for the event. The
    aggregation is partial per task before the shuffle on the key.
    """
    return (
        envelopes.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.any_value("eventType").alias("eventType"),
            F.any_value("payload").alias("payload"),
            F.any_value("recordedAt").alias("recordedAt"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def record_checks(records: DataFrame, decoded: Iterable[str] = ()) -> DataFrame:
    """Every topic record with ``reason``: the first failing check, NULL when it passes.

    Order: unreadable, no_event_type, unknown_event_type, bad_time, bad_payload.
    One envelope parse and one payload parse per record. ``decoded`` names the typed fields
    to add from them: eventType, and those of the payload.
    """
    r = records.select("*", parse_object(F.col("value").cast("string"), schemas.ENVELOPE).alias("_e"))
    r = r.select("*", parse_object(F.col("_e.payload"), schemas.PAYLOAD).alias("_p"))
    et = F.col("_e.eventType")
    is_interaction = et.isin(*schemas.INTERACTION_TYPES)
    bad_payload = (
        F.col("_p.id").isNull()
        | ~F.col("_p.id").eqNullSafe(F.col("_e.key"))
        | ((et == schemas.SEARCH) & F.col("_p.results").isNull())
        | ((et == schemas.RESULT) & F.col("_p.rank").isNull())
        | (is_interaction & (F.col("_p.searchId").isNull() | F.col("_p.productId").isNull()))
    )
    reason = _first_failure(
        [
            (F.col("_e").isNull(), "unreadable"),
            (et.isNull(), "no_event_type"),
            (~et.isin(*schemas.EVENT_TYPES), "unknown_event_type"),
            (parse_event_time(F.col("_e.recordedAt")).isNull(), "bad_time"),
            (bad_payload, "bad_payload"),
        ]
    )
    fields = {name: F.col(f"_p.{name}") for name in schemas.PAYLOAD.fieldNames()}
    fields |= {"eventType": et, "recordedAt": parse_event_time(F.col("_p.recordedAt"))}
    return r.select(*records.columns, reason.alias("reason"), *[fields[name].alias(name) for name in decoded])


def quarantine_bad_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split topic records into (passed records unchanged, failures with reason)."""
    checked = record_checks(records)
    passed = checked.where(F.col("reason").isNull()).drop("reason")
    failed = checked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
    return passed, failed


def legacy_line_checks(lines: DataFrame) -> DataFrame:
    """Every legacy line with ``reason`` (first failing check) or NULL when it passes.

    Order: blank, unreadable, no_type, unknown_type, bad_time, repeated. A line
    is repeated when an earlier line (by source_file, line_no) with the same
    text passed every other check. The first occurrence per text is found with a
    partial aggregate and written before it is joined back on the text, so that a line
    repeated very often can be split over tasks.
    """
    v = F.col("value")
    flat = lines.select("*", parse_object(v, schemas.FLAT_RECORD).alias("_f"))
    t = F.col("_f.type")
    checks = [
        (v.isNull() | F.regexp_like(v, F.lit(r"^\s*$")), "blank"),
        (F.col("_f").isNull(), "unreadable"),
        (t.isNull(), "no_type"),
        (~t.isin(*schemas.LEGACY_EVENT_TYPES), "unknown_type"),
        (parse_event_time(F.col("_f.recordedAt")).isNull(), "bad_time"),
    ]
    checked = flat.withColumn("reason", _first_failure(checks)).drop("_f")
    good = checked.where(F.col("reason").isNull())
    first = good.groupBy(F.col("value").alias("_value")).agg(
        F.min(F.struct("source_file", "line_no")).alias("_first")
    )
    first = written(first, "first-lines")
    joined = good.join(first, good["value"] == first["_value"], "left")
    is_first = (F.col("_first.source_file") == F.col("source_file")) & (F.col("_first.line_no") == F.col("line_no"))
    good = joined.withColumn("reason", F.when(~is_first, F.lit("repeated"))).drop("_value", "_first")
    return checked.where(F.col("reason").isNotNull()).unionByName(good)


def quarantine_legacy_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legacy lines into (good first occurrences, failures with reason)."""
    checked = legacy_line_checks(lines)
    passed = checked.where(F.col("reason").isNull()).drop("reason")
    failed = checked.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
    return passed, failed


def offset_gap_check(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, missing and repeated offsets, and time span.

    The distinct count is planned as a two-level aggregate (first on the
    offset), so even a partition holding a third of the records is spread over
    many tasks.
    """
    per = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("firstOffset"),
        F.max("offset").alias("lastOffset"),
        F.count_distinct("offset").alias("_distinct"),
        F.min("timestamp").alias("firstTimestamp"),
        F.max("timestamp").alias("lastTimestamp"),
    )
    return per.select(
        "topic",
        "partition",
        "records",
        "firstOffset",
        "lastOffset",
        (F.col("lastOffset") - F.col("firstOffset") + 1 - F.col("_distinct")).alias("missing"),
        (F.col("records") - F.col("_distinct")).alias("repeatedOffsets"),
        "firstTimestamp",
        "lastTimestamp",
    )


def ingestion_delays(envelopes_with_timestamp: DataFrame) -> DataFrame:
    """Envelope rows with a time, with delay = broker timestamp - recordedAt in seconds."""
    e = envelopes_with_timestamp.where(F.col("recordedAt").isNotNull())
    return e.withColumn("delaySeconds", seconds_between(F.col("timestamp"), F.col("recordedAt"))).withColumn(
        "date", event_date("recordedAt")
    )


def late_record_report(delays: DataFrame, watermark_seconds: float = 60.0) -> DataFrame:
    """Daily count of records later than the watermark delay, and than one hour."""
    return (
        delays.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            count_if(F.col("delaySeconds") > watermark_seconds).alias("late"),
            count_if(F.col("delaySeconds") > 3600.0).alias("veryLate"),
            F.max("delaySeconds").alias("maxDelaySeconds"),
        )
        .select(
            "date", "records", "late", "veryLate",
            safe_ratio(F.col("late"), F.col("records")).alias("lateShare"),
            "maxDelaySeconds",
        )
    )

"""Streaming jobs over landed tables.

Each job streams its table, where it lies, through its streaming query into a file sink
under the session's shared folder, and returns the sink's rows read back. Against a live
broker the same transformations run with ``sources.read_topic_stream`` and a Kafka sink.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.session import new_work_dir, use_utc
from searchlens.sources.topic import read_landed_table_stream
from searchlens.streaming import jobs, live, sinks
from searchlens.streaming.replay import QueryStarter, drain, state_settings


def feed(spark: SparkSession, tables_dir: str, name: str, start: QueryStarter, work_dir: str) -> None:
    """Run the queries that ``start`` builds over a landed table, streamed where it lies."""
    drain(spark, read_landed_table_stream(spark, tables_dir, name), start)


def _run(spark: SparkSession, tables_dir: str, job: str, build, sink: str = "records", table: str = "event_log", **options) -> str:
    """Runs ``build(stream) -> DataFrame`` over a landed table into a sink; returns the output folder."""
    use_utc(spark)
    work = new_work_dir(spark, job)
    out, checkpoint = f"{work}/output", f"{work}/checkpoint"

    def start(stream, trigger):
        rows = build(stream)
        if sink == "records":
            return sinks.start_topic_sink(sinks.windowed_records(rows), checkpoint, path=out, trigger=trigger)
        return sinks.start_table_sink(rows, checkpoint, out, trigger=trigger, **options)

    feed(spark, tables_dir, table, start, work)
    return out


def _read_records(spark: SparkSession, folder: str, value_schema: str) -> DataFrame:
    return sinks.read_windowed_records(spark.read.schema("key string, value string").parquet(folder), value_schema)


def stream_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: closed one-minute windows of records per eventType, emitted once each."""
    out = _run(spark, tables_dir, "stream_event_counts", jobs.event_counts)
    return _read_records(spark, out, "eventType string, count bigint")


def stream_zero_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: closed one-minute windows of zero-result searches."""
    out = _run(spark, tables_dir, "stream_zero_result_counts", jobs.zero_result_counts)
    return _read_records(spark, out, "count bigint")


def stream_zero_result_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-result rate per closed one-minute window, copies counted once."""
    out = _run(spark, tables_dir, "stream_zero_result_rate", jobs.zero_result_rate)
    return _read_records(spark, out, "searches bigint, zeroResultSearches bigint, zeroResultRate double")


def stream_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate per one-minute window, one shared watermark on the mixed log."""
    out = _run(spark, tables_dir, "stream_success_rate", jobs.success_rate)
    return _read_records(spark, out, "searches bigint, successful bigint, successRate double")


def stream_click_through_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CTR per one-minute window, chained after streaming enrichment in one query."""
    out = _run(spark, tables_dir, "stream_click_through_rate", live.WINDOWED_JOBS["click_through_rate"])
    return _read_records(spark, out, "results bigint, viewed bigint, clicked bigint, ctr double")


def stream_ndcg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean click nDCG per one-minute window, chained after enrichment and per-search sessions."""
    out = _run(spark, tables_dir, "stream_ndcg", live.WINDOWED_JOBS["ndcg"])
    return _read_records(spark, out, "searches bigint, scored bigint, ndcg double")


def stream_enrich_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result once with final flags, written to a table."""
    cols = [*schemas.RESULT_FIELDS, "isViewed", "isClicked", "isAddedToCart", "isPurchased"]
    out = _run(
        spark, tables_dir, "stream_enrich_results", lambda s: jobs.enrich_results(s).select(*cols), sink="table"
    )
    return spark.read.parquet(out).select(*cols)


def stream_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each envelope key passed on once, written to a table."""
    out = _run(spark, tables_dir, "stream_dedupe_events", jobs.dedupe_events, sink="table")
    return spark.read.parquet(out).select("key", "eventType", "payload", "recordedAt")


def stream_first_event_per_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest click per searched product and burst of activity (session windows)."""
    out = _run(spark, tables_dir, "stream_first_event_per_result", jobs.first_event_per_result, sink="table")
    return spark.read.parquet(out)


ARCHIVE_SCHEMA = "key string, payload string, recordedAt timestamp, eventType string, date date"


def stream_archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous archive: gzip JSON by eventType and date, records without type or time quarantined.

    No watermark is set, so nothing is dropped; the file sinks' commit logs make
    each record land once across restarts.
    """
    use_utc(spark)
    work = new_work_dir(spark, "stream_archive_events")
    archive, quarantine = f"{work}/archive", f"{work}/quarantine"

    def start(stream, trigger):
        rows = jobs.archive_rows(stream)
        ok = F.col("eventType").isNotNull() & F.col("recordedAt").isNotNull()
        return [
            sinks.start_table_sink(
                rows.where(ok).withColumn("type", F.col("eventType")), f"{work}/checkpoint-archive", archive, fmt="json",
                partition_by=("type", "date"), options={"compression": "gzip"}, trigger=trigger,
            ),
            sinks.start_table_sink(
                rows.where(~ok), f"{work}/checkpoint-quarantine", quarantine, fmt="json",
                options={"compression": "gzip"}, trigger=trigger,
            ),
        ]

    feed(spark, tables_dir, "event_log", start, work)
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive).select("key", "eventType", "payload", "recordedAt", "date")


def stream_flat_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy flat lines per one-minute window and type, as a stream without a schema."""
    out = _run(spark, tables_dir, "stream_flat_event_counts", jobs.flat_event_counts, table="legacy_event_lines")
    return _read_records(spark, out, "type string, count bigint")


def run_live_jobs(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """All live jobs together, each publishing to its own output topic; returns the topics read back.

    Run again with the same ``work_dir``, the jobs go on from their checkpoints with what
    has been landed since.
    """
    use_utc(spark)
    work = work_dir or new_work_dir(spark, "run_live_jobs")

    def starter(name: str, job: live.LiveJob):
        def start():
            stream = read_landed_table_stream(spark, tables_dir, job.source)
            checkpoint, topic = f"{work}/checkpoints/{name}", f"{work}/topics/{name}"
            return sinks.start_topic_sink(job.records(stream), checkpoint, path=topic, trigger={"availableNow": True})

        return start

    starters = {name: starter(name, job) for name, job in live.LIVE_JOBS.items()}
    for _ in range(2):  # the second time emits the windows that the last records closed
        with state_settings(spark):
            live.supervise(starters)
    topics = [
        spark.read.schema("key string, value string").parquet(f"{work}/topics/{name}").select(F.lit(name).alias("job"), "key", "value")
        for name in starters
    ]
    return reduce(DataFrame.union, topics)

"""Starting the streaming jobs, alone or together under one supervisor.

Each job reads the event topic from its earliest offset, applies one of the
transformations in ``jobs`` and writes windowed rows to an output topic as
records (key = window as text, value = the row as JSON), keeping offsets and
state in a checkpoint folder on shared storage. The Kafka connector must be on
the classpath.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens import schemas
from searchlens.operators import decode
from searchlens.operators.attribution import FLAGS
from searchlens.session import use_utc
from searchlens.sources.topic import read_topic_stream
from searchlens.streaming import jobs, sinks

# Windowed jobs whose rows go to an output topic as records.
WINDOWED_JOBS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "event_counts": jobs.event_counts,
    "zero_result_counts": jobs.zero_result_counts,
    "zero_result_rate": jobs.zero_result_rate,
    "success_rate": jobs.success_rate,
    "click_through_rate": lambda records: jobs.click_through_rate(jobs.enrich_results(records, fields=["id"])),
    "ndcg": lambda records: jobs.ndcg(jobs.enrich_results(records, fields=["id", "searchId", "rank"])),
}


def start_windowed_job(
    spark: SparkSession,
    name: str,
    bootstrap_servers: str,
    output_topic: str,
    checkpoint: str,
    source_topic: str = "product-events",
    max_offsets_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start one windowed job from the event topic to ``output_topic``.

    ``state_partitions`` fixes the shuffle and state partitions at the first
    start (they are recorded in the checkpoint); size it by the state the job
    keeps, not by the cluster.
    """
    use_utc(spark)
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    records = read_topic_stream(spark, bootstrap_servers, source_topic, "earliest", max_offsets_per_trigger)
    rows = WINDOWED_JOBS[name](records)
    return sinks.start_topic_sink(
        sinks.windowed_records(rows), checkpoint, topic=output_topic, bootstrap_servers=bootstrap_servers
    )


class LiveJob(NamedTuple):
    """The landed table or topic that a job reads, and how it turns that stream into records."""

    source: str
    records: Callable[[DataFrame], DataFrame]


def _enriched_records(stream: DataFrame) -> DataFrame:
    return decode.to_records(jobs.enrich_results(stream).select(*schemas.RESULT_FIELDS, *FLAGS), F.col("id"))


# The jobs that feed the dashboards; each has an output topic and a checkpoint of its own.
LIVE_JOBS = {
    "stream_event_counts": LiveJob("event_log", lambda s: sinks.windowed_records(jobs.event_counts(s))),
    "stream_zero_result_counts": LiveJob("event_log", lambda s: sinks.windowed_records(jobs.zero_result_counts(s))),
    "stream_enrich_results": LiveJob("event_log", _enriched_records),
    "stream_flat_event_counts": LiveJob("legacy_event_lines", lambda s: sinks.windowed_records(jobs.flat_event_counts(s))),
}


def supervise(starters: Mapping[str, Callable[[], StreamingQuery]], restarts: int = 3, wait_seconds: float = 0.2) -> None:
    """Start several queries and watch over them until all have ended.

    A query that fails is started again, from its checkpoint, up to ``restarts`` times; the
    others run on meanwhile. The failures of queries that had to be given up are raised
    when the others have ended. If the supervisor itself is interrupted, it stops all.
    """
    running = {name: start() for name, start in starters.items()}
    left, given_up = dict.fromkeys(starters, restarts), []
    try:
        while running:
            for name, query in list(running.items()):
                try:
                    if query.awaitTermination(wait_seconds):
                        del running[name]
                except StreamingQueryException as failure:
                    del running[name]
                    if left[name]:
                        left[name] -= 1
                        running[name] = starters[name]()
                    else:
                        given_up.append(failure)
    finally:
        for query in running.values():
            query.stop()
    if given_up:
        raise ExceptionGroup("live jobs failed", given_up)

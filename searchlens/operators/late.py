"""What the live counting job published, told from the order in which records arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.metrics import MINUTE, count_if, with_window

# A window is published this long after its end, by the latest event time seen.
DELAY_SECONDS = 60


def live_counts(envelopes: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Per closed one-minute window and event type: what was counted live, and what there is.

    ``envelopes`` keep the broker's timestamp, partition and offset. A window closes with
    the first record to arrive whose event time lies the delay or more after its end; what
    comes later is missing from ``liveCount``.

    The first arrival of every minute of event time is enough to tell when a window closed,
    so records are never put in order: only one row per minute is.
    """
    records = with_window(envelopes.where("recordedAt IS NOT NULL"), "recordedAt", MINUTE)
    arrival = F.struct("timestamp", "partition", "offset")
    first = records.groupBy("window_start").agg(F.min(arrival).alias("first"))
    seconds = F.unix_timestamp("window_start")
    later = Window.orderBy(seconds).rangeBetween(60 + delay_seconds, Window.unboundedFollowing)
    closed = first.select("window_start", F.min("first").over(later).alias("closedBy")).where("closedBy IS NOT NULL")
    return (
        records.join(closed, "window_start")
        .groupBy("window_start", "window_end", "eventType")
        .agg(count_if(arrival < F.col("closedBy")).alias("liveCount"), F.count("*").alias("count"))
        .withColumn("missing", F.col("count") - F.col("liveCount"))
    )

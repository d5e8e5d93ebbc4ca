"""Checkpointed sinks. Each returns the started StreamingQuery and never blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def window_key(df: DataFrame) -> Column:
    """The record key of a windowed row: the window as text, as the live jobs key them."""
    return F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).cast("string")


def start_topic_sink(
    records: DataFrame,
    checkpoint: str,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append (key, value) records to a topic, or to a file folder when no broker is given.

    Both keep offsets and state in ``checkpoint``. The file sink is
    exactly-once through its commit log; the topic sink is at-least-once, so
    consumers drop replays by key (see ``land_metric_records``).
    """
    w = records.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if bootstrap_servers:
        return w.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).start()
    return w.format("parquet").option("path", path).start()


def start_table_sink(
    rows: DataFrame,
    checkpoint: str,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append rows to a file table (exactly-once through the sink's commit log)."""
    w = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if trigger:
        w = w.trigger(**trigger)
    return w.option("path", path).start()


def windowed_records(df: DataFrame) -> DataFrame:
    """Windowed metric rows as topic records: key = window text, value = the row as JSON.

    The value nests the bounds as {"window": {"start", "end"}, ...}, the layout
    of the live jobs' records.
    """
    others = [c for c in df.columns if c not in ("window_start", "window_end")]
    window = F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window")
    return df.select(
        window_key(df).alias("key"),
        F.to_json(F.struct(window, *[F.col(c) for c in others])).alias("value"),
    )


def read_windowed_records(records: DataFrame, value_schema: str) -> DataFrame:
    """Records written by ``windowed_records`` back into flat rows.

    ``value_schema`` lists the non-window columns as a DDL string.
    """
    schema = f"window struct<start: timestamp, end: timestamp>, {value_schema}"
    parsed = records.select(F.from_json(F.col("value").cast("string"), schema).alias("_v"))
    others = [f.strip().split(" ")[0] for f in value_schema.split(",")]
    return parsed.select(
        F.col("_v.window.start").alias("window_start"),
        F.col("_v.window.end").alias("window_end"),
        *[F.col(f"_v.{c}").alias(c) for c in others],
    )


def print_all_available(df: DataFrame, checkpoint: str | None = None, rows: int = 20) -> None:
    """Process everything available now, print it to the console, and stop."""
    w = df.writeStream.format("console").option("numRows", rows).option("truncate", "false").outputMode("append")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    w.trigger(availableNow=True).start().awaitTermination()


def print_until_stopped(df: DataFrame, checkpoint: str | None = None, rows: int = 20) -> StreamingQuery:
    """Tail a stream to the console with the default trigger; returns the running query."""
    w = df.writeStream.format("console").option("numRows", rows).option("truncate", "false").outputMode("append")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()

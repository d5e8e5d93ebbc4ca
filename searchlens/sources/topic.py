"""Streaming readers of the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens import schemas


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "product-events",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the event topic from its earliest offset (needs the Kafka connector).

    A query fails when offsets were lost, rather than skip them. The result has the same
    columns as a landed topic table, so every decoder works on both. Offsets are tracked in the query's checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_landed_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files in a folder, read as a stream.

    New files become new micro-batches; the checkpoint remembers which files
    were read, so a restart neither loses nor repeats a file.
    """
    reader = spark.readStream.schema(schemas.TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Landed files sit in one sub-folder per delivery; the glob is listed anew
    # for every micro-batch.
    return reader.parquet(f"{folder}/*")


def read_landed_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy JSON lines landed as Parquet files, read as a stream."""
    return spark.readStream.schema(schemas.LEGACY_LINE).parquet(f"{folder}/*")


def read_landed_table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table, ``event_log`` or ``legacy_event_lines``, read as a stream where it lies.

    All its files are one micro-batch, unless ``files_per_batch`` bounds them. Bounded
    batches take the oldest files first, which is their order of arrival if they were landed
    as they arrived.
    """
    reader = spark.readStream.schema({"event_log": schemas.TOPIC_RECORD, "legacy_event_lines": schemas.LEGACY_LINE}[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # Only a pattern finds both a table in a folder and one in a single file.
    return reader.parquet(f"{tables_dir}/{name}.{{parquet}}")

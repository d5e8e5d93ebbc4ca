"""Jobs that write tables: the daily metrics table, archives, quarantines and upserts.

Every job writes under a folder it is given (or a fresh folder under the
session's shared folder) and returns what it wrote, read back. Date-partitioned
tables are written with dynamic partition overwrite, so rerunning a date
replaces that date's partitions and never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.operators import (
    breakdown,
    dimensions,
    funnel,
    late,
    legacy,
    quality,
)
from searchlens.plans import batch, inputs
from searchlens.session import new_work_dir, use_utc, written
from searchlens.sources import tables

METRIC_COLUMNS = ("date", "window_start", "window_end", "level", *batch.DIMS, *breakdown.OUTPUT)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


# ---------------------------------------------------------------- daily metrics


def run_search_metrics(
    spark: SparkSession,
    records: DataFrame,
    profiles: DataFrame,
    table_path: str,
    quarantine_path: str,
    work_dir: str,
) -> DataFrame:
    """The daily serving job, from raw topic records to a date-partitioned metrics table.

    1. Decode and validate each record once, into a table of typed events in ``work_dir``,
       with the reason why a record cannot be used. All later steps read its columns.
    2. Write the failing records with their reason to ``quarantine_path`` (metrics still
       use every decodable record, as the metric definitions say).
    3. Attribute interactions, attach countries, compute metrics by dimension and roll up.
    4. Write partitioned by date, replacing only the dates written.
    """
    use_utc(spark)
    typed = ("eventType", *schemas.PAYLOAD.fieldNames())
    checked = quality.record_checks(records, decoded=typed).select("partition", "offset", "reason", *typed)
    checked.write.mode("overwrite").parquet(f"{work_dir}/checked_events")
    checked = spark.read.schema(checked.schema).parquet(f"{work_dir}/checked_events")
    checked.where("reason IS NOT NULL").select("partition", "offset", "reason").write.mode("overwrite").parquet(quarantine_path)
    intervals = written(dimensions.country_intervals(profiles), "country-intervals")
    events = checked.where(F.col("eventType").isin(*schemas.EVENT_TYPES)).select(*typed)
    out = batch.rolled_up_metrics(events, intervals).withColumn("date", F.to_date("window_start")).select(*METRIC_COLUMNS)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_path)
    return spark.read.parquet(table_path).select(*METRIC_COLUMNS)


def serve_search_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the daily serving job into a fresh folder and returns the served table."""
    use_utc(spark)
    work = new_work_dir(spark, "serve_search_metrics")
    return run_search_metrics(
        spark,
        tables.read_topic_records(spark, tables_dir),
        tables.read_shopper_profiles(spark, tables_dir),
        f"{work}/search_metrics",
        f"{work}/quarantine",
        work,
    )


# ---------------------------------------------------------------- archive


ARCHIVE_SCHEMA = "key string, payload string, recordedAt timestamp, eventType string, date date"


def write_archive(envelopes: DataFrame, archive_path: str, quarantine_path: str, files_per_folder: int = 16) -> None:
    """Gzip JSON lines in folders by event type and UTC date; rows without type or time quarantined.

    The type stays in the rows as well, because a folder name cannot tell an empty type
    from none. Rows are dealt to at most ``files_per_folder`` files of each type and date.
    Dynamic partition overwrite replaces the rewritten dates' folders only.
    """
    rows = envelopes.withColumn("date", F.to_date("recordedAt")).withColumn("type", F.col("eventType"))
    salt = F.pmod(F.xxhash64("key", "payload"), F.lit(files_per_folder))
    ok = F.col("eventType").isNotNull() & F.col("recordedAt").isNotNull()
    (
        rows.where(ok)
        .repartition("type", "date", salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy("type", "date")
        .json(archive_path)
    )
    rows.where(~ok).drop("type").write.mode("overwrite").option("compression", "gzip").json(quarantine_path)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive read back with its partition columns, for backfills."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive_path).select(
        "key", "eventType", "payload", "recordedAt", "date"
    )


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives decoded events and returns the archive read back."""
    work = new_work_dir(spark, "archive_events")
    write_archive(inputs.envelopes(spark, tables_dir), f"{work}/archive", f"{work}/quarantine")
    return read_archive(spark, f"{work}/archive")


# ---------------------------------------------------------------- deduplicated and canonical tables


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one row per envelope key with its delivery count, and reads it back."""
    work = new_work_dir(spark, "dedupe_events")
    quality.dedupe_events(inputs.envelopes(spark, tables_dir)).write.parquet(f"{work}/events")
    return spark.read.parquet(f"{work}/events")


def unify_event_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one canonical typed event table from topic and legacy events, partitioned by type."""
    work = new_work_dir(spark, "unify_event_sources")
    topic = batch.typed_events(spark, tables_dir)
    old = legacy.parse_flat_lines(inputs.legacy_lines(spark, tables_dir), schemas.LEGACY_EVENT_TYPES)
    unified = funnel.unify_event_sources(topic, old)
    unified.write.partitionBy("source", "eventType").parquet(f"{work}/events")
    return spark.read.parquet(f"{work}/events").select(*funnel.UNIFIED_COLUMNS)


# ---------------------------------------------------------------- quarantines


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes failing topic records with their reason to a quarantine table and reads it back."""
    use_utc(spark)
    work = new_work_dir(spark, "quarantine_bad_records")
    _, failed = quality.quarantine_bad_records(tables.read_topic_records(spark, tables_dir))
    failed.write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def quarantine_legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes failing legacy lines with their reason to a quarantine table and reads it back."""
    work = new_work_dir(spark, "quarantine_legacy_lines")
    _, failed = quality.quarantine_legacy_lines(inputs.legacy_lines(spark, tables_dir))
    failed.write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


# ---------------------------------------------------------------- profile upsert


def merge_profiles(spark: SparkSession, changes: DataFrame, table_path: str, buckets: int = 64) -> DataFrame:
    """Upsert a batch of profile versions into the current-profile table at ``table_path``.

    The table keeps the distinct version history next to the current rows, both in folders
    by a hash of the user. Only the folders of users with new versions are read and written,
    so merging the same changes again writes nothing. Current rows are written first: a
    merge that was cut off finds its versions new again, and starts over.

    ``buckets`` stays the same for the lifetime of a table.
    """
    use_utc(spark)
    history_cols = [f.name for f in schemas.SHOPPER_PROFILE.fields]
    history_path, current_path = f"{table_path}/history", f"{table_path}/current"
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias("bucket")
    changes = changes.select(*history_cols, bucket).distinct()
    if _exists(spark, history_path):
        history = spark.read.parquet(history_path).select(*history_cols, "bucket")
        same = [changes[c].eqNullSafe(history[c]) for c in (*history_cols, "bucket")]
        changes = written(changes.join(history, same, "left_anti"), "new-versions")
        touched = [row.bucket for row in changes.select("bucket").distinct().collect()]  # at most ``buckets``
        merged = history.where(F.col("bucket").isin(touched)).union(changes)
    else:
        merged = changes
    merged = written(merged, "merged-versions")
    current = dimensions.current_shopper_profiles(merged.select(*history_cols)).select("*", bucket)
    for rows, path in ((current, current_path), (merged, history_path)):
        writer = rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(path)
    return spark.read.schema(current.schema).parquet(current_path).drop("bucket")


def current_shopper_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the profile change log into a fresh current-profile table and reads it back."""
    work = new_work_dir(spark, "current_shopper_profiles")
    return merge_profiles(spark, tables.read_shopper_profiles(spark, tables_dir), f"{work}/profiles").select(
        "user_id", "country", "signed_up_at", "updated_at", "versions"
    )


# ---------------------------------------------------------------- late records


def correct_served_counts(spark: SparkSession, corrections: DataFrame, table_path: str) -> None:
    """Write corrected counts over those in a served table of counts (see ``land_metric_records``).

    ``corrections`` has LANDED_COLUMNS with the right count. Groups that the table lacks are
    added. Only the dates with corrections are rewritten, and a rerun changes nothing.
    """
    dates = [row.date for row in corrections.select("date").distinct().collect()]
    served = spark.read.schema(LANDED_SCHEMA).parquet(table_path).where(F.col("date").isin(dates))
    same = (served["window_start"] == corrections["window_start"]) & served["eventType"].eqNullSafe(corrections["eventType"])
    kept = served.join(corrections, same, "left_anti")
    merged = written(kept.select(*LANDED_COLUMNS).union(corrections.select(*LANDED_COLUMNS)), "corrected-counts")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_path)


def correct_live_counts(spark: SparkSession, tables_dir: str, served_path: str) -> DataFrame:
    """Find the per-minute counts that the live job published too low, and correct the served table."""
    arrivals = inputs.envelopes(spark, tables_dir, keep=["timestamp", "partition", "offset"])
    wrong = written(late.live_counts(arrivals).where("missing > 0"), "late-counts")
    correct_served_counts(spark, wrong.withColumn("date", F.to_date("window_start")), served_path)
    return wrong


# ---------------------------------------------------------------- metric landing


LANDED_COLUMNS = ("date", "window_start", "window_end", "eventType", "count")
# Stated, because the table may still be empty when it is read.
LANDED_SCHEMA = "window_start timestamp, window_end timestamp, eventType string, count bigint, date date"


def parse_metric_records(records: DataFrame) -> DataFrame:
    """Metric records {window: {start, end}, eventType, count} as flat rows with their date."""
    schema = "window struct<start: timestamp, end: timestamp>, eventType string, count bigint"
    v = records.select(F.from_json(F.col("value").cast("string"), schema).alias("_v"))
    return v.select(
        F.to_date(F.col("_v.window.start")).alias("date"),
        F.col("_v.window.start").alias("window_start"),
        F.col("_v.window.end").alias("window_end"),
        F.col("_v.eventType").alias("eventType"),
        F.col("_v.count").alias("count"),
    ).where(F.col("window_start").isNotNull())


def land_metric_records(spark: SparkSession, records: DataFrame, table_path: str) -> DataFrame:
    """Land metric records into a date-partitioned table, dropping replays.

    A record whose (window_start, eventType) was landed before, in this batch
    or an earlier one, is dropped; a NULL eventType is one group (null-safe
    match). Landing the same records again therefore adds nothing.
    """
    use_utc(spark)
    rows = parse_metric_records(records).dropDuplicates(["window_start", "eventType"])
    if _exists(spark, table_path):
        # Only the dates of this batch are looked up.
        first, last = rows.agg(F.min("date"), F.max("date")).first()
        landed = spark.read.schema(LANDED_SCHEMA).parquet(table_path).where(F.col("date").between(F.lit(first), F.lit(last))).select(
            F.col("window_start").alias("_ws"), F.col("eventType").alias("_et")
        )
        cond = (rows["window_start"] == landed["_ws"]) & rows["eventType"].eqNullSafe(landed["_et"])
        rows = rows.join(landed, cond, "left_anti")
    rows.select(*LANDED_COLUMNS).write.mode("append").partitionBy("date").parquet(table_path)
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path).select(*LANDED_COLUMNS)


def start_metric_landing(records: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Land a stream of metric records into a date-partitioned table, dropping replays.

    Each micro-batch goes through ``land_metric_records``: groups that the table has are
    dropped, new ones are landed however old they are. A batch that runs again after a
    restart finds its own rows landed and adds nothing.
    """

    def land(batch: DataFrame, _batch_id: int) -> None:
        land_metric_records(batch.sparkSession, batch, table_path)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return (writer.trigger(**trigger) if trigger else writer).start()

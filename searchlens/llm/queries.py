"""The corpus operators applied to the tables of a folder, with production settings.

Every query takes (spark, tables_dir) and works on whole tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.session import new_work_dir

from . import (
    centroid_clustering,
    chat_format,
    conversation_repair,
    decontamination,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    quality_rules,
    sharding,
    toxicity,
    warc,
    weak_labels,
)
from .common import saved

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a scorer that weak labellers taught."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return weak_labels.score_quality(docs, weak_labels.train(docs)).drop("text")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds a passage."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to deduplicated web archives, and list what the archives hold."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    path = new_work_dir(spark, "archives")
    warc.write_archives(warc.resolve_revisits(pages), path)
    return warc.follow_revisits(warc.read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.find_near_duplicates(_table(spark, tables_dir, "documents"))


def check_formatted_chats(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what reads back from the training text."""
    chats = chat_format.read_chats(chat_format.format_chats(turns))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that an earlier document has."""
    docs = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all documents that models never learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def classify_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    model = toxicity.train(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def filter_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and the verdict of the threshold table."""
    docs = quality_rules.apply_rules(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "failed_rules",
    )


def shuffle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random shard and position for every document, with shards of equal row counts."""
    docs = sharding.shuffle_into_shards(_table(spark, tables_dir, "documents").select("doc_id", "text"), 8, seed=1)
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and where it names the common ones."""
    docs = license_scan.scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = F.filter("licenses", lambda x: x["fixed"])
    kept = F.filter("licenses", lambda x: x["kept"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    starts = F.transform(names, lambda x: x["start"])
    return docs.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda x: x["confidence"])), F.lit(0.0)).alias("score"),
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia and a digest of its centroid."""
    found = centroid_clustering.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    rows = saved(found.rows, "clusters")
    # At most one row per cluster reaches the driver.
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [
            (number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
            for number, centroid in enumerate(found.centroids.tolist())
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return rows.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def check_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair report of all ``conversations``, also of those that have no turns left."""
    reports = conversation_repair.report_repairs(turns)
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    same = reports["conv_id"].eqNullSafe(conversations["conv_id"])
    return conversations.join(reports, same, "left").select(
        conversations["conv_id"],
        *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in reports.columns if c != "conv_id"],
    )

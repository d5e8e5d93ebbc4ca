"""Session settings and shared folders used by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. All event times are instants handled in UTC, and the
# adaptive executor re-plans joins (runtime broadcast of small sides, skew splits).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC and the JSON/partition settings the jobs depend on.

    Day windows, ``date`` columns and time text are all defined in UTC, and
    ``from_json`` must keep readable fields when another field has the wrong type.
    """
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    Jobs never fall back to a machine-local temporary folder: on a cluster that
    would lose state with the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/searchlens/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared one and read back.

    For tables that several steps read, and for aggregates before a join on their key: Spark
    splits a key with very many rows over tasks only if both sides of the join come straight
    from a shuffle, without an aggregate or a window between.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Number of cores the jobs can use at once (the cluster's default parallelism)."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return int(spark.conf.get("spark.default.parallelism", None) or spark.conf.get("spark.sql.shuffle.partitions"))

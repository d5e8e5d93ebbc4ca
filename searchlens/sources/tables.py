"""Batch readers for landed tables.

Each reader selects its fixed columns so that Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of one landed table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_topic_records(spark: SparkSession, tables_dir: str, name: str = "event_log") -> DataFrame:
    """Topic records landed as Parquet, in the Kafka source's column layout."""
    return _read(spark, table_path(tables_dir, name), schemas.TOPIC_RECORD)


def read_legacy_lines(spark: SparkSession, tables_dir: str, name: str = "legacy_event_lines") -> DataFrame:
    """JSON lines of the older web client, one row per landed line."""
    return _read(spark, table_path(tables_dir, name), schemas.LEGACY_LINE)


def read_shopper_profiles(spark: SparkSession, tables_dir: str, name: str = "shopper_profiles") -> DataFrame:
    """Change log of shopper accounts, one row per profile version."""
    return _read(spark, table_path(tables_dir, name), schemas.SHOPPER_PROFILE)


def read_ranker_releases(spark: SparkSession, tables_dir: str, name: str = "ranker_releases") -> DataFrame:
    """Application versions and the ranking model each one ships."""
    return _read(spark, table_path(tables_dir, name), schemas.RANKER_RELEASE)

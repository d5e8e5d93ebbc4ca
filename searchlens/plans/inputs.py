"""Decoded inputs shared by the jobs, built lazily from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.operators import attribution, decode, dimensions, metrics
from searchlens.session import use_utc, written
from searchlens.sources import tables


def envelopes(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    use_utc(spark)
    return decode.decode_envelopes(tables.read_topic_records(spark, tables_dir), keep=keep)


def decoded_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All typed events, decoded in one pass over the log and written to the shared folder.

    Jobs that need several event types read this table instead of parsing the log again.
    """
    env = envelopes(spark, tables_dir).where(F.col("eventType").isin(*schemas.EVENT_TYPES))
    return written(decode.parse_payloads(env, schemas.PAYLOAD.fieldNames(), keep=["eventType"]), "typed-events")


def of_type(events: DataFrame, event_type: str, fields) -> DataFrame:
    """The typed events of one type with that type's fields."""
    return events.where(F.col("eventType") == event_type).select(*fields)


def attributed(events: DataFrame) -> DataFrame:
    """Enriched results from a table of typed events."""
    return attribution.enrich_results(of_type(events, schemas.RESULT, schemas.RESULT_FIELDS), events)


def enriched_from(events: DataFrame) -> DataFrame:
    """Enriched results from a table of typed events, written once for jobs that read them several times."""
    return written(attributed(events), "enriched-results")


def flagged_from(events: DataFrame, *cols: str) -> DataFrame:
    """Distinct searches with ``successful`` from a table of typed events."""
    s = metrics.distinct_searches(of_type(events, schemas.SEARCH, schemas.SEARCH_FIELDS), *cols)
    return attribution.flag_successful_searches(s, events)


def searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_searches(envelopes(spark, tables_dir))


def results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_results(envelopes(spark, tables_dir))


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_interactions(envelopes(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.enrich_results(results(spark, tables_dir), interactions(spark, tables_dir))


def flagged_searches(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Distinct searches with a time, the requested columns and ``successful``."""
    s = metrics.distinct_searches(searches(spark, tables_dir), *cols)
    return attribution.flag_successful_searches(s, interactions(spark, tables_dir))


def country_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each shopper was in which country, written so that a busy shopper's events can be split over tasks."""
    use_utc(spark)
    return written(dimensions.country_intervals(tables.read_shopper_profiles(spark, tables_dir)), "country-intervals")


def legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_legacy_lines(spark, tables_dir)

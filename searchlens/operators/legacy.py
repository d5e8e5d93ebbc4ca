"""Flat JSON lines of the older web client: fields without a schema, or typed by inline type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from searchlens import schemas
from searchlens.functions.json import parse_object
from searchlens.functions.time import parse_event_time

JSON_FIELD_NAMES = ("type", "id", "searchId", "recordedAt")


def json_fields(lines: DataFrame, names: Iterable[str] = JSON_FIELD_NAMES) -> DataFrame:
    """Look up top-level fields of each line by exact name, as text.

    The line is read as map<string,string>: numbers come back as their text and
    nested objects or arrays as JSON text. ``time`` is recordedAt parsed.
    """
    m = parse_object(F.col("value"), MapType(StringType(), StringType())).alias("_m")
    lookups = [F.col("_m")[n].alias(n) for n in names]
    out = lines.select("source_file", "line_no", m).select("source_file", "line_no", *lookups)
    if "recordedAt" in names:
        out = out.withColumn("time", parse_event_time(F.col("recordedAt")))
    return out


def parse_flat_lines(lines: DataFrame, types: Iterable[str]) -> DataFrame:
    """Lines whose top-level type is one of ``types`` (exact), with all payload fields.

    Lines that are not objects, lack type or use the envelope format drop out.
    """
    f = lines.select("source_file", "line_no", parse_object(F.col("value"), schemas.FLAT_RECORD).alias("_f"))
    f = f.where(F.col("_f.type").isin(*types))
    cols = [F.col("_f.type").alias("eventType")]
    for field in schemas.PAYLOAD.fieldNames():
        c = F.col(f"_f.{field}")
        cols.append((parse_event_time(c) if field == "recordedAt" else c).alias(field))
    return f.select("source_file", "line_no", *cols)


def flat_events_of_type(lines: DataFrame, event_type: str = schemas.CLICK) -> DataFrame:
    """Typed flat events of one type: id, searchId, productId, recordedAt, userId."""
    return parse_flat_lines(lines, [event_type]).select(
        "source_file", "line_no", "id", "searchId", "productId", "recordedAt", "userId"
    )


def flat_event_counts(lines: DataFrame, length: str = "1 minute") -> DataFrame:
    """Legacy lines per window of their time and inline type (case kept; no type is one group)."""
    f = json_fields(lines, ("type", "recordedAt")).where(F.col("time").isNotNull())
    w = F.window("time", length)
    return f.groupBy(w.alias("w"), "type").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "type", "count"
    )

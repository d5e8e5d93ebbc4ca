"""Decoding topic records into envelopes and typed events, and back.

Every record's value is JSON text holding an envelope whose ``payload`` is JSON
text again. Parsing uses fixed schemas in PERMISSIVE mode, so an unreadable
record yields NULL fields instead of failing the job, and a field with the wrong
JSON type is NULL on its own while the other fields survive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens import schemas
from searchlens.functions.json import parse_object
from searchlens.functions.time import format_event_time, parse_event_time


def decode_envelopes(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """(key, value) records -> (key, eventType, payload, recordedAt).

    ``key`` comes from the JSON, not from the record; the record's own key,
    topic, partition, offset and timestamp are dropped unless named in ``keep``.
    ``recordedAt`` is parsed from its wire text, NULL when unreadable.
    """
    env = parse_object(F.col("value").cast("string"), schemas.ENVELOPE).alias("_env")
    return records.select(*keep, env).select(
        *keep,
        F.col("_env.key").alias("key"),
        F.col("_env.eventType").alias("eventType"),
        F.col("_env.payload").alias("payload"),
        parse_event_time(F.col("_env.recordedAt")).alias("recordedAt"),
    )


def _payload_columns(parsed: str, fields: Iterable[str]) -> list[Column]:
    out = []
    for name in fields:
        c = F.col(f"{parsed}.{name}")
        if name == "recordedAt":
            c = parse_event_time(c)
        out.append(c.alias(name))
    return out


def parse_payloads(envelopes: DataFrame, fields: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Parse every envelope's payload once, for the chosen fields of all event types.

    Fields an event type lacks come out NULL. The event time is the payload's
    own ``recordedAt``, not the envelope's.
    """
    keep, fields = list(keep), list(fields)
    schema = StructType([schemas.PAYLOAD[name] for name in fields])
    parsed = envelopes.select(*keep, parse_object(F.col("payload"), schema).alias("_p"))
    return parsed.select(*keep, *_payload_columns("_p", fields))


def events_of_type(envelopes: DataFrame, event_type: str, fields: Iterable[str]) -> DataFrame:
    """Envelopes of one type (exact, case-sensitive match), payload as columns.

    The type filter sits below the payload parse, so other types are never parsed.
    """
    return parse_payloads(envelopes.where(F.col("eventType") == event_type), fields)


def decode_searches(envelopes: DataFrame) -> DataFrame:
    """Typed ProductSearch events; ``results`` only when it is a JSON integer."""
    return events_of_type(envelopes, schemas.SEARCH, schemas.SEARCH_FIELDS)


def decode_results(envelopes: DataFrame) -> DataFrame:
    """Typed ProductResult events; ``rank`` only when it is a JSON integer."""
    return events_of_type(envelopes, schemas.RESULT, schemas.RESULT_FIELDS)


def decode_interactions(envelopes: DataFrame, types: Iterable[str] = schemas.INTERACTION_TYPES) -> DataFrame:
    """Typed view, click, cart and purchase events, with eventType copied from the envelope."""
    chosen = envelopes.where(F.col("eventType").isin(*types))
    return parse_payloads(chosen, schemas.INTERACTION_FIELDS, keep=["eventType"])


def own_fields_only(events: DataFrame) -> DataFrame:
    """Typed events of all types without fields that their type does not have."""
    fields = {schemas.SEARCH: schemas.SEARCH_FIELDS, schemas.RESULT: schemas.RESULT_FIELDS}
    fields |= dict.fromkeys(schemas.INTERACTION_TYPES, schemas.INTERACTION_FIELDS)

    def own(name: str) -> Column:
        return F.when(F.col("eventType").isin(*[t for t, names in fields.items() if name in names]), F.col(name)).alias(name)

    return events.select("eventType", *[own(name) for name in schemas.PAYLOAD.fieldNames()])


def zero_result_searches(searches: DataFrame) -> DataFrame:
    """Searches whose results equal 0; NULL results never pass."""
    return searches.where(F.col("results") == 0)


def flag_has_results(searches: DataFrame) -> DataFrame:
    """Adds hasResults = results <> 0 (NULL stays NULL)."""
    return searches.select("id", "results", "recordedAt", (F.col("results") != 0).alias("hasResults"))


def encode_events(events: DataFrame) -> DataFrame:
    """Typed events -> envelope records (key, eventType, value), the inverse of decoding.

    ``events`` carries eventType plus any payload columns. The payload holds the
    row's non-NULL fields (``to_json`` drops NULLs) and times are written as UTC
    text with a Z suffix. ``filters`` is JSON text already; it is spliced back in
    verbatim as an object, so decoding returns the very same text.
    """
    cols = [c for c in events.columns if c not in ("eventType", "filters")]
    payload_fields = [
        format_event_time(F.col(c)).alias(c) if c == "recordedAt" else F.col(c) for c in cols
    ]
    payload = F.to_json(F.struct(*payload_fields))
    if "filters" in events.columns:
        payload = F.when(
            F.col("filters").isNull(), payload
        ).otherwise(
            F.concat(
                F.expr("substring(_payload, 1, length(_payload) - 1)"),
                F.when(payload == "{}", F.lit("")).otherwise(F.lit(",")),
                F.lit('"filters":'),
                F.col("filters"),
                F.lit("}"),
            )
        )
        events = events.withColumn("_payload", F.to_json(F.struct(*payload_fields)))
    envelope = F.struct(
        F.col("id").alias("key"),
        F.col("eventType"),
        payload.alias("payload"),
        format_event_time(F.col("recordedAt")).alias("recordedAt"),
    )
    return events.select(
        F.col("id").alias("key"),
        F.col("eventType"),
        F.to_json(envelope).alias("value"),
    )


def to_records(df: DataFrame, key: Column) -> DataFrame:
    """Rows -> topic records: the chosen key as text, the whole row as JSON value."""
    return df.select(key.cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))

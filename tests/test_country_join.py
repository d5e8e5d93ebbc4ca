"""As-of country lookup on hand-built rows, guests and odd user ids included."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from searchlens.operators import dimensions
from searchlens.session import written


def _t(h: int) -> datetime:
    return datetime(2024, 1, 1, h, tzinfo=timezone.utc)


def test_guests_get_null_country_and_never_match(spark):
    events = spark.createDataFrame(
        [("e1", _t(1), "u1"), ("e2", _t(3), "u1"), ("e3", _t(2), None), ("e4", _t(2), None), ("e5", _t(0), "u1")],
        "id string, recordedAt timestamp, userId string",
    )
    # The guest rows' spread join key, as a profile id: a made-up user id that
    # must still not attach a country to a guest.
    hashable = [events[c] for c in events.columns]
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*hashable).cast("string"))
    fake_ids = [r.k for r in events.where(F.col("userId").isNull()).select(spread.alias("k")).collect()]
    intervals = spark.createDataFrame(
        [("u1", _t(1), _t(2), "DE"), ("u1", _t(2), None, "FR")]
        + [(k, _t(0), None, "XX") for k in fake_ids],
        "user_id string, valid_from timestamp, valid_to timestamp, country string",
    )
    got = {r.id: r.country for r in dimensions.with_country(events, intervals).collect()}
    assert got == {"e1": "DE", "e2": "FR", "e3": None, "e4": None, "e5": None}


def test_busy_shopper_is_split_over_tasks(spark):
    """One shopper behind nearly all events: the final plan deals that key to several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        user = F.when(F.col("id") % 50 > 0, "crawler").otherwise(F.concat(F.lit("u"), "id"))
        events = spark.range(0, 60_000, 1, 12).select("id", user.alias("userId"), F.timestamp_seconds("id").alias("recordedAt"))
        versions = [("crawler", " de", _t(0), _t(1)), ("u100", "fr", _t(0), _t(1))]
        profiles = spark.createDataFrame(versions, "user_id string, country string, signed_up_at timestamp, updated_at timestamp")
        out = dimensions.with_country(events, written(dimensions.country_intervals(profiles), "intervals"))
        assert len(out.collect()) == 60_000
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

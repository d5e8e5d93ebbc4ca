"""Builders of small topic tables for tests.

The events built here are made up for the tests; they follow the wire format of
the topic (an envelope whose payload is JSON text).
"""

from __future__ import annotations

import datetime as dt
import json

from searchlens import schemas

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> str:
    """Wire time text of BASE + seconds."""
    t = BASE + dt.timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def ts(seconds: float) -> dt.datetime:
    """BASE + seconds as a naive UTC datetime (how Spark returns it in a UTC session)."""
    return (BASE + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def envelope(event_type: str | None, payload: dict, when: str) -> str:
    env = {"key": payload.get("id"), "payload": json.dumps(payload), "recordedAt": when}
    if event_type is not None:
        env["eventType"] = event_type
    return json.dumps(env)


def topic_table(spark, values: list[str | None], arrival: list[float] | None = None):
    """A topic table holding the given record values in order (partition 0)."""
    rows = []
    for i, v in enumerate(values):
        t = BASE + dt.timedelta(seconds=(arrival[i] if arrival else i))
        rows.append((None, v.encode() if v is not None else None, "product-events", 0, i, t, 1))
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


# The small funnel: 4 searches, 6 results and 12 interactions with edge cases
# on window boundaries, the attribution horizon and repeated clicks.
SEARCHES = [("s1", 3, 5), ("s2", 0, 30), ("s3", 2, 59.999), ("s4", 1, 60)]
RESULTS = [
    ("r1", "s1", "pA", 1, 5), ("r2", "s1", "pB", 2, 5), ("r3", "s1", "pC", 3, 5),
    ("r4", "s3", "pB", 1, 59.999), ("r5", "s3", "pA", 2, 59.999), ("r6", "s4", "pC", 1, 60),
]
INTERACTIONS = [
    ("ProductView", "v1", "s1", "pA", 6), ("ProductView", "v2", "s1", "pB", 7),
    ("ProductView", "v3", "s3", "pB", 61), ("ProductView", "v4", "s3", "pA", 62),
    ("ProductView", "v5", "s4", "pC", 63),
    ("ProductClick", "c1", "s1", "pB", 10), ("ProductClick", "c2", "s1", "pB", 12),
    ("ProductClick", "c3", "s3", "pB", 119.999), ("ProductClick", "c4", "s4", "pC", 120.001),
    ("ProductClick", "c5", "s3", "pA", 70),
    ("ProductAddtoCart", "a1", "s1", "pB", 20), ("ProductPurchase", "b1", "s1", "pB", 40),
]


def small_funnel_values() -> list[str]:
    out = []
    for sid, n, t in SEARCHES:
        out.append(envelope("ProductSearch", {"id": sid, "results": n, "recordedAt": at(t)}, at(t)))
    for rid, sid, pid, rank, t in RESULTS:
        p = {"id": rid, "searchId": sid, "productId": pid, "rank": rank, "recordedAt": at(t)}
        out.append(envelope("ProductResult", p, at(t)))
    for et, iid, sid, pid, t in INTERACTIONS:
        p = {"id": iid, "searchId": sid, "productId": pid, "recordedAt": at(t)}
        out.append(envelope(et, p, at(t)))
    return out

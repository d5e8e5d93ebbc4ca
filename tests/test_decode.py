"""Decoding never fails on bad input and keeps readable fields; encoding round-trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.operators import decode, legacy, metrics, quality
from searchlens.plans import batch
from searchlens.sources.tables import read_topic_records
from tests.events import at, envelope, topic_table, ts


def _search(payload: dict, when: str | None = None) -> str:
    return envelope("ProductSearch", payload, when or payload.get("recordedAt", at(0)))


def test_bad_values_give_null_rows(spark):
    values = ["not json", "", None, '{"key":"k1","eventType":"ProductSearch"', '[{"key":"k2"}]', "﻿" + _search({"id": "s"})]
    env = decode.decode_envelopes(topic_table(spark, values)).collect()
    assert len(env) == len(values)
    assert all(r.key is None and r.eventType is None and r.payload is None and r.recordedAt is None for r in env)


def test_results_only_as_json_integer(spark):
    payloads = [
        {"id": "a", "results": 0, "recordedAt": at(1)},
        {"id": "b", "results": "0", "recordedAt": at(1)},
        {"id": "c", "results": 0.0, "recordedAt": at(1)},
        {"id": "d", "Results": 0, "recordedAt": at(1)},
        {"id": "e", "results": 3, "recordedAt": at(1), "debug": {"x": 1}},
    ]
    s = decode.decode_searches(decode.decode_envelopes(topic_table(spark, [_search(p) for p in payloads])))
    got = {r.id: (r.results, r.recordedAt) for r in s.collect()}
    assert got == {"a": (0, ts(1)), "b": (None, ts(1)), "c": (None, ts(1)), "d": (None, ts(1)), "e": (3, ts(1))}
    zero = {r.id for r in decode.zero_result_searches(s).collect()}
    assert zero == {"a"}
    flags = {r.id: r.hasResults for r in decode.flag_has_results(s).collect()}
    assert flags == {"a": False, "b": None, "c": None, "d": None, "e": True}


def test_event_times(spark):
    texts = ["2023-12-31T19:00:30.000-05:00", "x", "", "1704067230000", "2024-02-30T00:00:00.000Z",
             "2024-01-01T00:00:30.12Z", "2024-01-01T05:30:30.000+05:30"]
    values = [_search({"id": f"s{i}", "results": 1, "recordedAt": t}, t) for i, t in enumerate(texts)]
    env = decode.decode_envelopes(topic_table(spark, values)).collect()
    assert [r.recordedAt for r in env] == [ts(30), None, None, None, None, None, ts(30)]


def test_missing_event_type_is_a_null_group(spark):
    values = [envelope(None, {"id": "n1"}, at(5)), envelope("productview", {"id": "n2"}, at(6)),
              envelope("ProductView", {"id": "n3"}, at(7))]
    counts = metrics.event_counts(decode.decode_envelopes(topic_table(spark, values))).collect()
    assert sorted((r.eventType or "", r["count"]) for r in counts) == [("", 1), ("ProductView", 1), ("productview", 1)]


def test_filters_kept_as_json_text(spark):
    filters = {"category": "print", "priceMax": 58, "colors": ["red", "gold"], "inStock": True}
    s = decode.decode_searches(decode.decode_envelopes(topic_table(
        spark, [_search({"id": "f", "results": 2, "recordedAt": at(3), "query": " Red\tPoster ", "filters": filters})]
    ))).first()
    assert json.loads(s.filters) == filters
    assert s.query == " Red\tPoster "


def test_encode_round_trip(spark):
    filters = {"b": [1, 2], "a": {"nested": "x"}}
    values = [
        _search({"id": "s1", "results": 2, "recordedAt": at(1), "userId": "u1", "query": 'quote " and \\ slash',
                 "filters": filters}),
        envelope("ProductResult", {"id": "r1", "searchId": "s1", "productId": "p", "rank": 1, "recordedAt": at(2)}, at(2)),
        envelope("ProductClick", {"id": "c1", "searchId": "s1", "productId": "p", "recordedAt": at(3), "userId": None}, at(3)),
    ]
    env = decode.decode_envelopes(topic_table(spark, values))
    parts = [
        decode.decode_searches(env).withColumn("eventType", F.lit(schemas.SEARCH)),
        decode.decode_results(env).withColumn("eventType", F.lit(schemas.RESULT)),
        decode.decode_interactions(env),
    ]
    for typed, decoder in zip(parts, [decode.decode_searches, decode.decode_results, decode.decode_interactions]):
        encoded = decode.encode_events(typed)
        records = encoded.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        back = decoder(decode.decode_envelopes(records))
        cols = [c for c in back.columns]
        assert sorted(back.collect()) == sorted(typed.select(cols).collect())


def test_quarantine_reasons(spark):
    values = [
        "not json",
        json.dumps({"key": "k", "payload": "{}", "recordedAt": at(1)}),
        envelope("productview", {"id": "v"}, at(1)),
        envelope("ProductView", {"id": "v2", "searchId": "s", "productId": "p", "recordedAt": "x"}, "x"),
        envelope("ProductSearch", {"id": "s9", "results": "3", "recordedAt": at(1)}, at(1)),
        json.dumps({"key": "other", "eventType": "ProductView", "recordedAt": at(1),
                    "payload": json.dumps({"id": "v3", "searchId": "s", "productId": "p", "recordedAt": at(1)})}),
        envelope("ProductView", {"id": "v4", "searchId": "s", "recordedAt": at(1)}, at(1)),
        envelope("ProductResult", {"id": "r", "searchId": "s", "productId": "p", "rank": 2, "recordedAt": at(1)}, at(1)),
    ]
    passed, failed = quality.quarantine_bad_records(topic_table(spark, values))
    reasons = {r.offset: r.reason for r in failed.collect()}
    assert reasons == {0: "unreadable", 1: "no_event_type", 2: "unknown_event_type", 3: "bad_time",
                       4: "bad_payload", 5: "bad_payload", 6: "bad_payload"}
    assert [r.offset for r in passed.collect()] == [7]


def test_legacy_lines(spark):
    lines = [
        json.dumps({"type": "ProductClick", "id": "c1", "searchId": "s", "productId": "p", "recordedAt": at(1), "ua": "x" * 500}),
        json.dumps({"type": "productclick", "id": "c2", "recordedAt": at(1)}),
        "",
        "   ",
        '{"type": "ProductClick", "id": "c3"',
        "﻿" + json.dumps({"type": "ProductClick", "id": "c4", "recordedAt": at(1)}),
        envelope("ProductClick", {"id": "c5"}, at(1)),
        json.dumps({"type": "ProductClick", "id": "c1", "searchId": "s", "productId": "p", "recordedAt": at(1), "ua": "x" * 500}),
        json.dumps({"type": "ProductSearch", "id": 7, "searchId": {"a": 1}, "recordedAt": "bad"}),
    ]
    df = spark.createDataFrame([(v, "legacy/dt=2024-01-01/web-000-00000.json", i + 1) for i, v in enumerate(lines)],
                               schemas.LEGACY_LINE)
    fields = {r.line_no: (r.type, r.id, r.searchId, r.time) for r in legacy.json_fields(df).collect()}
    assert fields[1] == ("ProductClick", "c1", "s", ts(1))
    assert fields[3] == (None, None, None, None) and fields[6] == (None, None, None, None)
    assert fields[9] == ("ProductSearch", "7", '{"a":1}', None)
    clicks = [r.line_no for r in legacy.flat_events_of_type(df).collect()]
    assert sorted(clicks) == [1, 8]
    _, failed = quality.quarantine_legacy_lines(df)
    assert {r.line_no: r.reason for r in failed.collect()} == {
        2: "unknown_type", 3: "blank", 4: "blank", 5: "unreadable", 6: "unreadable", 7: "no_type", 8: "repeated",
        9: "bad_time",
    }


def test_only_one_complete_json_object_decodes(spark):
    from searchlens.functions.json import is_json_object

    # Deliberately broken JSON, made up for the test.
    good = '{"key": "a", "eventType": "ProductClick", "payload": "{}"}'
    bad = [good + " trailing", good + good, good + "," + good, good + "] x", good.replace('"', "'"), "[" + good + "]", good[:-1], "", None]
    df = spark.createDataFrame([(x,) for x in [good, good + " \n", *bad]], "value string")
    assert [r[0] for r in df.select(is_json_object(df.value)).collect()] == [True, True] + [False] * len(bad)
    keys = [r.key for r in decode.decode_envelopes(df).collect()]
    assert keys == ["a", "a"] + [None] * len(bad)


def test_text_that_closes_the_list_around_it_is_no_object(spark):
    """Made-up record values that hold a complete object and go on after it."""
    bad = ['{"key":"k"}]}', '{"key":"k"}],[{}', '{"key":"k"}}', '{"key":"k"},{"_end":1}]}', '{"key":"k"}]', '{"key":"k"},{}', '[{"key":"k"}]']
    good = ['{"key":"k"}', ' {"key":"k","_end":1}\n']
    env = decode.decode_envelopes(topic_table(spark, bad + good), keep=["offset"]).orderBy("offset").collect()
    assert [r.key for r in env] == [None] * len(bad) + ["k"] * len(good)
    reasons = {r.offset: r.reason for r in quality.record_checks(topic_table(spark, bad + good)).collect()}
    assert [reasons[i] for i in range(len(bad))] == ["unreadable"] * len(bad)


def test_each_record_is_parsed_once(spark, sf0001):
    """One parse of the envelope and one of the payload, with filters on decoded fields above both."""
    _, failed = quality.quarantine_bad_records(read_topic_records(spark, sf0001))
    for df in (batch.zero_result_searches(spark, sf0001), failed):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2

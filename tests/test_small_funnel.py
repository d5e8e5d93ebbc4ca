"""Known answers on the small funnel: attribution edges, rates and nDCG."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from searchlens.operators import attribution, decode, metrics
from tests.events import small_funnel_values, topic_table, ts


@pytest.fixture(scope="module")
def parts(spark):
    env = decode.decode_envelopes(topic_table(spark, small_funnel_values()))
    searches = decode.decode_searches(env)
    results = decode.decode_results(env)
    inter = decode.decode_interactions(env)
    enriched = attribution.enrich_results(results, inter).cache()
    return env, searches, results, inter, enriched


def test_event_counts_per_minute(parts):
    env = parts[0]
    got = {(r.window_start, r.eventType): r["count"] for r in metrics.event_counts(env).collect()}
    assert got == {
        (ts(0), "ProductSearch"): 3, (ts(0), "ProductResult"): 5, (ts(0), "ProductView"): 2,
        (ts(0), "ProductClick"): 2, (ts(0), "ProductAddtoCart"): 1, (ts(0), "ProductPurchase"): 1,
        (ts(60), "ProductSearch"): 1, (ts(60), "ProductResult"): 1, (ts(60), "ProductView"): 3,
        (ts(60), "ProductClick"): 2, (ts(120), "ProductClick"): 1,
    }


def test_zero_result_counts(parts):
    z = metrics.zero_result_counts(decode.zero_result_searches(parts[1]))
    assert [(r.window_start, r["count"]) for r in z.collect()] == [(ts(0), 1)]


def test_enrichment_flags(parts):
    rows = {r.id: r for r in parts[4].collect()}
    assert len(rows) == 6
    assert {k for k, r in rows.items() if r.isViewed} == {"r1", "r2", "r4", "r5", "r6"}
    assert {k for k, r in rows.items() if r.isClicked} == {"r2", "r4", "r5"}
    assert {k for k, r in rows.items() if r.isAddedToCart} == {"r2"}
    assert {k for k, r in rows.items() if r.isPurchased} == {"r2"}


def test_attribute_clicks_matches_enrichment(parts):
    _, _, results, inter, enriched = parts
    clicks = attribution.attribute_clicks(results, inter)
    assert sorted(clicks.collect()) == sorted(enriched.select(clicks.columns).collect())


def test_first_click_per_result(parts):
    got = {(r.searchId, r.productId): (r.firstAt, r.events) for r in attribution.first_event_per_result(parts[3]).collect()}
    assert got == {
        ("s1", "pB"): (ts(10), 2), ("s3", "pA"): (ts(70), 1),
        ("s3", "pB"): (ts(119.999), 1), ("s4", "pC"): (ts(120.001), 1),
    }


def test_rates_per_minute(parts):
    _, searches, _, inter, enriched = parts
    zr = {r.window_start: (r.zeroResultSearches, r.searches) for r in metrics.zero_result_rate(searches, "1 minute").collect()}
    assert zr == {ts(0): (1, 3), ts(60): (0, 1)}
    ctr = {r.window_start: (r.clicked, r.viewed) for r in metrics.click_through_rate(enriched, "1 minute").collect()}
    assert ctr == {ts(0): (3, 4), ts(60): (0, 1)}
    flagged = attribution.flag_successful_searches(metrics.distinct_searches(searches), inter)
    sr = {r.window_start: (r.successful, r.searches) for r in metrics.success_rate(flagged, "1 minute").collect()}
    assert sr == {ts(0): (1, 3), ts(60): (0, 1)}


@pytest.mark.parametrize(
    "mode,per_search,minute0",
    [("click", {"s1": 0.630930, "s3": 1.0, "s4": None}, 0.815465),
     ("ctr", {"s1": 0.859719, "s3": 1.0, "s4": None}, 0.929859)],
)
def test_ndcg(parts, mode, per_search, minute0):
    enriched = parts[4]
    per = {r.searchId: r.ndcg for r in metrics.ndcg_searches(enriched, mode, "1 minute").collect()}
    assert {k: (None if v is None else round(v, 6)) for k, v in per.items()} == per_search
    mean = {r.window_start: r.ndcg for r in metrics.ndcg(enriched, mode, "1 minute").collect()}
    assert round(mean[ts(0)], 6) == minute0
    assert mean[ts(60)] is None


def test_unattributed_reasons(parts):
    _, _, _, inter, enriched = parts
    got = {r.id: r.reason for r in attribution.unattributed_interactions(inter, enriched).collect()}
    # c4 is 1 ms past the horizon of r6; v5 is within it.
    assert got == {"c4": "late"}


def test_flags_survive_repartitioning(parts):
    _, _, results, inter, enriched = parts
    again = attribution.enrich_results(results.repartition(3), inter.repartition(5))
    assert sorted(again.collect()) == sorted(enriched.collect())


def test_ctr_is_a_share(parts):
    out = metrics.click_through_rate(parts[4], "1 minute").where(F.col("ctr").isNotNull())
    assert all(0.0 <= r.ctr <= 1.0 for r in out.collect())


def test_search_funnel_counts_with_unreadable_results(spark):
    from tests.events import at, envelope

    values = [
        envelope("ProductSearch", {"id": "q1", "results": "2", "recordedAt": at(1)}, at(1)),
        envelope("ProductResult", {"id": "x1", "searchId": "q1", "productId": "p", "rank": 1, "recordedAt": at(2)}, at(2)),
        envelope("ProductPurchase", {"id": "b", "searchId": "q1", "productId": "p", "recordedAt": at(30)}, at(30)),
        envelope("ProductSearch", {"id": "q2", "results": 1, "recordedAt": "x"}, "x"),
    ]
    env = decode.decode_envelopes(topic_table(spark, values))
    s = decode.decode_searches(env)
    inter = decode.decode_interactions(env)
    enriched = attribution.enrich_results(decode.decode_results(env), inter)
    flagged = attribution.flag_successful_searches(metrics.distinct_searches(s, "results"), inter)
    got = {r.id: (r.results, r.resultEvents, r.purchased, r.successful)
           for r in metrics.search_funnel_counts(s, enriched, flagged).collect()}
    assert got == {"q1": (None, 1, 1, True), "q2": (1, 0, 0, False)}


def test_many_copies_of_one_result(spark):
    from tests.events import at, envelope

    # One result delivered 300 times and clicked 300 times, plus a clean one.
    result = envelope("ProductResult", {"id": "hot", "searchId": "s", "productId": "p", "rank": 1, "recordedAt": at(0)}, at(0))
    other = envelope("ProductResult", {"id": "cold", "searchId": "s", "productId": "q", "rank": 2, "recordedAt": at(0)}, at(0))
    clicks = [envelope("ProductClick", {"id": f"c{i}", "searchId": "s", "productId": "p", "recordedAt": at(1 + i / 10)},
                       at(1 + i / 10)) for i in range(300)]
    env = decode.decode_envelopes(topic_table(spark, [result] * 300 + [other] + clicks))
    enriched = attribution.enrich_results(decode.decode_results(env), decode.decode_interactions(env))
    rows = {r.id: (r.isClicked, r.isViewed) for r in enriched.collect()}
    assert rows == {"hot": (True, False), "cold": (False, False)}
    first = {r.searchId + r.productId: r.events for r in attribution.first_event_per_result(decode.decode_interactions(env)).collect()}
    assert first == {"sp": 300}

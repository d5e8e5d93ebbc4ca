"""Laws between jobs and brute-force checks of the breakdowns at sf0.01."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from searchlens.plans import batch, modeling, serving
from searchlens.session import new_work_dir
from searchlens.sources import tables


@pytest.fixture(scope="module")
def frames(spark, sf001):
    searches = batch.decode_searches(spark, sf001).toPandas()
    enriched = batch.enrich_results(spark, sf001).toPandas()
    return {"searches": searches, "enriched": enriched}


def _distinct_searches(frames):
    s = frames["searches"]
    s = s[s["id"].notna() & s["recordedAt"].notna()]
    return s.drop_duplicates(subset=["id", "results", "recordedAt", "userId", "pageType", "appVersion", "query"])


def _norm_query(q):
    if q is None or (isinstance(q, float) and math.isnan(q)):
        return None
    q = re.sub(r"[ \t\r\n]+", " ", q).strip(" ").lower()
    return q or None


def test_rollup_top_level_equals_daily_rates(spark, sf001):
    roll = batch.rollup_metrics(spark, sf001).where("level = 3").toPandas().set_index("window_start")
    zr = batch.zero_result_rate(spark, sf001).toPandas().set_index("window_start")
    ctr = batch.click_through_rate(spark, sf001).toPandas().set_index("window_start")
    sr = batch.success_rate(spark, sf001).toPandas().set_index("window_start")
    nd = batch.ndcg_click(spark, sf001).toPandas().set_index("window_start")
    for day, row in roll.iterrows():
        if day in zr.index:
            assert row.knownSearches == zr.loc[day, "searches"]
            assert row.zeroResultSearches == zr.loc[day, "zeroResultSearches"]
        if day in ctr.index:
            assert (row.viewed, row.clicked) == (ctr.loc[day, "viewed"], ctr.loc[day, "clicked"])
        if day in sr.index:
            assert (row.searches, row.successful) == (sr.loc[day, "searches"], sr.loc[day, "successful"])
        if day in nd.index:
            assert row.scored == nd.loc[day, "scored"]
            if row.scored:
                assert abs(row.ndcg - nd.loc[day, "ndcg"]) < 1e-9
    assert set(zr.index) <= set(roll.index)


def test_levels_of_rollup(spark, sf001):
    roll = batch.rollup_metrics(spark, sf001).toPandas()
    for level, nulls in [(1, ["appVersion"]), (2, ["country", "appVersion"]), (3, ["pageType", "country", "appVersion"])]:
        part = roll[roll["level"] == level]
        assert part[nulls].isna().all().all()
    lvl0 = roll[roll["level"] == 0].groupby("window_start")["searches"].sum()
    lvl3 = roll[roll["level"] == 3].set_index("window_start")["searches"]
    assert (lvl0.sort_index() == lvl3.sort_index()).all()


def test_served_table_equals_rollup_and_rerun_replaces(spark, sf001):
    work = new_work_dir(spark, "test-serve")
    args = (tables.read_topic_records(spark, sf001), tables.read_shopper_profiles(spark, sf001),
            f"{work}/metrics", f"{work}/quarantine", work)
    serving.run_search_metrics(spark, *args)
    served = serving.run_search_metrics(spark, *args).toPandas()
    roll = batch.rollup_metrics(spark, sf001).toPandas()
    assert len(served) == len(roll)
    key = ["window_start", "level", "pageType", "country", "appVersion"]
    merged = served.merge(roll, on=key, how="inner", suffixes=("", "_r"))
    assert len(merged) == len(roll)
    for c in ("knownSearches", "viewed", "clicked", "searches", "successful", "scored"):
        assert (merged[c] == merged[f"{c}_r"]).all()


def test_enrichment_row_count(frames):
    e = frames["enriched"]
    assert len(e) == e["id"].nunique()


def test_event_counts_sum(spark, sf001):
    env = batch.decode_envelopes(spark, sf001).toPandas()
    counts = batch.event_counts(spark, sf001).toPandas()
    assert counts["count"].sum() == env["recordedAt"].notna().sum()


def test_dedupe_law(spark, sf001):
    d = batch.decode_envelopes(spark, sf001).toPandas()
    dd = serving.dedupe_events(spark, sf001).toPandas()
    assert dd["deliveries"].sum() + d["key"].isna().sum() == len(d)
    assert dd["key"].is_unique


def test_expand_and_sample_funnel(spark, sf001, frames):
    s = _distinct_searches(frames)
    expanded = batch.expand_results(spark, sf001)
    assert expanded.count() == int(s.loc[s["results"] > 0, "results"].sum())
    sample = batch.sample_funnel(spark, sf001).toPandas()
    again = batch.sample_funnel(spark, sf001).toPandas()
    assert sorted(map(tuple, sample.values.tolist())) == sorted(map(tuple, again.values.tolist()))
    n = expanded.count()
    for etype, p in [("ProductView", 0.7), ("ProductClick", 0.3), ("ProductPurchase", 0.1)]:
        k = int((sample["eventType"] == etype).sum())
        assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))
        n = k
    assert sample["id"].is_unique


def test_top_zero_result_queries_brute_force(spark, sf001, frames):
    s = _distinct_searches(frames).copy()
    s["q"] = s["query"].map(_norm_query)
    s = s[s["q"].notna()]
    s["date"] = s["recordedAt"].dt.date
    g = s.groupby(["date", "q"]).agg(zero=("results", lambda r: int((r == 0).sum())), searches=("id", "size")).reset_index()
    g = g[g["zero"] > 0].sort_values(["date", "zero", "q"], ascending=[True, False, True])
    want = g.groupby("date").head(10)
    got = batch.top_zero_result_queries(spark, sf001).toPandas().sort_values(["date", "rank"])
    assert list(zip(got["query"], got["zeroResultSearches"], got["searches"])) == list(zip(want["q"], want["zero"], want["searches"]))


def test_top_searching_users_brute_force(spark, sf001, frames):
    s = _distinct_searches(frames)
    per = s[s["userId"].notna()].groupby("userId").size().reset_index(name="n")
    per = per.sort_values(["n", "userId"], ascending=[False, True]).head(10)
    got = batch.top_searching_users(spark, sf001).toPandas().sort_values("rank")
    assert list(got["userId"]) == list(per["userId"])
    assert abs(got["share"].iloc[0] - per["n"].iloc[0] / len(s)) < 1e-12


def test_query_performance_brute_force(spark, sf001, frames):
    s = _distinct_searches(frames).copy()
    s["q"] = s["query"].map(_norm_query)
    got = batch.query_performance(spark, sf001).toPandas().set_index("query")
    want = s[s["q"].notna()].groupby("q").agg(searches=("id", "size"), known=("results", "count"),
                                               zero=("results", lambda r: int((r == 0).sum())))
    assert len(got) == len(want)
    assert (got.loc[want.index, "searches"] == want["searches"]).all()
    assert (got.loc[want.index, "knownSearches"] == want["known"]).all()
    assert (got.loc[want.index, "zeroResultSearches"] == want["zero"]).all()


def test_searches_with_country_brute_force(spark, sf001, frames):
    prof = tables.read_shopper_profiles(spark, sf001).toPandas().drop_duplicates()
    prof["clean"] = prof["country"].map(lambda c: (c.strip().upper() or None) if isinstance(c, str) else None)
    got = batch.searches_with_country(spark, sf001).toPandas().set_index("id")
    s = _distinct_searches(frames)
    by_user = {u: g for u, g in prof.groupby("user_id")}
    for _, row in s.sample(n=min(300, len(s)), random_state=1).iterrows():
        want = None
        g = by_user.get(row["userId"])
        if g is not None:
            g = g[g["updated_at"] <= row["recordedAt"]]
            if len(g):
                top = g[g["updated_at"] == g["updated_at"].max()].copy()
                top["has"] = top["clean"].notna()
                top = top.sort_values(["has", "clean", "signed_up_at"], ascending=[False, False, False], na_position="last")
                want = top["clean"].iloc[0]
        assert got.loc[row["id"], "country"] == want or (want is None and got.loc[row["id"], "country"] is None)


def test_current_profiles_rerun_changes_nothing(spark, sf001):
    work = new_work_dir(spark, "test-profiles")
    changes = tables.read_shopper_profiles(spark, sf001)
    first = sorted(map(tuple, serving.merge_profiles(spark, changes, f"{work}/p").toPandas().astype(str).values.tolist()))
    second = sorted(map(tuple, serving.merge_profiles(spark, changes, f"{work}/p").toPandas().astype(str).values.tolist()))
    assert first == second
    raw = changes.toPandas().drop_duplicates()
    cur = pd.DataFrame(serving.merge_profiles(spark, changes, f"{work}/p").toPandas())
    assert cur["user_id"].is_unique and cur["versions"].sum() == len(raw)


def test_time_to_first_click_brute_force(spark, sf001):
    from searchlens.plans import inputs
    from searchlens.operators import attribution
    d = attribution.first_click_delays(inputs.results(spark, sf001), inputs.interactions(spark, sf001)).toPandas()
    d["date"] = d["recordedAt"].dt.date
    got = batch.time_to_first_click_stats(spark, sf001).toPandas().set_index("date")
    for day, g in d.groupby("date"):
        v = sorted(g["delaySeconds"])
        n = len(v)
        assert got.loc[day, "clickedResults"] == n
        assert got.loc[day, "medianSeconds"] == v[math.ceil(n * 0.5) - 1]
        assert got.loc[day, "p90Seconds"] == v[math.ceil(n * 0.9) - 1]
        assert 0 <= got.loc[day, "maxSeconds"] <= 60


def test_approximations_within_allowance(spark, sf001, frames):
    s = _distinct_searches(frames).copy()
    s["date"] = s["recordedAt"].dt.date
    exact = s.groupby("date")["userId"].nunique()
    approx = batch.approx_distinct_searchers_daily(spark, sf001).toPandas().set_index("date")["searchers"]
    assert ((approx - exact).abs() <= 0.05 * exact).all()
    s["q"] = s["query"].map(_norm_query)
    sq = s[s["q"].notna()]
    exact_q = sq.groupby("date")["q"].nunique()
    approx_q = batch.approx_distinct_queries_daily(spark, sf001).toPandas().set_index("date")["queries"]
    assert ((approx_q - exact_q).abs() <= 0.05 * exact_q).all()
    top = batch.approx_top_queries(spark, sf001).toPandas()
    counts = sq.groupby(["date", "q"]).size()
    totals = sq.groupby("date").size()
    heavy = {(d, q) for (d, q), n in counts.items() if n >= 0.01 * totals[d]}
    out = set(zip(top["date"], top["query"]))
    assert heavy <= out
    assert all(counts[(d, q)] >= 0.009 * totals[d] for d, q in out)


def test_lag_quantiles_rank_error(spark, sf001):
    from searchlens.operators import quality
    from searchlens.plans import inputs

    d = quality.ingestion_delays(inputs.envelopes(spark, sf001, keep=["timestamp"])).toPandas()
    q = batch.approx_ingestion_lag_quantiles(spark, sf001).toPandas().set_index("date")
    for day, g in d.groupby("date"):
        v = g["delaySeconds"]
        n = len(v)
        for f, col in [(0.5, "p50Seconds"), (0.9, "p90Seconds"), (0.99, "p99Seconds")]:
            x = q.loc[day, col]
            assert (v <= x).sum() >= (f - 0.01) * n and (v < x).sum() <= (f + 0.01) * n


def test_smoothed_ctr_is_a_likelihood_maximum(spark, sf001):
    out = modeling.smoothed_product_ctr(spark, sf001).toPandas()
    a, b = out["alpha"].iloc[0], out["beta"].iloc[0]
    assert out["alpha"].nunique() == 1 and a > 0 and b > 0
    rows = list(zip(out["viewed"], out["clicked"]))

    def ll(x, y):
        return sum(math.lgamma(c + x) + math.lgamma(v - c + y) - math.lgamma(v + x + y)
                   - math.lgamma(x) - math.lgamma(y) + math.lgamma(x + y) for v, c in rows)

    base = ll(a, b)
    for fa, fb in [(1.02, 1), (0.98, 1), (1, 1.02), (1, 0.98), (1.05, 1.05), (0.95, 0.95)]:
        assert ll(a * fa, b * fb) <= base + 1e-6
    assert ((out["smoothedCtr"] - (out["clicked"] + a) / (out["viewed"] + a + b)).abs() < 1e-12).all()


def test_click_model_beats_rank(spark, sf001, frames):
    p = modeling.click_probability_model(spark, sf001).toPandas()
    e = frames["enriched"]
    j = p.merge(e, on="id")
    assert len(j) == len(p) and p["id"].is_unique
    assert j["probability"].between(0, 1).all()
    assert (j["recordedAt"] >= pd.Timestamp("2026-03-13")).all()
    y = j["isClicked"].astype(int)

    def auc(score):
        r = pd.Series(score).rank(method="average").to_numpy()
        pos = y.to_numpy() == 1
        npos, nneg = pos.sum(), (~pos).sum()
        return (r[pos].sum() - npos * (npos + 1) / 2) / (npos * nneg)

    assert auc(j["probability"].to_numpy()) >= auc(-j["rank"].to_numpy()) - 0.01
    assert abs(j["probability"].mean() - y.mean()) <= 0.02


def test_position_bias_starts_at_one(spark, sf001):
    out = modeling.position_bias_estimation(spark, sf001).toPandas().sort_values("rank")
    assert out["relativeExamination"].iloc[0] == 1.0
    assert (out["relativeExamination"].dropna() > 0).all()


def test_ranker_significance(spark, sf001):
    comp = batch.ranker_comparison(spark, sf001).toPandas()
    ctr = batch.click_through_rate(spark, sf001).toPandas()
    assert comp["viewed"].sum() == ctr["viewed"].sum()
    sig = batch.ranker_ctr_significance(spark, sf001).toPandas()
    for _, r in sig.iterrows():
        assert r.rankerA < r.rankerB
        if r.z is not None and not math.isnan(r.z):
            assert abs(r.pValue - math.erfc(abs(r.z) / math.sqrt(2))) < 1e-12


def test_encode_round_trip_whole_table(spark, sf001):
    from pyspark.sql import functions as F

    from searchlens.operators import decode

    enc = batch.encode_events(spark, sf001)
    assert enc.select("key").distinct().count() == enc.count()
    records = enc.select(F.col("value").cast("binary").alias("value"))
    env = decode.decode_envelopes(records)
    for decoder, original in [
        (decode.decode_searches, batch.decode_searches(spark, sf001)),
        (decode.decode_results, batch.decode_results(spark, sf001)),
        (decode.decode_interactions, batch.decode_interactions(spark, sf001)),
    ]:
        want = original.where("id is not null and recordedAt is not null").distinct()
        got = decoder(env)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_archive_reads_back_archived_rows(spark, sf001):
    archived = serving.archive_events(spark, sf001)
    env = batch.decode_envelopes(spark, sf001).where("eventType is not null and recordedAt is not null")
    assert archived.count() == env.count()
    assert archived.drop("date").exceptAll(env).count() == 0


def test_unified_events_one_row_per_source_and_id(spark, sf001):
    u = serving.unify_event_sources(spark, sf001).toPandas()
    assert not u.duplicated(["source", "id"]).any()
    assert u["recordedAt"].notna().all() and u["id"].notna().all()
    assert set(u["source"]) == {"topic", "legacy"}
    assert set(u.loc[u["source"] == "legacy", "eventType"]) <= {
        "ProductSearch", "ProductResult", "ProductView", "ProductClick", "ProductPurchase"}


def test_archive_rewrite_replaces_dates(spark, sf0001):
    from searchlens.plans import inputs

    work = new_work_dir(spark, "test-archive")
    env = inputs.envelopes(spark, sf0001)
    serving.write_archive(env, f"{work}/a", f"{work}/q")
    first = serving.read_archive(spark, f"{work}/a").count()
    serving.write_archive(env, f"{work}/a", f"{work}/q")
    assert serving.read_archive(spark, f"{work}/a").count() == first

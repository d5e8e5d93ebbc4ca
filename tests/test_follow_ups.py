"""Visits, follow-up searches, late counts and alerts on small logs made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from searchlens.operators import alerts, backtest, journeys, late, modeling, ranges, related, visits
from searchlens.plans import batch, inputs, serving
from searchlens.session import new_work_dir
from tests.events import BASE, ts
from tests.frames import spark_rows


@pytest.fixture(scope="module")
def steps(spark):
    """Times of a few shoppers, one of whom is behind most of the rows."""
    rng = random.Random(4)
    rows = [("crawler" if rng.random() < 0.7 else f"u{rng.randrange(5)}", rng.randrange(4 * 86400)) for _ in range(3000)]
    return rows, spark.createDataFrame([(u, BASE + timedelta(seconds=t)) for u, t in rows], "userId string, recordedAt timestamp")


def test_rows_before_and_after_equal_one_long_order(steps):
    rows, df = steps
    ranged = ranges.in_ranges(df.distinct(), length="3 hours")
    t = F.col("recordedAt")
    got = ranges.latest_before(ranged, "before", t, ["userId"], ["recordedAt"])
    got = ranges.next_after(got, "after", t, ["userId"], ["recordedAt"])
    want = []
    for user in {u for u, _ in rows}:
        times = sorted({x for u, x in rows if u == user})
        want += zip([user] * len(times), map(ts, times), [None, *map(ts, times[:-1])], [*map(ts, times[1:]), None])
    assert {tuple(r) for r in got.select("userId", "recordedAt", "before", "after").collect()} == set(want)


def test_busiest_shopper_is_spread_over_ranges(steps):
    rows, df = steps
    largest = ranges.in_ranges(df).groupBy("userId", ranges.RANGE).count().agg(F.max("count")).first()[0]
    assert largest < sum(u == "crawler" for u, _ in rows) / 8


def test_sessions_hold_every_search(spark, sf0001):
    searches = inputs.searches(spark, sf0001).where("id IS NOT NULL AND recordedAt IS NOT NULL AND userId IS NOT NULL").distinct()
    assert batch.search_sessions(spark, sf0001).agg(F.sum("searches")).first()[0] == searches.count()


def test_pause_of_exactly_half_an_hour_keeps_the_session(spark):
    times = [0, 1800, 3600.001 + 1800, 90_000]
    rows = [("ProductSearch", str(i), ts(t), "u", 0, " A  b" if i else "a B") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "eventType string, id string, recordedAt timestamp, userId string, results int, query string")
    got = visits.search_sessions(df).orderBy("sessionStart").select("sessionStart", "searches", "queries").collect()
    assert [tuple(r) for r in got] == [(ts(0), 2, 1), (ts(times[2]), 1, 1), (ts(times[3]), 1, 1)]


def test_live_counts_equal_counting_record_by_record(spark):
    rng = random.Random(5)
    # Event times in seconds, some of them far behind their arrival.
    records = [(i // 3, i % 2, i, i // 2 - (rng.randrange(400) if rng.random() < 0.2 else 0), rng.choice(["a", "b", None])) for i in range(2000)]
    rows = [(ts(a), p, o, ts(t), kind) for a, p, o, t, kind in records]
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, recordedAt timestamp, eventType string").repartition(5)
    live, total, latest = {}, {}, -(10**9)
    for _, _, _, t, kind in sorted(records, key=lambda r: r[:3]):
        group = t // 60, kind
        total[group] = total.get(group, 0) + 1
        live[group] = live.get(group, 0) + (latest < (group[0] + 1) * 60 + 60)
        latest = max(latest, t)
    want = {(ts(m * 60), k, live[m, k], total[m, k]) for m, k in total if (m + 1) * 60 <= latest - 60}
    got = late.live_counts(df).select("window_start", "eventType", "liveCount", "count").collect()
    assert {tuple(r) for r in got} == want and any(r.liveCount < r["count"] for r in got)


def test_corrected_counts_equal_event_counts_and_a_rerun_changes_nothing(spark, sf0001):
    envelopes = inputs.envelopes(spark, sf0001, keep=["timestamp", "partition", "offset"])
    live = late.live_counts(envelopes).where("liveCount > 0")
    path = f"{new_work_dir(spark, 'served')}/counts"
    served = live.select(F.to_date("window_start").alias("date"), "window_start", "window_end", "eventType", F.col("liveCount").alias("count"))
    served.write.partitionBy("date").parquet(path)
    latest = envelopes.agg(F.max("recordedAt")).first()[0]
    want = spark_rows(batch.event_counts(spark, sf0001).where(F.col("window_end") <= F.lit(latest - timedelta(minutes=1))))
    for _ in range(2):
        serving.correct_live_counts(spark, sf0001, path)
        now = spark.read.schema(serving.LANDED_SCHEMA).parquet(path).select("window_start", "window_end", "eventType", "count")
        assert spark_rows(now) == want


def test_hours_without_data_add_nothing_to_the_day_before(spark):
    rows = [(0, 10, 100), (5, 0, 0), (23, 30, 100), (24, 90, 100), (48, 1, 10), (80, 1, 10)]
    df = spark.createDataFrame([(ts(h * 3600), None, "ctr", c, n) for h, c, n in rows],
                               "hour timestamp, pageType string, metric string, numerator long, denominator long")
    got = {r.hour: r for r in alerts.search_quality_alerts(df).collect()}
    assert len(got) == 5 and ts(5 * 3600) not in got
    assert got[ts(0)].baselineRate is None and got[ts(0)].z is None and not got[ts(0)].alert
    assert got[ts(24 * 3600)].baselineRate == 0.2 and got[ts(24 * 3600)].alert
    assert got[ts(48 * 3600)].baselineRate == 0.9 and got[ts(80 * 3600)].z is None


def test_related_products_break_ties_by_own_searches_then_id(spark):
    clicks = [("s1", "a"), ("s1", "b"), ("s1", "c"), ("s2", "b"), ("s3", "a"), ("s3", "d"), ("s4", "e")]
    got = related.related_products(spark.createDataFrame(clicks, "searchId string, productId string"), k=2)
    assert {(r.productId, r.rank, r.relatedProductId, r.together) for r in got.collect()} == {
        ("a", 1, "c", 1), ("a", 2, "d", 1), ("b", 1, "c", 1), ("b", 2, "a", 1), ("c", 1, "a", 1), ("c", 2, "b", 1), ("d", 1, "a", 1),
    }


def test_one_new_profile_version_rewrites_one_folder(spark, sf0001):
    from searchlens.sources.tables import read_shopper_profiles

    profiles = read_shopper_profiles(spark, sf0001)
    path = f"{new_work_dir(spark, 'profiles')}/table"
    serving.merge_profiles(spark, profiles, path)

    def files() -> set[str]:
        return set(spark.read.parquet(f"{path}/current").inputFiles())

    before = files()
    same = serving.merge_profiles(spark, profiles, path)
    assert files() == before
    user = profiles.orderBy("user_id").first().user_id
    change = spark.createDataFrame([(user, " nz", BASE, BASE + timedelta(days=9999))], profiles.schema)
    n = same.count()
    merged = serving.merge_profiles(spark, change, path)
    assert len(before - files()) == 1 == len(files() - before)
    assert merged.count() == n and merged.where(F.col("user_id") == user).first().country == "NZ"


def test_backtest_equals_plain_version(spark):
    """Random clicks on few products; the scores of the later days come from the earlier ones."""
    rng = random.Random(6)
    rows = []
    for s in range(400):
        day = rng.randrange(4)
        for rank in range(1, rng.randrange(2, 7)):
            product = rng.randrange(12)
            rows.append((f"r{len(rows)}", f"s{s}", f"p{product}", rank, BASE + timedelta(days=day, seconds=s), rng.random() < (product + 1) / 13 / rank))
    rows.append(("x", "s0", None, 1, None, True))
    df = spark.createDataFrame(rows, "id string, searchId string, productId string, rank int, recordedAt timestamp, isClicked boolean")
    split = (BASE + timedelta(days=2)).date()
    early = [r for r in rows if r[4] and r[4].date() < split]
    seen = {r["rank"]: r.relativeExamination for r in modeling.estimate_position_bias(df.where(F.col("recordedAt") < F.lit(str(split)))).collect()}
    score = {}
    for p in {r[2] for r in early}:
        own = [r for r in early if r[2] == p and seen[r[3]]]
        score[p] = round(sum(r[5] for r in own) / sum(seen[r[3]] for r in own), 6)
    want = {}
    for s in {r[1] for r in rows}:
        results = [r for r in rows if r[1] == s and r[4] and r[4].date() >= split and seen[r[3]]]
        if results:
            gains = {r[0]: r[5] / seen[r[3]] for r in results}

            def dcg(order):
                return sum(g / math.log2(i + 2) for i, g in enumerate(order))

            best = dcg(sorted(gains.values(), reverse=True))
            shown = dcg(gains[r[0]] for r in sorted(results, key=lambda r: (r[3], r[0])))
            new = dcg(gains[r[0]] for r in sorted(results, key=lambda r: (-score.get(r[2], 0), r[3], r[0])))
            want.setdefault(results[0][4].date(), []).append((shown / best, new / best) if best else None)
    got = {r.date: r for r in backtest.ranking_backtest(df, str(split)).collect()}
    assert got.keys() == want.keys() and len(got) == 2
    for day, searches in want.items():
        scored = [x for x in searches if x]
        assert (got[day].searches, got[day].scored) == (len(searches), len(scored))
        assert got[day].shownNdcg == pytest.approx(sum(x[0] for x in scored) / len(scored))
        assert got[day].candidateNdcg == pytest.approx(sum(x[1] for x in scored) / len(scored))


def test_journeys_equal_pairing_every_purchase_with_its_touches(spark):
    """One shopper has most rows; ends of the lookback, ties, repeated instants and NULLs occur."""
    rng = random.Random(7)
    day = 86400

    def shopper():
        return rng.choice(["busy"] * 6 + ["a", "b", "never buys", None])

    touches = [(f"s{i}", rng.randrange(0, 30 * day, day // 8), shopper(), rng.choice(["home", "list", "", None])) for i in range(400)]
    bought = [(f"b{i}", rng.randrange(0, 40 * day, day // 4), u) for i in range(200) if (u := shopper()) != "never buys"]
    touches += [("edge", 50 * day, "c", "first"), ("last", 57 * day, "c", "last"), ("early", 50 * day - 1, "c", "out"), ("late", 57 * day + 1, "c", "out")]
    bought += [("edge", 57 * day, "c"), (None, 57 * day, "c"), ("alone", 99 * day, "c")]
    want = {}
    for buy, t, user in bought:
        found = sorted((at, s, page or "", page) for s, at, u, page in touches if buy and user and u == user and t - 7 * day <= at <= t)
        pages = [f[3] for f in found]
        for page in set(pages):
            row = want.setdefault(page, [0, 0, 0, 0.0])
            for i, x in enumerate((1, pages[0] == page, pages[-1] == page, pages.count(page) / len(pages))):
                row[i] += x
    got = journeys.purchase_journeys(
        spark.createDataFrame([(s, ts(t), u, p) for s, t, u, p in touches], "id string, recordedAt timestamp, userId string, pageType string"),
        spark.createDataFrame([(b, ts(t), u) for b, t, u in bought], "id string, recordedAt timestamp, userId string"),
    )
    assert {r.pageType: list(r[1:]) for r in got.collect()} == {page: [*row[:3], pytest.approx(row[3])] for page, row in want.items()}
    assert want["first"] == [1, 1, 0, 0.5] and None in want

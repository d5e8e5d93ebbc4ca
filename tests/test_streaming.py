"""Streaming jobs: closed windows only, late-row bounds, restarts, and agreement with batch."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from searchlens.plans import batch, streams
from searchlens.session import new_work_dir
from searchlens.sources.topic import read_landed_topic_stream
from searchlens.streaming import jobs, sinks
from searchlens.streaming.replay import replay
from tests.events import envelope, at, topic_table, ts


def _run_counts(spark, values, arrival, step, restart_every=None):
    work = new_work_dir(spark, "test-stream-counts")
    out, ck = f"{work}/out", f"{work}/ck"

    def start(stream, trigger):
        return sinks.start_topic_sink(sinks.windowed_records(jobs.event_counts(stream)), ck, path=out, trigger=trigger)

    table = topic_table(spark, values, arrival)
    replay(spark, table, lambda f: read_landed_topic_stream(spark, f), start, work, step=step,
           restart_every=restart_every)
    rows = sinks.read_windowed_records(spark.read.schema("key string, value string").parquet(out), "eventType string, count bigint")
    return {r.window_start: r["count"] for r in rows.collect()}, rows


def _views(seconds):
    return [envelope("ProductView", {"id": f"v{i}", "recordedAt": at(t)}, at(t)) for i, t in enumerate(seconds)]


def test_closing_edge(spark):
    got, _ = _run_counts(spark, _views([10, 120]), [0, 0], dt.timedelta(seconds=1))
    assert got == {ts(0): 1}


def test_late_rows_within_bounds(spark):
    # One micro-batch per bracket: [10] [150] [20] [30, 70] [600].
    seconds = [10, 150, 20, 30, 70, 600]
    arrival = [0, 1, 2, 3, 3, 4]
    got, rows = _run_counts(spark, _views(seconds), arrival, dt.timedelta(seconds=1))
    # Upper bound: the batch count; lower bound: rows that arrived before any
    # row at or past the window end plus one minute.
    assert got[ts(0)] in (1, 2, 3) and got[ts(60)] == 1 and got[ts(120)] == 1
    assert ts(600) not in got
    keys = [r.window_start for r in rows.collect()]
    assert len(keys) == len(set(keys))


@pytest.fixture(scope="module")
def stream_counts(spark, sf0001):
    return streams.stream_event_counts(spark, sf0001).toPandas()


def test_stream_counts_within_batch_bounds(spark, sf0001, stream_counts):
    batch_counts = batch.event_counts(spark, sf0001).toPandas()
    merged = stream_counts.merge(batch_counts, on=["window_start", "eventType"], how="left", suffixes=("", "_batch"))
    assert merged["count_batch"].notna().all()
    assert (merged["count"] <= merged["count_batch"]).all()
    assert not stream_counts.duplicated(["window_start", "eventType"]).any()
    # Every window closed by the final watermark is emitted.
    env = batch.decode_envelopes(spark, sf0001).toPandas()
    m = env["recordedAt"].max()
    closed = batch_counts[batch_counts["window_end"] <= m - pd.Timedelta(minutes=1)]
    emitted = set(zip(stream_counts["window_start"], stream_counts["eventType"].fillna("<null>")))
    assert set(zip(closed["window_start"], closed["eventType"].fillna("<null>"))) <= emitted


def test_stream_enrichment_agrees_with_batch(spark, sf0001):
    s = streams.stream_enrich_results(spark, sf0001).toPandas()
    b = batch.enrich_results(spark, sf0001).toPandas().set_index("id")
    assert not s["id"].duplicated().any()
    assert s["id"].isin(b.index).all()
    s = s.set_index("id")
    for col in ("searchId", "productId", "rank", "recordedAt"):
        left, right = s[col], b.loc[s.index, col]
        assert ((left == right) | (left.isna() & right.isna())).all(), col
    for flag in ("isViewed", "isClicked", "isAddedToCart", "isPurchased"):
        assert (~s[flag] | b.loc[s.index, flag]).all(), flag
    # Nearly every result is emitted: only the last minutes may be held back.
    assert len(s) >= 0.95 * len(b)


@pytest.mark.parametrize(
    "stream_job,batch_job,counts",
    [
        ("stream_zero_result_rate", "zero_result_rate", ["searches", "zeroResultSearches"]),
        ("stream_success_rate", "success_rate", ["searches", "successful"]),
        ("stream_click_through_rate", "click_through_rate", ["results", "viewed", "clicked"]),
    ],
)
def test_stream_rates_bounded_by_batch(spark, sf0001, stream_job, batch_job, counts):
    s = getattr(streams, stream_job)(spark, sf0001).toPandas()
    b = getattr(batch, batch_job)(spark, sf0001, "1 minute").toPandas()
    assert not s["window_start"].duplicated().any()
    merged = s.merge(b, on="window_start", how="left", suffixes=("", "_batch"))
    for c in counts:
        assert (merged[c] <= merged[f"{c}_batch"]).all(), c
    # Most windows come out whole: late data is rare.
    exact = (merged[counts[0]] == merged[f"{counts[0]}_batch"]).mean()
    assert exact > 0.9


def test_stream_ndcg_is_a_mean_in_range(spark, sf0001):
    s = streams.stream_ndcg(spark, sf0001).toPandas()
    assert len(s) > 0 and not s["window_start"].duplicated().any()
    scored = s[s["ndcg"].notna()]
    assert scored["ndcg"].between(0, 1).all()
    assert (s["scored"] <= s["searches"]).all()


def test_restarts_lose_and_repeat_nothing(spark):
    seconds = [5, 20, 65, 70, 130, 200, 250, 310, 330, 400, 460, 520]
    arrival = list(range(len(seconds)))
    plain, _ = _run_counts(spark, _views(seconds), arrival, dt.timedelta(seconds=2))
    restarted, rows = _run_counts(spark, _views(seconds), arrival, dt.timedelta(seconds=2), restart_every=1)
    assert restarted == plain
    keys = [r.window_start for r in rows.collect()]
    assert len(keys) == len(set(keys))

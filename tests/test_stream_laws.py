"""Streams on small logs: every due window appears, and restarts lose and repeat nothing.

The events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.plans import batch, serving, streams
from searchlens.session import new_work_dir
from searchlens.sources.tables import read_legacy_lines, read_topic_records
from searchlens.sources.topic import read_landed_lines_stream, read_landed_table_stream, read_landed_topic_stream
from searchlens.streaming import jobs, live, sinks
from searchlens.streaming.replay import replay
from tests.events import at, envelope, small_funnel_values, topic_table, ts

SECOND = dt.timedelta(seconds=1)


@pytest.fixture
def restarts(monkeypatch):
    """Feed ten seconds of arrival per micro-batch and restart after every other one."""

    def feed(spark, tables_dir, name, start, work_dir):
        read_table, read_stream, time_col = {
            "event_log": (read_topic_records, read_landed_topic_stream, "timestamp"),
            "legacy_event_lines": (read_legacy_lines, read_landed_lines_stream, "landed"),
        }[name]
        table = read_table(spark, tables_dir)
        if name == "legacy_event_lines":
            table = table.selectExpr("*", "timestamp_seconds(line_no * 5) AS landed")
        replay(spark, table, partial(read_stream, spark), start, work_dir, time_col=time_col, step=10 * SECOND, restart_every=2)

    monkeypatch.setattr(streams, "feed", feed)


def _event(kind, seconds, **payload):
    return envelope(kind, {**payload, "recordedAt": at(seconds)}, at(seconds))


def _write_log(spark, values) -> str:
    """A folder with the values as its topic table, one second of arrival apart."""
    folder = new_work_dir(spark, "test-log")
    topic_table(spark, values).write.parquet(f"{folder}/event_log.parquet")
    return folder


@pytest.fixture(scope="module")
def funnel_log(spark):
    """The small funnel in order of event time; a cart event, which no rate reads, comes last."""
    values = sorted(small_funnel_values(), key=lambda v: json.loads(v)["recordedAt"])
    no_rank = [_event("ProductResult", 5, id=f"n{r}", searchId="s1", productId=f"n{r}", rank=r) for r in (0, -1)]
    return _write_log(spark, no_rank + values + [_event("ProductAddtoCart", 1000, id="a9", searchId="s9", productId="pZ")])


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        ("stream_event_counts", "event_counts"),
        ("stream_zero_result_rate", "zero_result_rate"),
        ("stream_success_rate", "success_rate"),
        ("stream_click_through_rate", "click_through_rate"),
        ("stream_ndcg", "ndcg_click"),
    ],
)
def test_every_due_window_comes_out_whole(spark, funnel_log, restarts, stream_job, batch_job):
    lengths = () if batch_job == "event_counts" else ("1 minute",)
    want = getattr(batch, batch_job)(spark, funnel_log, *lengths).where("window_end <= timestamp'2024-01-01 00:15:40'")
    got = getattr(streams, stream_job)(spark, funnel_log)
    shared = [c for c in got.columns if c in want.columns]

    def rows(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*shared).collect()), key=str)

    assert rows(got) == rows(want) and len(rows(got)) >= 2


def test_enrichment_credits_exactly_the_minute_after_each_result(spark, restarts):
    """Results and interactions at both ends of the minute, across minutes, with copies and without keys."""
    results = [("early", 59.999, "p"), ("late", 60, "p"), ("again", 61, "p"), ("other", 5, "q"), ("none", 5, None)]
    values = [(t, _event("ProductResult", t, id=i, searchId="s", productId=p, rank=1)) for i, t, p in results]
    events = [("View", 60.5, "p"), ("Click", 119.999, "p"), ("AddtoCart", 120, "p"), ("Purchase", 121, "p"), ("View", 4.999, "q"), ("Click", 65, "q"), ("Purchase", 65.001, "q")]
    values += [(t, _event(f"Product{kind}", t, id=f"{kind}{t}", searchId="s", productId=p)) for kind, t, p in events]
    values = [v for _, v in sorted(values) for _ in range(2)]
    log = _write_log(spark, values + [_event("ProductSearch", 1000, id="end", results=0)])
    got = streams.stream_enrich_results(spark, log)
    want = batch.enrich_results(spark, log).select(*got.columns)
    assert got.count() == want.count() == 5 and got.exceptAll(want).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        jobs.enrich_results,
        live.WINDOWED_JOBS["click_through_rate"],
        live.WINDOWED_JOBS["ndcg"],
        live.LIVE_JOBS["stream_enrich_results"].records,
    ],
    ids=["enrich_results", "click_through_rate", "ndcg", "live_enriched_records"],
)
def test_enrichment_parses_the_log_once(spark, sf0001, job):
    """Results and interactions come from one pass over the log."""
    stream = read_landed_table_stream(spark, sf0001, "event_log")
    assert job(stream)._jdf.queryExecution().analyzed().toString().count("StreamingRelation") == 1


@pytest.mark.parametrize(
    "job,unread",
    [
        (live.LIVE_JOBS["stream_enrich_results"].records, ["query", "filters"]),
        (live.WINDOWED_JOBS["click_through_rate"], ["query", "userId", "pageType", "appVersion", "rank"]),
        (live.WINDOWED_JOBS["ndcg"], ["query", "userId", "pageType", "appVersion"]),
    ],
    ids=["live_enriched_records", "click_through_rate", "ndcg"],
)
def test_enrichment_leaves_out_fields_that_nobody_reads(spark, sf0001, job, unread):
    """They would be parsed and kept in the state of every result."""
    plan = job(read_landed_table_stream(spark, sf0001, "event_log"))._jdf.queryExecution().analyzed().toString()
    assert "productId" in plan and not [name for name in unread if name in plan]


@pytest.mark.parametrize("job,batch_job,counts", [("click_through_rate", "click_through_rate", "results"), ("ndcg", "ndcg_click", "searches")])
def test_rates_of_longer_windows(spark, funnel_log, job, batch_job, counts):
    def build(stream):
        return getattr(jobs, job)(jobs.enrich_results(stream), length="5 minutes")

    folder = streams._run(spark, funnel_log, "test-longer-windows", build)
    got = streams._read_records(spark, folder, f"{counts} bigint")
    want = getattr(batch, batch_job)(spark, funnel_log, "5 minutes").select(*got.columns)
    assert got.collect() == want.collect() and got.count() == 1


def test_only_zero_result_searches_close_their_windows(spark, restarts):
    def search(name, seconds, results):
        return _event("ProductSearch", seconds, id=name, results=results)

    log = _write_log(spark, [search("a", 5, 0), search("b", 20, 0), search("c", 70, 0), search("d", 130, 0), search("e", 900, 3)])
    got = {r.window_start: r["count"] for r in streams.stream_zero_result_counts(spark, log).collect()}
    assert got == {ts(0): 2}


def test_each_key_passes_once(spark, restarts):
    values = [_event("ProductView", 5 * i, id=f"v{i}", searchId="s", productId="p") for i in range(30)]
    repeated = [v for i, v in enumerate(values) for v in [v] * (1 + i % 3)]
    log = _write_log(spark, repeated + [_event("ProductView", 150, searchId="s"), "no json", None])
    got = streams.stream_dedupe_events(spark, log)
    assert sorted(r.key for r in got.collect()) == sorted(f"v{i}" for i in range(30))
    assert got.exceptAll(batch.decode_envelopes(spark, log).select(*got.columns).distinct()).count() == 0


def test_archive_stream_equals_archive(spark, restarts):
    values = [_event(kind, 40_000 * i, id=f"v{i}") for i, kind in enumerate(["ProductView", "", None, "productview", "ProductClick"] * 4)]
    log = _write_log(spark, values + values[:7] + ["no json", None])
    got, want = streams.stream_archive_events(spark, log), serving.archive_events(spark, log)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_first_click_of_each_burst(spark, restarts):
    def click(seconds, product="p"):
        return _event("ProductClick", seconds, id=f"c{seconds}", searchId="s", productId=product)

    log = _write_log(spark, [click(10), click(12), click(30, "q"), click(1000), click(1001), _event("ProductView", 5000, id="v")])
    got = streams.stream_first_event_per_result(spark, log).collect()
    assert sorted((r.productId, r.firstAt, r.events) for r in got) == [("p", ts(10), 2), ("p", ts(1000), 2), ("q", ts(30), 1)]


def test_flat_counts_of_due_windows(spark, restarts):
    lines = [{"type": "ProductView", "recordedAt": at(s)} for s in (5, 10, 65)]
    lines += [{"recordedAt": at(70)}, {"type": "productview", "recordedAt": at(75)}, {"type": "ProductClick", "recordedAt": "x"}]
    lines += [{"type": "ProductClick", "recordedAt": at(1000)}]
    folder = new_work_dir(spark, "test-lines")
    rows = [(json.dumps(v), "legacy/dt=2024-01-01/web-000-00000.json", i + 1) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, schemas.LEGACY_LINE).write.parquet(f"{folder}/legacy_event_lines.parquet")
    got = {(r.window_start, r.type): r["count"] for r in streams.stream_flat_event_counts(spark, folder).collect()}
    assert got == {(ts(0), "ProductView"): 2, (ts(60), "ProductView"): 1, (ts(60), None): 1, (ts(60), "productview"): 1}


def test_console_sinks_read_everything(spark):
    folder = new_work_dir(spark, "test-console")
    topic_table(spark, small_funnel_values()).write.parquet(f"{folder}/input/first")
    stream = read_landed_topic_stream(spark, f"{folder}/input").selectExpr("offset")

    sinks.print_all_available(stream, f"{folder}/drained", rows=1)
    # Another sink that goes on from the same checkpoint finds nothing left.
    sinks.start_table_sink(stream, f"{folder}/drained", f"{folder}/left", trigger={"availableNow": True}).awaitTermination()
    assert spark.read.schema("offset long").parquet(f"{folder}/left*").count() == 0

    query = sinks.print_until_stopped(stream, f"{folder}/tailed", rows=1)
    query.processAllAvailable()
    assert query.isActive
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(small_funnel_values())
    query.stop()


def test_live_jobs_go_on_where_they_stopped(spark, sf0001):
    """The second half of both tables lands after a stop; each job still keeps its own rules."""
    folder, work = new_work_dir(spark, "test-live"), new_work_dir(spark, "test-live-work")
    events, lines = read_topic_records(spark, sf0001), read_legacy_lines(spark, sf0001)
    middle = events.selectExpr("percentile_approx(timestamp, 0.5)").first()[0]
    for earlier in (True, False):
        is_half = (F.col("timestamp") < F.lit(middle)) == earlier
        events.where(is_half).write.mode("append").parquet(f"{folder}/event_log.parquet")
        lines.where((F.col("source_file") < "legacy/dt=2026-03-09") == earlier).write.mode("append").parquet(f"{folder}/legacy_event_lines.parquet")
        records = streams.run_live_jobs(spark, folder, work)

    def published(job, schema):
        return sinks.read_windowed_records(records.where(F.col("job") == job), schema)

    for job, schema, counts in (
        ("stream_event_counts", "eventType string, count bigint", batch.event_counts(spark, sf0001)),
        ("stream_zero_result_counts", "count bigint", batch.zero_result_counts(spark, sf0001)),
        ("stream_flat_event_counts", "type string, count bigint", batch.flat_event_counts(spark, sf0001)),
    ):
        got, keys = published(job, schema), [c for c in counts.columns if c != "count"]
        assert got.select(keys).distinct().count() == got.count()
        # Late records may be missing from a window of the first half that was closed.
        pairs = counts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("count").alias("all"))
        joined = got.join(pairs, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "full")
        assert joined.where("all IS NULL OR count > all").count() == 0
        latest = counts.agg(F.max("window_end")).first()[0]
        due = joined.where(F.col("_window_end") <= F.lit(latest - dt.timedelta(minutes=2)))
        assert due.where("count IS NULL").count() == 0
        assert due.where("count = all").count() > 0.98 * due.count()
    enriched = records.where("job = 'stream_enrich_results'")
    assert enriched.select("key").distinct().count() == enriched.count() > 0.95 * batch.enrich_results(spark, sf0001).count()


def test_supervisor_restarts_a_failed_job_and_raises_in_the_end(spark):
    folder = new_work_dir(spark, "test-supervisor")
    topic_table(spark, small_funnel_values()).write.parquet(f"{folder}/input/first")
    seen, failures = {"steady": 0, "shaky": 0, "broken": 0}, {"steady": 0, "shaky": 2, "broken": 99}

    def starter(name):
        def take(rows, _):
            if failures[name]:
                failures[name] -= 1
                raise ValueError("made up for the test")
            seen[name] += rows.count()

        def start():
            stream = read_landed_topic_stream(spark, f"{folder}/input").writeStream.foreachBatch(take)
            return stream.option("checkpointLocation", f"{folder}/{name}").trigger(availableNow=True).start()

        return start

    live.supervise({name: starter(name) for name in ("steady", "shaky")})
    assert seen == {"steady": 22, "shaky": 22, "broken": 0}
    with pytest.raises(ExceptionGroup):
        live.supervise({"broken": starter("broken")}, restarts=1)

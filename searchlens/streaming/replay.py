"""Replaying a landed topic table through a streaming query in arrival order.

The table is cut into consecutive slices of broker time; each slice is
appended to an input folder as new files and the running query processes it as
the next micro-batch, so watermarks advance as they would live. After the last
slice the query is stopped and started once more from its checkpoint, which
both flushes windows closed by the final watermark and proves that a restart
neither loses nor repeats output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.session import parallelism

# Builds and starts the queries on the streaming input; it gets the trigger to use.
QueryStarter = Callable[[DataFrame, dict], "StreamingQuery | list[StreamingQuery]"]


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
COUNT_STATE_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _as_list(started) -> list[StreamingQuery]:
    return list(started) if isinstance(started, (list, tuple)) else [started]


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None = None, store: str | None = ROCKSDB) -> Iterator[None]:
    """Settings for the state of queries that are started inside; the session keeps its own.

    ``partitions`` (default: the cluster's parallelism) fixes a query's shuffle and state
    partitions at its first start. ``store`` is the state store's provider class: RocksDB
    keeps state off the JVM heap and checkpoints it incrementally. It does not count its
    rows, as it would have to look up every key before each write.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions or parallelism(spark)), COUNT_STATE_KEY: "false"}
    if store:
        settings[STATE_STORE_KEY] = store
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def drain(spark: SparkSession, stream: DataFrame, start_query: QueryStarter) -> None:
    """Run queries over all that a stream has now.

    They are started a second time from their checkpoints, which emits the windows that the
    last records closed.
    """
    for _ in range(2):
        with state_settings(spark):
            started = _as_list(start_query(stream, {"availableNow": True}))
        for query in started:
            query.awaitTermination()


def arrival_slices(spark: SparkSession, table: DataFrame, time_col: Column, step: timedelta) -> list[tuple]:
    """Consecutive [start, end) ranges of arrival time covering the table.

    Only the time span (two values) reaches the driver; the number of slices
    depends on the span and the step, not on the data volume.
    """
    bounds = table.select(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    lo, hi = bounds["lo"], bounds["hi"]
    out, start = [], lo
    while start <= hi:
        out.append((start, start + step))
        start = start + step
    return out


def replay(
    spark: SparkSession,
    table: DataFrame,
    read_stream: Callable[[str], DataFrame],
    start_query: QueryStarter,
    work_dir: str,
    time_col: str = "timestamp",
    step: timedelta = timedelta(days=1),
    state_partitions: int | None = None,
    state_store: str | None = ROCKSDB,
    restart_every: int | None = None,
) -> None:
    """Feed ``table`` slice by slice into a query built on ``read_stream(folder)``.

    Rows without an arrival time go with the first slice. For ``state_partitions`` and
    ``state_store`` see ``state_settings``. With ``restart_every`` the queries
    are stopped and started again from their checkpoints after every that many
    slices, as after a failure.
    """
    folder = f"{work_dir}/input"
    t = F.col(time_col)
    slices = arrival_slices(spark, table, t, step)
    # The folder must exist before the file source starts watching it.
    table.limit(0).write.mode("append").parquet(f"{folder}/slice-00000")

    def start(trigger: dict) -> list[StreamingQuery]:
        with state_settings(spark, state_partitions, state_store):
            return _as_list(start_query(read_stream(folder), trigger))

    queries = start({"processingTime": "0 seconds"})
    try:
        for i, (lo, hi) in enumerate(slices, start=1):
            in_slice = (t >= F.lit(lo)) & (t < F.lit(hi))
            if i == 1:
                in_slice = t.isNull() | in_slice
            table.where(in_slice).write.mode("append").parquet(f"{folder}/slice-{i:05d}")
            for q in queries:
                q.processAllAvailable()
            if restart_every and i % restart_every == 0:
                for q in queries:
                    q.stop()
                queries = start({"processingTime": "0 seconds"})
    finally:
        for q in queries:
            q.stop()
    # Restart from the checkpoint: emits what the last watermark closed.
    for q in start({"availableNow": True}):
        q.awaitTermination()

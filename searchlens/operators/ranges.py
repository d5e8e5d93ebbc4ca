"""What came before and what comes next, over orders too long for one task.

A window function sorts all rows of a key in one task. Here the order is cut into ranges of
time: a window looks within each range of each key, and one row per key and range carries
what lies beyond its edges. A crawler behind a third of all events is so spread over as
many tasks as it was active in ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def in_ranges(rows: DataFrame, time_col: str = "recordedAt", length: str = "6 hours") -> DataFrame:
    """Rows with the range of time that holds them, as the functions below expect them."""
    return rows.withColumn(RANGE, F.window(time_col, length)["start"])


def _carried(
    rows: DataFrame, name: str, value: Column, keys: Sequence[str], order: Sequence[str],
    best: Callable[[Column | str], Column], direction: Callable[[str], Column], own: bool,
    merge: Callable[[Column, Column], Column] = F.coalesce,
) -> DataFrame:
    rows = rows.withColumn("_value", value)
    here = Window.partitionBy(*keys, RANGE).orderBy(*map(direction, order)).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    beyond = Window.partitionBy(*keys).orderBy(direction(RANGE)).rowsBetween(Window.unboundedPreceding, -1)
    edges = rows.groupBy(*keys, RANGE).agg(best("_value").alias("_edge"))
    edges = edges.select(*keys, RANGE, best("_edge").over(beyond).alias("_beyond"))
    found = rows.withColumn("_here", best("_value").over(here)).join(edges, [*keys, RANGE], "left")
    return found.withColumn(name, merge(F.col("_here"), F.col("_beyond"))).drop("_value", "_here", "_beyond")


def latest_before(rows: DataFrame, name: str, value: Column, keys: Sequence[str], order: Sequence[str], own: bool = False) -> DataFrame:
    """Adds the last non-NULL ``value`` among the earlier rows of the same keys (and the row's ``own``).

    ``order`` starts with the time that made the ranges, and ``value`` never falls along it.
    Keys are never NULL.
    """
    return _carried(rows, name, value, keys, order, F.max, F.asc, own)


def next_after(rows: DataFrame, name: str, value: Column, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds the first non-NULL ``value`` among the later rows of the same keys, as ``latest_before`` does backwards."""
    return _carried(rows, name, value, keys, order, F.min, F.desc, False)


def total_before(rows: DataFrame, name: str, value: Column, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds the sum of ``value`` over the earlier rows of the same keys, 0 if there are none."""

    def add(here: Column, beyond: Column) -> Column:
        return F.coalesce(here, F.lit(0)) + F.coalesce(beyond, F.lit(0))

    return _carried(rows, name, value, keys, order, F.sum, F.asc, False, add)

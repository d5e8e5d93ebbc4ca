"""A uniform random shuffle into shards of exact size."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import islice, tee
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.session import new_work_dir

from .common import saved, without


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items, taken without replacement, are ``good``.

    Inverts the distribution around its mode. Within 12 standard deviations the weights
    come from the ratios of neighbouring probabilities, so populations of any size work.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    share = good / total
    reach = int(12 * (draws * share * (1 - share)) ** 0.5) + 12
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    up = np.log((good - k[:-1]) / (k[:-1] + 1)) + np.log((draws - k[:-1]) / (bad - draws + k[:-1] + 1))
    log_weight = np.concatenate([[0.0], np.cumsum(up)])
    weight = np.cumsum(np.exp(log_weight - log_weight.max()))
    return int(k[np.searchsorted(weight, rng.random() * weight[-1], side="right")])


def communication_matrix(part_sizes: Iterable[int], total: int, n_shards: int, seed: int) -> Iterator[list[int]]:
    """Per part the rows that it sends to each shard, as a uniform shuffle of all rows would.

    Row sums are the part sizes, which add up to ``total``; column sums differ by one at most.
    """
    rng = np.random.default_rng(seed)
    free = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    for size in part_sizes:
        row, left, others = [], size, sum(free)
        for room in free:
            others -= room
            row.append(draw_hypergeometric(rng, room, others, left))
            left -= row[-1]
        free = [room - sent for room, sent in zip(free, row)]
        yield row


def _write_matrix(sizes: DataFrame, total: int, n_shards: int, seed: int) -> DataFrame:
    """``part`` and, per shard, the ``ends`` of its rows in that part, as a written table.

    Parts pass through the driver a thousand at a time.
    """
    spark, path = sizes.sparkSession, new_work_dir(sizes.sparkSession, "communication-matrix")
    parts, counts = tee(sizes.orderBy("part").toLocalIterator())
    rows = zip((row[0] for row in parts), communication_matrix((row[1] for row in counts), total, n_shards, seed))
    while chunk := [{"part": part, "ends": np.cumsum(row).tolist()} for part, row in islice(rows, 1000)]:
        literal = F.from_json(F.lit(json.dumps(chunk)), "array<struct<part:string,ends:array<bigint>>>")
        spark.range(1).select(F.inline(literal)).write.mode("append").parquet(path)
    return spark.read.schema("part string, ends array<bigint>").parquet(path)


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Put every row into a random shard and position; adds ``shard`` and ``slot``.

    Each assignment of rows to positions is equally likely, shard sizes differ by one at
    most, and the slots of a shard count from 0 without gaps.

    1. Each partition is permuted locally and written to the shared folder. The file and
       row number then name a row for good, also when an executor is lost.
    2. From the rows per file, the driver draws how many go to each shard. The first rows
       of the permuted file go to shard 0, the next to shard 1, and so on.
    3. Rows are exchanged and permuted again, in as many blocks as there were files, so
       no task holds a whole shard.

    Rows are treated as opaque: NULLs, repeated rows and equal texts are spread like any
    others. An empty table gives an empty result. Input columns called ``shard`` or
    ``slot`` are replaced. The same seed gives the same shuffle of the same partitions.
    """
    df = without(df, "shard", "slot")
    order = F.rand(seed)
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), order.alias("at"))
    parts = saved(packed.sortWithinPartitions("at").select("row"), "permuted-parts")
    # A file's name starts with its partition's number and ends with a count; between them
    # stands a random id.
    number = F.regexp_replace("_metadata.file_name", "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    place = [number.alias("part"), F.col("_metadata.row_index").alias("at")]

    sizes = saved(parts.select(*place).groupBy("part").count(), "part-sizes")
    n_parts, total = sizes.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    if not total:
        return parts.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ends = _write_matrix(sizes, total, n_shards, seed)

    blocks = max(1, ceil(n_parts / n_shards))
    placed = (
        parts.select("row", *place)
        .join(ends, "part")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("at"))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "part", "at"))
        .withColumn("block", F.pmod("draw", F.lit(blocks)))
    )
    filled = placed.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = filled.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("draw", "part", "at")
    return (
        placed.withColumn("rank", F.row_number().over(within))
        .join(saved(first, "block-starts"), ["shard", "block"])
        .select("row.*", "shard", (F.col("first") + F.col("rank") - 1).alias("slot"))
    )

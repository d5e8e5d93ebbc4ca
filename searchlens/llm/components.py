"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def _to_smallest(links: DataFrame, name: str) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them and itself.

    The minimum is written before the join, so that the links of a node in the centre of a
    large group can be split over tasks.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return (
        saved(least, "least-neighbours")
        .join(links, F.col("node") == F.col("a"))
        .select("node", "b", "least")
        .alias(name)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, itself included, as ``component``.

    ``links`` has two columns ``a`` and ``b`` of ids; direction, repeats and loops do not
    matter. Nodes without a link to another node are left out.

    Alternates two steps until nothing changes: tie the larger neighbours of each node to
    the smallest one around, then the smaller ones. Each step needs the minimum per node,
    never a node's list of neighbours, and the number of links never grows. Every round
    is written to the shared folder; only a count and a checksum reach the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, last = saved(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        # Large step: neighbours above a node are tied to the least node around it.
        links = _to_smallest(both, "large").where("b > node").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small step: a node and its neighbours below are tied to the least of them.
        low = _to_smallest(links, "small")
        links = (
            low.select(F.explode(F.array("node", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        )
        links = saved(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last = state

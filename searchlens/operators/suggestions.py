"""Completions for the search box, from texts whose searches led to a click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.metrics import top_k_per_group


def query_suggestions(clicked_searches: DataFrame, k: int = 10, min_users: int = 2) -> DataFrame:
    """For every beginning of a text, the ``k`` texts that were most often searched with a click.

    ``clicked_searches`` has ``q`` (normalized text) and ``userId``, one row per search. Texts
    of fewer than ``min_users`` known shoppers are left out, so that nobody's private text is
    suggested to others. Ties go to the smaller text.

    Searches are counted before texts are spread over their beginnings, and only the best
    ``k`` rows of each task are shuffled for a beginning that very many texts share.
    """
    texts = clicked_searches.groupBy(F.col("q").alias("suggestion")).agg(
        F.count("*").alias("searches"), F.count_distinct("userId").alias("users")
    )
    texts = texts.where(F.col("users") >= min_users).drop("users")
    length = F.explode(F.sequence(F.lit(1), F.length("suggestion")))
    beginnings = texts.select("*", length.alias("n")).withColumn("prefix", F.substring("suggestion", F.lit(1), F.col("n")))
    top = top_k_per_group(beginnings, "prefix", [F.col("searches").desc(), F.col("suggestion")], k)
    return top.select("prefix", F.col("rank").cast("int").alias("rank"), "suggestion", "searches")

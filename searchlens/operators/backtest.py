"""Trying a new ranking on past searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.time import event_date
from searchlens.operators.metrics import dcg_of_gains
from searchlens.operators.modeling import estimate_position_bias
from searchlens.session import written


def product_scores(learning: DataFrame) -> DataFrame:
    """Clicks per examined result of each product; ``examined`` is how likely a result's rank is looked at."""
    clicks = F.count_if("isClicked").cast("double")
    return learning.where("productId IS NOT NULL").groupBy("productId").agg(F.round(clicks / F.sum("examined"), 6).alias("score"))


def ranking_backtest(enriched: DataFrame, split_date: str) -> DataFrame:
    """Per day from ``split_date`` on, the nDCG of the ranking shown and of one by learned relevance.

    Earlier days teach how likely each rank is examined and how often each product is
    clicked when it is. Later searches are reordered by that score. A click counts the more,
    the less its rank is examined, so that the old ranking has no advantage from its
    positions. Results at ranks whose examination is unknown are left out.

    ``enriched`` is a written table of attributed results. A search belongs to the day of
    its earliest result.
    """
    rows = enriched.where("recordedAt IS NOT NULL AND searchId IS NOT NULL AND rank >= 1")
    dates = rows.groupBy("searchId").agg(event_date(F.min("recordedAt")).alias("date"))
    rows = rows.join(written(dates, "search-dates"), "searchId")
    is_test = F.col("date") >= F.lit(split_date).cast("date")
    ranks = estimate_position_bias(rows.where(~is_test)).select("rank", F.col("relativeExamination").alias("examined"))
    rows = rows.join(written(ranks.where("examined > 0"), "examined-ranks"), "rank")

    scores = written(product_scores(rows.where(~is_test)), "product-scores")
    tested = rows.where(is_test).join(scores, "productId", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    search = Window.partitionBy("searchId")
    tested = tested.select(
        "searchId",
        "date",
        F.when(F.col("isClicked"), 1 / F.col("examined")).otherwise(0.0).alias("gain"),
        F.row_number().over(search.orderBy("rank", "id")).alias("shown"),
        F.row_number().over(search.orderBy(F.desc("score"), "rank", "id")).alias("candidate"),
    )
    tested = written(tested, "tested-results")
    found = {name: dcg_of_gains(tested.withColumnRenamed(name, "rank")).select("searchId", (F.col("dcg") / F.col("idcg")).alias(f"{name}Ndcg"))
             for name in ("shown", "candidate")}
    searches = tested.select("searchId", "date").distinct()
    return searches.join(found["shown"], "searchId", "left").join(found["candidate"], "searchId", "left").groupBy("date").agg(
        F.count("*").alias("searches"),
        F.count("shownNdcg").alias("scored"),
        F.avg("shownNdcg").alias("shownNdcg"),
        F.avg("candidateNdcg").alias("candidateNdcg"),
    )

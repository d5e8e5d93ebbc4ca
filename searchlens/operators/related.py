"""Products that are clicked in the same searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.metrics import top_k_per_group


def clicked_products(enriched: DataFrame) -> DataFrame:
    """Every product clicked in a search, once per search, with its number of such searches."""
    keyed = F.col("isClicked") & F.col("searchId").isNotNull() & F.col("productId").isNotNull()
    return enriched.where(keyed).select("searchId", "productId").distinct()


def related_products(clicked: DataFrame, k: int = 10) -> DataFrame:
    """For every product, the ``k`` others most often clicked in the same searches.

    ``clicked`` is a written table of ``clicked_products``. Its join with itself then starts
    from shuffles on both sides, so that Spark can split a search with very many clicks over
    tasks. Each pair is counted once and serves both products.

    Ties go to the product with fewer searches of its own, then to the smaller id.
    """
    other = clicked.select("searchId", F.col("productId").alias("other"))
    pairs = clicked.join(other, "searchId").where("productId < other").groupBy("productId", "other").agg(F.count("*").alias("together"))
    searches = clicked.groupBy("productId").agg(F.count("*").alias("n"))
    pairs = pairs.join(searches, "productId").join(searches.select(F.col("productId").alias("other"), F.col("n").alias("m")), "other")
    columns = ("productId", "n", "relatedProductId", "m")
    ways = [("productId", "n", "other", "m"), ("other", "m", "productId", "n")]
    both = pairs.select(
        "together", F.inline(F.array(*[F.struct(*[F.col(c).alias(name) for c, name in zip(way, columns)]) for way in ways]))
    )
    top = top_k_per_group(both, "productId", [F.col("together").desc(), F.col("m"), F.col("relatedProductId")], k)
    return top.select(
        "productId",
        F.col("rank").cast("int").alias("rank"),
        "relatedProductId",
        "together",
        (F.col("together") / F.sqrt(F.col("n").cast("double") * F.col("m"))).alias("similarity"),
    )

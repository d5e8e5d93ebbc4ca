"""Model jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import backtest, metrics, modeling
from searchlens.plans import inputs

# Results before this instant train the click model; later ones are scored.
CLICK_MODEL_SPLIT = "2026-03-13 00:00:00"
# Searches from this day on test a new ranking; earlier ones teach it.
BACKTEST_SPLIT = "2026-03-13"


def smoothed_product_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product CTRs shrunk toward a beta prior fitted to all products."""
    counts = metrics.product_ctr(inputs.enriched(spark, tables_dir))
    return modeling.smoothed_ctr(inputs.written(counts, "product-counts"))


def position_bias_estimation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examination of each rank relative to rank 1, from clicks on products shown at several ranks."""
    return modeling.estimate_position_bias(inputs.enriched(spark, tables_dir))


def click_probability_model(spark: SparkSession, tables_dir: str, split_time: str = CLICK_MODEL_SPLIT) -> DataFrame:
    """Click probability of viewed results after ``split_time``, learned from earlier days."""
    return modeling.click_probability(inputs.attributed(inputs.decoded_once(spark, tables_dir)), split_time)


def ranking_backtest(spark: SparkSession, tables_dir: str, split_date: str = BACKTEST_SPLIT) -> DataFrame:
    """nDCG of the ranking shown, and of one by relevance learned from the days before ``split_date``."""
    return backtest.ranking_backtest(inputs.written(inputs.enriched(spark, tables_dir), "enriched-results"), split_date)

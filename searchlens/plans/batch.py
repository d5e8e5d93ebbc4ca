"""Batch jobs, one per published query, over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens import schemas
from searchlens.functions.text import normalize_query
from searchlens.functions.stats import safe_ratio
from searchlens.functions.time import event_date
from searchlens.operators import (
    alerts,
    approx,
    attribution,
    breakdown,
    decode,
    dimensions,
    funnel,
    journeys,
    legacy,
    metrics,
    quality,
    related,
    suggestions,
    visits,
)
from searchlens.plans import inputs
from searchlens.sources import tables

WINDOW_COLS = ("window_start", "window_end")


# ---------------------------------------------------------------- decoding


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record's envelope; unreadable records give NULL fields."""
    return inputs.envelopes(spark, tables_dir)


def decode_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed search events, repeated deliveries included."""
    return inputs.searches(spark, tables_dir)


def decode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed result events, repeated deliveries included."""
    return inputs.results(spark, tables_dir)


def decode_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed view, click, cart and purchase events."""
    return inputs.interactions(spark, tables_dir)


def zero_result_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches that returned no results."""
    s = decode.zero_result_searches(inputs.searches(spark, tables_dir))
    return s.select("id", "results", "recordedAt", "userId", "pageType", "appVersion", "query")


def flag_has_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search with hasResults."""
    return decode.flag_has_results(inputs.searches(spark, tables_dir))


def json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named top-level fields of legacy lines, without a schema."""
    return legacy.json_fields(inputs.legacy_lines(spark, tables_dir))


def flat_events_of_type(spark: SparkSession, tables_dir: str, event_type: str = schemas.CLICK) -> DataFrame:
    """Typed events of one type from legacy flat lines (clicks by default)."""
    return legacy.flat_events_of_type(inputs.legacy_lines(spark, tables_dir), event_type)


def flat_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy flat lines per one-minute window and inline type (batch backfill of the stream)."""
    return legacy.flat_event_counts(inputs.legacy_lines(spark, tables_dir))


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All typed topic events with eventType, payload fields as columns, one parse."""
    env = inputs.envelopes(spark, tables_dir).where(F.col("eventType").isin(*schemas.EVENT_TYPES))
    return decode.parse_payloads(env, schemas.PAYLOAD.fieldNames(), keep=["eventType"])


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed events with id and time, re-encoded as envelope records."""
    rows = decode.own_fields_only(typed_events(spark, tables_dir))
    return decode.encode_events(rows.where(F.col("id").isNotNull() & F.col("recordedAt").isNotNull()).distinct())


# ---------------------------------------------------------------- counts


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per one-minute window and eventType."""
    c = metrics.event_counts(inputs.envelopes(spark, tables_dir))
    return c.select(*WINDOW_COLS, "eventType", "count")


def zero_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-result searches per one-minute window."""
    z = decode.zero_result_searches(inputs.searches(spark, tables_dir))
    return metrics.zero_result_counts(z).select(*WINDOW_COLS, "count")


# ---------------------------------------------------------------- attribution


def enrich_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per result with its four interaction flags."""
    return inputs.enriched(spark, tables_dir)


def attribute_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result with isClicked."""
    return attribution.attribute_clicks(inputs.results(spark, tables_dir), inputs.interactions(spark, tables_dir))


def attribute_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result with isViewed."""
    return attribution.attribute_views(inputs.results(spark, tables_dir), inputs.interactions(spark, tables_dir))


def first_event_per_result(spark: SparkSession, tables_dir: str, event_type: str = schemas.CLICK) -> DataFrame:
    """Earliest event of one type per (searchId, productId)."""
    return attribution.first_event_per_result(inputs.interactions(spark, tables_dir), event_type)


def unattributed_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions that credit no result, with the reason."""
    return attribution.unattributed_interactions(
        inputs.interactions(spark, tables_dir), inputs.enriched(spark, tables_dir)
    )


# ---------------------------------------------------------------- daily rates


def zero_result_rate(spark: SparkSession, tables_dir: str, length: str = metrics.DAY) -> DataFrame:
    """Share of searches with no results, per day."""
    r = metrics.zero_result_rate(inputs.searches(spark, tables_dir), length)
    return r.select(*WINDOW_COLS, "searches", "zeroResultSearches", "zeroResultRate")


def click_through_rate(spark: SparkSession, tables_dir: str, length: str = metrics.DAY) -> DataFrame:
    """Share of viewed results that were clicked, per day."""
    r = metrics.click_through_rate(inputs.enriched(spark, tables_dir), length)
    return r.select(*WINDOW_COLS, "results", "viewed", "clicked", "ctr")


def success_rate(spark: SparkSession, tables_dir: str, length: str = metrics.DAY) -> DataFrame:
    """Share of searches with a purchase within one minute, per day."""
    r = metrics.success_rate(inputs.flagged_searches(spark, tables_dir), length)
    return r.select(*WINDOW_COLS, "searches", "successful", "successRate")


def ndcg_click(spark: SparkSession, tables_dir: str, length: str = metrics.DAY) -> DataFrame:
    """Mean nDCG per day with click relevance."""
    r = metrics.ndcg(inputs.enriched(spark, tables_dir), "click", length)
    return r.select(*WINDOW_COLS, "searches", "scored", "ndcg")


def ndcg_ctr(spark: SparkSession, tables_dir: str, length: str = metrics.DAY) -> DataFrame:
    """Mean nDCG per day with each product's CTR in the window as relevance."""
    enriched = inputs.written(inputs.enriched(spark, tables_dir), "enriched-results")
    r = metrics.ndcg(enriched, "ctr", length)
    return r.select(*WINDOW_COLS, "searches", "scored", "ndcg")


def cart_abandonment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of carted results not purchased within the horizon."""
    return metrics.cart_abandonment_rate(inputs.enriched(spark, tables_dir))


# ---------------------------------------------------------------- dimensions


DIMS = ("pageType", "country", "appVersion")


def dimension_counts(events: DataFrame, intervals: DataFrame, length: str = metrics.DAY) -> DataFrame:
    """Partial counts of all four metrics per (window, pageType, country, appVersion) from typed events."""
    enriched = inputs.enriched_from(events)
    s = inputs.flagged_from(events, "results", "userId", "pageType", "appVersion")
    s = metrics.with_window(dimensions.with_country(s, intervals), "recordedAt", length)
    e = enriched.where(F.col("recordedAt").isNotNull())
    e = metrics.with_window(dimensions.with_country(e, intervals), "recordedAt", length)
    n = metrics.ndcg_searches(enriched, "click", length, extra_first=("pageType", "appVersion", "userId"))
    n = dimensions.with_country(n, intervals, "userId", "firstAt")
    return breakdown.family_counts(s, e, n, [*WINDOW_COLS, *DIMS])


def rolled_up_metrics(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Daily metrics of typed events with all subtotals (levels 0-3)."""
    rolled = breakdown.rollup_counts(dimension_counts(events, intervals), WINDOW_COLS, DIMS)
    return breakdown.with_ratios(rolled, [*WINDOW_COLS, "level", *DIMS])


def metrics_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rates and nDCG by page type, shopper country and app version."""
    return breakdown.with_ratios(
        dimension_counts(inputs.decoded_once(spark, tables_dir), inputs.country_intervals(spark, tables_dir)),
        [*WINDOW_COLS, *DIMS],
    )


def rollup_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics rolled up to subtotals (levels 0-3) by summing numerators and denominators."""
    return rolled_up_metrics(inputs.decoded_once(spark, tables_dir), inputs.country_intervals(spark, tables_dir))


def ranker_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four metrics per ranking model, mapped through the app version."""
    releases = tables.read_ranker_releases(spark, tables_dir)
    events = inputs.decoded_once(spark, tables_dir)
    enriched = inputs.enriched_from(events)
    s = inputs.flagged_from(events, "results", "appVersion")
    e = enriched.where(F.col("recordedAt").isNotNull())
    n = metrics.ndcg_searches(enriched, "click", metrics.DAY, extra_first=("appVersion",))
    parts = [dimensions.ranker_of(x, releases) for x in (s, e, n)]
    counts = breakdown.family_counts(*parts, ["ranker"])
    return breakdown.with_ratios(counts, ["ranker"])


def ranker_ctr_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-proportion z-test of CTR for every pair of rankers."""
    return dimensions.ctr_significance(ranker_comparison(spark, tables_dir))


def searches_with_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search with the shopper's country valid at the search time."""
    s = metrics.distinct_searches(inputs.searches(spark, tables_dir), "userId")
    return dimensions.with_country(s, inputs.country_intervals(spark, tables_dir)).select(
        "id", "userId", "recordedAt", "country"
    )


# ---------------------------------------------------------------- breakdowns


def ctr_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CTR per rank over the whole input."""
    return metrics.ctr_by_rank(inputs.enriched(spark, tables_dir))


def product_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CTR per product over the whole input."""
    return metrics.product_ctr(inputs.enriched(spark, tables_dir))


def product_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and day: impressions, views, clicks, carts and purchases."""
    return metrics.product_funnel_daily(inputs.enriched(spark, tables_dir))


def search_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search: results, attributed interactions and success."""
    events = inputs.decoded_once(spark, tables_dir)
    return metrics.search_funnel_counts(
        inputs.of_type(events, schemas.SEARCH, schemas.SEARCH_FIELDS),
        inputs.attributed(events),
        inputs.flagged_from(events, "results"),
    )


def funnel_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel by page type."""
    events = inputs.decoded_once(spark, tables_dir)
    return metrics.funnel_conversion_daily(
        inputs.of_type(events, schemas.SEARCH, schemas.SEARCH_FIELDS), inputs.attributed(events)
    )


def time_to_first_click_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics of seconds from result to its first attributed click."""
    delays = attribution.first_click_delays(inputs.results(spark, tables_dir), inputs.interactions(spark, tables_dir))
    return metrics.time_to_first_click_stats(delays)


def top_clicked_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten most clicked products."""
    return metrics.top_clicked_products_daily(inputs.enriched(spark, tables_dir))


def result_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per day and number of results."""
    return metrics.result_count_histogram(inputs.searches(spark, tables_dir))


def distinct_searchers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily searches, distinct searchers and guest searches."""
    return metrics.distinct_searchers_daily(inputs.searches(spark, tables_dir))


def top_searching_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten shoppers with the most searches."""
    return metrics.top_searching_users(inputs.searches(spark, tables_dir))


def query_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-result rate, CTR and success rate per normalized search text."""
    events = inputs.decoded_once(spark, tables_dir)
    s = inputs.flagged_from(events, "results", "query")
    s = s.withColumn("q", normalize_query(F.col("query"))).where(F.col("q").isNotNull())
    per_search = (
        inputs.attributed(events)
        .where(F.col("searchId").isNotNull())
        .groupBy("searchId")
        .agg(
            metrics.count_if(F.col("isViewed")).alias("_viewed"),
            metrics.count_if(F.col("isViewed") & F.col("isClicked")).alias("_clicked"),
        )
    )
    j = s.join(per_search, s["id"] == per_search["searchId"], "left")
    out = j.groupBy(F.col("q").alias("query")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count("results").alias("knownSearches"),
        metrics.count_if(F.col("results") == 0).alias("zeroResultSearches"),
        F.coalesce(F.sum("_viewed"), F.lit(0)).cast("bigint").alias("viewed"),
        F.coalesce(F.sum("_clicked"), F.lit(0)).cast("bigint").alias("clicked"),
        metrics.count_if(F.col("successful")).alias("successful"),
    )
    return out.select(
        "query", "searches", "knownSearches", "zeroResultSearches",
        safe_ratio(F.col("zeroResultSearches"), F.col("knownSearches")).alias("zeroResultRate"),
        "viewed", "clicked", safe_ratio(F.col("clicked"), F.col("viewed")).alias("ctr"),
        "successful", safe_ratio(F.col("successful"), F.col("searches")).alias("successRate"),
    )


def top_zero_result_queries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ten normalized texts with the most zero-result searches."""
    s = metrics.distinct_searches(inputs.searches(spark, tables_dir), "results", "query")
    s = s.withColumn("q", normalize_query(F.col("query"))).where(F.col("q").isNotNull())
    per = s.groupBy(event_date("recordedAt").alias("date"), "q").agg(
        metrics.count_if(F.col("results") == 0).alias("zeroResultSearches"),
        F.count(F.lit(1)).alias("searches"),
    ).where(F.col("zeroResultSearches") > 0)
    top = metrics.top_k_per_group(per, "date", [F.col("zeroResultSearches").desc(), F.col("q")], k)
    return top.select("date", F.col("rank").cast("int").alias("rank"), F.col("q").alias("query"),
                      "zeroResultSearches", "searches")


# ---------------------------------------------------------------- visits and follow-ups


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit of a shopper: its searches, interactions and times."""
    events = inputs.decoded_once(spark, tables_dir).where(F.col("eventType") != schemas.RESULT)
    return visits.search_sessions(decode.own_fields_only(events).distinct())


def query_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that shoppers searched for next, with a click, after a text that found nothing."""
    events = inputs.decoded_once(spark, tables_dir)
    searches = metrics.distinct_searches(
        inputs.of_type(events, schemas.SEARCH, schemas.SEARCH_FIELDS), *schemas.SEARCH_FIELDS
    )
    clicked = related.clicked_products(inputs.attributed(events)).select("searchId").distinct()
    return visits.query_rewrites(searches, clicked).select("failedQuery", "nextQuery", "recoveries", "shoppers", "failures")


def purchase_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page types that open, carry and close the way to a purchase."""
    events = inputs.decoded_once(spark, tables_dir)
    searches = metrics.distinct_searches(inputs.of_type(events, schemas.SEARCH, schemas.SEARCH_FIELDS), *schemas.SEARCH_FIELDS)
    clicked = related.clicked_products(inputs.attributed(events)).select(F.col("searchId").alias("id")).distinct()
    purchases = inputs.of_type(events, schemas.PURCHASE, schemas.INTERACTION_FIELDS).distinct()
    return journeys.purchase_journeys(inputs.written(searches.join(clicked, "id"), "clicked-searches"), purchases)


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every clicked product, the ten products most often clicked in the same searches."""
    clicked = related.clicked_products(inputs.attributed(inputs.decoded_once(spark, tables_dir)))
    return related.related_products(inputs.written(clicked, "clicked-products"))


def query_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every beginning of a search text, the ten texts most often searched with a click."""
    events = inputs.decoded_once(spark, tables_dir)
    searches = metrics.distinct_searches(inputs.of_type(events, schemas.SEARCH, schemas.SEARCH_FIELDS), *schemas.SEARCH_FIELDS)
    clicked = related.clicked_products(inputs.attributed(events)).select(F.col("searchId").alias("id")).distinct()
    texts = searches.join(clicked, "id").select("userId", normalize_query(F.col("query")).alias("q"))
    return suggestions.query_suggestions(texts.where("q IS NOT NULL"))


def search_quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rates per page type, compared with the day before."""
    events = inputs.decoded_once(spark, tables_dir)
    return alerts.search_quality_alerts(
        alerts.hourly_rates(inputs.flagged_from(events, "results", "pageType"), inputs.attributed(events))
    )


# ---------------------------------------------------------------- ingestion quality


def offset_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset completeness per topic partition."""
    inputs.envelopes(spark, tables_dir)  # pins the session settings
    return quality.offset_gap_check(tables.read_topic_records(spark, tables_dir))


def _delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ingestion_delays(inputs.envelopes(spark, tables_dir, keep=["timestamp"]))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lateness of records against the one-minute watermark."""
    return quality.late_record_report(_delays(spark, tables_dir))


# ---------------------------------------------------------------- approximate


def approx_distinct_searchers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct searchers per day."""
    return approx.approx_distinct_searchers_daily(inputs.searches(spark, tables_dir))


def approx_distinct_queries_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct normalized queries per day."""
    return approx.approx_distinct_queries_daily(inputs.searches(spark, tables_dir))


def approx_top_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, queries making up at least one percent of searches."""
    return approx.approx_top_queries(inputs.searches(spark, tables_dir))


def approx_ingestion_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily quantiles of ingestion delay."""
    return approx.approx_ingestion_lag_quantiles(_delays(spark, tables_dir))


# ---------------------------------------------------------------- stand-in funnel


def expand_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in results: every search expanded into ranks 1..results."""
    return funnel.expand_results(inputs.searches(spark, tables_dir))


def sample_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in views, clicks and purchases sampled from stand-in results."""
    return funnel.sample_funnel(expand_results(spark, tables_dir))

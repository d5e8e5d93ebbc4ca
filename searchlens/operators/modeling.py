"""Models over attributed results: smoothed CTR, position bias and click probability.

Each model keeps the data in Spark: the fits run on sufficient statistics
(counts per (views, clicks) pair, per (rank, product)) that Spark aggregates,
and the driver only steers the iterations with a handful of scalars.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.stats import safe_ratio
from searchlens.session import written

# ------------------------------------------------------------ beta-binomial prior


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma of positive numbers: Stirling's series after a shift by eight."""
    shift = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _histogram(counts: DataFrame, value: F.Column) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and their numbers of products; there are at most about the root of their sum."""
    rows = counts.groupBy(value.cast("double").alias("x")).count().toPandas()
    return rows["x"].to_numpy(), rows["count"].to_numpy(np.float64)


def fit_beta_prior(counts: DataFrame):
    """Maximum-likelihood Beta(alpha, beta) prior of per-product CTRs.

    ``counts`` has one row per product with ``viewed`` >= 1 and ``clicked``. The
    likelihood is a sum over clicks, over views without click and over views, so three
    one-dimensional histograms hold all it needs. Returns (alpha, beta), or (None, None)
    without a finite maximum: the counts are then no more spread out than binomial ones, or
    so much that every product has no clicks or nothing else.
    """
    v, c = F.col("viewed").cast("double"), F.col("clicked").cast("double")
    views, clicks, mixed = counts.agg(F.sum(v), F.sum(c), F.count_if((c > 0) & (c < v))).first()
    if not clicks or clicks == views or not mixed:
        return None, None
    p = clicks / views
    excess = counts.agg(F.sum(c * (c - 1) / p + (v - c) * (v - c - 1) / (1 - p) - v * (v - 1))).first()[0]
    if excess <= 0:
        return None, None
    parts = [_histogram(counts, x) for x in (c, v - c, v)]

    def likelihood(log_strength: float, logit: float) -> float:
        strength = math.exp(log_strength)
        alpha = strength / (1 + math.exp(-logit))
        total = 0.0
        for (x, n), prior, sign in zip(parts, (alpha, strength - alpha, strength), (1, 1, -1)):
            total += sign * float(n @ (_log_gamma(x + prior) - _log_gamma(np.array([prior]))))
        return total

    # Step along the axes and diagonals to the best neighbour; halve the step at a peak.
    at, step = (math.log(10.0), math.log(p / (1 - p))), 1.0
    best = likelihood(*at)
    while step > 1e-7:
        near = [(at[0] + i * step, at[1] + j * step) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j]
        top, where = max((likelihood(*x), x) for x in near)
        if top > best:
            best, at = top, where
        else:
            step /= 2
    strength, mean = math.exp(at[0]), 1 / (1 + math.exp(-at[1]))
    return strength * mean, strength * (1 - mean)


def smoothed_ctr(product_counts: DataFrame) -> DataFrame:
    """Per-product CTR shrunk toward the fitted prior (pooled CTR when no prior exists)."""
    counts = product_counts.where(F.col("viewed") >= 1).select("productId", "viewed", "clicked")
    alpha, beta = fit_beta_prior(counts)
    if alpha is None:
        pooled = counts.select(F.sum("clicked") / F.sum("viewed")).scalar()
        return counts.select(
            "productId", "viewed", "clicked",
            F.lit(None).cast("double").alias("alpha"), F.lit(None).cast("double").alias("beta"),
            pooled.alias("smoothedCtr"),
        )
    smoothed = (F.col("clicked") + F.lit(alpha)) / (F.col("viewed") + F.lit(alpha + beta))
    return counts.select(
        "productId", "viewed", "clicked",
        F.lit(alpha).alias("alpha"), F.lit(beta).alias("beta"), smoothed.alias("smoothedCtr"),
    )


# ------------------------------------------------------------ position bias


def estimate_position_bias(enriched: DataFrame) -> DataFrame:
    """How much more or less likely a rank is examined than rank 1, apart from relevance.

    A click needs an examined rank and a relevant product: P(click) = examination(rank) *
    relevance(product). Within one product, the ratio of click rates at two ranks is then
    the ratio of their examination. Each rank is compared with the one before it over the
    products shown at both, pooled by the Mantel-Haenszel estimator, which stays right
    when most products are shown a few times only. The ratios multiply up from rank 1.

    ``relativeExamination`` is NULL from the first rank without comparable clicks on.
    Ranks below 1 are left out.
    """
    stats = (
        enriched.where((F.col("rank") >= 1) & F.col("productId").isNotNull())
        .groupBy("rank", "productId")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("isClicked")).alias("c"))
    )
    order = Window.partitionBy("productId").orderBy("rank")
    pairs = stats.select(
        "rank", "n", "c", *[F.lag(x).over(order).alias(f"{x}_before") for x in ("rank", "n", "c")]
    )
    neighbours = F.col("rank_before") == F.col("rank") - 1
    both = F.col("n") + F.col("n_before")
    per_rank = pairs.groupBy("rank").agg(
        F.sum("n").alias("results"),
        F.sum("c").alias("clicks"),
        F.sum(F.when(neighbours, F.col("c") * F.col("n_before") / both)).alias("here"),
        F.sum(F.when(neighbours, F.col("c_before") * F.col("n") / both)).alias("before"),
    )
    ratio = F.when(F.col("rank") == 1, 1.0).when((F.col("here") > 0) & (F.col("before") > 0), F.col("here") / F.col("before"))
    # One row per rank is left here.
    up_to = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    chained = F.when(F.count(ratio).over(up_to) == F.col("rank"), F.exp(F.sum(F.log(ratio)).over(up_to)))
    return per_rank.select(
        "rank", "results", "clicks",
        safe_ratio(F.col("clicks"), F.col("results")).alias("ctr"),
        chained.alias("relativeExamination"),
    )


# ------------------------------------------------------------ click probability

# Pseudo-count of the prior mean in every smoothed click rate.
PRIOR_WEIGHT = 20.0
CLICK_FEATURES = ("rankValue", "pageType", "appVersion", "hour", "userId")
# Training rows lose weight by exp(-age / RECENCY_DAYS) before the scored period.
RECENCY_DAYS = 3.0


def _logit(p):
    return F.log(p / (F.lit(1.0) - p))


def encode_click_rates(rows: DataFrame, keys=CLICK_FEATURES) -> DataFrame:
    """Each feature value replaced by its smoothed click log-odds from training rows.

    rate = (clicks + m p0) / (rows + m) over training rows with that value, p0
    the training click share. Training rows leave their own label out, so no
    feature is built from its own target; a value never seen in training gets
    p0. Every statistic is a grouped count, written and joined back on its key, so that
    guests or a busy shopper can be split over tasks.
    """
    train = rows.where(F.col("_is_train"))
    p0 = train.select(F.avg(F.col("label"))).scalar()
    out = rows
    own_n = F.when(F.col("_is_train"), F.lit(1.0)).otherwise(F.lit(0.0))
    own_c = F.when(F.col("_is_train"), F.col("label")).otherwise(F.lit(0.0))
    for key in keys:
        stats = train.groupBy(key).agg(
            F.count(F.lit(1)).cast("double").alias("_n"), F.sum("label").alias("_c")
        )
        out = out.join(written(stats, "click-rates"), key, "left")
        n = F.coalesce(F.col("_n"), F.lit(0.0)) - own_n
        c = F.coalesce(F.col("_c"), F.lit(0.0)) - own_c
        rate = (c + F.lit(PRIOR_WEIGHT) * p0) / (n + F.lit(PRIOR_WEIGHT))
        out = out.withColumn(f"{key}LogOdds", _logit(rate)).drop("_n", "_c")
    return out


def click_probability(enriched: DataFrame, split_time: str, decay_days: float = RECENCY_DAYS) -> DataFrame:
    """Probability that a viewed result is clicked, trained before ``split_time``, scored after.

    Features are the smoothed click log-odds of the row's rank, page type, app
    version, hour of day and user, counted on training rows only. A logistic
    regression in Spark ML combines them, with training rows weighted by
    exp(-age / decay_days) so that the days just before the scored period count
    most; fitting and scoring are distributed DataFrame stages.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    split = F.to_timestamp(F.lit(split_time))
    rows = enriched.where(F.col("isViewed") & F.col("recordedAt").isNotNull()).select(
        "id",
        F.coalesce(F.col("rank"), F.lit(0)).alias("rankValue"),
        F.coalesce(F.col("pageType"), F.lit("(none)")).alias("pageType"),
        F.coalesce(F.col("appVersion"), F.lit("(none)")).alias("appVersion"),
        F.coalesce(F.col("userId"), F.lit("(guest)")).alias("userId"),
        F.hour("recordedAt").alias("hour"),
        F.col("isClicked").cast("double").alias("label"),
        (F.col("recordedAt") < split).alias("_is_train"),
        F.exp(-(F.unix_timestamp(split) - F.unix_timestamp("recordedAt")) / F.lit(86400.0 * decay_days)).alias("_w"),
    )
    # Every feature counts the rows again, and the fit reads the features several times.
    feats = written(encode_click_rates(written(rows, "viewed-results")), "click-features")
    assembler = VectorAssembler(inputCols=[f"{k}LogOdds" for k in CLICK_FEATURES], outputCol="features")
    feats = assembler.transform(feats)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="_w", regParam=1e-4, maxIter=100)
    model = lr.fit(feats.where(F.col("_is_train")))
    scored = model.transform(feats.where(~F.col("_is_train")))
    return scored.select("id", vector_to_array("probability")[1].alias("probability"))

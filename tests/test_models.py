"""Prior fit on made-up product counts: both the finite and the unbounded case."""

from __future__ import annotations

import math

import numpy as np

from searchlens.operators import modeling


def test_no_finite_maximum_gives_pooled_rate(spark):
    # Every product has the same views and clicks: no spread beyond binomial.
    rows = [(f"p{i}", 10, 2) for i in range(50)]
    df = spark.createDataFrame(rows, "productId string, viewed bigint, clicked bigint")
    out = modeling.smoothed_ctr(df).collect()
    assert all(r.alpha is None and r.beta is None for r in out)
    assert all(abs(r.smoothedCtr - 0.2) < 1e-12 for r in out)


def test_overdispersed_counts_give_a_finite_prior(spark):
    # Half the products are clicked far more often than the others.
    rows = [(f"a{i}", 20, 15) for i in range(30)] + [(f"b{i}", 20, 1) for i in range(30)]
    df = spark.createDataFrame(rows, "productId string, viewed bigint, clicked bigint")
    out = modeling.smoothed_ctr(df).collect()
    a, b = out[0].alpha, out[0].beta
    assert a > 0 and b > 0

    def ll(x, y):
        return sum(math.lgamma(c + x) + math.lgamma(v - c + y) - math.lgamma(v + x + y)
                   - math.lgamma(x) - math.lgamma(y) + math.lgamma(x + y) for _, v, c in rows)

    for fa, fb in [(1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99)]:
        assert ll(a * fa, b * fb) <= ll(a, b) + 1e-9


def test_position_bias_recovers_a_known_curve(spark):
    # Clicks made up from a known examination curve; most products are shown twice only.
    rng = np.random.default_rng(5)
    examined = np.array([1.0, 0.7, 0.5, 0.4])
    product = np.repeat(np.arange(40_000), 2)
    rank = rng.integers(0, 4, len(product))
    relevance = rng.beta(2, 5, 40_000)[product]
    clicked = rng.random(len(product)) < examined[rank] * relevance
    rows = [(f"p{p}", int(r) + 1, bool(c)) for p, r, c in zip(product, rank, clicked)]
    rows += [("p0", 0, True), ("p0", -1, True), (None, 1, True)]
    df = spark.createDataFrame(rows, "productId string, rank int, isClicked boolean")
    out = {r["rank"]: r.relativeExamination for r in modeling.estimate_position_bias(df).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert all(abs(out[k + 1] - e) < 0.08 for k, e in enumerate(examined))


def test_no_prior_when_every_product_has_all_clicks_or_none(spark):
    """The likelihood rises towards a prior of 0 and has no finite maximum."""
    counts = spark.createDataFrame([("a", 5, 0), ("b", 7, 7), ("c", 3, 0), ("d", 2, 2)], "productId string, viewed long, clicked long")
    rows = modeling.smoothed_ctr(counts).collect()
    assert {(r.alpha, r.beta, r.smoothedCtr) for r in rows} == {(None, None, 9 / 17)}

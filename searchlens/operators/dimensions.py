"""Dimensions of the metrics: shopper country over time and the ranker behind a version.

Country is an as-of lookup: the profile version of the shopper written last at
or before the event. Profile versions become validity intervals
[updated_at, next updated_at) first, so each event matches exactly one interval
in an equi-join on the user id with a range condition; there is no
events-times-versions blow-up, and a hot user (a crawler) only skews the event
side of the join, which adaptive execution splits. Guest events (NULL user) are
spread over tasks by a hash instead of all landing on the NULL key's task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from searchlens.functions.stats import normal_two_sided_p, safe_ratio


def clean_country(country) -> F.Column:
    """Without white space around it, in upper case; NULL when empty."""
    c = F.upper(F.regexp_replace(country, r"(?U)^\s+|\s+$", ""))
    return F.when(c != "", c)


def _winning_versions(profiles: DataFrame) -> DataFrame:
    """One version per (user, updated_at): greatest cleaned country (NULL last), then latest sign-up."""
    p = profiles.where(F.col("user_id").isNotNull()).distinct().withColumn("country_clean", clean_country(F.col("country")))
    order = F.struct(F.col("country_clean"), F.col("signed_up_at"))
    return p.groupBy("user_id", "updated_at").agg(
        F.max_by(F.struct("country_clean", "signed_up_at"), order).alias("_v"),
        F.count(F.lit(1)).alias("_versions"),
    ).select(
        "user_id",
        "updated_at",
        F.col("_v.country_clean").alias("country"),
        F.col("_v.signed_up_at").alias("signed_up_at"),
        "_versions",
    )


def current_shopper_profiles(profiles: DataFrame) -> DataFrame:
    """One row per user: the latest profile version, cleaned, with the number of versions."""
    v = _winning_versions(profiles)
    return v.groupBy("user_id").agg(
        F.max_by(F.struct("country", "signed_up_at", "updated_at"), F.col("updated_at")).alias("_c"),
        F.sum("_versions").alias("versions"),
    ).select(
        "user_id",
        F.col("_c.country").alias("country"),
        F.col("_c.signed_up_at").alias("signed_up_at"),
        F.col("_c.updated_at").alias("updated_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def country_intervals(profiles: DataFrame) -> DataFrame:
    """(user_id, valid_from, valid_to, country): when each cleaned country was current.

    valid_to is the next version's updated_at, NULL for the latest version.
    """
    v = _winning_versions(profiles)
    nxt = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    return v.select(
        "user_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "country",
    )


def with_country(events: DataFrame, intervals: DataFrame, user_col: str = "userId", time_col: str = "recordedAt") -> DataFrame:
    """Adds ``country`` valid for the event's user at the event's time (NULL if none).

    Guest events (NULL user) can be a large share of all events, and a shuffle
    join sends every NULL key to the same task. They get a join key spread by a
    hash of the whole row instead; the ``isNotNull`` term keeps them from ever
    matching, so they come out with a NULL country as before.
    """
    iv = intervals.select(
        F.col("user_id").alias("_uid"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        F.col("country").alias("_country"),
    )
    hashable = [events[f.name] for f in events.schema.fields if not isinstance(f.dataType, MapType)]
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*hashable).cast("string"))
    ev = events.withColumn("_ukey", F.coalesce(F.col(user_col), spread))
    t = ev[time_col]
    cond = (
        (ev["_ukey"] == iv["_uid"])
        & ev[user_col].isNotNull()
        & (iv["_from"] <= t)
        & (iv["_to"].isNull() | (t < iv["_to"]))
    )
    joined = ev.join(iv, cond, "left").drop("_ukey", "_uid", "_from", "_to")
    return joined.withColumnRenamed("_country", "country")


def ranker_of(df: DataFrame, releases: DataFrame, version_col: str = "appVersion") -> DataFrame:
    """Adds ``ranker`` by exact appVersion match; unknown or NULL versions get NULL.

    The releases table is normally a short list of application versions. It is
    not hinted: the planner broadcasts it only while its measured size stays
    under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
    that at run time) and shuffles both sides on the version otherwise.
    """
    r = releases.select(F.col("app_version").alias("_ver"), F.col("ranker"))
    return df.join(r, df[version_col] == r["_ver"], "left").drop("_ver")


def ctr_significance(comparison: DataFrame) -> DataFrame:
    """Two-proportion z-test of CTR for every pair of rankers (rankerA < rankerB).

    ``comparison`` has one row per ranker; it comes from the releases table, a
    short fixed list, so the pairing stays tiny.
    """
    c = comparison.where(F.col("ranker").isNotNull() & (F.col("viewed") > 0)).select(
        "ranker", "viewed", "clicked"
    )
    a = c.select(*[F.col(x).alias(f"{x}A") for x in c.columns])
    b = c.select(*[F.col(x).alias(f"{x}B") for x in c.columns])
    pairs = a.join(b, F.col("rankerA") < F.col("rankerB"))
    ctr_a = F.col("clickedA") / F.col("viewedA")
    ctr_b = F.col("clickedB") / F.col("viewedB")
    pooled = (F.col("clickedA") + F.col("clickedB")) / (F.col("viewedA") + F.col("viewedB"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / F.col("viewedA") + F.lit(1.0) / F.col("viewedB")))
    z = F.when(se > 0, (ctr_a - ctr_b) / se)
    out = pairs.select(
        "rankerA", "rankerB", "viewedA", "clickedA", "viewedB", "clickedB",
        ctr_a.alias("ctrA"), ctr_b.alias("ctrB"), z.alias("z"),
    )
    return out.withColumn("pValue", F.when(F.col("z").isNotNull(), normal_two_sided_p(F.col("z"))))


__all__ = [
    "clean_country",
    "country_intervals",
    "ctr_significance",
    "current_shopper_profiles",
    "ranker_of",
    "safe_ratio",
    "with_country",
]

"""Turning scores into chances of engagement, and finding the groups that these misjudge."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.stats import normal_two_sided_udf
from leadspark.operators.ordering import with_position
from leadspark.session import checkpoint_dir

#: Columns whose values, alone and in pairs, make the segments to look at.
SEGMENT_COLUMNS = ("companyindustry", "companylocation", "companysize", "companytype", "industry", "languages",
                   "location")


def fit_curve(evidence: DataFrame) -> IsotonicRegressionModel | None:
    """The never-falling curve of ``score`` closest to the outcomes ``engaged``; None without any.

    Outcomes are averaged per distinct score before the fit.  What reaches the driver
    is one point per level of each partition's curve, and a partition of n leads has
    n^(2/3) levels at most, because each level is a different fraction of whole numbers.
    """
    known = evidence.where(F.col("score").isNotNull() & ~F.isnan("score") & F.col("engaged").isNotNull())
    points = known.groupBy("score").agg(F.avg(F.col("engaged").cast("double")).alias("share"),
                                        F.count(F.lit(1)).cast("double").alias("leads")).persist()
    try:
        if points.isEmpty():
            return None
        return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="leads",
                                  predictionCol="probability").fit(points)
    finally:
        points.unpersist()


def with_probability(scored: DataFrame, curve: IsotonicRegressionModel | None) -> DataFrame:
    """Scored leads with their ``probability``: straight between evidence scores, level beyond them.

    It is null without a curve and for scores that are not a number.
    """
    if curve is None:
        return scored.withColumn("probability", F.lit(None).cast("double"))
    usable = F.when(F.col("score").isNotNull() & ~F.isnan("score"), F.col("score"))
    rated = curve.setFeaturesCol("_usable").transform(scored.withColumn("_usable", F.coalesce(usable, F.lit(0.0))))
    return rated.withColumn("probability", F.when(usable.isNotNull(), F.col("probability"))).drop("_usable")


def _group_value(name: str) -> Column:
    """A column's value in lower case without outer white space; blank counts as missing."""
    text = F.regexp_replace(F.lower(F.col(name).cast("string")), r"^\s+|\s+$", "")
    return F.when(text != "", text)


def segments(leads: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Each lead once per segment it belongs to: a value of one column, or of two."""
    def segment(a: str, b: str | None = None) -> Column:
        missing = F.lit(None).cast("string")
        return F.struct(F.lit(a).alias("column_a"), F.col(f"_{a}").alias("value_a"),
                        (F.lit(b) if b else missing).alias("column_b"),
                        (F.col(f"_{b}") if b else missing).alias("value_b"))
    ready = leads.select("probability", "engaged", *[_group_value(c).alias(f"_{c}") for c in columns])
    every = [segment(c) for c in columns] + [segment(a, b) for a, b in combinations(columns, 2)]
    return ready.select("probability", "engaged", F.explode(F.array(*every)).alias("s")).select(
        "s.*", "probability", "engaged")


def misjudged_segments(leads: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS, min_leads: int = 50,
                       level: float = 0.05) -> DataFrame:
    """Segments whose engaged share departs from what the leads' probabilities promise.

    A normal test compares outcomes with the sum of the probabilities; where these leave
    no room for chance (all 0 or 1) there is no test.  ``level`` bounds the expected
    share of false findings among the marked segments (Benjamini-Hochberg).
    """
    checkpoint_dir(leads.sparkSession)
    p, hit = F.col("probability"), F.col("engaged").cast("double")
    key = ["column_a", "value_a", "column_b", "value_b"]
    found = segments(leads, columns).groupBy(*key).agg(
        F.count(F.lit(1)).alias("leads"), F.avg(p).alias("expected_rate"), F.avg(hit).alias("engagement_rate"),
        F.sum(hit - p).alias("_gap"), F.sqrt(F.sum(p * (1 - p))).alias("_spread")).where(F.col("leads") >= min_leads)
    tested = found.withColumn("p_value", normal_two_sided_udf(
        F.when(F.col("_spread") > 0, F.col("_gap") / F.col("_spread")))).drop("_gap", "_spread").checkpoint()
    ranked = with_position(tested.where(F.col("p_value").isNotNull()).select("p_value", *key),
                           [F.col("p_value"), *[F.col(c).asc_nulls_first() for c in key]], "_rank")
    tests = tested.select(F.count("p_value")).scalar()
    limit = ranked.where(F.col("p_value") <= level * F.col("_rank") / tests).select(F.max("p_value")).scalar()
    return tested.withColumn("misjudged", F.coalesce(F.col("p_value") <= limit, F.lit(False)))

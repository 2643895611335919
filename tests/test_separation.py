"""Telling two sides of rows apart by all features together."""

import random

from pyspark.sql import functions as F

from leadspark.operators.drift import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from leadspark.plans.drift import separability


def entries(spark, n, combine):
    """Made-up log entries; ``combine(rng, current)`` gives the values of two features."""
    rng, rows = random.Random(3), []
    for i in range(n):
        current = i % 3 == 0
        size, score = combine(rng, current)
        rows.append((f"line {i}", current, size, score, rng.choice(["a", "b", None]), rng.random() if i % 5 else None))
    frame = spark.createDataFrame(rows, "line string, current boolean, companysize string, llm_quality double, "
                                        "languages string, llm_engagement double")
    known = {"companysize", "llm_quality", "languages", "llm_engagement"}
    return frame.select("*", *[F.lit(None).cast("string").alias(c) for c in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES) if c not in known])


def auc(rows):
    return separability(rows, F.col("current")).first()


def test_random_sides_score_one_half(spark):
    rows = entries(spark, 2400, lambda rng, current: (rng.choice("xyz"), rng.random()))
    found = auc(rows)
    assert (found.n_ref, found.n_cur) == (1600, 800) and abs(found.roc_auc - 0.5) < 0.05
    assert auc(rows.repartition(7)) == found  # the order of rows does not matter
    repeated = auc(rows.unionAll(rows).unionAll(rows))  # repeats of a line give nothing away
    assert abs(repeated.roc_auc - 0.5) < 0.05


def test_finds_a_change_in_how_two_features_combine(spark):
    def combine(rng, current):  # each feature alone is the same on both sides
        high = rng.random() < 0.5
        return "xz"[high == (rng.random() < (0.85 if current else 0.15))], rng.random() / 2 + high / 2
    assert auc(entries(spark, 1500, combine)).roc_auc > 0.75


def test_an_empty_side_has_no_area(spark):
    rows = entries(spark, 30, lambda rng, current: ("x", 1.0)).where("NOT current")
    assert tuple(auc(rows)) == (20, 0, None)
    assert tuple(auc(rows.where("line = ''"))) == (0, 0, None)

"""Drift verdicts on seeded same and shifted samples; statistics against direct formulas."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from leadspark.functions.stats import ks_pvalue
from leadspark.operators import drift
from leadspark.plans.drift import summarize_drift, weekly_drift
from leadspark.plans.logs import predictions


def _rows(spark, ref, cur, feature="x", numeric=True):
    data = [("ref", v) for v in ref] + [("cur", v) for v in cur]
    t = "double" if numeric else "string"
    df = spark.createDataFrame(data, f"side string, {feature} {t}")
    return drift.paired_counts(drift.long_values(df, [feature], numeric))


def test_ks_and_wasserstein_same_and_shifted(spark):
    rng = random.Random(1)
    ref = [rng.gauss(0, 1) for _ in range(300)]
    same = [rng.gauss(0, 1) for _ in range(200)]
    shifted = [rng.gauss(1, 1) for _ in range(200)]
    r_same = drift.ks_test(_rows(spark, ref, same)).first()
    r_shift = drift.ks_test(_rows(spark, ref, shifted)).first()
    assert r_same["p_value"] > 0.05 and r_shift["p_value"] < 1e-6
    w = drift.wasserstein(_rows(spark, ref, shifted)).first()["distance"]
    a, b = np.sort(ref), np.sort(shifted)
    v = np.union1d(a, b)
    fa = np.searchsorted(a, v, side="right") / len(a)
    fb = np.searchsorted(b, v, side="right") / len(b)
    assert math.isclose(w, np.sum(np.abs(fa - fb)[:-1] * np.diff(v)) / np.std(a), rel_tol=1e-9)


def test_chi2_new_category_and_z_test(spark):
    t = drift.chi2_test(_rows(spark, ["a"] * 50 + ["b"] * 50 + ["c"] * 10,
                              ["a"] * 40 + ["b"] * 40 + ["d"], numeric=False)).first()
    assert t["test"] == "chi2" and t["p_value"] == 0.0
    z = drift.chi2_test(_rows(spark, ["y"] * 30 + ["n"] * 70, ["y"] * 70 + ["n"] * 30,
                              numeric=False)).first()
    assert z["test"] == "z" and z["p_value"] < 1e-6


def test_psi_and_cramers_v(spark):
    counts = _rows(spark, ["a"] * 50 + ["b"] * 50, ["a"] * 90 + ["b"] * 10, numeric=False)
    p = drift.psi(counts).first()
    expect = (0.9 - 0.5) * math.log(0.9 / 0.5) + (0.1 - 0.5) * math.log(0.1 / 0.5)
    assert math.isclose(p["psi"], expect) and p["band"] == "significant"
    v = drift.cramers_v(counts).first()
    # 2x2 table [[50, 50], [90, 10]]: V = |ad - bc| / sqrt(row and column products)
    assert math.isclose(v["cramers_v"], abs(50 * 10 - 50 * 90) / math.sqrt(100 * 100 * 140 * 60))
    one = drift.cramers_v(_rows(spark, ["a"] * 3, ["a"] * 4, numeric=False)).first()
    assert one["cramers_v"] == 0.0 and not one["drift"]


def test_new_and_retired_features_do_not_fail(spark):
    counts = spark.createDataFrame([("all", "new", "a", 0, 5), ("all", "new", "b", 0, 5), ("all", "retired", "a", 7, 0)],
                                   "cmp string, feature string, value string, n_ref long, n_cur long")
    for row in drift.chi2_test(counts).collect():
        assert row.statistic is None and row.p_value is None
    assert [r.distance for r in drift.jensen_shannon(counts).collect()] == [None, None]
    assert all(r.psi > 0 for r in drift.psi(counts).collect())
    assert drift.cramers_v(counts).count() == 2


def test_counts_in_the_billions(spark):
    n = 5_000_000_000
    counts = spark.createDataFrame([("all", "f", v, k * n, k * n) for v, k in (("a", 1), ("b", 2), ("c", 3))],
                                   "cmp string, feature string, value string, n_ref long, n_cur long")
    row = drift.chi2_test(counts).first()
    assert abs(row.statistic) < 1e-3 and row.p_value > 0.99 and row.n_ref == 6 * n
    assert drift.cramers_v(counts).first().cramers_v < 1e-6


def test_nearly_equal_large_samples_do_not_drift():
    assert ks_pvalue(1e-6, 10**6, 10**6) == 1.0
    below, above = (ks_pvalue(x / 500**0.5, 1000, 1000) for x in (1.1799999, 1.1800001))
    assert abs(below - above) < 1e-6


def test_week_without_values_of_a_feature_counts_it_as_the_summary_does(spark, small):
    rows = predictions(spark, small)
    week = F.col("ts").between(F.to_timestamp(F.lit("2025-06-02T00:00:00Z")), F.to_timestamp(F.lit("2025-06-08T23:59:59Z")))
    base = F.col("ts") < F.to_timestamp(F.lit("2025-02-03T00:00:00Z"))
    rows = (rows.where(week | base).withColumn("languages", F.when(base, F.col("languages")))
            .withColumn("llm_quality", F.when(base, F.col("llm_quality"))).persist())
    verdict = weekly_drift(rows).first()
    summary = summarize_drift(rows.withColumn("side", F.when(base, "ref").otherwise("cur"))).first()
    assert verdict.n_features == summary.n_features == 16
    assert (verdict.n_drifted, verdict.drift_share) == (summary.n_drifted, summary.drift_share)

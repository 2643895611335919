"""Drift tests between a reference and current periods of logged inputs.

Everything starts from one count table, ``(cmp, feature, value, n_ref,
n_cur)``: ``cmp`` names a comparison (one reference/current pair, e.g. one
week against the baseline), and the counts come from a partially
aggregated ``groupBy``, so data of any size is reduced to distinct values
per feature before any test.  Tests then aggregate that table per
``(cmp, feature)``:

* KS statistic and Wasserstein-1 distance from distributed running sums in
  value order (``running_totals``), the latter with the next distinct value;
* chi-square goodness of fit (or a two-proportion z-test for two-valued
  features), Jensen-Shannon distance, PSI and Cramer's V from sums over
  categories.

Only one row per (comparison, feature) gets a p-value, by pandas UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.stats import chi2_sf_udf, ks_pvalue_udf, normal_two_sided_udf
from leadspark.operators.ordering import running_totals

# Logged lead features checked for drift: numeric ones and categorical ones.
NUMERIC_FEATURES = ("llm_quality", "llm_engagement", "llm_decision_maker", "companyfoundedon")
CATEGORICAL_FEATURES = ("llm_seniority", "llm_geography", "llm_business_type", "companysize",
                        "companytype", "llm_industry", "industry", "companyindustry", "languages",
                        "location", "companylocation", "llm_company_fit")
P_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
LARGE_REFERENCE = 1000


def long_values(rows: DataFrame, features: Sequence[str], numeric: bool,
                cmp: Column | None = None, side: Column | None = None) -> DataFrame:
    """(cmp, side, feature, value) with nulls dropped per feature."""
    t = "double" if numeric else "string"
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(t).alias("value"))
                      for f in features])
    base = rows.select((cmp if cmp is not None else F.lit("all")).alias("cmp"),
                       (side if side is not None else F.col("side")).alias("side"),
                       F.inline(pairs))
    return base.where(F.col("value").isNotNull())


def paired_counts(long: DataFrame) -> DataFrame:
    return long.groupBy("cmp", "feature", "value").agg(
        F.count_if(F.col("side") == "ref").alias("n_ref"),
        F.count_if(F.col("side") == "cur").alias("n_cur"))


def _totals(counts: DataFrame) -> DataFrame:
    """Per (cmp, feature) totals: one row per comparison and feature, so always
    broadcast when joined back (the join keys are few, a shuffle would skew).
    Totals are doubles, so that products of counts cannot overflow."""
    return counts.groupBy("cmp", "feature").agg(
        F.sum("n_ref").cast("double").alias("tot_ref"), F.sum("n_cur").cast("double").alias("tot_cur"),
        F.count_if(F.col("n_ref") > 0).alias("k_ref"), F.count(F.lit(1)).alias("k_all"))


def numeric_distances(counts: DataFrame) -> DataFrame:
    """KS statistic and reference-scaled Wasserstein-1 per (cmp, feature), one ordered pass.

    Both come from the same running sums of reference and current counts in
    value order: KS is the largest gap of the two distribution functions,
    Wasserstein the gap integrated up to the next distinct value.
    """
    tot = _totals(counts)
    cum = running_totals(counts, [F.col("value")], {"c_ref": F.col("n_ref"), "c_cur": F.col("n_cur")},
                         group=["cmp", "feature"], next_of="value")
    j = cum.join(F.broadcast(tot), ["cmp", "feature"])
    gap = F.abs(F.try_divide(F.col("c_ref"), F.col("tot_ref"))
                - F.try_divide(F.col("c_cur"), F.col("tot_cur")))
    area = F.coalesce(gap * (F.col("next_value") - F.col("value")), F.lit(0.0))
    agg = j.groupBy("cmp", "feature", "tot_ref", "tot_cur").agg(
        F.max(gap).alias("statistic"), F.sum(area).alias("w"),
        F.sum(F.col("n_ref") * F.col("value")).alias("_sx"),
        F.sum(F.col("n_ref") * F.col("value") * F.col("value")).alias("_sxx"))
    mean = F.try_divide("_sx", "tot_ref")
    sd = F.sqrt(F.greatest(F.try_divide("_sxx", "tot_ref") - mean * mean, F.lit(0.0)))
    empty = (F.col("tot_ref") == 0) | (F.col("tot_cur") == 0)
    return agg.select(
        "cmp", "feature", F.col("tot_ref").cast("long").alias("n_ref"), F.col("tot_cur").cast("long").alias("n_cur"),
        F.when(~empty, F.col("statistic")).alias("statistic"),
        F.when(~empty, ks_pvalue_udf(F.col("statistic"), F.col("tot_ref"), F.col("tot_cur")))
        .alias("p_value"),
        F.when(~empty & (sd > 1e-12 * F.greatest(F.abs(mean), F.lit(1.0))), F.col("w") / sd)
        .alias("distance"))


def ks_test(counts: DataFrame) -> DataFrame:
    """Two-sample KS per (cmp, feature) on numeric value counts."""
    return numeric_distances(counts).select("cmp", "feature", "n_ref", "n_cur", "statistic",
                                            "p_value")


def chi2_test(counts: DataFrame, two_sample: bool = False) -> DataFrame:
    """Chi-square of current counts against reference shares; z-test when two values.

    With ``two_sample``, both sides are samples: the expected counts of each
    follow the shares of both together.

    Over reference categories, sum((o - e)^2 / e) = sum(o^2 / e) - 2 sum(o) + N_cur,
    because the expected counts sum to N_cur; so categories absent from the
    current period need no row of their own.
    """
    tot = _totals(counts)
    j = counts.join(F.broadcast(tot), ["cmp", "feature"])
    expected = F.try_divide(F.col("tot_cur") * F.col("n_ref"), F.col("tot_ref"))
    agg = j.groupBy("cmp", "feature", "tot_ref", "tot_cur", "k_ref", "k_all").agg(
        F.sum(F.when(F.col("n_ref") > 0, F.try_divide(F.col("n_cur").cast("double") * F.col("n_cur"), expected))).alias("_s"),
        F.sum(F.when(F.col("n_ref") > 0, F.col("n_cur"))).alias("_o"),
        F.count_if((F.col("n_ref") == 0) & (F.col("n_cur") > 0)).alias("_new"),
        F.sum(F.col("n_ref").cast("double") * F.col("n_ref") / (F.col("n_ref") + F.col("n_cur"))).alias("_pr"),
        F.sum(F.col("n_cur").cast("double") * F.col("n_cur") / (F.col("n_ref") + F.col("n_cur"))).alias("_pc"),
        F.min("value").alias("_v"),
        F.min_by("n_ref", "value").alias("_r1"), F.min_by("n_cur", "value").alias("_c1"))
    one = F.coalesce(F.col("_s"), F.lit(0.0)) - 2.0 * F.coalesce(F.col("_o"), F.lit(0)) + F.col("tot_cur")
    both = (F.col("tot_ref") + F.col("tot_cur")) * (
        F.try_divide("_pr", "tot_ref") + F.try_divide("_pc", "tot_cur") - 1)
    chi = F.greatest(both, F.lit(0.0)) if two_sample else one
    p1 = F.try_divide("_r1", "tot_ref")
    p2 = F.try_divide("_c1", "tot_cur")
    pooled = (F.col("_r1") + F.col("_c1")) / (F.col("tot_ref") + F.col("tot_cur"))
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), "tot_ref") + F.try_divide(F.lit(1.0), "tot_cur")))
    z = F.when(se > 0, (p1 - p2) / se).otherwise(F.lit(0.0))
    is_z = F.col("k_all") == 2
    one_sided = (F.col("tot_ref") == 0) | (F.col("tot_cur") == 0)
    stat = F.when(~one_sided, F.when(is_z, z).otherwise(chi))
    p = (F.when(one_sided, F.lit(None).cast("double"))
         .when(is_z, normal_two_sided_udf(z))
         .when((F.col("_new") > 0) & F.lit(not two_sample), F.lit(0.0))
         .otherwise(chi2_sf_udf(chi, F.col("k_all" if two_sample else "k_ref") - 1)))
    return agg.select("cmp", "feature", F.when(is_z, "z").otherwise("chi2").alias("test"),
                      stat.alias("statistic"), p.alias("p_value"),
                      F.col("tot_ref").cast("long").alias("n_ref"), F.col("tot_cur").cast("long").alias("n_cur"))


def wasserstein(counts: DataFrame) -> DataFrame:
    """Wasserstein-1 between the empirical distributions over the reference deviation."""
    return numeric_distances(counts).select("cmp", "feature", "distance", "n_ref", "n_cur")


def jensen_shannon(counts: DataFrame) -> DataFrame:
    """Square root of the Jensen-Shannon divergence (natural log) of category shares.

    Null where a feature has values in one period only.
    """
    tot = _totals(counts)
    j = counts.join(F.broadcast(tot), ["cmp", "feature"])
    p = F.try_divide("n_ref", "tot_ref")
    q = F.try_divide("n_cur", "tot_cur")
    m = (p + q) / 2.0
    term = (F.when(p > 0, 0.5 * p * F.log(p / m)).otherwise(0.0)
            + F.when(q > 0, 0.5 * q * F.log(q / m)).otherwise(0.0))
    agg = j.groupBy("cmp", "feature", "tot_ref", "tot_cur").agg(F.sum(term).alias("js"))
    both = (F.col("tot_ref") > 0) & (F.col("tot_cur") > 0)
    return agg.select("cmp", "feature", F.when(both, F.sqrt(F.greatest(F.col("js"), F.lit(0.0)))).alias("distance"),
                      F.col("tot_ref").cast("long").alias("n_ref"), F.col("tot_cur").cast("long").alias("n_cur"))


def cramers_v(counts: DataFrame) -> DataFrame:
    """Cramer's V of the 2 x k (period x category) table."""
    tot = _totals(counts)
    j = counts.join(F.broadcast(tot), ["cmp", "feature"])
    n = F.col("tot_ref") + F.col("tot_cur")
    col_total = F.col("n_ref") + F.col("n_cur")
    e_ref = F.col("tot_ref") * col_total / n
    e_cur = F.col("tot_cur") * col_total / n
    term = (F.when(e_ref > 0, (F.col("n_ref") - e_ref) ** 2 / e_ref).otherwise(0.0)
            + F.when(e_cur > 0, (F.col("n_cur") - e_cur) ** 2 / e_cur).otherwise(0.0))
    agg = j.groupBy("cmp", "feature", "k_all").agg(F.sum(term).alias("chi2"), F.first(n).alias("N"))
    v = F.when(F.col("k_all") <= 1, F.lit(0.0)).otherwise(F.sqrt(F.col("chi2") / F.col("N")))
    return agg.select("cmp", "feature", v.alias("cramers_v"), (v > 0.3).alias("drift"))


def psi_numeric(long: DataFrame, bins: int = 10) -> DataFrame:
    """Per (cmp, feature): reference-range equal-width bin of each value, counted by side."""
    rng = long.where(F.col("side") == "ref").groupBy("cmp", "feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    j = long.join(F.broadcast(rng), ["cmp", "feature"])  # one row per (cmp, feature)
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(w <= 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / w) + 1, F.lit(1)), F.lit(bins)))
    return paired_counts(j.select("cmp", "side", "feature", b.cast("string").alias("value")))


def psi(counts: DataFrame, floor: float = 1e-4) -> DataFrame:
    """Population stability index over bins or categories, shares floored."""
    tot = _totals(counts)
    j = counts.join(F.broadcast(tot), ["cmp", "feature"])
    q = F.greatest(F.try_divide("n_ref", "tot_ref"), F.lit(floor))  # a side without values has the floor
    p = F.greatest(F.try_divide("n_cur", "tot_cur"), F.lit(floor))
    agg = j.groupBy("cmp", "feature").agg(F.sum((p - q) * F.log(p / q)).alias("psi"))
    return agg.select("cmp", "feature", "psi",
                      F.when(F.col("psi") < 0.1, "none").when(F.col("psi") < 0.25, "moderate")
                      .otherwise("significant").alias("band"))


def drift_report(num_counts: DataFrame, cat_counts: DataFrame,
                 numeric: Sequence[str] = NUMERIC_FEATURES,
                 large_reference: int = LARGE_REFERENCE, max_categorical_values: int = 5,
                 two_sample: bool = False) -> DataFrame:
    """Per (cmp, feature): the chosen test, score, threshold, verdict and sample sizes.

    A numeric feature with at most ``max_categorical_values`` distinct
    reference values is treated as categorical.  With more than
    ``large_reference`` reference rows a distance is used (Wasserstein for
    numeric, Jensen-Shannon for categorical, drift at >= 0.1); otherwise a
    test (KS for numeric, chi-square or z for categorical, drift at p < 0.05).
    ``two_sample`` is passed on to ``chi2_test``.
    """
    num_counts = num_counts.persist()
    ref_distinct = num_counts.where(F.col("n_ref") > 0).groupBy("cmp", "feature").agg(
        F.count(F.lit(1)).alias("_kd"))
    kinds = num_counts.select("cmp", "feature").distinct().join(ref_distinct, ["cmp", "feature"], "left")
    as_cat = kinds.where(F.coalesce(F.col("_kd"), F.lit(0)) <= max_categorical_values).select("cmp", "feature")
    as_num = kinds.where(F.coalesce(F.col("_kd"), F.lit(0)) > max_categorical_values).select("cmp", "feature")
    num_c = num_counts.join(F.broadcast(as_num), ["cmp", "feature"], "left_semi")
    cat_c = cat_counts.unionByName(
        num_counts.join(F.broadcast(as_cat), ["cmp", "feature"], "left_semi")
        .withColumn("value", F.col("value").cast("string")))

    big = F.col("n_ref") > large_reference
    dist = numeric_distances(num_c).persist()
    ks = dist.select("cmp", "feature", F.lit("ks").alias("test"),
                     F.col("p_value").alias("score"), "n_ref", "n_cur")
    ws = dist.select("cmp", "feature", F.lit("wasserstein").alias("test"),
                     F.col("distance").alias("score"), "n_ref", "n_cur")
    ch = chi2_test(cat_c, two_sample).select("cmp", "feature", "test", F.col("p_value").alias("score"),
                                 "n_ref", "n_cur")
    js = jensen_shannon(cat_c).select("cmp", "feature", F.lit("jensen_shannon").alias("test"),
                                      F.col("distance").alias("score"), "n_ref", "n_cur")
    chosen = (ks.where(~big).unionByName(ws.where(big))
              .unionByName(ch.where(~big)).unionByName(js.where(big)))
    is_p = F.col("test").isin("ks", "chi2", "z")
    threshold = F.when(is_p, F.lit(P_THRESHOLD)).otherwise(F.lit(DISTANCE_THRESHOLD))
    drift = F.coalesce(F.when(is_p, F.col("score") < threshold).otherwise(F.col("score") >= threshold),
                       F.lit(False))
    return chosen.select("cmp", "feature", "test", "score", threshold.alias("threshold"),
                         drift.alias("drift"), "n_ref", "n_cur")


def dataset_drift(report: DataFrame, share: float = 0.5) -> DataFrame:
    """Per comparison: features tested, drifted, share and dataset verdict."""
    agg = report.groupBy("cmp").agg(
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.count_if("drift").cast("int").alias("n_drifted"),
        F.array_sort(F.collect_list(F.when(F.col("drift"), F.col("feature")))).alias("drifted_features"))
    ds = F.col("n_drifted") / F.col("n_features")
    return agg.select("cmp", "n_features", "n_drifted", ds.alias("drift_share"),
                      (ds >= share).alias("dataset_drift"), "drifted_features")

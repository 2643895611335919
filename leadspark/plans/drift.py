"""Drift jobs over the prediction log: split-period tests, weekly windows, signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import drift
from leadspark.operators.labels import label_engagement
from leadspark.operators.onset import shift_by_date
from leadspark.operators.ordering import with_position
from leadspark.operators.ranking import ranking_quality
from leadspark.operators.separation import cross_scored
from leadspark.plans.contacts import contacts
from leadspark.plans.logs import predictions
from leadspark.sources.logs import PARSED_PREDICTIONS_SQL as _PARSED
from leadspark.session import lasting_path, new_work_path
from leadspark.sources.enrichment import enrichment_items
from leadspark.sources.tables import read_table

SPLIT_AT = dt.datetime(2025, 5, 19, tzinfo=dt.timezone.utc)
BASELINE_END = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp") if value.tzinfo is None \
        else F.to_timestamp(F.lit(value.strftime("%Y-%m-%dT%H:%M:%SZ")))


def sided(spark: SparkSession, folder: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Parsed log entries with side ref (before ``split_at``) or cur."""
    p = predictions(spark, folder)
    return p.withColumn("side", F.when(F.col("ts") < _ts(split_at), "ref").otherwise("cur"))


def side_counts(rows: DataFrame) -> DataFrame:
    """How often each feature has each value on each side; the log is read once."""
    return feature_values(rows, F.col("side")).groupBy("feature", "number", "text").agg(
        F.count_if(F.col("side") == "ref").alias("n_ref"), F.count_if(F.col("side") == "cur").alias("n_cur")).persist()


def _by_kind(counts: DataFrame) -> list[DataFrame]:
    """Counts of numeric and of categorical values, as the drift tests take them."""
    return [counts.where(F.col("feature").isin(*features)).select(
        F.lit("all").alias("cmp"), "feature", F.col(value).alias("value"), "n_ref", "n_cur")
        for features, value in ((drift.NUMERIC_FEATURES, "number"), (drift.CATEGORICAL_FEATURES, "text"))]


def _counts(rows: DataFrame) -> list[DataFrame]:
    return _by_kind(side_counts(rows))


def score_drift_ks(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sample KS test of logged scores, before and after the split date."""
    rows = sided(spark, folder)
    counts = drift.paired_counts(drift.long_values(rows, ["score"], True))
    ks = drift.ks_test(counts)
    base = rows.agg(F.count_if((F.col("side") == "ref") & F.col("score").isNotNull()).alias("n_ref"),
                    F.count_if((F.col("side") == "cur") & F.col("score").isNotNull()).alias("n_cur"))
    out = base.join(ks.drop("n_ref", "n_cur"), how="left")
    return out.select("n_ref", "n_cur", "statistic", "p_value",
                      F.coalesce(F.col("p_value") < drift.P_THRESHOLD, F.lit(False)).alias("drift"))


def categorical_drift_chi2(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square (or z) test per categorical input feature."""
    _, cat = _counts(sided(spark, folder))
    t = drift.chi2_test(cat)
    return t.select("feature", "test", "statistic", "p_value",
                    F.coalesce(F.col("p_value") < drift.P_THRESHOLD, F.lit(False)).alias("drift"))


def distance_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Wasserstein (numeric) or Jensen-Shannon (categorical) distance per feature."""
    num, cat = _counts(sided(spark, folder))
    w = drift.wasserstein(num).select("feature", F.lit("wasserstein").alias("method"), "distance")
    j = drift.jensen_shannon(cat).select("feature", F.lit("jensen_shannon").alias("method"), "distance")
    out = w.unionByName(j)
    return out.select("feature", "method", "distance",
                      F.coalesce(F.col("distance") >= drift.DISTANCE_THRESHOLD, F.lit(False)).alias("drift"))


def _report(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    counts = side_counts(rows)
    if not counts.where((F.col("feature") == ENTRIES) & (F.col("n_ref") > 0)).count():
        raise ValueError("the reference period has no log entries")
    num, cat = _by_kind(counts)
    return drift.drift_report(num, cat), num, cat


def summarize_drift(rows: DataFrame) -> DataFrame:
    """Dataset drift verdict between the log entries of side ref and side cur."""
    report, _, _ = _report(rows)
    return drift.dataset_drift(report).drop("cmp")


def data_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset drift verdict: features tested, drifted, and their share."""
    return summarize_drift(sided(spark, folder))


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature report; both sides' value distributions are written as a side table."""
    report, num, cat = _report(sided(spark, folder))
    dist = num.withColumn("value", F.col("value").cast("string")).unionByName(cat)
    dist.write.parquet(new_work_path(spark, "drift_distributions"))
    return report.drop("cmp")


def psi_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index per input feature, banded."""
    rows = sided(spark, folder)
    num_long = drift.long_values(rows, drift.NUMERIC_FEATURES, True)
    cat = drift.paired_counts(drift.long_values(rows, drift.CATEGORICAL_FEATURES, False))
    out = drift.psi(drift.psi_numeric(num_long)).unionByName(drift.psi(cat))
    return out.drop("cmp")


def cramers_v_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Cramer's V of period against category per categorical feature."""
    _, cat = _counts(sided(spark, folder))
    return drift.cramers_v(cat).drop("cmp")


def retrain_signals(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Alert level and retrain decision from drift, score shift, response rate, age, labels."""
    summary = data_drift_summary(spark, folder)
    ks = score_drift_ks(spark, folder)
    labelled = label_engagement(contacts(spark, folder))
    logs = predictions(spark, folder)
    end = _ts(as_of)
    recent = labelled.where((F.col("exported_at") >= end - F.expr("INTERVAL 30 DAYS"))
                            & (F.col("exported_at") < end))
    newest = logs.agg(F.max("ts")).scalar()  # of entries at the same time, the first source counts
    latest = logs.where(F.col("ts") == newest).agg(F.min_by("model_version", F.struct("source", "model_version")).alias("v"))
    version = latest.select("v").scalar()
    since = logs.where(F.col("model_version") == version).select(F.min("ts")).scalar()
    new_labels = labelled.where(F.col("exported_at") > since).select(F.count(F.lit(1))).scalar()
    rate = recent.select(F.avg(F.col("engaged").cast("double"))).scalar()
    share = summary.select("drift_share").scalar()
    score_p = ks.select("p_value").scalar()
    row = summary.select(
        share.alias("drift_share"), score_p.alias("score_p"), rate.alias("response_rate"),
        version.alias("model_version"), since.alias("model_since"),
        new_labels.alias("new_labels"))
    level = (F.when(F.col("drift_share") < 0.2, "monitor").when(F.col("drift_share") < 0.5, "investigate")
             .otherwise("alert"))
    retrain = (F.coalesce(F.col("drift_share") >= 0.5, F.lit(False))
               | F.coalesce(F.col("score_p") < 0.01, F.lit(False))
               | F.coalesce(F.col("response_rate") < 0.10, F.lit(False))
               | F.coalesce(F.col("model_since") < F.add_months(end, -3).cast("timestamp"), F.lit(False))
               | F.coalesce(F.col("new_labels") > 500, F.lit(False)))
    return row.select("*", level.alias("alert_level"), retrain.alias("retrain"))


def multivariate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How well a classifier tells entries after the split date from earlier ones, by all inputs together."""
    rows = predictions(spark, folder, keep_raw=True)
    return separability(rows, F.col("ts") >= _ts(SPLIT_AT))


def separability(rows: DataFrame, current: Column) -> DataFrame:
    """Entries per side and ROC AUC of telling the sides apart; about 0.5 if nothing has changed.

    ``rows`` have the log's ``line``, by which repeats of an entry are recognised.
    The area is null where a side is empty.
    """
    scored = cross_scored(rows, current, F.col("line"), drift.NUMERIC_FEATURES, drift.CATEGORICAL_FEATURES)
    sizes = rows.agg(F.count_if(~current).alias("n_ref"), F.count_if(current).alias("n_cur"))
    return sizes.join(ranking_quality(scored).select("roc_auc"), how="left")  # one row each


NUMBER_PRESETS = ("quality_score", "engagement_score", "decision_maker_score")
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def value_drift_of_calls(calls: DataFrame) -> DataFrame:
    """Per enrichment preset, whether the values in replies to late calls differ from those to early ones.

    The calls that yield an item are halved by time.  Numbers count if written as
    such; labels are compared without case and outer white space.  Without values
    on a side there is no test and no drift; a preset without items has no row.
    """
    items = enrichment_items(calls).groupBy("preset", "call_id", "requested_at", "idx").agg(
        F.max_by("value", "pos").alias("value")).persist()  # of a repeated index, the later item counts
    used = items.select("preset", "call_id", "requested_at").distinct()
    sizes = used.groupBy("preset").agg(F.count(F.lit(1)).alias("calls"))  # one row per preset
    placed = with_position(used, [F.col("requested_at"), F.col("call_id")], group=["preset"])
    early = F.col("position") <= F.floor(F.col("calls") / 2)
    sides = placed.join(F.broadcast(sizes), "preset").select("call_id", F.when(early, "ref").otherwise("cur").alias("side"))
    text = F.regexp_replace("value", r"(?U)^\s+|\s+$", "")
    values = items.join(sides, "call_id").select(F.lit("all").alias("cmp"), "side", F.col("preset").alias("feature"), text.alias("value"))
    is_number = F.col("feature").isin(*NUMBER_PRESETS)
    numbers = values.where(is_number & F.col("value").rlike(_JSON_NUMBER)).withColumn("value", F.col("value").cast("double"))
    labels = values.where(~is_number & F.col("value").isNotNull()).withColumn("value", F.lower("value"))
    report = drift.drift_report(drift.paired_counts(numbers), drift.paired_counts(labels), two_sample=True)
    tested = F.col("score").isNotNull() & (F.col("n_ref") > 0) & (F.col("n_cur") > 0)
    return sizes.join(report, F.col("preset") == F.col("feature"), "left").select(
        "preset", *[F.when(tested, F.col(c)).alias(c) for c in ("test", "score", "threshold")],
        F.coalesce(tested & F.col("drift"), F.lit(False)).alias("drift"),
        F.coalesce("n_ref", F.lit(0)).alias("n_early"), F.coalesce("n_cur", F.lit(0)).alias("n_late"))


def enrichment_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a changed model or prompt shows in the enrichment values of late calls."""
    return value_drift_of_calls(read_table(spark, folder, "enrichment_calls"))


BASELINE = "baseline"
ENTRIES = "entries"  # stands in for a feature where entries are counted


def feature_values(entries: DataFrame, *keep: Column) -> DataFrame:
    """One row per entry and feature that it has: ``keep``, feature, and the value as number or text."""
    def pair(feature, number=None, text=None):
        return F.struct(F.lit(feature).alias("feature"), F.lit(number).cast("double").alias("number"),
                        F.lit(text).cast("string").alias("text"))

    pairs = F.array(pair(ENTRIES, text=ENTRIES), *[pair(f, number=F.col(f)) for f in drift.NUMERIC_FEATURES],
                    *[pair(f, text=F.col(f)) for f in drift.CATEGORICAL_FEATURES])
    return entries.select(*keep, F.inline(pairs)).where(F.col("number").isNotNull() | F.col("text").isNotNull())


def value_counts(entries: DataFrame, baseline_end: dt.datetime = BASELINE_END) -> DataFrame:
    """How often each feature has each value, in the baseline and in every later week.

    Columns: period (``baseline`` or a Monday), feature, number or text, n.
    Counts of separate parts of the log add up to those of the whole log.
    """
    week = F.to_date(F.date_trunc("week", F.col("ts"))).cast("string")
    period = F.when(F.col("ts") < _ts(baseline_end), BASELINE).otherwise(week)
    return (feature_values(entries, period.alias("period"))
            .groupBy("period", "feature", "number", "text").agg(F.count(F.lit(1)).alias("n")))


def drift_of_weeks(counts: DataFrame) -> DataFrame:
    """Drift verdict of each week in ``value_counts``, against the baseline.

    The baseline's counts are paired with every week that has entries, also where
    a feature has no values in that week.  The work grows with weeks and distinct
    values, not with entries.
    """
    base, later = (counts.where(c) for c in (F.col("period") == BASELINE, F.col("period") != BASELINE))

    def paired(features, value):
        ref = base.where(F.col("feature").isin(*features)).select(
            "feature", F.col(value).alias("value"), F.col("n").alias("n_ref"), F.lit(0).cast("long").alias("n_cur"))
        cur = later.where(F.col("feature").isin(*features)).select(
            F.col("period").alias("cmp"), "feature", F.col(value).alias("value"),
            F.lit(0).cast("long").alias("n_ref"), F.col("n").alias("n_cur"))
        every = F.array(*[F.lit(f) for f in features])
        weeks = later.select(F.col("period").alias("cmp")).distinct().select("cmp", F.explode(every).alias("feature"))
        # Weeks x features: a small broadcast.
        return ref.join(F.broadcast(weeks), "feature").unionByName(cur).groupBy("cmp", "feature", "value").agg(
            F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"))

    sizes = later.where(F.col("feature") == ENTRIES).groupBy(F.col("period").alias("cmp")).agg(
        F.sum("n").alias("n_rows"))
    summary = drift.dataset_drift(drift.drift_report(paired(drift.NUMERIC_FEATURES, "number"),
                                                     paired(drift.CATEGORICAL_FEATURES, "text")))
    return sizes.join(summary, "cmp", "left").select(
        F.to_date("cmp").alias("week_start"), "n_rows",
        F.coalesce("n_features", F.lit(0)).alias("n_features"), F.coalesce("n_drifted", F.lit(0)).alias("n_drifted"),
        "drift_share", F.coalesce("dataset_drift", F.lit(False)).alias("dataset_drift"))


def weekly_drift(entries: DataFrame, baseline_end: dt.datetime = BASELINE_END) -> DataFrame:
    """Drift verdict of each week of a log; its entries are read once."""
    return drift_of_weeks(value_counts(entries, baseline_end).persist())


def drift_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly drift verdicts; each week is (re)written as its own partition."""
    weekly = weekly_drift(predictions(spark, folder))
    path = lasting_path(spark, "drift_windows", folder)
    weekly.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("week_start").parquet(path)
    return spark.read.parquet(path).select("week_start", "n_rows", "n_features", "n_drifted",
                                           "drift_share", "dataset_drift")


# Reference SQL of the split-period PSI and Cramer's V.
_SIDED_SQL = f"""
SELECT *, CASE WHEN ts < TIMESTAMPTZ '2025-05-19 00:00:00+00' THEN 'ref' ELSE 'cur' END AS side
FROM ({_PARSED})
"""


def _cat_long_sql() -> str:
    parts = [f"SELECT side, '{f}' AS feature, CAST({f} AS VARCHAR) AS value FROM s WHERE {f} IS NOT NULL"
             for f in drift.CATEGORICAL_FEATURES]
    return " UNION ALL ".join(parts)


def _num_long_sql() -> str:
    parts = [f"SELECT side, '{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM s WHERE {f} IS NOT NULL"
             for f in drift.NUMERIC_FEATURES]
    return " UNION ALL ".join(parts)


CRAMERS_V_DRIFT_SQL = f"""
WITH s AS ({_SIDED_SQL}), l AS ({_cat_long_sql()}),
c AS (SELECT feature, value, COUNT(*) FILTER (WHERE side = 'ref') AS r,
             COUNT(*) FILTER (WHERE side = 'cur') AS q FROM l GROUP BY feature, value),
t AS (SELECT feature, SUM(r) AS tr, SUM(q) AS tq, COUNT(*) AS k FROM c GROUP BY feature),
x AS (SELECT c.feature, t.k, t.tr + t.tq AS n,
             SUM(CASE WHEN t.tr * (r + q) / (t.tr + t.tq) > 0
                      THEN (r - t.tr * (r + q) / (t.tr + t.tq)) ^ 2 / (t.tr * (r + q) / (t.tr + t.tq)) ELSE 0 END
                 + CASE WHEN t.tq * (r + q) / (t.tr + t.tq) > 0
                      THEN (q - t.tq * (r + q) / (t.tr + t.tq)) ^ 2 / (t.tq * (r + q) / (t.tr + t.tq)) ELSE 0 END)
               AS chi2
      FROM c JOIN t ON c.feature = t.feature GROUP BY c.feature, t.k, t.tr, t.tq)
SELECT feature, CASE WHEN k <= 1 THEN 0.0 ELSE sqrt(chi2 / n) END AS cramers_v,
       CASE WHEN k <= 1 THEN 0.0 ELSE sqrt(chi2 / n) END > 0.3 AS drift
FROM x
"""

PSI_DRIFT_SQL = f"""
WITH s AS ({_SIDED_SQL}),
nl AS ({_num_long_sql()}),
rng AS (SELECT feature, MIN(x) AS lo, MAX(x) AS hi FROM nl WHERE side = 'ref' GROUP BY feature),
nb AS (SELECT nl.side, nl.feature,
              CAST(CASE WHEN (hi - lo) / 10 <= 0 THEN 1
                        ELSE least(greatest(floor((x - lo) / ((hi - lo) / 10)) + 1, 1), 10) END AS VARCHAR)
                AS value
       FROM nl JOIN rng ON nl.feature = rng.feature),
l AS (SELECT side, feature, value FROM nb UNION ALL {_cat_long_sql()}),
c AS (SELECT feature, value, COUNT(*) FILTER (WHERE side = 'ref') AS r,
             COUNT(*) FILTER (WHERE side = 'cur') AS q FROM l GROUP BY feature, value),
t AS (SELECT feature, SUM(r) AS tr, SUM(q) AS tq FROM c GROUP BY feature),
p AS (SELECT c.feature, SUM((greatest(q / tq, 0.0001) - greatest(r / tr, 0.0001))
                            * ln(greatest(q / tq, 0.0001) / greatest(r / tr, 0.0001))) AS psi
      FROM c JOIN t ON c.feature = t.feature GROUP BY c.feature)
SELECT feature, psi, CASE WHEN psi < 0.1 THEN 'none' WHEN psi < 0.25 THEN 'moderate'
                          ELSE 'significant' END AS band
FROM p
"""

DISTANCE_DRIFT_SQL = f"""
WITH s AS ({_SIDED_SQL}),
nl AS ({_num_long_sql()}),
nc AS (SELECT feature, x, COUNT(*) FILTER (WHERE side = 'ref') AS r,
              COUNT(*) FILTER (WHERE side = 'cur') AS q FROM nl GROUP BY feature, x),
nt AS (SELECT feature, SUM(r) AS tr, SUM(q) AS tq, SUM(r * x) AS sx, SUM(r * x * x) AS sxx
       FROM nc GROUP BY feature),
cum AS (SELECT feature, x, SUM(r) OVER w AS cr, SUM(q) OVER w AS cq,
               lead(x) OVER (PARTITION BY feature ORDER BY x) AS nx
        FROM nc WINDOW w AS (PARTITION BY feature ORDER BY x)),
w AS (SELECT cum.feature, SUM(coalesce(abs(cr / tr - cq / tq) * (nx - x), 0.0)) AS area,
             sqrt(greatest(sxx / tr - (sx / tr) * (sx / tr), 0.0)) AS sd, abs(sx / tr) AS m
      FROM cum JOIN nt ON cum.feature = nt.feature GROUP BY cum.feature, sxx, sx, tr),
cl AS ({_cat_long_sql()}),
cc AS (SELECT feature, value, COUNT(*) FILTER (WHERE side = 'ref') AS r,
              COUNT(*) FILTER (WHERE side = 'cur') AS q FROM cl GROUP BY feature, value),
ct AS (SELECT feature, SUM(r) AS tr, SUM(q) AS tq FROM cc GROUP BY feature),
js AS (SELECT cc.feature,
              SUM(CASE WHEN r > 0 THEN 0.5 * (r / tr) * ln((r / tr) / ((r / tr + q / tq) / 2)) ELSE 0 END
                  + CASE WHEN q > 0 THEN 0.5 * (q / tq) * ln((q / tq) / ((r / tr + q / tq) / 2)) ELSE 0 END)
                AS d
       FROM cc JOIN ct ON cc.feature = ct.feature GROUP BY cc.feature),
out AS (SELECT feature, 'wasserstein' AS method,
               CASE WHEN sd > 1e-12 * greatest(m, 1.0) THEN area / sd END AS distance FROM w
        UNION ALL
        SELECT feature, 'jensen_shannon', sqrt(greatest(d, 0.0)) FROM js)
SELECT feature, method, distance, coalesce(distance >= 0.1, false) AS drift FROM out
"""


def drift_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of the log, how far the inputs since then differ from those before; the day of the largest shift."""
    return shift_by_date(predictions(spark, folder), drift.NUMERIC_FEATURES, drift.CATEGORICAL_FEATURES)

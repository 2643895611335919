"""Classification metrics, reports and experiment-run comparisons.

Confusion counts are conditional aggregates of one pass; ranking metrics
reuse ``ranking.ranking_quality`` per group.  Every metric whose denominator
is zero is 0, as the modelling notebooks report it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.operators.ranking import ranking_quality


def _ratio0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def confusion(rows: DataFrame, group: list[str], pred: Column, label: str = "engaged"):
    y = F.col(label)
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
        F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 0)).alias("tn"),
        F.count_if((pred == 0) & (y == 1)).alias("fn"))


def metric_columns() -> list[Column]:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _ratio0(tp, tp + fp)
    recall = _ratio0(tp, tp + fn)
    return [_ratio0(tp + tn, F.col("n")).alias("accuracy"), precision.alias("precision"),
            recall.alias("recall"),
            _ratio0(F.lit(2.0) * precision * recall, precision + recall).alias("f1")]


def evaluate_scores(rows: DataFrame, split_col: str, splits: list[str],
                    threshold: float = 0.5, label: str = "engaged") -> DataFrame:
    """Per split: confusion counts, accuracy, precision, recall, F1, ROC AUC, AP."""
    pred = (F.col("score") >= threshold).cast("int")
    conf = confusion(rows, [split_col], pred, label)
    rq = ranking_quality(rows.select(split_col, "score", label), [split_col])
    out = conf.join(rq.select(split_col, "roc_auc", "average_precision"), split_col, "left")
    out = out.select(F.col(split_col).alias("split"), "n", "tp", "fp", "tn", "fn",
                     *metric_columns(), "roc_auc", "average_precision")
    return out.where(F.col("split").isin(*splits))


def classification_report(rows: DataFrame, threshold: float = 0.5,
                          label: str = "engaged") -> DataFrame:
    """Per class (0, 1): precision, recall, F1, support; then macro and weighted means."""
    pred = (F.col("score") >= threshold).cast("int")
    c = confusion(rows, [], pred, label)

    def per_class(name, tp, fp, fn, support):
        p = _ratio0(tp, tp + fp)
        r = _ratio0(tp, tp + fn)
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        _ratio0(F.lit(2.0) * p * r, p + r).alias("f1"),
                        support.cast("long").alias("support"))

    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    classes = c.select(per_class("0", tn, fn, fp, tn + fp).alias("c0"),
                       per_class("1", tp, fp, fn, tp + fn).alias("c1"))
    total = F.col("c0.support") + F.col("c1.support")

    def mean(field, weighted):
        if weighted:
            return _ratio0(F.col(f"c0.{field}") * F.col("c0.support")
                           + F.col(f"c1.{field}") * F.col("c1.support"), total)
        return (F.col(f"c0.{field}") + F.col(f"c1.{field}")) / 2.0

    rows_ = F.array(
        F.col("c0"), F.col("c1"),
        F.struct(F.lit("macro avg").alias("class"), mean("precision", False).alias("precision"),
                 mean("recall", False).alias("recall"), mean("f1", False).alias("f1"),
                 total.alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), mean("precision", True).alias("precision"),
                 mean("recall", True).alias("recall"), mean("f1", True).alias("f1"),
                 total.alias("support")))
    return classes.select(F.inline(rows_))


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Per feature set over finished runs: F1 statistics, metric means, best model, winner."""
    ok = runs.where((F.col("status") == "FINISHED") & F.col("f1").isNotNull())
    per = ok.groupBy("feature_set").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("f1").alias("f1_mean"),
        F.stddev_samp("f1").alias("f1_std"), F.max("f1").alias("f1_max"),
        F.avg("precision").alias("precision_mean"), F.avg("recall").alias("recall_mean"),
        F.avg("roc_auc").alias("roc_auc_mean"),
        F.min_by("model", F.struct(-F.col("f1"), F.col("run_id"))).alias("best_model"))
    # One row per feature set: a small table, ranked in one task.
    order = Window.orderBy(F.col("f1_mean").desc(), "feature_set")
    ranked = per.withColumn("_r", F.row_number().over(order)).withColumn(
        "_next", F.lead("f1_mean").over(order))
    return ranked.select(
        "feature_set", "n_runs", "f1_mean",
        F.when(F.col("n_runs") > 1, F.col("f1_std")).alias("f1_std"), "f1_max",
        "precision_mean", "recall_mean", "roc_auc_mean", "best_model",
        (F.col("_r") == 1).alias("is_winner"),
        F.when(F.col("_r") == 1, F.col("f1_mean") - F.col("_next")).alias("margin"))


SUMMARIZE_RUNS_SQL = """
WITH ok AS (SELECT * FROM model_runs WHERE status = 'FINISHED' AND f1 IS NOT NULL),
per AS (SELECT feature_set, COUNT(*) AS n_runs, AVG(f1) AS f1_mean, STDDEV_SAMP(f1) AS f1_std,
               MAX(f1) AS f1_max, AVG(precision) AS precision_mean, AVG(recall) AS recall_mean,
               AVG(roc_auc) AS roc_auc_mean, arg_min(model, (-f1, run_id)) AS best_model
        FROM ok GROUP BY feature_set),
r AS (SELECT *, row_number() OVER (ORDER BY f1_mean DESC, feature_set) AS rn,
             lead(f1_mean) OVER (ORDER BY f1_mean DESC, feature_set) AS nxt FROM per)
SELECT feature_set, n_runs, f1_mean, f1_std, f1_max, precision_mean, recall_mean, roc_auc_mean,
       best_model, rn = 1 AS is_winner, CASE WHEN rn = 1 THEN f1_mean - nxt END AS margin
FROM r
"""


def best_run(runs: DataFrame, pattern: str = "optuna_trial_") -> DataFrame:
    """The highest-F1 run (nulls last, ties by run_id) whose name contains ``pattern``."""
    hit = runs.where(F.col("run_name").contains(pattern))
    top = hit.orderBy(F.col("f1").desc_nulls_last(), "run_id").limit(1)
    return top.select("run_id", "run_name", "model", "feature_set", "f1", "params")


BEST_RUN_SQL = """
SELECT run_id, run_name, model, feature_set, f1, params FROM model_runs
WHERE contains(run_name, 'optuna_trial_') ORDER BY f1 DESC NULLS LAST, run_id LIMIT 1
"""


def overfit_report(cv_metrics: DataFrame, high_gap: float = 0.15, moderate_gap: float = 0.08,
                   lasso_band: float = 0.05) -> DataFrame:
    """Train-minus-test F1 gap per model and feature set, and lasso versus classical.

    ``cv_metrics`` has the rows of cross-validated metrics (model,
    feature_set, split, metric, mean, std).  The gap is high above
    ``high_gap`` and moderate above ``moderate_gap``.  For each model, the
    lasso set's test F1 is compared with the classical set's: beyond
    +/- ``lasso_band`` relative change it improved or hurt, else unchanged.
    """
    f1 = cv_metrics.where(F.col("metric") == "f1")
    wide = f1.groupBy("model", "feature_set").agg(
        F.max(F.when(F.col("split") == "train", F.col("mean"))).alias("train_f1"),
        F.max(F.when(F.col("split") == "test", F.col("mean"))).alias("test_f1"))
    gap = F.col("train_f1") - F.col("test_f1")
    classical = wide.where(F.col("feature_set") == "classical").select(
        "model", F.col("test_f1").alias("_classical_f1"))
    out = wide.join(classical, "model", "left")
    change = F.try_divide(F.col("test_f1") - F.col("_classical_f1"), F.col("_classical_f1"))
    return out.select(
        "model", "feature_set", "train_f1", "test_f1", gap.alias("f1_gap"),
        F.when(gap > high_gap, "high").when(gap > moderate_gap, "moderate")
        .otherwise("low").alias("overfit"),
        F.when(F.col("feature_set") != "lasso", None)
        .when(change > lasso_band, "improved").when(change < -lasso_band, "hurt")
        .otherwise("unchanged").alias("lasso_vs_classical"))

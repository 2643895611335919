"""Training jobs: single models, comparisons, cross-validation and folds.

Every job fits encoders and models on training rows only (a fold's own
rows never contribute to the statistics used to score it).  Fits that do
not depend on each other run concurrently.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import evaluate
from leadspark.operators.models import (COMPARISON_GBT, ModelSpec, feature_sets, fit, fit_many,
                                        score)
from leadspark.operators.ranking import score_label
from leadspark.plans.contacts import stratified_folds
from leadspark.plans.features import fit_features, split_rows
from leadspark.plans.prepare import training_rows
from leadspark.session import lasting_path, new_work_path
from leadspark.sources.stored import stored_copy

PARALLELISM = 8


def runs_table(spark: SparkSession) -> str:
    """The append-only experiment-runs table under the shared folder."""
    return lasting_path(spark, "model_runs")


def log_runs(spark: SparkSession, rows: list[dict]) -> None:
    """Append runs (run_id, run_name, model, feature_set, metrics, params) to the runs table."""
    now = datetime.now(timezone.utc)
    records = [(uuid.uuid4().hex, r["run_name"], r["model"], r["feature_set"],
                int(r.get("n_features", 0)), r.get("f1"), r.get("precision"), r.get("recall"),
                r.get("roc_auc"), json.dumps(r.get("params", {}), sort_keys=True),
                r.get("status", "FINISHED"), now) for r in rows]
    schema = ("run_id string, run_name string, model string, feature_set string, n_features int, "
              "f1 double, precision double, recall double, roc_auc double, params string, "
              "status string, started_at timestamp")
    spark.createDataFrame(records, schema).write.mode("append").parquet(runs_table(spark))


def matrix(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Feature matrix of all labelled leads (encoders fitted on train rows), stored."""
    rows = stored_copy(split_rows(spark, folder), "split_rows")
    fitted = fit_features(rows.where(F.col("split") == "train"))
    m = stored_copy(fitted.transform(rows, keep=("engaged", "split")), "matrix")
    return m, fitted.columns


def _test_scores(spark, folder, spec: ModelSpec) -> DataFrame:
    m, cols = matrix(spark, folder)
    model = fit(spec, m.where(F.col("split") == "train"), cols)
    return score(model, m.where(F.col("split") == "test"))


def train_logistic_regression(spark, folder):
    """Class-weighted logistic regression on scaled features; test-split scores."""
    return _test_scores(spark, folder, ModelSpec("logistic_regression"))


def train_random_forest(spark, folder):
    """Class-weighted random forest on unscaled features; test-split scores."""
    return _test_scores(spark, folder, ModelSpec("random_forest"))


def train_boosted_trees(spark, folder):
    """The production boosted trees' test-split scores and labels."""
    from leadspark.plans.production import train_production_model
    scores = train_production_model(spark, folder).table(spark, "test_scores")
    return scores.select("lead_id", "score", score_label(F.col("score")).alias("label"))


def evaluate_fits(spark: SparkSession, jobs: list[tuple], scores: Callable[..., DataFrame],
                  parallelism: int = PARALLELISM) -> list[list[Row]]:
    """Per job, the metrics of ``scores(*job)``, one row per value of its ``split``.

    ``scores`` fits a model and returns engaged, score and split.  The scores are
    stored, so all models are evaluated together: ranking each model's scores by
    itself would take longer than many of the fits.
    """
    path = new_work_path(spark, "fit_scores")

    def one(i, job):
        scores(*job).select("engaged", "score", "split").write.parquet(os.path.join(path, f"job={i}"))

    fit_many(list(enumerate(jobs)), one, parallelism)
    runs = [f"{i}:{split}" for i in range(len(jobs)) for split in ("train", "test")]
    stored = spark.read.parquet(path).withColumn("run", F.concat_ws(":", "job", "split"))
    out = [[] for _ in jobs]
    for r in evaluate.evaluate_scores(stored, "run", runs).collect():  # at most two rows per job
        job, _, split = r["split"].partition(":")
        out[int(job)].append(Row(**{**r.asDict(), "split": split}))
    return out


MODEL_GRID = (
    ModelSpec("logistic_regression"),
    ModelSpec("random_forest"),
    ModelSpec("boosted_trees", COMPARISON_GBT),
    ModelSpec("majority"),
)


def compare_models(spark: SparkSession, folder: str,
                   models: tuple[ModelSpec, ...] = MODEL_GRID) -> DataFrame:
    """Each model on each feature set, ranked by test F1; each run is logged."""
    m, cols = matrix(spark, folder)
    train, test = m.where(F.col("split") == "train"), m.where(F.col("split") == "test")
    sets = feature_sets(cols)
    jobs = [(spec, name, feats) for spec in models for name, feats in sets.items()]

    found = evaluate_fits(spark, jobs, lambda spec, name, feats: score(
        fit(spec, train, feats), test, ("engaged", "split")))
    results = [{"model": spec.kind, "feature_set": name, "n_features": len(feats),
                **{k: rows[0][k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")}}
               for (spec, name, feats), rows in zip(jobs, found)]
    log_runs(spark, [{**r, "run_name": f"{r['model']}_{r['feature_set']}",
                      "params": dict(jobs[i][0].params)} for i, r in enumerate(results)])
    schema = ("model string, feature_set string, n_features int, accuracy double, "
              "precision double, recall double, f1 double, roc_auc double")
    df = spark.createDataFrame([(r["model"], r["feature_set"], r["n_features"], r["accuracy"],
                                 r["precision"], r["recall"], r["f1"], r["roc_auc"])
                                for r in results], schema)
    from pyspark.sql import Window
    order = Window.orderBy(F.col("f1").desc(), "model", "feature_set")  # 12 rows
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def fold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared labelled rows with their cross-validation fold, stored."""
    return stored_copy(training_rows(spark, folder).join(
        stratified_folds(spark, folder).select("lead_id", "fold"), "lead_id"), "fold_rows")


CV_MODELS = (ModelSpec("logistic_regression"), ModelSpec("random_forest"),
             ModelSpec("boosted_trees", COMPARISON_GBT))


def _fold_matrix(rows: DataFrame, fold: int):
    """Encoders fitted on the other folds; matrix of all rows with an in_fold flag."""
    fitted = fit_features(rows.where(F.col("fold") != fold))
    m = stored_copy(fitted.transform(rows, keep=("engaged", "fold")), "fold_matrix")
    return m, fitted.columns


def _fold_metrics(spark: SparkSession, folder: str, k: int, metrics: tuple[str, ...],
                  models: tuple[ModelSpec, ...], lasso: bool = False) -> DataFrame:
    """Mean and deviation over folds of train and test metrics, per model and feature set.

    With ``lasso`` there is one more feature set per fold: the features that a
    lasso keeps on the rows of the other folds.
    """
    from leadspark.plans.selection import lasso_selected
    rows = fold_rows(spark, folder)

    def prepare(f):
        m, cols = _fold_matrix(rows, f)
        sets = feature_sets(cols)
        if lasso:
            sets["lasso"] = lasso_selected(m.where(F.col("fold") != f), cols) or cols
        return m, sets

    folds = fit_many([(f,) for f in range(k)], prepare, PARALLELISM)
    jobs = [(f, spec, name, feats) for f, (_, sets) in enumerate(folds)
            for spec in models for name, feats in sets.items()]

    def scores(f, spec, name, feats):
        m, _ = folds[f]
        model = fit(spec, m.where(F.col("fold") != f), feats)
        return score(model, m, ("engaged", "fold")).withColumn(
            "split", F.when(F.col("fold") == f, "test").otherwise("train"))

    out = [(spec.kind, name, r["split"], metric, f, float(r[metric] or 0.0))
           for (f, spec, name, _), found in zip(jobs, evaluate_fits(spark, jobs, scores))
           for r in found for metric in metrics
           if r[metric] is not None or metric != "roc_auc"]  # undefined without both classes
    df = spark.createDataFrame(out, "model string, feature_set string, split string, "
                                    "metric string, fold int, value double")
    return df.groupBy("model", "feature_set", "split", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def cross_validated_metrics(spark: SparkSession, folder: str, k: int = 5,
                            models: tuple[ModelSpec, ...] = CV_MODELS) -> DataFrame:
    """Mean and population deviation over folds of train and test metrics."""
    return _fold_metrics(spark, folder, k, ("accuracy", "precision", "recall", "f1", "roc_auc"), models)


def out_of_fold_scores(spark: SparkSession, folder: str, k: int = 5,
                       spec: ModelSpec | None = None) -> DataFrame:
    """Each labelled lead scored by the model of the folds that exclude it."""
    spec = spec or ModelSpec("boosted_trees", COMPARISON_GBT)
    rows = fold_rows(spark, folder)

    def one(f):
        m, cols = _fold_matrix(rows, f)
        model = fit(spec, m.where(F.col("fold") != f), cols)
        return score(model, m.where(F.col("fold") == f), ("lead_id", "fold", "engaged"))

    parts = fit_many([(f,) for f in range(k)], one, PARALLELISM)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("lead_id", F.col("fold").cast("int"), F.col("engaged").cast("int"), "score")


def overfit_report(spark: SparkSession, folder: str, k: int = 5,
                   models: tuple[ModelSpec, ...] = CV_MODELS) -> DataFrame:
    """Train-test F1 gaps per model and feature set, and lasso against classical."""
    return evaluate.overfit_report(_fold_metrics(spark, folder, k, ("f1",), models, lasso=True))

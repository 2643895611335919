"""The production model: training and export, batch scoring, compiled scoring, explanations.

``train_and_export_model`` trains on every call and saves the model under its
version, together with the encoders, the drift baseline and its test scores.
The scoring and explanation jobs load the deployed model of their data folder,
as the scoring service does, and train one only if there is none.  Saving a model
does not deploy it: ``retrain_on_new_labels`` saves two and deploys the better.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import evaluate, trees
from leadspark.operators.models import ModelSpec, PRODUCTION_GBT, fit, fit_many, score
from leadspark.operators.ranking import score_confidence, score_label
from leadspark.operators.split import hash_sample
from leadspark.plans.contacts import contacts
from leadspark.plans.features import FittedFeatures, fit_features, split_rows
from leadspark.plans.prepare import training_rows, validate_leads
from leadspark.session import lasting_path, new_work_path
from leadspark.sources.contacts import write_checked
from leadspark.sources.enrichment import PRESETS
from leadspark.sources.stored import read_if_stored, stored_copy

# What is saved about a model; written last, so only complete models have it.
ABOUT = ("model_version string, saved_at timestamp, n_train bigint, n_test bigint, n_features int, "
         "f1 double, precision double, recall double, roc_auc double")


@dataclass
class SavedModel:
    path: str
    version: str

    def model(self) -> PipelineModel:
        return PipelineModel.load(os.path.join(self.path, "model"))

    def features(self, spark: SparkSession) -> FittedFeatures:
        return FittedFeatures.load(os.path.join(self.path, "features"), spark)

    def trees(self, spark: SparkSession) -> list[trees.Tree]:
        return trees.load_trees(trees.node_table(spark, os.path.join(self.path, "model")))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """A table saved with the model: about, baseline, rows_per_node or test_scores."""
        return spark.read.parquet(os.path.join(self.path, name))


def log_models(spark: SparkSession, saved: list[SavedModel], params: dict) -> None:
    """Append the test metrics of saved models to the runs table."""
    from leadspark.plans.training import log_runs
    about = [m.table(spark, "about").first() for m in saved]
    log_runs(spark, [{"run_name": "production_boosted_trees", "model": "boosted_trees", "feature_set": "all",
                      "n_features": a.n_features, "params": {"model_version": a.model_version, **params},
                      **{k: a[k] for k in ("f1", "precision", "recall", "roc_auc")}} for a in about])


def train_and_save(spark: SparkSession, rows: DataFrame, models: str,
                   params: dict = PRODUCTION_GBT) -> SavedModel:
    """Fit and save as ``fit_and_save`` does, and log the run."""
    saved = fit_and_save(spark, rows, models, params)
    log_models(spark, [saved], params)
    return saved


def fit_and_save(spark: SparkSession, rows: DataFrame, models: str, params: dict = PRODUCTION_GBT) -> SavedModel:
    """Fit encoders and boosted trees on the train rows; save them as a new version under ``models``."""
    version = "gbt-" + uuid.uuid4().hex[:12]
    saved = SavedModel(os.path.join(models, version), version)
    fitted = fit_features(rows.where(F.col("split") == "train"))
    m = stored_copy(fitted.transform(rows, keep=("engaged", "split")), "matrix")
    train, test = m.where(F.col("split") == "train"), m.where(F.col("split") == "test")
    model = fit(ModelSpec("boosted_trees", params), train, fitted.columns)
    model.save(os.path.join(saved.path, "model"))
    fitted.save(os.path.join(saved.path, "features"), spark)
    hash_sample(train, 100).write.parquet(os.path.join(saved.path, "baseline"))
    trees.rows_per_node(train, saved.trees(spark), fitted.columns).write.parquet(
        os.path.join(saved.path, "rows_per_node"))
    test_scores = write_checked(score(model, test, ("lead_id", "engaged")),
                                os.path.join(saved.path, "test_scores"))
    ev = evaluate.evaluate_scores(test_scores.withColumn("split", F.lit("test")), "split",
                                  ["test"]).first()
    metrics = {k: ev and ev[k] for k in ("f1", "precision", "recall", "roc_auc")}  # none without test rows
    n = {r["split"]: r["count"] for r in m.groupBy("split").count().collect()}  # two rows
    about = (version, datetime.now(timezone.utc), n.get("train", 0), n.get("test", 0),
             len(fitted.columns), *metrics.values())
    spark.createDataFrame([about], ABOUT).coalesce(1).write.parquet(os.path.join(saved.path, "about"))
    return saved


def models_path(spark: SparkSession, folder: str) -> str:
    return lasting_path(spark, "models", folder)


def newest_model(spark: SparkSession, models: str) -> SavedModel | None:
    """The model saved last under ``models``, or None if there is none."""
    try:
        about = spark.read.schema(ABOUT).parquet(os.path.join(models, "*", "about"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = about.agg(F.max_by("model_version", "saved_at")).first()[0]
    return version and SavedModel(os.path.join(models, version), version)


DEPLOYMENTS = "deployments"


def deploy(spark: SparkSession, models: str, saved: SavedModel) -> None:
    """From now on, jobs score with this model."""
    (spark.createDataFrame([(saved.version, datetime.now(timezone.utc))], "model_version string, deployed_at timestamp")
     .coalesce(1).write.mode("append").parquet(os.path.join(models, DEPLOYMENTS)))


def deployed_model(spark: SparkSession, models: str) -> SavedModel | None:
    """The model deployed last; the newest one where none was ever deployed."""
    deployments = read_if_stored(spark, os.path.join(models, DEPLOYMENTS))
    if deployments is None:
        return newest_model(spark, models)
    version = deployments.agg(F.max_by("model_version", "deployed_at")).first()[0]
    return SavedModel(os.path.join(models, version), version)


def train_production_model(spark: SparkSession, folder: str) -> SavedModel:
    """Train, save and deploy a model for the data of ``folder``."""
    models = models_path(spark, folder)
    saved = train_and_save(spark, stored_copy(split_rows(spark, folder), "split_rows"), models)
    deploy(spark, models, saved)
    return saved


def production_model(spark: SparkSession, folder: str) -> SavedModel:
    """The deployed model for the data of ``folder``, trained now if there is none."""
    return deployed_model(spark, models_path(spark, folder)) or train_production_model(spark, folder)


NEW_FROM = datetime(2025, 5, 19, tzinfo=timezone.utc)


def retrain(spark: SparkSession, rows: DataFrame, models: str, new_from: datetime = NEW_FROM,
            params: dict = PRODUCTION_GBT) -> DataFrame:
    """Fit a model with and one without the new train rows; deploy the one that does better on new test rows.

    ``rows`` are labelled leads with ``split`` and ``exported_at``; those exported from
    ``new_from`` on are new.  ``current`` learns from old train rows, ``candidate`` from all;
    the candidate is deployed only if its F1 is higher.  Both are saved and logged as runs.
    """
    new, train = F.col("exported_at") >= F.lit(new_from), F.col("split") == "train"
    tests = ~train & new
    sides = {"current": rows.where((train & ~new) | tests), "candidate": rows.where(train | tests)}
    saved = dict(zip(sides, fit_many([(side,) for side in sides.values()],
                                     lambda side: fit_and_save(spark, side, models, params), 2)))
    log_models(spark, list(saved.values()), params)  # together: a table takes one writer at a time
    about = {name: model.table(spark, "about").first() for name, model in saved.items()}
    best = "candidate" if (about["candidate"].f1 or 0) > (about["current"].f1 or 0) else "current"
    deploy(spark, models, saved[best])
    return spark.createDataFrame(
        [(name, a.n_train, a.n_test, a.f1, a.precision, a.recall, a.roc_auc, name == best) for name, a in about.items()],
        "model string, n_train bigint, n_test bigint, f1 double, precision double, recall double, roc_auc double, deployed boolean")


def retrain_on_new_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the production model with the newest labels, and deploy the result if it is better."""
    exported = contacts(spark, folder).select("lead_id", "exported_at")
    rows = stored_copy(split_rows(spark, folder).join(exported, "lead_id"), "split_rows")
    return retrain(spark, rows, models_path(spark, folder))


def train_and_export_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate, save and register the production model; one summary row."""
    return train_production_model(spark, folder).table(spark, "about").drop("saved_at")


def typed_inputs(rows: DataFrame) -> DataFrame:
    """Enrichment columns from raw text to their types (bad values become null)."""
    types = {c: t for _, c, t in PRESETS}
    return rows.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types and types[c] != "string"
                         else F.col(c) for c in rows.columns])


def score_rows(model: PipelineModel, fitted: FittedFeatures, rows: DataFrame,
               version: str) -> DataFrame:
    """Score prepared lead rows: label and confidence from the unrounded score.

    The lead's own fields are carried along as ``input``, for the log.
    """
    fields = [c for c in rows.columns if c not in ("lead_id", "engaged", "split")]
    m = fitted.transform(rows.withColumn("input", F.struct(*fields)), keep=("input",))
    s = score(model, m, ("lead_id", "input"))
    return s.select("lead_id", "score", score_label(F.col("score")).alias("label"),
                    score_confidence(F.col("score")).alias("confidence"),
                    F.lit(version).alias("model_version"), "input")


def prediction_log_rows(scored: DataFrame, inference_ms: float | Column) -> DataFrame:
    """Prediction-log entries: time, the scored lead (nulls left out), score, label, version, latency."""
    return scored.select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
        "input", F.round("score", 4).alias("score"), "label", "model_version",
        F.lit(inference_ms).alias("inference_ms"))


def score_and_store(spark: SparkSession, saved: SavedModel, valid: DataFrame,
                    target: str) -> tuple[DataFrame, float]:
    """Write the scored rows to ``target``; also the mean milliseconds that a lead took."""
    model, fitted = saved.model(), saved.features(spark)
    started = time.perf_counter()
    scored = write_checked(score_rows(model, fitted, valid, saved.version), target, mode="overwrite")
    return scored, 1000 * (time.perf_counter() - started) / max(scored.count(), 1)


def score_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and score all labelled leads with the newest saved model; append them to the log."""
    saved = production_model(spark, folder)
    checked = validate_leads(training_rows(spark, folder, raw_llm_text=True)).persist()
    log = lasting_path(spark, "scoring", folder)
    checked.where(~F.col("valid")).write.mode("append").parquet(os.path.join(log, "quarantine"))
    valid = typed_inputs(checked.where("valid").drop("errors", "valid"))
    scored, latency = score_and_store(spark, saved, valid, new_work_path(spark, "scores"))
    checked.unpersist()
    prediction_log_rows(scored, latency).write.mode("append").json(os.path.join(log, "prediction_log"))
    return scored.drop("input")


def compiled_tree_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score all labelled leads from the saved node table alone."""
    saved = production_model(spark, folder)
    fitted = saved.features(spark)
    rows = typed_inputs(training_rows(spark, folder, raw_llm_text=True))
    return trees.score_with_node_arrays(fitted.transform(rows), saved.trees(spark), fitted.columns)


def feature_importance(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The production model's 20 most important features."""
    saved = production_model(spark, folder)
    imp = saved.model().stages[-1].featureImportances.toArray()
    columns = saved.features(spark).columns
    rows = sorted(zip(columns, (float(v) for v in imp)), key=lambda r: (-r[1], r[0]))
    out = [(i + 1, f, v, i < 5) for i, (f, v) in enumerate(rows[:top])]
    return spark.createDataFrame(out, "rank int, feature string, importance double, top5 boolean")


def shap_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Exact TreeSHAP of the margin for the baseline-sample leads, one row per feature.

    The base is the mean margin of the training rows.
    """
    saved = production_model(spark, folder)
    ts = trees.with_covers(saved.trees(spark), saved.table(spark, "rows_per_node"))
    base = trees.base_value(ts)
    cols = saved.features(spark).columns
    sample = saved.table(spark, "baseline")
    bc = spark.sparkContext.broadcast((ts, cols, base))  # the model: bounded by its size

    def explain(frames):
        model_trees, names, b = bc.value
        for pdf in frames:
            x = pdf[[f"_f{i}" for i in range(len(names))]].to_numpy(dtype=float)
            out = []
            for lead, row in zip(pdf["lead_id"].to_numpy(), x):
                phi = trees.ensemble_shap(row, model_trees)
                out += [(int(lead), n, float(p), b) for n, p in zip(names, phi)]
            yield pd.DataFrame(out, columns=["lead_id", "feature", "phi", "base"])

    renamed = sample.select("lead_id", *[F.col(f"`{c}`").alias(f"_f{i}") for i, c in enumerate(cols)])
    return renamed.mapInPandas(explain, "lead_id bigint, feature string, phi double, base double")


def shap_summary(attributions: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature."""
    return attributions.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))


def shap_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Global view of the production model: mean |phi| per feature over the baseline sample."""
    return shap_summary(shap_attributions(spark, folder))

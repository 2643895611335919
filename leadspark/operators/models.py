"""Classifiers on the feature matrix, as persistable Spark ML pipelines.

Every model is a ``PipelineModel`` of (optional scaling, ``VectorAssembler``,
estimator), so a saved model scores batch tables and streams identically.

* logistic regression: L2 with inverse strength C on balanced class
  weights; MLlib minimises the weight-normalised loss, so the equivalent
  ``regParam`` is 1 / (C x total weight); features are scaled first with
  training means and population deviations (a ``SQLTransformer`` stage);
* random forest: balanced class weights, fixed seed;
* boosted trees: MLlib's gradient-boosted trees with a positive-class
  weight (the production preset has 255 depth-3 trees);
* majority baseline: the training majority class, as a constant score.

Independent fits (folds, trials, model grids) are started from a thread
pool so Spark runs their jobs concurrently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.session import new_work_path

LABEL = "engaged"
WEIGHT = "_weight"

# Production boosted-tree parameters, and the lighter preset used to compare models.
PRODUCTION_GBT = {"trees": 255, "depth": 3, "rate": 0.121, "subsample": 0.784,
                  "pos_weight": 2.501}
COMPARISON_GBT = {"trees": 100, "depth": 5, "rate": 0.1, "subsample": 1.0, "pos_weight": 1.0}


def feature_sets(columns: Sequence[str]) -> dict[str, list[str]]:
    """classical (no ``llm_`` columns), llm (``llm_`` only) and all."""
    cols = list(columns)
    return {"classical": [c for c in cols if not c.startswith("llm_")],
            "llm": [c for c in cols if c.startswith("llm_")],
            "all": cols}


def training_partitions(df: DataFrame, rows_per_partition: int = 50_000,
                        key: str = "lead_id") -> DataFrame:
    """Repartition training rows to their size, in a fixed order.

    Many small tasks only add overhead, so the partition count follows the
    row count, and nothing but the row count: the model does not depend on
    the cluster's size.  Row subsampling in tree ensembles depends on the order of
    rows within partitions, so rows are hash-partitioned and sorted by
    ``key``: the same seed then gives the same model whatever order the
    rows arrived in.
    """
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    if key in df.columns:
        return df.repartition(parts, key).sortWithinPartitions(key)
    return df.repartition(parts)


def with_balanced_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``_weight`` = n / (2 n_class) for the row's class."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = train.select(F.count(F.lit(1))).scalar()
    # One row per class: a broadcast of bounded size.
    return train.join(F.broadcast(counts), label).withColumn(
        WEIGHT, (total / (F.lit(2.0) * F.col("_nc"))).cast("double")).drop("_nc")


def with_positive_weight(train: DataFrame, pos_weight: float, label: str = LABEL) -> DataFrame:
    return train.withColumn(WEIGHT, F.when(F.col(label) == 1, F.lit(float(pos_weight)))
                            .otherwise(F.lit(1.0)))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def scaling_stage(train: DataFrame, features: list[str]) -> SQLTransformer:
    """Standardise with training mean and population deviation (0 deviation -> 1)."""
    row = train.agg(*[x for i, c in enumerate(features) for x in (
        F.avg(F.col(_q(c))).alias(f"m{i}"), F.stddev_pop(F.col(_q(c))).alias(f"s{i}"))]).first()
    exprs = []
    for i, c in enumerate(features):
        m = row[f"m{i}"] or 0.0
        s = row[f"s{i}"] or 0.0
        exprs.append(f"({_q(c)} - {m!r}) / {(s if s else 1.0)!r} AS {_q('z_' + c)}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


@dataclass
class ModelSpec:
    """A model kind with its parameters."""
    kind: str
    params: dict = field(default_factory=dict)
    seed: int = 42


def fit(spec: ModelSpec, train: DataFrame, features: list[str], label: str = LABEL) -> PipelineModel:
    """Fit ``spec`` on training rows holding ``features`` and ``label``."""
    if spec.kind == "majority":
        pos = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
        majority = 1.0 if pos >= 0.5 else 0.0
        stage = SQLTransformer(statement=f"SELECT *, CAST({majority!r} AS DOUBLE) AS _p1 FROM __THIS__")
        return PipelineModel(stages=[stage])
    # Weights, scaling and the fit itself all read the rows: arrange and keep them first.
    data = training_partitions(train).persist()
    try:
        weighted, stages = _stages(spec, data, features, label)
        model = Pipeline(stages=stages).fit(weighted)
    finally:
        data.unpersist()
    return model if spec.kind == "boosted_trees" else without_summary(train.sparkSession, model)


def _stages(spec: ModelSpec, train: DataFrame, features: list[str], label: str) -> tuple[DataFrame, list]:
    """The weighted training rows of ``spec``, and the pipeline stages to fit on them."""
    k = spec.kind
    if k == "logistic_regression":
        weighted = with_balanced_weights(train, label)
        total_w = weighted.select(F.sum(WEIGHT)).first()[0]
        c = spec.params.get("C", 1.0)
        est = LogisticRegression(featuresCol="features", labelCol=label, weightCol=WEIGHT,
                                 regParam=1.0 / (c * total_w), elasticNetParam=0.0,
                                 maxIter=spec.params.get("max_iter", 1000), tol=1e-6,
                                 standardization=False)
        return weighted, [scaling_stage(train, features),
                          VectorAssembler(inputCols=["z_" + f for f in features],
                                          outputCol="features", handleInvalid="keep"), est]
    if k == "random_forest":
        weighted = with_balanced_weights(train, label)
        est = RandomForestClassifier(
            featuresCol="features", labelCol=label, weightCol=WEIGHT,
            numTrees=spec.params.get("trees", 100), maxDepth=spec.params.get("depth", 10),
            minInstancesPerNode=spec.params.get("min_rows_per_child", 2),
            featureSubsetStrategy="sqrt", seed=spec.seed)
    elif k == "boosted_trees":
        p = {**PRODUCTION_GBT, **spec.params}
        weighted = with_positive_weight(train, p["pos_weight"], label)
        est = GBTClassifier(
            featuresCol="features", labelCol=label, weightCol=WEIGHT, maxIter=int(p["trees"]),
            maxDepth=int(p["depth"]), stepSize=float(p["rate"]),
            subsamplingRate=float(p["subsample"]),
            featureSubsetStrategy=str(p.get("feature_share", "all")),
            minInstancesPerNode=int(p.get("min_child_rows", 1)),
            minInfoGain=float(p.get("min_gain", 0.0)), seed=spec.seed,
            # Lineage is cut every ``checkpoint_every`` iterations, so a lost
            # executor costs at most that many iterations of recomputation.
            checkpointInterval=int(p.get("checkpoint_every", 50)),
            cacheNodeIds=bool(p.get("cache_node_ids", False)))
    else:
        raise ValueError(f"unknown model kind {k}")
    return weighted, [VectorAssembler(inputCols=features, outputCol="features"), est]


def without_summary(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """The same model without its training summary, by saving and loading it.

    The summary holds the session.  A session that has observed a write cannot be
    sent to executors, so a fresh model with a summary could not score there.
    """
    path = new_work_path(spark, "model")
    model.save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("lead_id",)) -> DataFrame:
    """Probability of engagement for each row, as ``score``."""
    out = model.transform(rows)
    if "_p1" in out.columns:
        p1 = F.col("_p1")
    else:
        p1 = vector_to_array("probability")[1]
    return out.select(*keep, p1.cast("double").alias("score"))


def fit_many(jobs: list[tuple], fn: Callable, parallelism: int = 4) -> list:
    """Run independent fits concurrently (Spark schedules their jobs side by side)."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda args: fn(*args), jobs))

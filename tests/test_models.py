"""Saved models score identically; single rows equal batches; compiled trees agree."""

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from leadspark.operators import trees
from leadspark.operators.models import ModelSpec, fit, score
from leadspark.plans.features import fit_features, split_rows


def test_boosted_trees_roundtrip_single_and_compiled(spark, small):
    rows = split_rows(spark, small).persist()
    fitted = fit_features(rows.where(F.col("split") == "train"))
    m = fitted.transform(rows, keep=("engaged", "split")).persist()
    spec = ModelSpec("boosted_trees", {"trees": 8, "depth": 3})
    model = fit(spec, m.where(F.col("split") == "train"), fitted.columns)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    model.save(path)
    again = score(PipelineModel.load(path), m).withColumnRenamed("score", "s2")
    first = score(model, m.repartition(7))
    both = first.join(again, "lead_id")
    assert both.where(F.abs(F.col("score") - F.col("s2")) > 1e-9).count() == 0
    one_id = m.select("lead_id").orderBy("lead_id").first()[0]
    single = score(model, m.where(F.col("lead_id") == one_id)).first()["score"]
    batch = first.where(F.col("lead_id") == one_id).first()["score"]
    assert abs(single - batch) <= 1e-4
    ts = trees.load_trees(trees.node_table(spark, path))
    compiled = trees.compiled_margin(m, ts, fitted.columns).select(
        "lead_id", trees.probability(F.col("_margin")).alias("c"))
    cmp = compiled.join(first, "lead_id")
    assert cmp.where(F.abs(F.col("c") - F.col("score")) > 1e-6).count() == 0


def test_training_uses_train_rows_only(spark, small):
    rows = split_rows(spark, small)
    train = rows.where(F.col("split") == "train")
    fitted = fit_features(train)
    # The target-encoding table only holds values seen in training rows.
    seen = {(r["feature"], r["value"]) for r in fitted.target.stats.collect()}
    test_only = rows.where(F.col("split") == "test").select(F.coalesce("industry", F.lit("UNKNOWN"))
                                                             .alias("v")).distinct().collect()
    train_vals = {r["v"] for r in train.select(F.coalesce("industry", F.lit("UNKNOWN")).alias("v"))
                  .distinct().collect()}
    for r in test_only:
        assert (("industry", r["v"]) in seen) == (r["v"] in train_vals)


def test_same_seed_same_scores_whatever_the_row_order(spark, small):
    rows = split_rows(spark, small).persist()
    fitted = fit_features(rows.where(F.col("split") == "train"))
    m = fitted.transform(rows, keep=("engaged", "split")).persist()
    train = m.where(F.col("split") == "train")
    spec = ModelSpec("boosted_trees", {"trees": 5, "depth": 3, "subsample": 0.7})
    a = score(fit(spec, train, fitted.columns), m)
    b = score(fit(spec, train.repartition(5).orderBy(F.rand(1)), fitted.columns), m)
    diff = a.join(b.withColumnRenamed("score", "s2"), "lead_id")
    assert diff.where(F.abs(F.col("score") - F.col("s2")) > 1e-12).count() == 0

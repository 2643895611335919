"""Saved models: found by version, loaded again, explained, and used by later jobs."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadspark.operators import trees
from leadspark.operators.models import score
from leadspark.plans import production, training
from leadspark.plans.features import split_rows

FEW_TREES = {"trees": 6, "depth": 3, "rate": 0.3, "subsample": 0.8, "pos_weight": 2.5}


@pytest.fixture(scope="module")
def rows(spark, small):
    return split_rows(spark, small).persist()


@pytest.fixture(scope="module")
def saved(spark, small, rows):
    return production.train_and_save(spark, rows, production.models_path(spark, small), FEW_TREES)


def test_a_saved_model_gives_its_own_test_scores(spark, small, rows, saved):
    found = production.newest_model(spark, production.models_path(spark, small))
    assert found == saved
    about = found.table(spark, "about").first()
    assert about["model_version"] == saved.version and about["n_train"] + about["n_test"] == rows.count()
    run = spark.read.parquet(training.runs_table(spark)).where(F.col("params").contains(saved.version))
    assert run.count() == 1 and run.first()["f1"] == about["f1"]
    again = score(found.model(), found.features(spark).transform(rows.where("split = 'test'")))
    first = {r["lead_id"]: r["score"] for r in found.table(spark, "test_scores").collect()}
    assert len(first) == about["n_test"]
    assert all(math.isclose(first[r["lead_id"]], r["score"], abs_tol=1e-9) for r in again.collect())


def test_a_later_model_is_the_newest(spark, rows, tmp_path):
    models = str(tmp_path / "models")
    assert production.newest_model(spark, models) is None
    one_tree = {**FEW_TREES, "trees": 1}
    first, second = (production.train_and_save(spark, rows, models, one_tree) for _ in range(2))
    assert first.version != second.version and production.newest_model(spark, models) == second


@pytest.mark.parametrize("new_labels_mislead,served", [(True, "current"), (False, "candidate")])
def test_only_a_better_candidate_is_served(spark, rows, tmp_path, new_labels_mislead, served):
    """Made-up outcomes: quality tells them on test rows, and the opposite on some of the training rows."""
    place = F.row_number().over(Window.orderBy("lead_id"))
    new, test = F.col("place") % 7 < 5, F.col("place") % 3 == 0
    right = F.when(test, True).otherwise(new != F.lit(new_labels_mislead))
    blank = {c: F.lit(None).cast(t) for c, t in rows.dtypes if c not in ("lead_id", "engaged", "split", "llm_quality")}
    leads = rows.withColumns(blank).withColumn("place", place).withColumns({
        "engaged": (F.col("place") % 2).cast("int"), "split": F.when(test, "test").otherwise("train"),
        "exported_at": F.when(new, F.lit("2025-06-01")).otherwise("2025-03-01").cast("timestamp"),
        "llm_quality": F.when((F.col("place") % 2 == 1) == right, 90).otherwise(10)}).drop("place").persist()
    models = str(tmp_path / "models")
    found = {r.model: r for r in production.retrain(spark, leads, models, params={**FEW_TREES, "depth": 1, "pos_weight": 1}).collect()}
    assert [name for name, r in found.items() if r.deployed] == [served] and found[served].f1 > 0.9
    assert found["candidate"].n_train == leads.where("split = 'train'").count() > found["current"].n_train
    assert found["candidate"].n_test == leads.where("split = 'test' AND exported_at > '2025-05-19'").count()
    kept = production.deployed_model(spark, models).table(spark, "about").first()
    assert (kept.n_train, kept.f1) == (found[served].n_train, found[served].f1)
    versions = [r.model_version for r in spark.read.parquet(f"{models}/*/about").collect()]
    runs = spark.read.parquet(training.runs_table(spark))
    assert len(versions) == 2 == runs.where(F.get_json_object("params", "$.model_version").isin(versions)).count()


def test_attributions_start_from_the_mean_training_margin(spark, small, rows, saved):
    train = saved.features(spark).transform(rows.where("split = 'train'"))
    scores = [r["score"] for r in score(saved.model(), train).collect()]
    mean = sum(math.log(p / (1 - p)) for p in scores) / len(scores)
    found = production.shap_attributions(spark, small).groupBy("lead_id").agg(
        F.first("base").alias("base"), F.sum("phi").alias("phi")).collect()
    sample = score(saved.model(), saved.table(spark, "baseline"))
    margins = {r["lead_id"]: math.log(r["score"] / (1 - r["score"])) for r in sample.collect()}
    assert len(found) == len(margins) > 0
    for r in found:
        assert math.isclose(r["base"], mean, abs_tol=1e-9)
        assert math.isclose(r["base"] + r["phi"], margins[r["lead_id"]], abs_tol=1e-6)


def test_scoring_uses_and_logs_the_saved_model(spark, small, saved):
    scored = production.score_leads(spark, small)
    assert {r[0] for r in scored.select("model_version").distinct().collect()} == {saved.version}
    compiled = production.compiled_tree_scoring(spark, small).withColumnRenamed("score", "compiled")
    gap = scored.join(compiled, "lead_id").agg(F.max(F.abs(F.col("score") - F.col("compiled"))), F.count("*")).first()
    assert gap[0] < 1e-6 and gap[1] == scored.count()
    log = spark.read.json(production.lasting_path(spark, "scoring", small) + "/prediction_log")
    before = log.count()
    assert log.where("inference_ms > 0").count() == before >= scored.count()
    production.score_leads(spark, small)
    log = spark.read.json(production.lasting_path(spark, "scoring", small) + "/prediction_log")
    assert log.count() == before + scored.count()


def test_importances_are_ranked_shares(spark, small, saved):
    top = production.feature_importance(spark, small, top=10_000).orderBy("rank").collect()
    values = [r["importance"] for r in top]
    assert values == sorted(values, reverse=True) and math.isclose(sum(values), 1.0)
    used = {saved.features(spark).columns[f] for t in saved.trees(spark) for f in t.feature if f >= 0}
    assert {r["feature"] for r in top if r["importance"] > 0} <= used
    assert trees.base_value(saved.trees(spark)) != 0

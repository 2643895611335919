"""Feature selection by lasso."""

import math

from leadspark.operators.models import ModelSpec, fit, score
from leadspark.plans import prepare, training
from leadspark.sources.contacts import write_checked


def test_logistic_model_scores_after_a_checked_write(spark, tmp_path):
    rows = spark.range(200).selectExpr("id AS lead_id", "cast(id % 2 AS int) AS engaged", "id % 7 + id % 2 AS a")
    write_checked(rows, str(tmp_path / "rows"))
    model = fit(ModelSpec("logistic_regression"), rows, ["a"])
    assert score(model, rows).where("score BETWEEN 0 AND 1").count() == 200


def test_random_forest_scores_after_a_checked_write(spark, tmp_path):
    rows = spark.range(200).selectExpr("id AS lead_id", "cast(id % 2 AS int) AS engaged", "id % 7 + id % 2 AS a")
    write_checked(rows, str(tmp_path / "rows"))
    model = fit(ModelSpec("random_forest", {"trees": 3}), rows, ["a"])
    assert score(model, rows).where("score BETWEEN 0 AND 1").count() == 200


def test_model_comparisons_after_a_checked_write(spark, small):
    prepare.prepare_training_table(spark, small)
    logistic = ModelSpec("logistic_regression", {"max_iter": 20})
    found = training.compare_models(spark, small, (logistic, ModelSpec("majority"))).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 7)) and {r.feature_set for r in found} == {"classical", "llm", "all"}
    report = training.overfit_report(spark, small, 2, (logistic,)).collect()
    assert {r.feature_set for r in report} == {"classical", "llm", "all", "lasso"}
    assert all(abs(r.f1_gap - (r.train_f1 - r.test_f1)) < 1e-9 for r in report)


def test_fits_read_stored_rows(spark, small, capsys):
    m, cols = training.matrix(spark, small)
    m.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan  # not all that led to the rows
    assert set(cols) < set(m.columns) and m.where("engaged IS NULL").count() == 0

"""Jobs over the experiment-runs table."""

from __future__ import annotations

from leadspark.operators import evaluate
from leadspark.sources.tables import read_table


def summarize_runs(spark, folder):
    """Feature sets compared across finished experiment runs."""
    return evaluate.summarize_runs(read_table(spark, folder, "model_runs"))


def best_run(spark, folder, pattern: str = "optuna_trial_"):
    """The best-F1 run whose name contains a pattern."""
    return evaluate.best_run(read_table(spark, folder, "model_runs"), pattern)

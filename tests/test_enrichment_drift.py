"""Drift of enrichment values between early and late calls, on made-up replies."""

import json
import math

from leadspark.functions.stats import chi2_sf
from leadspark.plans.drift import value_drift_of_calls


def calls(spark, replies):
    """One call a minute, each about one contact; ``replies`` are (preset, value), a value of None being no item."""
    rows = [(i, p, [i], "ok", f"2025-01-06 {i // 60:02}:{i % 60:02}:00", json.dumps([] if v is None else [{"index": 0, p: v}]))
            for i, (p, v) in enumerate(replies)]
    return spark.createDataFrame(rows, "call_id long, preset string, lead_ids array<long>, status string, at string, response string"
                                 ).selectExpr("*", "cast(at AS timestamp) AS requested_at")


def test_two_sample_test_and_sides(spark):
    early, late = ["a"] * 10 + [" B "] * 6 + ["c"] * 4, ["A"] * 4 + ["b"] * 6 + ["c"] * 5 + ["d"] * 5
    replies = [("industry", v) for v in early + late]
    replies += [("quality_score", v) for v in (10, "20", " 30 ", "n/a", "1,5", 40)]  # four written as numbers
    replies += [("seniority", None)] * 3 + [("geography", "x")]
    found = {r.preset: r for r in value_drift_of_calls(calls(spark, replies)).collect()}
    assert set(found) == {"industry", "quality_score", "geography"}  # no item, no row
    shares = [(10, 4), (6, 6), (4, 5), (0, 5)]
    chi2 = sum((n - (a + b) / 2) ** 2 / ((a + b) / 2) for a, b in shares for n in (a, b))
    row = found["industry"]
    assert (row.test, row.n_early, row.n_late, row.threshold) == ("chi2", 20, 20, 0.05)
    assert math.isclose(row.score, chi2_sf(chi2, 3), rel_tol=1e-9) and row.drift == (row.score < 0.05)
    assert (found["quality_score"].n_early, found["quality_score"].n_late) == (3, 1)
    assert tuple(found["geography"]) == ("geography", None, None, None, False, 0, 1)  # nothing early

"""The calibration curve against a brute-force fit, and misjudged segments against numpy."""

import math
from itertools import combinations

import numpy as np

from leadspark.operators.calibration import SEGMENT_COLUMNS, fit_curve, misjudged_segments, with_probability


def _brute_curve(scores, outcomes):
    """By the min-max formula: the largest of the smallest means of intervals around each score."""
    levels = np.unique(scores)
    sums = np.array([outcomes[scores == s].sum() for s in levels], float)
    sizes = np.array([(scores == s).sum() for s in levels], float)
    values = [max(min(sums[i:j + 1].sum() / sizes[i:j + 1].sum() for j in range(k, len(levels))) for i in range(k + 1))
              for k in range(len(levels))]
    return levels, np.array(values)


def test_curve_equals_brute_force_between_and_beyond_the_evidence(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.uniform(0.1, 0.9, 150), 2)  # many ties
    outcomes = (rng.uniform(size=150) < scores ** 2).astype(int)
    evidence = spark.createDataFrame([*zip(scores.tolist(), outcomes.tolist()), (None, 1), (float("nan"), 0)],
                                     "score double, engaged int")
    asked = [*np.linspace(0, 1, 333).tolist(), *scores.tolist()]
    rows = with_probability(spark.createDataFrame([(s,) for s in [*asked, None, float("nan")]], "score double"),
                            fit_curve(evidence)).collect()
    levels, values = _brute_curve(scores, outcomes)
    assert np.allclose([r.probability for r in rows[:-2]], np.interp(asked, levels, values), atol=1e-12)
    assert rows[-1].probability is None and rows[-2].probability is None
    assert math.isclose(np.mean([r.probability for r in rows[333:-2]]), outcomes.mean())


def test_without_evidence_there_is_no_probability(spark):
    scored = spark.createDataFrame([(1, 0.5)], "lead_id int, score double")
    curve = fit_curve(spark.createDataFrame([], "score double, engaged int"))
    assert curve is None and with_probability(scored, curve).first().probability is None


def test_segments_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    leads = []
    for _ in range(900):  # made-up leads: the small companies of one industry engage far more often than expected
        industry, size = rng.choice(["Retail ", "retail", "bank", " ", None]), rng.choice(["1-10", "11-50"])
        p = float(rng.choice([0.2, 0.5]))
        hit = rng.uniform() < (0.9 if industry == "bank" and size == "1-10" else p)
        leads.append((p, int(hit), industry, size))
    columns = ("companysize", "industry")
    got = misjudged_segments(spark.createDataFrame(leads, "probability double, engaged int, industry string, "
                                                          "companysize string"), columns).collect()
    def plain(v):
        return (v or "").strip().lower() or None
    groups = {}
    for p, hit, industry, size in leads:
        value = {"companysize": plain(size), "industry": plain(industry)}
        for a, b in [(c, None) for c in columns] + list(combinations(columns, 2)):
            groups.setdefault((a, value[a], b, b and value[b]), []).append((p, hit))
    want = {}
    for key, rows in groups.items():
        p, hit = np.array(rows).T
        if len(rows) >= 50:
            z = (hit - p).sum() / math.sqrt((p * (1 - p)).sum())
            want[key] = (len(rows), p.mean(), hit.mean(), math.erfc(abs(z) / math.sqrt(2)))
    ordered = sorted(w[3] for w in want.values())
    limit = max([p for k, p in enumerate(ordered, 1) if p <= 0.05 * k / len(ordered)], default=-1)
    assert len(got) == len(want) and SEGMENT_COLUMNS == tuple(sorted(SEGMENT_COLUMNS))
    for r in got:
        exact = want[r.column_a, r.value_a, r.column_b, r.value_b]
        assert np.allclose((r.leads, r.expected_rate, r.engagement_rate, r.p_value), exact)
        assert r.misjudged == (exact[3] <= limit)
    assert any(r.misjudged and r.value_b == "bank" and r.value_a == "1-10" for r in got)


def test_certain_outcomes_are_not_tested(spark):
    leads = spark.range(60).selectExpr("1.0D as probability", "1 as engaged", "'a' as industry")
    row, = misjudged_segments(leads, ("industry",)).collect()
    assert row.p_value is None and row.misjudged is False and row.leads == 60

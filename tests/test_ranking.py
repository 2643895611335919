import math
import random

from leadspark.operators import ranking


def _rows(spark, n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < 0.35 else 0
        s = round(min(1.0, max(0.0, rng.gauss(0.45 + 0.2 * y, 0.2))), 2)  # ties on purpose
        rows.append((i, s, y))
    return rows, spark.createDataFrame(rows, "lead_id long, score double, engaged int")


def test_auc_and_average_precision_brute_force(spark):
    rows, df = _rows(spark)
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    ap, prev = 0.0, 0.0
    for t in sorted({s for _, s, _ in rows}, reverse=True):
        tp = sum(1 for _, s, y in rows if s >= t and y == 1)
        fp = sum(1 for _, s, y in rows if s >= t and y == 0)
        ap += (tp / len(pos) - prev) * tp / (tp + fp)
        prev = tp / len(pos)
    got = ranking.ranking_quality(df).first()
    assert math.isclose(got["roc_auc"], auc, rel_tol=1e-12)
    assert math.isclose(got["average_precision"], ap, rel_tol=1e-12)
    assert got["n"] == len(rows) and got["positives"] == len(pos)


def test_single_class_gives_nulls(spark):
    df = spark.createDataFrame([(1, 0.3, 1), (2, 0.9, 1)], "lead_id long, score double, engaged int")
    got = ranking.ranking_quality(df).first()
    assert got["roc_auc"] is None and got["average_precision"] is None


def test_threshold_and_precision_at_k(spark):
    rows, df = _rows(spark)
    curve = {r["threshold"]: r for r in ranking.precision_recall_curve(df).collect()}
    cands = [(r["recall"], -t) for t, r in curve.items() if r["precision"] >= 0.6]
    best = ranking.threshold_for_precision(df, 0.6).first()
    if cands:
        recall, neg_t = max(cands)
        assert best["reachable"] and best["threshold"] == -neg_t and best["recall"] == recall
    unreachable = ranking.threshold_for_precision(df, 1.01).first()
    assert unreachable["reachable"] is False and unreachable["threshold"] is None
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    pk = {r["k"]: r for r in ranking.precision_at_k(df).collect()}
    for k in (5, 50, 150):
        assert pk[k]["hits"] == sum(y for _, _, y in order[:k])
    best_k = [k for k, r in pk.items() if r["is_best"]]
    top = max(r["precision"] for r in pk.values())
    assert best_k == [min(k for k, r in pk.items() if r["precision"] == top)]

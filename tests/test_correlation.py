import math
import random

import pandas as pd

from leadspark.operators.correlation import choose_drops, correlated_pairs, correlation_matrix, rank_correlations


def test_pairwise_complete_correlations_and_drop_choice(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        a = rng.gauss(0, 1)
        b = 2 * a + rng.gauss(0, 0.05)
        c = -a + rng.gauss(0, 0.05)
        d = rng.gauss(0, 1)
        rows.append((a, None if i % 7 == 0 else b, c, d, 1.0))
    cols = ["a", "b", "c", "d", "k"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    corr = correlation_matrix(df, cols)
    expect = pd.DataFrame(rows, columns=cols).corr()  # pairwise complete
    for x in cols[:4]:
        for y in cols[:4]:
            if x != y:
                assert math.isclose(corr[(x, y)], expect.loc[x, y], abs_tol=1e-9)
    assert corr[("a", "k")] is None  # constant column
    out = {(r["col_a"], r["col_b"]): r for r in correlated_pairs(df, cols).collect()}
    assert set(out) == {("a", "b"), ("a", "c"), ("b", "c")}
    dropped = [r["dropped_column"] for r in out.values() if r["dropped_column"]]
    # a is the most correlated with the rest, so it goes first; the others' pairs
    # with it are then already broken.
    assert dropped[0] == "a" and len(dropped) == 2


def slow_tau(pairs):
    """Kendall's tau-b by comparing all pairs of rows."""
    sign = lambda a, b: (a > b) - (a < b)
    score = ties_x = ties_y = 0
    for i, (x, y) in enumerate(pairs):
        for u, v in pairs[:i]:
            score += sign(x, u) * sign(y, v)
            ties_x, ties_y = ties_x + (x == u), ties_y + (y == v)
    every = len(pairs) * (len(pairs) - 1) / 2
    free = (every - ties_x) * (every - ties_y)
    return score / math.sqrt(free) if free else None


def test_rank_correlations_equal_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):
        a = rng.randint(0, 12)
        rows.append((a, None if i % 7 == 0 else -a ** 3 + rng.randint(0, 60), rng.random(), 1.0, rng.randint(0, 1), None))
    cols = ["a", "b", "c", "k", "flag", "none"]
    rows = [tuple(None if v is None else float(v) for v in row) for row in rows]
    found = rank_correlations(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)), cols)
    frame = pd.DataFrame(rows, columns=cols).astype(float)
    for (x, y), (rho, tau) in found.items():
        both = frame[[x, y]].dropna()
        ranks = both.rank()
        want = ranks[x].corr(ranks[y])
        if "k" in (x, y) or "none" in (x, y):
            assert rho is None and tau is None
        else:
            assert math.isclose(rho, want, abs_tol=1e-9)
            assert math.isclose(tau, slow_tau(list(both.itertuples(index=False, name=None))), abs_tol=1e-9)


def test_protected_columns_stay():
    strong = {("a", "b"): 0.99, ("a", "c"): -0.95, ("b", "c"): 0.93, ("a", "d"): 0.1, ("b", "d"): 0.05, ("c", "d"): 0.2}
    corr = {k: r for (a, b), r in strong.items() for k in ((a, b), (b, a))}
    assert choose_drops(corr, list("abcd"), 0.9) == [("a", "b", "a"), ("a", "c", None), ("b", "c", "c")]
    assert choose_drops(corr, list("abcd"), 0.9, ("a",)) == [("a", "b", "b"), ("a", "c", "c"), ("b", "c", None)]
    assert choose_drops(corr, list("abcd"), 0.9, ("a", "b")) == [("a", "b", None), ("a", "c", "c"), ("b", "c", None)]

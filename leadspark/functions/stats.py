"""P-values for drift tests, without external statistics libraries.

These run on one row per (comparison, feature) - never per data row - and
are exposed as vectorised pandas UDFs so the results stay in Spark.

* ``ks_pvalue``: two-sided two-sample Kolmogorov-Smirnov.  For n x m below
  10,000 the exact null distribution is counted on the lattice of paths
  from (0, 0) to (n, m) (the statistic is a multiple of 1 / (n m)); beyond
  it, the asymptotic Kolmogorov series.
* ``chi2_sf``: upper tail of the chi-square distribution through the
  regularised incomplete gamma function (series / continued fraction).
* ``normal_two_sided``: 2 x (1 - Phi(|z|)).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def ks_asymptotic(d: float, n: int, m: int) -> float:
    lam = d * math.sqrt(n * m / (n + m))
    if lam == 0:
        return 1.0
    if lam < 1.18:
        # The series below converges slowly here; this one, of the same function, quickly.
        inside = sum(math.exp(-((2 * k - 1) * math.pi / lam) ** 2 / 8) for k in range(1, 21))
        return min(1.0, max(0.0, 1.0 - math.sqrt(2 * math.pi) / lam * inside))
    total = 0.0
    for k in range(1, 101):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-16:
            break
    return min(1.0, max(0.0, total))


def ks_exact(d: float, n: int, m: int) -> float:
    """P(D >= d) under the null, by counting lattice paths that stay inside."""
    limit = round(d * n * m)  # d is a multiple of 1 / (n m)
    prev = [0] * (m + 1)
    for i in range(n + 1):
        row = [0] * (m + 1)
        for j in range(m + 1):
            if abs(i * m - j * n) >= limit:
                row[j] = 0
            elif i == 0 and j == 0:
                row[j] = 1
            else:
                row[j] = (prev[j] if i > 0 else 0) + (row[j - 1] if j > 0 else 0)
        prev = row
    inside = prev[m]
    p = 1.0 - inside / math.comb(n + m, n)
    return min(1.0, max(0.0, p))


def ks_pvalue(d: float | None, n: int, m: int) -> float | None:
    if d is None or n == 0 or m == 0 or (isinstance(d, float) and math.isnan(d)):
        return None
    if n * m >= 10_000:
        return ks_asymptotic(d, n, m)
    return ks_exact(d, n, m)


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, s, delta = a, 1.0 / a, 1.0 / a
        for _ in range(10_000):
            ap += 1.0
            delta *= x / ap
            s += delta
            if abs(delta) < abs(s) * 1e-15:
                break
        return max(0.0, 1.0 - s * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    dd = 1.0 / b
    h = dd
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        dd = an * dd + b
        dd = tiny if abs(dd) < tiny else dd
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        dd = 1.0 / dd
        delta = dd * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_sf(x: float | None, dof: int) -> float | None:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    if dof <= 0:
        return 1.0
    return _gamma_q(dof / 2.0, x / 2.0)


def normal_two_sided(z: float | None) -> float | None:
    if z is None or (isinstance(z, float) and math.isnan(z)):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


@F.pandas_udf(DoubleType())
def ks_pvalue_udf(d: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    return pd.Series([ks_pvalue(None if pd.isna(a) else float(a), int(b), int(c))
                      for a, b, c in zip(d, n, m)], dtype="float64")


@F.pandas_udf(DoubleType())
def chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(None if pd.isna(a) else float(a), int(b)) for a, b in zip(x, dof)],
                     dtype="float64")


@F.pandas_udf(DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided(None if pd.isna(a) else float(a)) for a in z],
                     dtype="float64")

import itertools
import math

from leadspark.functions.stats import chi2_sf, ks_asymptotic, ks_exact, normal_two_sided


def _brute_ks_p(n, m, d):
    """P(D >= d) by enumerating every assignment of n + m ranks."""
    total = hits = 0
    for ref in itertools.combinations(range(n + m), n):
        chosen = set(ref)
        cr = cc = 0
        best = 0.0
        for i in range(n + m):
            if i in chosen:
                cr += 1
            else:
                cc += 1
            best = max(best, abs(cr / n - cc / m))
        total += 1
        hits += best >= d - 1e-12
    return hits / total


def test_exact_ks_matches_enumeration():
    for n, m in [(3, 4), (4, 4), (2, 5)]:
        for k in range(1, n * m + 1):
            d = k / (n * m)
            assert math.isclose(ks_exact(d, n, m), _brute_ks_p(n, m, d), abs_tol=1e-12)


def test_asymptotic_ks_limits():
    assert ks_asymptotic(0.0, 100, 100) == 1.0
    assert ks_asymptotic(0.5, 200, 300) < 1e-10


def test_chi2_and_normal_tails():
    assert math.isclose(chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi2_sf(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    assert chi2_sf(0.0, 0) == 1.0
    assert math.isclose(normal_two_sided(1.959963984540054), 0.05, rel_tol=1e-9)

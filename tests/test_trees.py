"""TreeSHAP must give exact Shapley values of the cover-weighted conditional expectation."""

import itertools
import math

import numpy as np

from leadspark.operators.trees import Tree, base_value, ensemble_shap, expected_value


def _cond_exp(tree, x, subset, j=0):
    if tree.left[j] < 0:
        return tree.value[j]
    f = tree.feature[j]
    if f in subset:
        nxt = tree.left[j] if x[f] <= tree.threshold[j] else tree.right[j]
        return _cond_exp(tree, x, subset, nxt)
    lft, rgt = tree.left[j], tree.right[j]
    return (tree.cover[lft] * _cond_exp(tree, x, subset, lft)
            + tree.cover[rgt] * _cond_exp(tree, x, subset, rgt)) / tree.cover[j]


def _brute(trees, x, scale=2.0):
    d = len(x)
    phi = np.zeros(d)

    def v(s):
        return scale * sum(t.weight * _cond_exp(t, x, set(s)) for t in trees)

    for i in range(d):
        others = [k for k in range(d) if k != i]
        for r in range(d):
            for s in itertools.combinations(others, r):
                w = math.factorial(r) * math.factorial(d - r - 1) / math.factorial(d)
                phi[i] += w * (v(s + (i,)) - v(s))
    return phi


def _tree_a():
    # Depth 3 with feature 0 used twice on one path.
    return Tree(left=[1, 3, 5, -1, -1, -1, 7, -1, -1], right=[2, 4, 6, -1, -1, -1, 8, -1, -1],
                feature=[0, 1, 2, -1, -1, -1, 0, -1, -1],
                threshold=[0.5, 1.0, 2.0, 0, 0, 0, 0.8, 0, 0],
                value=[0, 0, 0, 1.0, -2.0, 0.5, 0, 3.0, -1.0],
                cover=[100, 60, 40, 25, 35, 10, 30, 12, 18], weight=0.7)


def _tree_b():
    return Tree(left=[1, -1, -1], right=[2, -1, -1], feature=[3, -1, -1], threshold=[0.0, 0, 0],
                value=[0, -0.4, 0.9], cover=[10, 4, 6], weight=1.0)


def test_tree_shap_equals_brute_force_and_adds_up():
    trees = [_tree_a(), _tree_b()]
    for x in ([0.1, 0.5, 3.0, -1.0], [0.9, 2.0, 1.0, 1.0], [0.6, 0.0, 2.5, 0.0]):
        x = np.array(x)
        phi = ensemble_shap(x, trees)
        assert np.allclose(phi, _brute(trees, x), atol=1e-12)
        margin = 2.0 * sum(t.weight * _cond_exp(t, x, set(range(4))) for t in trees)
        assert math.isclose(base_value(trees) + phi.sum(), margin, abs_tol=1e-12)
    assert math.isclose(expected_value(_tree_b()), 0.4 * -0.4 + 0.6 * 0.9)


def test_unused_feature_gets_zero():
    phi = ensemble_shap(np.array([0.1, 0.5, 3.0, -1.0, 7.0]), [_tree_a(), _tree_b()])
    assert phi[4] == 0.0

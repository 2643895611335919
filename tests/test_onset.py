"""The day-by-day shift against mean similarities over all pairs of rows."""

import datetime as dt

import numpy as np

from leadspark.operators.onset import shift_by_date


def _exact(rows):
    """Columns: day, number or None, text or None, flag."""
    x = np.array([np.nan if r[1] is None else r[1] for r in rows], float)
    missing = np.isnan(x)
    z = np.where(missing, 0, (x - np.nanmean(x)) / np.nanstd(x))
    distance = (z[:, None] - z) ** 2 + (missing[:, None] != missing)
    for c in (2, 3):
        text = np.array([repr(r[c]) for r in rows])
        distance = distance + (text[:, None] != text)
    similar = np.exp(-distance / 3)
    day, n, shifts = np.array([r[0] for r in rows]), len(rows), {}
    for d in sorted(set(day))[1:]:
        b = day < d
        gap = similar[b][:, b].mean() + similar[~b][:, ~b].mean() - 2 * similar[b][:, ~b].mean()
        shifts[d] = (int(b.sum()), int(n - b.sum()), b.sum() * (n - b.sum()) / n ** 2 * gap)
    return shifts


def test_shift_is_close_to_all_pairs_and_finds_a_change_in_combination(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(700):  # made-up entries: from day 12 on, the two texts always agree; alone, each stays as it was
        day = int(rng.integers(0, 20))
        a, b = rng.choice(["x", "y"], 2)
        rows.append((day, None if i % 9 == 0 else float(rng.normal(50, 10)), None if i % 50 == 0 else str(a),
                     str(a if day >= 12 else b)))
    rows += rows[:30]
    start = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(start + dt.timedelta(days=r[0]), *r[1:]) for r in rows],
                                  "ts timestamp, size double, a string, b string").repartition(3)
    got = shift_by_date(table, ["size"], ["a", "b"]).collect()
    exact = _exact(rows)
    top = max(s for _, _, s in exact.values())
    assert len(got) == len(exact)
    for r in got:
        n_before, n_since, shift = exact[(r.date - dt.date(2025, 1, 1)).days]
        assert (r.n_before, r.n_since) == (n_before, n_since)
        assert abs(r.shift - shift) < 0.1 * top
    assert [r.date for r in got if r.is_onset] == [dt.date(2025, 1, 13)]


def test_one_day_or_no_rows_give_no_shift(spark):
    schema = "ts timestamp, size double, a string"
    assert shift_by_date(spark.createDataFrame([], schema), ["size"], ["a"]).count() == 0
    one = spark.createDataFrame([(dt.datetime(2025, 1, 1), None, None)], schema)
    assert shift_by_date(one, ["size"], ["a"]).count() == 0

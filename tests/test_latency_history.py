"""Percentiles from stored hourly summaries must lie within the stated rank error of the exact ones."""

import datetime as dt
import json
import os
import tempfile

import numpy as np

from leadspark.streaming.latency import start_inference_times, start_response_times, stored_summaries, weekly_latency

COLUMNS = "source string, line string"


def _line(ts, ms, path):
    return ("a.log", json.dumps({"timestamp": ts, "path": path, "response_time_ms": ms}))


def _exact(rows):
    groups = {}
    for _, line in rows:
        try:
            entry = json.loads(line)
        except ValueError:
            continue
        if isinstance(entry["response_time_ms"], (int, float)):
            day = dt.datetime.fromisoformat(entry["timestamp"]).date()
            groups.setdefault((day - dt.timedelta(day.weekday()), entry["path"]), []).append(entry["response_time_ms"])
    return {key: np.sort(times) for key, times in groups.items()}


def _check(result, rows):
    exact = _exact(rows)
    assert {(r.week_start, r.name) for r in result} == set(exact) and len(result) == len(exact)
    for r in result:
        times = exact[r.week_start, r.name]
        assert (r.measure, r.n, r.min_ms, r.max_ms) == ("request", len(times), times[0], times[-1])
        for value, p in ((r.p50_ms, 0.5), (r.p95_ms, 0.95), (r.p99_ms, 0.99)):
            low, high = np.searchsorted(times, value), np.searchsorted(times, value, "right") - 1
            aim, slack = p * (len(times) - 1), 1 + 0.01 * len(times)
            assert low - slack <= aim <= high + slack


def test_late_and_repeated_lines_count_and_a_rerun_changes_nothing(spark):
    # Made-up request times: a busy endpoint over two weeks with one very busy hour, a rare one, one without a name, and odd lines.
    rng = np.random.default_rng(5)
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [_line((start + dt.timedelta(minutes=float(m))).isoformat(), round(float(ms), 3), "/score")
            for m, ms in zip(rng.uniform(0, 14 * 1440, 20_000), rng.lognormal(2, 1, 20_000))]
    rows += [_line("2025-03-11T10:30:00+00:00", round(float(ms), 3), "/score") for ms in rng.lognormal(3, 1, 10_000)]
    rows += [_line("2025-03-02T23:59:59+00:00", 7.0, "/rare"), _line("2025-03-03T00:00:00+00:00", 9.0, "/rare"),
             _line("2025-03-03T00:10:00+00:00", 5.0, None), _line("2025-03-03T00:10:00+00:00", 6.0, None),
             _line("2025-03-03T00:10:00+00:00", None, "/rare"), ("a.log", "cut off {")]
    rows += rows[:500]
    root = tempfile.mkdtemp(prefix="latency-")
    landing, target, progress = (os.path.join(root, x) for x in ("in", "out", "progress"))
    for part in (rows[::2], rows[1::2]):
        spark.createDataFrame(part, COLUMNS).write.mode("append").parquet(landing)
        start_response_times(spark, landing, target, progress).awaitTermination()
    first = weekly_latency(stored_summaries(spark, target)).collect()
    _check(first, rows)
    start_response_times(spark, landing, target, progress).awaitTermination()
    assert sorted(map(repr, weekly_latency(stored_summaries(spark, target)).collect())) == sorted(map(repr, first))

    hours = stored_summaries(spark, target)
    assert hours.count() == hours.select("hour", "measure", "name").distinct().count()
    week = stored_summaries(spark, target, dt.date(2025, 3, 3), dt.date(2025, 3, 10))
    assert {r.week_start for r in weekly_latency(week).collect()} == {dt.date(2025, 3, 3)}


def test_a_log_without_times_gives_no_rows(spark):
    root = tempfile.mkdtemp(prefix="latency-")
    landing, target, progress = (os.path.join(root, x) for x in ("in", "out", "progress"))
    line = json.dumps({"timestamp": "2025-03-03T00:00:00Z", "score": 0.4, "inference_ms": None})
    spark.createDataFrame([("a.log", line)], COLUMNS).write.parquet(landing)
    start_inference_times(spark, landing, target, progress).awaitTermination()
    assert weekly_latency(stored_summaries(spark, target)).count() == 0

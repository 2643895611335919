"""Streams must equal their batch forms, also after a stop and restart."""

import os
import tempfile

import numpy as np

from pyspark.sql import functions as F

from leadspark.operators.monitor import error_rate_windows
from leadspark.sources.archive import append_new, archive_rows, read_archive
from leadspark.sources.logs import parse_prediction_lines, parse_request_lines
from leadspark.sources.tables import read_table
from leadspark.streaming.archive import start_archive
from leadspark.streaming.monitoring import error_windows_result, start_error_windows


def _land(df, landing, parts, which):
    key = F.pmod(F.xxhash64("source", "line"), F.lit(parts))
    for p in which:
        df.where(key == p).write.mode("append").parquet(landing)


def test_archive_stream_restart_equals_batch(spark, small):
    root = tempfile.mkdtemp(prefix="archive-")
    lines = read_table(spark, small, "prediction_lines")
    landing, archive, cp = (os.path.join(root, x) for x in ("in", "archive", "cp"))
    _land(lines, landing, 3, [0])
    start_archive(spark, landing, archive, cp).awaitTermination()
    _land(lines, landing, 3, [1, 2])
    start_archive(spark, landing, archive, cp).awaitTermination()
    # Landing the first part again (a re-sent file) must not add rows.
    _land(lines, landing, 3, [0])
    start_archive(spark, landing, archive, cp).awaitTermination()
    streamed = read_archive(spark, archive)
    batch_path = os.path.join(root, "batch")
    rows = archive_rows(parse_prediction_lines(lines, keep_raw=True))
    append_new(spark, rows, batch_path)
    append_new(spark, rows, batch_path)
    batch = read_archive(spark, batch_path)
    assert streamed.count() == batch.count() == rows.count()
    assert streamed.exceptAll(batch).count() == 0


def test_error_windows_stream_equals_batch(spark, small):
    root = tempfile.mkdtemp(prefix="health-")
    lines = read_table(spark, small, "request_lines")
    landing, target, cp = (os.path.join(root, x) for x in ("in", "out", "cp"))
    _land(lines, landing, 2, [0])
    start_error_windows(spark, landing, target, cp).awaitTermination()
    _land(lines, landing, 2, [1])
    start_error_windows(spark, landing, target, cp).awaitTermination()
    streamed = error_windows_result(spark, target)
    batch = error_rate_windows(parse_request_lines(lines))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_drift_windows_stream_equals_batch(spark, small):
    from leadspark.plans.drift import weekly_drift
    from leadspark.streaming.drift import drift_windows_result, start_drift_windows
    root = tempfile.mkdtemp(prefix="drift-")
    lines = read_table(spark, small, "prediction_lines")
    landing, cp = os.path.join(root, "in"), os.path.join(root, "cp")
    _land(lines, landing, 2, [0])
    start_drift_windows(spark, landing, root, cp).awaitTermination()
    _land(lines, landing, 2, [1])
    start_drift_windows(spark, landing, root, cp).awaitTermination()
    streamed = drift_windows_result(spark, root)
    batch = weekly_drift(parse_prediction_lines(lines)).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_request_archive_is_idempotent(spark, small):
    from leadspark.sources.archive import REQUEST_ARCHIVE_COLUMNS, request_archive_rows
    lines = read_table(spark, small, "request_lines")
    rows = request_archive_rows(parse_request_lines(lines, keep_raw=True))
    path = os.path.join(tempfile.mkdtemp(prefix="requests-"), "archive")
    append_new(spark, rows, path, REQUEST_ARCHIVE_COLUMNS)
    append_new(spark, rows.union(rows), path, REQUEST_ARCHIVE_COLUMNS)
    stored = spark.read.parquet(path)
    distinct = lines.select("source", "line").distinct()
    parsed = parse_request_lines(distinct, keep_raw=True).count()
    assert stored.count() == parsed == stored.select("log_id").distinct().count()


def test_latency_windows_stream_matches_batch(spark, small):
    from leadspark.operators.monitor import latency_windows
    from leadspark.streaming.monitoring import latency_windows_result, start_latency_windows
    root = tempfile.mkdtemp(prefix="latency-")
    # Lines arrive in file order (late lines are at most days behind), first half first.
    lines = read_table(spark, small, "request_lines").withColumn("_pos", F.monotonically_increasing_id())
    half = lines.approxQuantile("_pos", [0.5], 0.0)[0]
    landing, target, cp = (os.path.join(root, x) for x in ("in", "out", "cp"))
    lines.where(F.col("_pos") <= half).drop("_pos").write.mode("append").parquet(landing)
    start_latency_windows(spark, landing, target, cp).awaitTermination()
    lines.where(F.col("_pos") > half).drop("_pos").write.mode("append").parquet(landing)
    start_latency_windows(spark, landing, target, cp).awaitTermination()
    lines = lines.drop("_pos")
    streamed = {r["window_start"]: r for r in latency_windows_result(spark, target).collect()}
    parsed = parse_request_lines(lines).where("response_ms IS NOT NULL")
    batch = {r["window_start"]: r for r in latency_windows(parsed).collect()}
    assert set(streamed) == set(batch)
    values = {}
    for r in parsed.collect():
        start = r["ts"].replace(minute=r["ts"].minute - r["ts"].minute % 5, second=0, microsecond=0)
        values.setdefault(start, []).append(r["response_ms"])
    for w, row in streamed.items():
        assert row["requests"] == batch[w]["requests"]
        xs = sorted(values[w])
        rank, slack = 0.95 * (len(xs) - 1), 0.01 * len(xs)
        low, high = (np.interp(r, range(len(xs)), xs) for r in (rank - slack, rank + slack))
        assert low - 1e-9 <= row["p95_ms"] <= high + 1e-9
        assert row["alert"] == (row["p95_ms"] > 50)


def test_engagement_days_stream_equals_batch(spark, small):
    from leadspark.operators.monitor import engagement_rate_days
    from leadspark.streaming.monitoring import engagement_days_result, start_engagement_days
    root = tempfile.mkdtemp(prefix="engaged-")
    lines = read_table(spark, small, "prediction_lines")
    landing, target, cp = (os.path.join(root, x) for x in ("in", "out", "cp"))
    _land(lines, landing, 2, [0])
    start_engagement_days(spark, landing, target, cp).awaitTermination()
    _land(lines, landing, 2, [1])
    start_engagement_days(spark, landing, target, cp).awaitTermination()
    streamed = engagement_days_result(spark, target)
    batch = engagement_rate_days(parse_prediction_lines(lines))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

"""Lasting hourly latency summaries, kept up to date by a stream of log lines.

Each micro-batch summarises its own lines, merges these summaries with the stored
ones of the same hours and names, and writes the outcome under its batch id.  Of the
summaries of an hour and name the newest counts.  A batch that is replayed after a
failure starts from the batches before it and overwrites its own output, so no line
counts twice; lines count however late they arrive, and old lines are never read again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadspark.operators.latency import SUMMARY_KEY, hourly_summaries, merged, period_latency
from leadspark.sources.logs import parse_prediction_lines, parse_request_lines
from leadspark.sources.stored import read_if_stored
from leadspark.streaming.archive import read_lines

STORED = ("hour timestamp, measure string, name string, n long, min_ms double, max_ms double, sketch binary, "
          "batch_id long, month date")


def _month(day: Column) -> Column:
    return F.trunc(day, "month").alias("month")


def _newest(stored: DataFrame) -> DataFrame:
    """The current summary of each hour, measure and name."""
    summary = F.struct("n", "min_ms", "max_ms", "sketch")
    return stored.groupBy(*SUMMARY_KEY).agg(F.max_by(summary, "batch_id").alias("s")).select(*SUMMARY_KEY, "s.*")


def _start(spark: SparkSession, landing: str, target: str, checkpoint: str,
           summarise: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = summarise(batch).persist()
        months = [r[0] for r in new.select(_month(F.col("hour"))).distinct().collect()]  # so that only these folders are read
        stored = read_if_stored(session, target, schema=STORED)
        if stored is not None and months:
            touched = stored.where(F.col("month").isin(months) & (F.col("batch_id") < batch_id)).alias("old").join(
                new.select(*SUMMARY_KEY).alias("new"),
                (F.col("old.hour") == F.col("new.hour")) & F.col("old.name").eqNullSafe(F.col("new.name")), "left_semi")
            summaries = merged(new.unionByName(_newest(touched)), *SUMMARY_KEY)
        else:
            summaries = new
        (summaries.select("*", _month(F.col("hour"))).write.mode("overwrite").partitionBy("month")
         .parquet(os.path.join(target, f"batch_id={batch_id}")))
        new.unpersist()

    return (read_lines(spark, landing).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_response_times(spark: SparkSession, landing: str, target: str, checkpoint: str) -> StreamingQuery:
    """Keep summaries of response times per endpoint; ``landing`` receives request-log lines."""
    return _start(spark, landing, target, checkpoint, lambda lines: hourly_summaries(
        parse_request_lines(lines), "request", "endpoint", "response_ms"))


def start_inference_times(spark: SparkSession, landing: str, target: str, checkpoint: str) -> StreamingQuery:
    """Keep summaries of inference times per model version; ``landing`` receives prediction-log lines."""
    return _start(spark, landing, target, checkpoint, lambda lines: hourly_summaries(
        parse_prediction_lines(lines), "inference", "model_version", "inference_ms"))


def stored_summaries(spark: SparkSession, target: str, since: dt.date | None = None,
                     until: dt.date | None = None) -> DataFrame:
    """The current summaries, of the dates from ``since`` up to before ``until`` if given."""
    stored = spark.read.schema(STORED).parquet(target)
    if since:
        stored = stored.where((F.col("month") >= _month(F.lit(since))) & (F.to_date("hour") >= F.lit(since)))
    if until:
        stored = stored.where((F.col("month") <= _month(F.lit(until))) & (F.to_date("hour") < F.lit(until)))
    return _newest(stored)


def weekly_latency(summaries: DataFrame) -> DataFrame:
    """Latency figures per week (from Monday 00:00 UTC), measure and name."""
    return period_latency(summaries, F.to_date(F.date_trunc("week", "hour")).alias("week_start")).select(
        "week_start", "measure", "name", "n", "min_ms", "max_ms", "p50_ms", "p95_ms", "p99_ms")

"""Streaming forms of the monitoring windows.

* Error-rate windows and daily engagement count every line however late it arrives.  Instead of
  keeping window state open forever, each micro-batch writes its partial
  counts per window under its own batch id (a replayed batch overwrites its
  own partials), and the current result sums the partials.  The result is
  the same as the batch job at any time.
* Latency windows keep a bounded percentile sketch per window in Spark's
  state store, so every line counts however late it arrives (repeated lines
  can be re-written months later).  A watermark can be given to also cap the
  number of windows kept, at the price of dropping lines older than it.
  Each batch writes the windows it updated under its batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadspark.operators.monitor import latency_windows
from leadspark.sources.logs import parse_request_lines

LINES_SCHEMA = "source string, line string"


def _lines(spark: SparkSession, landing: str) -> DataFrame:
    return spark.readStream.schema(LINES_SCHEMA).parquet(landing)


def start_error_windows(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        width: str = "10 minutes") -> StreamingQuery:
    """Per-batch partial request and error counts per window, written by batch id."""
    parsed = parse_request_lines(_lines(spark, landing))
    ok = F.coalesce(F.col("status_code").between(200, 299), F.lit(False))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(F.window("ts", width).start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(~ok).alias("errors"))
        part.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    return (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def error_windows_result(spark: SparkSession, target: str, max_error_rate: float = 0.05) -> DataFrame:
    """Current error-rate windows from the stored partial counts."""
    parts = spark.read.parquet(target)
    agg = parts.groupBy("window_start").agg(F.sum("requests").alias("requests"),
                                            F.sum("errors").alias("errors"))
    rate = F.col("errors") / F.col("requests")
    return agg.select("window_start", "requests", "errors", rate.alias("error_rate"),
                      (rate > max_error_rate).alias("alert"))


def start_latency_windows(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          watermark: str | None = None) -> StreamingQuery:
    """p95 latency per five-minute window with bounded state; each batch writes the windows it updated."""
    parsed = parse_request_lines(_lines(spark, landing))
    if watermark:
        parsed = parsed.withWatermark("ts", watermark)
    windows = latency_windows(parsed)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    return (windows.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latency_windows_result(spark: SparkSession, target: str) -> DataFrame:
    """Current latency windows: of each window, what the last batch that updated it wrote."""
    newest = F.max_by(F.struct("requests", "p95_ms", "alert"), "batch_id").alias("w")
    return spark.read.parquet(target).groupBy("window_start").agg(newest).select("window_start", "w.*")


def start_engagement_days(spark: SparkSession, landing: str, target: str,
                          checkpoint: str) -> StreamingQuery:
    """Per-batch partial prediction and engaged counts per UTC day, written by batch id."""
    from leadspark.sources.logs import parse_prediction_lines
    parsed = parse_prediction_lines(_lines(spark, landing))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(F.to_date("ts").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == "engaged").alias("engaged"))
        part.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    return (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def engagement_days_result(spark: SparkSession, target: str, min_share: float = 0.10) -> DataFrame:
    """Current daily engaged share from the stored partial counts."""
    agg = spark.read.parquet(target).groupBy("day").agg(F.sum("n").alias("n"),
                                                        F.sum("engaged").alias("engaged"))
    share = F.col("engaged") / F.col("n")
    return agg.select("day", "n", "engaged", share.alias("engaged_share"),
                      (share < min_share).alias("alert"))

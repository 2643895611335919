"""An idempotent, date-partitioned archive of prediction-log entries.

Each distinct (source file, line text) that parses is stored once, under an
id derived only from those two texts (SHA-256 of a length-prefixed
encoding), so rerunning the job, re-reading a file, or replaying a stream
batch adds nothing.  New rows are found by an anti-join on
``(event_date, log_id)``: joining on the partition column lets dynamic
partition pruning read only the archive dates present in the new batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.sources.stored import read_if_stored

ARCHIVE_COLUMNS = ("log_id", "event_date", "created_at", "input_features", "predicted_score",
                   "inference_time_ms", "model_version")


def log_id(source, line):
    """Deterministic id of one log line of one file."""
    encoded = F.concat(F.length(source).cast("string"), F.lit(":"), source, line)
    return F.sha2(encoded, 256)


def archive_rows(parsed: DataFrame) -> DataFrame:
    """Archive rows of parsed entries (``parse_prediction_lines(keep_raw=True)``)."""
    rows = parsed.select(
        log_id(F.col("source"), F.col("line")).alias("log_id"),
        F.to_date("ts").alias("event_date"), F.col("ts").alias("created_at"),
        F.col("input_json").alias("input_features"), F.col("score").alias("predicted_score"),
        F.col("inference_ms").alias("inference_time_ms"), "model_version")
    return rows.dropDuplicates(["log_id"])


REQUEST_ARCHIVE_COLUMNS = ("log_id", "event_date", "created_at", "endpoint", "method",
                           "status_code", "response_ms")


def request_archive_rows(parsed: DataFrame) -> DataFrame:
    """Archive rows of parsed request-log entries (``parse_request_lines(keep_raw=True)``)."""
    rows = parsed.select(
        log_id(F.col("source"), F.col("line")).alias("log_id"),
        F.to_date("ts").alias("event_date"), F.col("ts").alias("created_at"),
        "endpoint", "method", "status_code", "response_ms")
    return rows.dropDuplicates(["log_id"])


def append_new(spark: SparkSession, rows: DataFrame, path: str,
               columns: tuple[str, ...] = ARCHIVE_COLUMNS) -> None:
    """Append the rows whose id is not yet archived under ``path``."""
    stored, fresh = read_if_stored(spark, path), rows
    if stored is not None:
        dates = [r[0] for r in rows.select("event_date").distinct().collect()]  # so that only these folders are read
        stored = stored.where(F.col("event_date").isin(dates)).select("event_date", "log_id")
        fresh = rows.join(stored, ["event_date", "log_id"], "left_anti")
    fresh = fresh.select(*columns)
    fresh.write.mode("append").partitionBy("event_date").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)

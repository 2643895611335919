"""Continuous archiving of the prediction log.

Log lines arrive as Parquet files of ``(source, line)`` in a landing
folder.  Each micro-batch is parsed and merged into the date-partitioned
archive with ``append_new``, which skips ids already stored.  Progress is
checkpointed, and because the merge is idempotent a batch replayed after a
failure or restart adds nothing twice.  No watermark is used, so entries
that arrive days late are still archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadspark.sources.archive import append_new, archive_rows
from leadspark.sources.logs import parse_prediction_lines

LINES_SCHEMA = "source string, line string"


def read_lines(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def start_archive(spark: SparkSession, landing: str, archive: str, checkpoint: str,
                  available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the archiving stream; with ``available_now`` it stops when caught up."""
    lines = read_lines(spark, landing, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.sparkSession, archive_rows(parse_prediction_lines(batch, keep_raw=True)),
                   archive)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()

"""Continuous scoring of arriving leads with a saved model.

Prepared lead rows (enrichment values as raw text) arrive as Parquet files.
Each micro-batch is validated; valid leads are scored by the saved
encoders and model (a stateless projection plus a lookup join), and both
the prediction-log entries and the quarantined leads are written under the
batch id, so a batch replayed after a restart overwrites its own output
instead of duplicating it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadspark.plans.prepare import validate_leads
from leadspark.plans.production import SavedModel, prediction_log_rows, score_and_store, typed_inputs


def start_scoring(spark: SparkSession, landing: str, schema: T.StructType, saved: SavedModel,
                  target: str, checkpoint: str) -> StreamingQuery:
    leads = spark.readStream.schema(schema).parquet(landing)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_leads(batch).persist()
        part = f"batch_id={batch_id}"
        checked.where("NOT valid").write.mode("overwrite").parquet(os.path.join(target, "quarantine", part))
        valid = typed_inputs(checked.where("valid").drop("errors", "valid"))
        scored, latency = score_and_store(batch.sparkSession, saved, valid, os.path.join(target, "scores", part))
        prediction_log_rows(scored, latency).write.mode("overwrite").json(
            os.path.join(target, "prediction_log", part))
        checked.unpersist()

    return (leads.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())

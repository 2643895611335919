"""Weekly drift verdicts kept current as log lines arrive.

Each micro-batch stores how often each feature has each value, per week and in
the baseline, under its batch id (a replay overwrites itself).  The verdicts of
the weeks that the batch touched are then computed from the stored counts, and
replace those weeks' partitions; late baseline entries touch every week.  The
log itself is read once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadspark.plans.drift import BASELINE, drift_of_weeks, value_counts
from leadspark.sources.logs import parse_prediction_lines


def start_drift_windows(spark: SparkSession, landing: str, root: str, checkpoint: str) -> StreamingQuery:
    counts_path, weeks_path = os.path.join(root, "counts"), os.path.join(root, "weeks")
    lines = spark.readStream.schema("source string, line string").parquet(landing)

    def update(batch: DataFrame, batch_id: int) -> None:
        part = os.path.join(counts_path, f"batch_id={batch_id}")
        value_counts(parse_prediction_lines(batch)).write.mode("overwrite").parquet(part)
        session = batch.sparkSession
        touched = [r[0] for r in session.read.parquet(part).select("period").distinct().collect()]  # weeks
        session.catalog.refreshByPath(counts_path)  # else what the last batch kept in memory would be used again
        counts = session.read.parquet(counts_path)
        if BASELINE not in touched:
            counts = counts.where(F.col("period").isin(BASELINE, *touched))
        (drift_of_weeks(counts).write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("week_start").parquet(weeks_path))

    return (lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def drift_windows_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "weeks")).select(
        "week_start", "n_rows", "n_features", "n_drifted", "drift_share", "dataset_drift")

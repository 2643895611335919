"""Engagement labels and the reports built on them.

A contact is engaged (1) when its last campaign step is a reply or an
expression of interest, whatever its status; otherwise it is not engaged (0)
when its sequence is done, including when the last step is unknown.  Every
other contact's outcome is still open, so it is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Campaign steps that count as engagement (exact, case-sensitive).
POSITIVE_STATES = ("linkedinReplied", "linkedinInterested")
# Sequence status that closes a contact without engagement.
DONE_STATUS = "done"


def engagement_label(state: str = "laststate", status: str = "status"):
    """1 for a positive state, else 0 for a finished sequence, else null."""
    return (F.when(F.col(state).isin(*POSITIVE_STATES), F.lit(1))
            .when(F.col(status) == DONE_STATUS, F.lit(0))
            .cast("int"))


def label_engagement(contacts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Labelled contacts: ``engaged`` in {0, 1}; open outcomes dropped.

    ``contacts`` has standardized names.  ``keep`` lists the columns to carry
    (default: lead_id, _id, exported_at, laststate, status).
    """
    keep = keep or ["lead_id", "_id", "exported_at", "laststate", "status"]
    # The same rule as a plain predicate, so the Parquet scan can push it down.
    decided = F.col("laststate").isin(*POSITIVE_STATES) | (F.col("status") == DONE_STATUS)
    return contacts.where(decided).select(*keep, engagement_label().alias("engaged"))


LABEL_ENGAGEMENT_SQL = """
SELECT lead_id, _id, exported_at, lastState AS laststate, status,
       CAST(CASE WHEN lastState IN ('linkedinReplied', 'linkedinInterested') THEN 1
                 WHEN status = 'done' THEN 0 END AS INTEGER) AS engaged
FROM contacts
WHERE lastState IN ('linkedinReplied', 'linkedinInterested') OR status = 'done'
"""


def label_summary(contacts: DataFrame) -> DataFrame:
    """One row: rows before and after labelling, class counts, rate and ratio."""
    label = engagement_label()
    agg = contacts.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count(label).alias("rows_after"),
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )
    return agg.select(
        "rows_before", "rows_after", "positives", "negatives",
        (F.col("rows_before") - F.col("rows_after")).alias("dropped"),
        F.try_divide(F.col("positives").cast("double"), F.col("rows_after")).alias("positive_rate"),
        F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("negatives")),
                   F.lit(0.0)).alias("pos_neg_ratio"),
    )


LABEL_SUMMARY_SQL = """
WITH l AS (
  SELECT CASE WHEN lastState IN ('linkedinReplied', 'linkedinInterested') THEN 1
              WHEN status = 'done' THEN 0 END AS engaged FROM contacts)
SELECT COUNT(*) AS rows_before, COUNT(engaged) AS rows_after,
       COUNT(*) FILTER (WHERE engaged = 1) AS positives,
       COUNT(*) FILTER (WHERE engaged = 0) AS negatives,
       COUNT(*) - COUNT(engaged) AS dropped,
       CASE WHEN COUNT(engaged) > 0
            THEN (COUNT(*) FILTER (WHERE engaged = 1))::DOUBLE / COUNT(engaged) END AS positive_rate,
       CASE WHEN COUNT(*) FILTER (WHERE engaged = 0) > 0
            THEN (COUNT(*) FILTER (WHERE engaged = 1))::DOUBLE / COUNT(*) FILTER (WHERE engaged = 0)
            ELSE 0.0 END AS pos_neg_ratio
FROM l
"""


def campaign_performance(labelled: DataFrame, base_rate: float = 0.40,
                         target: float = 0.65) -> DataFrame:
    """Per weekly export (UTC date): precision, lift, target ratio, decision."""
    g = labelled.groupBy(F.to_date("exported_at").alias("campaign")).agg(
        F.count(F.lit(1)).alias("contacted"),
        F.count_if(F.col("engaged") == 1).alias("responses"),
    )
    precision = F.col("responses") / F.col("contacted")
    return g.select(
        "campaign", "contacted", "responses",
        precision.alias("precision"),
        (precision / F.lit(base_rate)).alias("lift"),
        (precision / F.lit(target)).alias("target_ratio"),
        F.when(precision >= 0.60, "continue").when(precision >= 0.50, "recalibrate")
        .otherwise("stop").alias("decision"),
    )


CAMPAIGN_PERFORMANCE_SQL = """
WITH l AS (""" + LABEL_ENGAGEMENT_SQL + """),
g AS (SELECT CAST(exported_at AS DATE) AS campaign, COUNT(*) AS contacted,
             COUNT(*) FILTER (WHERE engaged = 1) AS responses FROM l GROUP BY 1)
SELECT campaign, contacted, responses, responses::DOUBLE / contacted AS precision,
       responses::DOUBLE / contacted / 0.40 AS lift,
       responses::DOUBLE / contacted / 0.65 AS target_ratio,
       CASE WHEN responses::DOUBLE / contacted >= 0.60 THEN 'continue'
            WHEN responses::DOUBLE / contacted >= 0.50 THEN 'recalibrate'
            ELSE 'stop' END AS decision
FROM g
"""

"""Jobs that put scores beside outcomes: whom to contact, and whether the scores still hold."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.functions.stats import normal_two_sided_udf
from leadspark.operators import calibration, ranking
from leadspark.operators.drift import P_THRESHOLD
from leadspark.operators.labels import LABEL_ENGAGEMENT_SQL, engagement_label
from leadspark.operators.ordering import with_position
from leadspark.plans.contacts import contacts, labelled
from leadspark.plans.drift import SPLIT_AT
from leadspark.plans.scores import scored, scored_labelled
from leadspark.session import lasting_path, new_work_path
from leadspark.sources.contacts import write_csv_checked
from leadspark.sources.stored import read_if_stored
from leadspark.sources.tables import read_table

CONTACT_DETAILS = ("firstname", "lastname", "jobtitle", "companyname", "email", "phone", "linkedinurl")


def weekly_outreach_list(spark: SparkSession, folder: str, threshold: float = ranking.OUTREACH_THRESHOLD) -> DataFrame:
    """Everyone whose outcome is still open and whose score reaches the threshold, best first.

    A person counts with the row of their latest export.  The list is written
    as CSV into a folder named by the date of the newest export, and returned
    as read back from there.
    """
    rows = contacts(spark, folder)
    row = F.struct("lead_id", "laststate", "status", *CONTACT_DETAILS)
    current = rows.groupBy("_id").agg(F.max_by(row, F.struct("exported_at", "lead_id")).alias("c")).select("_id", "c.*")
    listed = current.where(engagement_label().isNull()).join(
        scored(spark, folder).where(F.col("score") >= threshold), "lead_id")
    ranked = with_position(listed, [F.col("score").desc(), F.col("lead_id"), F.col("_id")], "rank").select(
        "rank", "_id", "lead_id", "score", ranking.priority_tier(F.col("score")).alias("priority"), *CONTACT_DETAILS)
    day = rows.agg(F.date_format(F.max("exported_at"), "yyyy-MM-dd")).first()[0]
    back = write_csv_checked(ranked.orderBy("rank"), new_work_path(spark, f"outreach-{day}"))
    return back.select(*[F.col(f.name).cast(f.dataType) for f in ranked.schema.fields])


WEEKLY_OUTREACH_LIST_SQL = f"""
WITH cur AS (SELECT * FROM contacts
             QUALIFY row_number() OVER (PARTITION BY _id ORDER BY exported_at DESC, lead_id DESC) = 1)
SELECT row_number() OVER (ORDER BY score DESC, s.lead_id) AS rank, _id, s.lead_id, score,
       CASE WHEN score <= 0.6 THEN 'Low' WHEN score <= 0.75 THEN 'Medium'
            WHEN score <= 0.85 THEN 'High' WHEN score <= 1 THEN 'Critical' END AS priority,
       firstName, lastName, jobTitle, companyName, email, phone, linkedinUrl
FROM cur JOIN ({ranking.CURRENT_SCORES_SQL}) s ON cur.lead_id = s.lead_id
WHERE score >= 0.769 AND coalesce(lastState NOT IN ('linkedinReplied', 'linkedinInterested'), true)
  AND coalesce(status <> 'done', true)
"""


def shadow_model_comparison(spark: SparkSession, folder: str, serving: str = ranking.PRODUCTION_VERSION,
                            shadow: str = "0.4.0") -> DataFrame:
    """Where a new model's labels differ from the serving model's, and what the outcomes say."""
    scores = read_table(spark, folder, "lead_scores")
    old, new = (ranking.current_scores(scores, version).withColumnRenamed("score", name)
                for version, name in ((serving, "old"), (shadow, "new")))
    both = old.join(new, "lead_id").join(labelled(spark, folder).select("lead_id", "engaged"), "lead_id", "left")
    return both.groupBy(ranking.score_label(F.col("old")).alias("serving_label"),
                        ranking.score_label(F.col("new")).alias("shadow_label")).agg(
        F.count(F.lit(1)).alias("leads"), F.avg(F.col("new") - F.col("old")).alias("mean_change"),
        F.count("engaged").alias("labelled"), F.avg("engaged").alias("engagement_rate"))


SHADOW_MODEL_COMPARISON_SQL = f"""
SELECT CASE WHEN o.score >= 0.5 THEN 'engaged' ELSE 'not_engaged' END AS serving_label,
       CASE WHEN n.score >= 0.5 THEN 'engaged' ELSE 'not_engaged' END AS shadow_label,
       COUNT(*) AS leads, AVG(n.score - o.score) AS mean_change, COUNT(engaged) AS labelled,
       AVG(engaged) AS engagement_rate
FROM ({ranking.CURRENT_SCORES_SQL}) o
JOIN ({ranking.CURRENT_SCORES_SQL.replace("'0.3.0'", "'0.4.0'")}) n ON o.lead_id = n.lead_id
LEFT JOIN ({LABEL_ENGAGEMENT_SQL}) l ON o.lead_id = l.lead_id
GROUP BY 1, 2
"""


def concept_drift(spark: SparkSession, folder: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Per confidence level: does the same score still mean the same chance of engagement?

    Compares the engaged shares of leads exported before and after ``split_at``
    with a two-proportion z-test.
    """
    leads = scored(spark, folder).join(labelled(spark, folder).select("lead_id", "engaged", "exported_at"), "lead_id")
    early = F.coalesce(F.col("exported_at") < F.lit(split_at), F.lit(False))
    per = leads.groupBy(ranking.score_confidence(F.col("score")).alias("confidence")).agg(
        F.count_if(early).alias("n_ref"), F.count_if(~early).alias("n_cur"),
        F.avg(F.when(early, F.col("engaged"))).alias("rate_ref"),
        F.avg(F.when(~early, F.col("engaged"))).alias("rate_cur"), F.avg("engaged").alias("pooled"))
    error = F.sqrt(F.col("pooled") * (1 - F.col("pooled")) * (
        F.try_divide(F.lit(1.0), "n_ref") + F.try_divide(F.lit(1.0), "n_cur")))
    z = F.when(F.col("pooled").between(1e-300, 1 - 1e-16), (F.col("rate_ref") - F.col("rate_cur")) / error)
    tested = per.withColumn("p_value", normal_two_sided_udf(z))
    return tested.select("confidence", "n_ref", "n_cur", "rate_ref", "rate_cur", "p_value",
                         F.coalesce(F.col("p_value") < P_THRESHOLD, F.lit(False)).alias("drift"))


def save_curve(spark: SparkSession, folder: str, curve: IsotonicRegressionModel) -> None:
    """Keep a calibration curve for later scorings; earlier curves stay."""
    curves, name = lasting_path(spark, "score_curves", folder), uuid.uuid4().hex
    curve.save(os.path.join(curves, name))
    saved = spark.createDataFrame([(name, dt.datetime.now(dt.timezone.utc))], "name string, saved_at timestamp")
    saved.coalesce(1).write.mode("append").parquet(os.path.join(curves, "saved"))


def saved_curve(spark: SparkSession, folder: str) -> IsotonicRegressionModel | None:
    """The calibration curve saved last, or None if there is none."""
    curves = lasting_path(spark, "score_curves", folder)
    saved = read_if_stored(spark, os.path.join(curves, "saved"))
    return saved and IsotonicRegressionModel.load(
        os.path.join(curves, saved.agg(F.max_by("name", "saved_at")).first()[0]))


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored lead with its chance of engagement, by a curve learnt from the outcomes and saved."""
    curve = calibration.fit_curve(scored_labelled(spark, folder))
    if curve is not None:
        save_curve(spark, folder, curve)
    return calibration.with_probability(scored(spark, folder), curve).select("lead_id", "score", "probability")


def misjudged_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of leads that engage more or less often than their calibrated scores say."""
    evidence = scored_labelled(spark, folder)
    rated = calibration.with_probability(evidence, calibration.fit_curve(evidence))
    about = contacts(spark, folder).select("lead_id", *calibration.SEGMENT_COLUMNS)
    return calibration.misjudged_segments(rated.join(about, "lead_id"))

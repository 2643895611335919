"""Removing everything stored about people who ask to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.sources.enrichment import enrichment_items, reply_items
from leadspark.sources.logs import parse_prediction_lines
from leadspark.sources.tables import table_path

ERASED_TABLES = ("contacts", "lead_scores", "enrichment_calls", "prediction_lines")
REPORT = "table_name string, rows_before long, rows_removed long, rows_changed long"


def lines_about(lines: DataFrame, summaries: DataFrame) -> DataFrame:
    """The different log lines whose scored lead has one of the (not blank) ``summaries``."""
    parsed = parse_prediction_lines(lines, keep_raw=True).where(F.col("summary").rlike(r"\S"))
    return parsed.join(summaries, "summary", "left_semi").select("line").distinct()


def calls_without(calls: DataFrame, leads: DataFrame) -> DataFrame:
    """Enrichment calls without the ``leads`` (``lead_id``), and whether a call was ``changed``.

    A call about nobody else is left out.  In a call that was also about others, the leads
    become null where they stood, so that the other items still match by their index, and
    of the reply only the items of the others stay (written anew: 1.50 becomes 1.5).
    """
    asked = calls.select("call_id", F.explode("lead_ids").alias("lead_id"))
    gone = asked.join(leads, "lead_id").groupBy("call_id").agg(F.collect_set("lead_id").alias("_gone"))
    marked = calls.join(gone, "call_id", "left")
    others = F.exists("lead_ids", lambda lead: lead.isNotNull() & ~F.array_contains("_gone", lead))
    changed = F.col("_gone").isNotNull()
    kept = enrichment_items(calls.join(gone, "call_id", "left_semi")).join(leads, "lead_id", "left_anti").groupBy(
        "call_id").agg(F.collect_set("pos").alias("_kept"))
    items = F.filter(reply_items(F.col("response")), lambda item, at: F.array_contains("_kept", at))
    reply = F.when(F.col("_kept").isNotNull(), F.concat(F.lit('{"results":['), F.array_join(items, ","), F.lit("]}")))
    ids = F.transform("lead_ids", lambda lead: F.when(~F.array_contains("_gone", lead), lead))
    new = {"lead_ids": F.when(changed, ids).otherwise(F.col("lead_ids")),
           "response": F.when(changed, reply).otherwise(F.col("response"))}
    return marked.where(~changed | others).join(kept, "call_id", "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in calls.columns], changed.alias("changed"))


def erase_people(spark: SparkSession, tables: dict[str, DataFrame], people: DataFrame, target: str) -> DataFrame:
    """Write the four tables into the folder ``target`` without the ``people`` (``_id``); report per table.

    Log lines carry no id; those about these people are found by the exact text of a
    summary.  All other rows stay as they are.  The new tables are read back, and the job
    fails if anything about the people is left in them.
    """
    theirs = tables["contacts"].join(people, "_id", "left_semi").select("lead_id", "summary").persist()
    leads, summaries = theirs.select("lead_id").distinct(), theirs.select("summary").distinct()
    lines = tables["prediction_lines"]
    calls = calls_without(tables["enrichment_calls"], leads).persist()
    left = {
        "contacts": tables["contacts"].join(people, "_id", "left_anti"),
        "lead_scores": tables["lead_scores"].join(leads, "lead_id", "left_anti"),
        "enrichment_calls": calls.drop("changed"),
        "prediction_lines": lines.join(lines_about(lines, summaries), "line", "left_anti"),
    }
    report, back = [], {}
    for name in ERASED_TABLES:
        left[name].select(*tables[name].columns).write.parquet(table_path(target, name))
        back[name] = spark.read.parquet(table_path(target, name))
        before = tables[name].count()
        changed = calls.where("changed").count() if name == "enrichment_calls" else 0
        report.append((name, before, before - back[name].count(), changed))
    remains = {
        "contacts": back["contacts"].join(people, "_id", "left_semi"),
        "lead_scores": back["lead_scores"].join(leads, "lead_id", "left_semi"),
        "enrichment_calls": back["enrichment_calls"].select(F.explode("lead_ids").alias("lead_id")).join(
            leads, "lead_id", "left_semi"),
        "prediction_lines": lines_about(back["prediction_lines"], summaries),
    }
    found = [name for name, rows in remains.items() if not rows.isEmpty()]
    theirs.unpersist()
    calls.unpersist()
    if found:
        raise RuntimeError(f"data of erased people is left in {', '.join(found)} under {target}")
    return spark.createDataFrame(report, REPORT)

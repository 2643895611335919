"""Data preparation: enrichment parsing, the labelled training table, validation."""

from __future__ import annotations

import hashlib
import importlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import enrich, labels, profile
from leadspark.plans.contacts import contacts
from leadspark.session import lasting_path, new_work_path
from leadspark.sources.contacts import write_checked
from leadspark.sources.enrichment import (PRESETS, enrichment_columns, enrichment_text_columns,
                                          parse_enrichment_responses)
from leadspark.sources.stored import read_if_stored
from leadspark.sources.tables import read_table

# Non-personal lead columns carried into the training table.
LEAD_COLUMNS = ("jobtitle", "companyindustry", "companysize", "companytype", "companyfoundedon",
                "companylocation", "industry", "location", "languages", "summary", "skills")
LLM_COLUMNS = tuple(c for _, c, _ in PRESETS)
# Text columns never one-hot or target encoded.
FREE_TEXT = ("summary", "skills", "jobtitle")


def parsed_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return parse_enrichment_responses(read_table(spark, folder, "enrichment_calls"))


def training_rows(spark: SparkSession, folder: str, raw_llm_text: bool = False) -> DataFrame:
    """Labelled leads with lead columns and the eight enrichment columns (unwritten)."""
    lab = labels.label_engagement(contacts(spark, folder), ["lead_id", *LEAD_COLUMNS])
    return _enriched(spark, folder, lab, raw_llm_text).select("lead_id", "engaged", *LEAD_COLUMNS, *LLM_COLUMNS)


def scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every contact with lead and enrichment columns, as text, for scoring."""
    leads = contacts(spark, folder).select("lead_id", *LEAD_COLUMNS)
    return _enriched(spark, folder, leads, True).select("lead_id", *LEAD_COLUMNS, *LLM_COLUMNS)


def _enriched(spark: SparkSession, folder: str, leads: DataFrame, raw_llm_text: bool) -> DataFrame:
    parsed = parsed_enrichment(spark, folder)
    llm = enrichment_text_columns(parsed) if raw_llm_text else enrichment_columns(parsed)
    return leads.join(llm, "lead_id", "left")


def prepare_training_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the labelled training table, read it back and check it.

    The summary of its labels is written beside it, under ``<target>-labels``.
    """
    target = target or new_work_path(spark, "training_table")
    labels.label_summary(contacts(spark, folder)).write.parquet(f"{target}-labels")
    return write_checked(training_rows(spark, folder), target)


# Scoring input bounds: integer ranges, unit-interval numbers and text lengths.
INTEGER_RANGES = (("llm_quality", 0, 100), ("llm_company_fit", 0, 2))
UNIT_NUMBERS = ("llm_engagement", "llm_decision_maker")
MAX_LENGTHS = (("summary", 10_000), ("skills", 5_000), ("jobtitle", 500))


def input_errors(df: DataFrame) -> F.Column:
    """Names of violated fields, in rule order; enrichment values given as text."""
    checks = []
    for name, lo, hi in INTEGER_RANGES:
        v = F.col(name).try_cast("int")
        checks.append((name, F.col(name).isNotNull() & (v.isNull() | ~v.between(lo, hi))))
    for name in UNIT_NUMBERS:
        v = F.col(name).try_cast("double")
        checks.append((name, F.col(name).isNotNull()
                       & (v.isNull() | F.isnan(v) | ~v.between(0.0, 1.0))))
    for name, limit in MAX_LENGTHS:
        checks.append((name, F.coalesce(F.length(name) > limit, F.lit(False))))
    return F.array_compact(F.array(*[F.when(bad, F.lit(n)) for n, bad in checks]))


def validate_leads(rows: DataFrame) -> DataFrame:
    """Add ``errors`` and ``valid``; nulls are always valid, categories unchecked."""
    errs = input_errors(rows)
    return rows.withColumn("errors", errs).withColumn("valid", F.size("errors") == 0)


def validate_lead_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate prepared leads; write valid ones for scoring and quarantine the rest."""
    checked = validate_leads(training_rows(spark, folder, raw_llm_text=True)).persist()
    base = new_work_path(spark, "lead_inputs")
    checked.where("valid").drop("errors", "valid").write.parquet(f"{base}/valid")
    checked.where(~F.col("valid")).write.parquet(f"{base}/quarantine")
    out = checked.select("lead_id", "valid", "errors")
    return out


def split_feature_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each modelling column's kind (numeric or categorical) and feature set."""
    schema = training_rows(spark, folder).schema
    rows = []
    for f in schema.fields:
        if f.name in ("lead_id", "engaged"):
            continue
        kind = "numeric" if f.dataType.typeName() in ("integer", "long", "double", "float") \
            else "categorical"
        rows.append((f.name, kind, "llm" if f.name.startswith("llm_") else "classical"))
    return spark.createDataFrame(rows, "column_name string, kind string, feature_set string")


def choose_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot or target encoding per categorical column, by its distinct count."""
    rows = training_rows(spark, folder)
    cols = [f.name for f in rows.schema.fields
            if f.dataType.typeName() == "string" and f.name not in FREE_TEXT]
    return profile.choose_encoding(rows, cols)


def prune_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling columns to drop: mostly missing, or at most one distinct value."""
    rows = training_rows(spark, folder)
    return profile.prune_columns(rows, [c for c in rows.columns if c not in ("lead_id", "engaged")])


def parse_enrichment(spark, folder):
    """One enrichment value per contact and field, parsed from the model replies."""
    return parsed_enrichment(spark, folder)


def enrichment_cost_report(spark, folder):
    """Calls, failures, tokens and dollars per model."""
    return enrich.cost_report(read_table(spark, folder, "enrichment_calls"),
                              read_table(spark, folder, "model_prices"))


def enrichment_budget_admission(spark, folder, budget_usd: float = 10.0):
    """Calls replayed in time order against a budget: which were admitted."""
    return enrich.budget_admission(read_table(spark, folder, "enrichment_calls"),
                                   read_table(spark, folder, "model_prices"), budget_usd)


def enrichment_coverage(spark, folder):
    """Per field: contacts asked about, enriched, and failed or retried calls."""
    calls = read_table(spark, folder, "enrichment_calls")
    return enrich.coverage(calls, parse_enrichment_responses(calls))


def build_profile_text(spark, folder):
    """Prompt text of every contact, also of those whose outcome is still open."""
    return enrich.build_profile_text(read_table(spark, folder, "contacts")).select("lead_id", "profile_text")


def _configured_client(spark: SparkSession):
    """The client named by ``leadspark.enrichment.client`` (``module:function``).

    Without a setting, the offline client answers every prompt with an empty
    list, so the job plans, prices and records calls without any network.
    """
    target = spark.conf.get("leadspark.enrichment.client", None)
    if target:
        module, _, name = target.partition(":")

        def factory():
            return getattr(importlib.import_module(module), name)()
        return factory
    return offline_client_factory


def offline_client_factory():
    def client(prompt: str):
        return "[]", int(len(prompt) / 4 + 0.999), 0
    return client


def _cheapest_model(spark: SparkSession, prices: DataFrame) -> str:
    return spark.conf.get("leadspark.enrichment.model", None) or \
        prices.orderBy("input_usd_per_mtok", "model").select("model").first()[0]


def _call_and_store(spark: SparkSession, planned: DataFrame, client, store: str, backoff_s: float) -> DataFrame:
    """Make the admitted calls, add them to the store, and return all calls stored there."""
    calls = enrich.call_model(planned, client, backoff_s=backoff_s)
    write_checked(calls, os.path.join(store, f"run={uuid.uuid4().hex}"))
    return spark.read.option("mergeSchema", True).parquet(store).drop("run")


def enrich_leads_with_llm(spark: SparkSession, folder: str, budget_usd: float = 10.0,
                          model: str | None = None, client=None, backoff_s: float = 2.0) -> DataFrame:
    """Enrich every contact for all presets, in batches of ten, within a budget per run.

    Returns all stored calls.  A contact is asked about again on later runs until
    a reply answers the preset for its present profile.
    """
    prices = read_table(spark, folder, "model_prices")
    store = lasting_path(spark, "model_replies", folder)
    stored = read_if_stored(spark, store, mergeSchema=True)  # older replies have no text ids
    model, presets = model or _cheapest_model(spark, prices), [p for p, _, _ in PRESETS]
    profiles = build_profile_text(spark, folder).withColumn("chars", F.length("profile_text"))
    open_questions = enrich.affordable(enrich.unanswered(profiles, presets, model, stored), model, prices, budget_usd)
    planned = enrich.plan_calls(enrich.batch_contacts(open_questions), presets, model, prices, budget_usd)
    return _call_and_store(spark, planned, client or _configured_client(spark), store, backoff_s)


def enrich_custom_field(spark: SparkSession, folder: str, column: str, template: str, field: str,
                        client=None, budget_usd: float | None = None, model: str | None = None,
                        backoff_s: float = 2.0) -> DataFrame:
    """Answers of a language model to the caller's own question about one column of every contact.

    ``template`` is described in ``enrich.question_calls``; the model answers
    with a JSON array of objects with ``index`` and ``field``.  Each different
    text is paid for once, also across runs.  A contact without an answer has a
    null ``value`` and is asked about again on the next run.  What the calls
    cost so far is written to a table of its own under the shared folder.
    """
    prices = read_table(spark, folder, "model_prices")
    model = model or _cheapest_model(spark, prices)
    question = hashlib.sha256("\n".join((model, field, template)).encode()).hexdigest()[:12]
    store = lasting_path(spark, f"answers-{question}", folder)
    stored = read_if_stored(spark, store)
    leads = read_table(spark, folder, "contacts").select("lead_id", column)
    calls = enrich.question_calls(leads, column, template, field, stored and parse_enrichment_responses(stored))
    stored = _call_and_store(spark, enrich.admit_calls(calls, model, prices, budget_usd),
                             client or _configured_client(spark), store, backoff_s)
    enrich.cost_report(stored, prices).write.parquet(new_work_path(spark, "enrichment_cost"))
    answers = parse_enrichment_responses(stored).select(F.col("lead_id").alias("_text"), "value")
    return leads.withColumn("_text", enrich.text_id(F.col(column))).join(answers, "_text", "left").select(
        "lead_id", "value")

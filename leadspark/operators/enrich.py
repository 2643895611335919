"""Language-model enrichment: prompts, batching, spend control and usage reports.

Enrichment asks a language model for one field (a preset) about up to ten
contacts per call.  The model client is pluggable: any callable taking a
prompt and returning ``(reply_text, input_tokens, output_tokens)``.  Calls
are made from executors in ``mapInPandas``, one batch of ten contacts per
call, and each reply is stored with its batch so that parsing
(``sources.enrichment``) matches items back to contacts.

Spend control is decided before any call: batches are admitted in a fixed
order while the running estimated cost stays under the budget (a
distributed running sum), so no executor needs shared mutable state.  Replies
are stored, and a contact is not asked about again once a reply holds an answer.
Only if an executor is lost before its replies are stored does Spark repeat
their calls.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.operators.ordering import running_totals, with_position
from leadspark.sources.enrichment import parse_enrichment_responses

# What a prompt tells about a contact, with the longest text kept.  The presets
# ask about the role, the employer and the market; names and addresses are left out.
PROFILE_FIELDS = (
    ("jobTitle", None), ("tagline", None), ("companyName", None), ("companyIndustry", None), ("companySize", None),
    ("companyType", None), ("location", None), ("companyLocation", None), ("languages", None), ("skills", None),
    ("summary", 500), ("companyDescription", 300), ("companySpecialties", None),
)
NO_PROFILE = "No profile data"

# What each preset asks for, and how the answer is typed.
PRESET_QUESTIONS = {
    "quality_score": "a lead quality score, an integer from 0 to 100",
    "industry": "the contact's industry, as a short label",
    "seniority": "the contact's seniority level, as a short label",
    "engagement_score": "the likelihood of engaging with outreach, a number from 0 to 1",
    "decision_maker_score": "the likelihood of being a purchase decision maker, from 0 to 1",
    "geography": "the contact's geographic market, as a short label",
    "business_type": "the company's business type, as a short label",
    "company_fit": "how well the company fits the offer: 0 none, 1 partial, 2 strong",
}


def build_profile_text(df: DataFrame, output: str = "profile_text") -> DataFrame:
    """Add one prompt text per contact: a ``column: value`` line for each field it has.

    Blank fields and absent columns are left out, long texts are cut, and white
    space is folded so that a value stays on its line.  A contact without any
    field gets ``No profile data``.
    """
    present = {c.lower(): c for c in df.columns}
    lines = []
    for column, limit in PROFILE_FIELDS:
        if column.lower() in present:
            value = F.trim(F.regexp_replace(F.col(present[column.lower()]).cast("string"), r"\s+", " "))
            lines.append(F.when(value != "", F.concat(F.lit(f"{column}: "), F.substring(value, 1, limit) if limit else value)))
    text = F.concat_ws("\n", *lines) if lines else F.lit("")
    return df.withColumn(output, F.when(text != "", text).otherwise(NO_PROFILE))


def unanswered(profiles: DataFrame, presets: list[str], model: str, stored: DataFrame | None,
               text: str = "profile_text") -> DataFrame:
    """``profiles`` once per ``preset`` that has no answer of ``model`` about the present text.

    A reply that is cut off or empty, leaves a contact out, or gives it no value is no answer.
    """
    asked = profiles.withColumn("preset", F.explode(F.array(*[F.lit(p) for p in presets])))
    if stored is None or "text_ids" not in stored.columns:
        return asked
    about = F.arrays_zip(F.col("lead_ids").alias("lead"), F.col("text_ids").alias("text"))
    answers = parse_enrichment_responses(
        stored.where((F.col("model") == model) & F.col("text_ids").isNotNull()).withColumn("lead_ids", about))
    known = answers.where("value IS NOT NULL").select(
        F.col("lead_id.lead").alias("lead_id"), F.col("lead_id.text").alias("_text"), "preset")
    return asked.withColumn("_text", text_id(F.col(text))).join(
        known, ["lead_id", "_text", "preset"], "left_anti").drop("_text")


def affordable(questions: DataFrame, model: str, prices: DataFrame, budget_usd: float | None,
               batch_size: int = 10, chars: str = "chars") -> DataFrame:
    """The ``questions`` (contact and ``preset``) that calls within the budget can reach.

    Calls are admitted in the order of preset and lead_id until the budget is
    spent.  Where that is follows from the lengths of the texts (``chars``), so
    only the texts that are sent need to be gathered into prompts.  The few
    questions around the limit are kept; ``admit_calls`` decides about them.
    """
    if budget_usd is None:
        return questions
    lengths = questions.select("preset", "lead_id", chars).persist()  # ordering reads them twice
    ranked = with_position(lengths, [F.col("lead_id")], "_pos", ["preset"])
    place = F.col("_pos") - 1
    number = F.length((place % batch_size).cast("string")) + 3  # "[0] "
    batches = ranked.groupBy("preset", F.floor(place / batch_size).alias("batch")).agg(
        (F.sum(F.col(chars) + number) + 2 * (F.count(F.lit(1)) - 1)).alias("_rows"), F.max("lead_id").alias("_last"))
    head = F.coalesce(*[F.when(F.col("preset") == p, F.length(prompt_for(p, F.lit("")))) for p in PRESET_QUESTIONS])
    priced = batches.withColumn("model", F.lit(model)).join(F.broadcast(prices), "model", "left").select(
        "preset", "batch", "_last", estimate_cost(head + F.col("_rows")).alias("_cost"))
    spent = running_totals(priced, [F.col("preset"), F.col("batch")], {"_spent": F.col("_cost")})
    # Sums may differ in their last digits from those that admit the calls.
    reached = spent.where(F.col("_spent") - F.col("_cost") < budget_usd + 1e-6 * abs(budget_usd))
    ends = {r["preset"]: r["last"] for r in reached.groupBy("preset").agg(F.max("_last").alias("last")).collect()}
    lengths.unpersist()
    known = [last for last in ends.values() if last is not None]

    def up_to(last):
        return F.col("lead_id").isNull() | (F.col("lead_id") <= F.lit(last))  # nulls come first

    within = F.lit(False)
    for preset, last in ends.items():  # one per preset
        within |= (F.col("preset") == preset) & up_to(last)
    # The second condition is about contacts alone, so no text is made for those beyond it.
    within &= up_to(max(known, default=None))
    return questions.where(within)


def batch_contacts(profiles: DataFrame, batch_size: int = 10, text: str = "profile_text") -> DataFrame:
    """Group contacts into numbered batches of ``batch_size`` in lead_id order.

    Returns one row per batch: ``batch``, ``lead_ids`` in prompt order, the ids
    of their texts and the numbered ``rows`` text.  Each group holds at most
    ``batch_size`` rows.  With a column ``preset``, each preset has its own batches.
    """
    group = [c for c in profiles.columns if c == "preset"]
    ranked = with_position(profiles.select(*group, "lead_id", text), [F.col("lead_id")], "_pos", group)
    keyed = ranked.select(*group, ((F.col("_pos") - 1) / batch_size).cast("long").alias("batch"),
                          ((F.col("_pos") - 1) % batch_size).cast("int").alias("idx"),
                          "lead_id", F.coalesce(F.col(text), F.lit(NO_DATA)).alias("t"))
    grouped = keyed.groupBy(*group, "batch").agg(F.array_sort(F.collect_list(
        F.struct("idx", "lead_id", "t"))).alias("items"))
    numbered = F.transform("items", lambda x: F.concat(
        F.lit("["), x["idx"].cast("string"), F.lit("] "), x["t"]))
    return grouped.select(*group, "batch", F.transform("items", lambda x: x["lead_id"]).alias("lead_ids"),
                          F.transform("items", lambda x: text_id(x["t"])).alias("text_ids"),
                          F.array_join(numbered, "\n\n").alias("rows"))


def prompt_for(preset: str, rows: Column) -> Column:
    field = preset
    ask = PRESET_QUESTIONS[preset]
    head = (f"For each numbered contact below, give {ask}. Reply with only a JSON array of "
            f'objects {{"index": <number>, "{field}": <value>}}, one per contact.\n\n')
    return F.concat(F.lit(head), rows)


def estimate_tokens(chars: Column) -> Column:
    """Offline token estimate for a text's length: about four characters per token."""
    return F.ceil(chars / 4.0).cast("long")


EXPECTED_OUTPUT_TOKENS = 300


def estimate_cost(chars: Column, expected_output_tokens: int = EXPECTED_OUTPUT_TOKENS) -> Column:
    """Estimated dollars for a prompt of ``chars`` characters, on rows joined with their model's prices."""
    cost = (estimate_tokens(chars) * F.col("input_usd_per_mtok")
            + F.lit(expected_output_tokens) * F.col("output_usd_per_mtok")) / 1e6
    return F.coalesce(cost, F.lit(0.0))


def prompt_key(model: Column, prompt: Column) -> Column:
    """Under which a reply is stored: the same prompt to the same model has the same key."""
    return F.sha2(F.concat(model, F.lit("\n"), prompt), 256)


def admit_calls(calls: DataFrame, model: str, prices: DataFrame, budget_usd: float | None,
                expected_output_tokens: int = EXPECTED_OUTPUT_TOKENS) -> DataFrame:
    """Price calls (``preset``, ``batch``, ``prompt`` and more) and admit them while the budget lasts.

    Without a budget every call is admitted.
    """
    keyed = calls.withColumn("model", F.lit(model)).withColumn(
        "prompt_key", prompt_key(F.col("model"), F.col("prompt")))
    priced = keyed.join(F.broadcast(prices), "model", "left").withColumn(
        "est_cost_usd", estimate_cost(F.length("prompt"), expected_output_tokens)).drop(
            "input_usd_per_mtok", "output_usd_per_mtok")
    if budget_usd is None:
        return priced.withColumn("admitted", F.lit(True))
    ranked = running_totals(priced, [F.col("preset"), F.col("batch")], {"_spent": F.col("est_cost_usd")})
    return ranked.withColumn("admitted", F.col("_spent") - F.col("est_cost_usd") < budget_usd).drop("_spent")


def plan_calls(batches: DataFrame, presets: list[str], model: str, prices: DataFrame,
               budget_usd: float | None) -> DataFrame:
    """One planned call per (preset, batch) with its estimated cost and admission.

    Batches without a column ``preset`` are asked about for all ``presets``.
    """
    if "preset" not in batches.columns:
        batches = batches.withColumn("preset", F.explode(F.array(*[F.lit(p) for p in presets])))
    prompt = F.coalesce(*[F.when(F.col("preset") == p, prompt_for(p, F.col("rows"))) for p in presets])
    return admit_calls(batches.withColumn("prompt", prompt).drop("rows"), model, prices, budget_usd)


NO_DATA = "[No data]"


def text_id(text: Column) -> Column:
    """Identifies a text that a question is asked about; a null text is sent as ``[No data]``."""
    return F.sha2(F.coalesce(text, F.lit(NO_DATA)), 256)


def question_calls(texts: DataFrame, column: str, template: str, field: str,
                   answered: DataFrame | None = None, batch_size: int = 10) -> DataFrame:
    """Calls that ask the caller's own question about each different text, ten texts a call.

    In ``template``, ``{count}`` stands for the number of texts and ``{items}``
    for a JSON array of objects with ``index`` and ``text``, so that a text may
    hold anything.  Texts whose id is the ``lead_id`` of a row in ``answered``
    are not asked about again.
    """
    asked = texts.select(text_id(F.col(column)).alias("id"), F.coalesce(column, F.lit(NO_DATA)).alias("text"))
    asked = asked.dropDuplicates(["id"])
    if answered is not None:
        asked = asked.join(answered.select(F.col("lead_id").alias("id")), "id", "left_anti")
    place = F.col("_pos") - 1
    items = F.array_sort(F.collect_list(F.struct(
        (place % batch_size).cast("int").alias("index"), "text", "id")))  # at most ten
    grouped = with_position(asked, [F.col("id")], "_pos").groupBy(
        F.floor(place / batch_size).alias("batch")).agg(items.alias("items"))
    shown = F.to_json(F.transform("items", lambda x: F.struct(x["index"].alias("index"), x["text"].alias("text"))))
    counted = F.replace(F.lit(template), F.lit("{count}"), F.size("items").cast("string"))
    return grouped.select(F.lit(field).alias("preset"), "batch", F.col("items.id").alias("lead_ids"),
                          F.replace(counted, F.lit("{items}"), shown).alias("prompt"))


def call_model(planned: DataFrame, client_factory: Callable[[], Callable[[str], tuple]],
               max_retries: int = 3, backoff_s: float = 2.0) -> DataFrame:
    """Call the model for every admitted batch; one stored row per attempt.

    ``client_factory`` is called once per task on the executor and returns
    the client.  A failed call is retried up to ``max_retries`` attempts with
    exponential back-off; a batch whose attempts all fail keeps null replies.
    ``text_ids``, if planned, are stored with the replies.
    """
    ids = planned.schema["lead_ids"].dataType.simpleString()
    texts = [c for c in planned.columns if c == "text_ids"]
    out_schema = (f"preset string, batch long, lead_ids {ids}, model string, prompt_key string, attempt int, "
                  "status string, response string, input_tokens int, output_tokens int, "
                  "requested_at timestamp" + "".join(f", {c} array<string>" for c in texts))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for frame in frames:
            rows = []
            for rec in frame.itertuples(index=False):
                about = [list(getattr(rec, c)) for c in texts]
                for attempt in range(1, max_retries + 1):
                    started = pd.Timestamp.now(tz="UTC")
                    try:
                        reply, n_in, n_out = client(rec.prompt)
                        rows.append((rec.preset, rec.batch, list(rec.lead_ids), rec.model, rec.prompt_key, attempt,
                                     "ok", reply, n_in, n_out, started, *about))
                        break
                    except Exception:
                        rows.append((rec.preset, rec.batch, list(rec.lead_ids), rec.model, rec.prompt_key, attempt,
                                     "error", None, None, None, started, *about))
                        if attempt < max_retries and backoff_s:
                            time.sleep(backoff_s ** attempt)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in out_schema.split(", ")])

    admitted = planned.where("admitted").select("preset", "batch", "lead_ids", "prompt", "model", "prompt_key", *texts)
    calls = admitted.mapInPandas(run, out_schema)
    # Spark may rerun a task; keep one row per (preset, batch, attempt).
    calls = calls.dropDuplicates(["prompt_key", "preset", "batch", "attempt"])
    key = F.xxhash64("prompt_key", "preset", "batch", "attempt", "requested_at")
    return calls.select(key.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("call_id"), "*")


def cost_report(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Per model: calls, failures, token totals and dollars spent."""
    per = calls.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "error").alias("failed_calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"))
    # The price list is one row per model: a bounded broadcast.
    joined = per.join(F.broadcast(prices), "model", "left")
    cost = (F.col("input_tokens") * F.col("input_usd_per_mtok") / 1e6
            + F.col("output_tokens") * F.col("output_usd_per_mtok") / 1e6)
    return joined.select("model", "calls", "failed_calls", "input_tokens", "output_tokens",
                         cost.alias("cost_usd"))


COST_REPORT_SQL = """
WITH per AS (SELECT model, COUNT(*) AS calls, COUNT(*) FILTER (WHERE status = 'error') AS failed_calls,
                    coalesce(SUM(input_tokens), 0) AS input_tokens,
                    coalesce(SUM(output_tokens), 0) AS output_tokens
             FROM enrichment_calls GROUP BY model)
SELECT per.model, calls, failed_calls, input_tokens, output_tokens,
       input_tokens * input_usd_per_mtok / 1000000 + output_tokens * output_usd_per_mtok / 1000000
         AS cost_usd
FROM per LEFT JOIN model_prices USING (model)
"""


def budget_admission(calls: DataFrame, prices: DataFrame, budget_usd: float = 10.0) -> DataFrame:
    """Replay calls in (requested_at, call_id) order against a budget."""
    priced = calls.select("call_id", "requested_at", "model", "input_tokens", "output_tokens").join(
        F.broadcast(prices), "model", "left")
    cost = (F.col("input_tokens") * F.col("input_usd_per_mtok") / 1e6
            + F.coalesce(F.col("output_tokens"), F.lit(0)) * F.col("output_usd_per_mtok") / 1e6)
    priced = priced.select("call_id", "requested_at",
                           F.coalesce(cost, F.lit(0.0)).alias("cost_usd"))
    ranked = running_totals(priced, [F.col("requested_at"), F.col("call_id")],
                            {"_spent": F.col("cost_usd")})
    before = F.col("_spent") - F.col("cost_usd")
    return ranked.select("call_id", "cost_usd", before.alias("spent_before_usd"),
                         (before < budget_usd).alias("admitted"))


BUDGET_ADMISSION_SQL = """
WITH c AS (SELECT call_id, requested_at,
                  coalesce(input_tokens * input_usd_per_mtok / 1000000
                           + coalesce(output_tokens, 0) * output_usd_per_mtok / 1000000, 0.0) AS cost_usd
           FROM enrichment_calls LEFT JOIN model_prices USING (model))
SELECT call_id, cost_usd,
       coalesce(SUM(cost_usd) OVER (ORDER BY requested_at, call_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)
         AS spent_before_usd,
       coalesce(SUM(cost_usd) OVER (ORDER BY requested_at, call_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) < 10
         AS admitted
FROM c
"""


def coverage(calls: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per preset: contacts asked about, calls, failures, retries, contacts enriched."""
    asked = (calls.select("preset", F.explode("lead_ids").alias("lead_id")).distinct()
             .groupBy("preset").agg(F.count(F.lit(1)).alias("requested_leads")))
    stats = calls.groupBy("preset").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "error").alias("failed_calls"),
        F.count_if(F.col("attempt") > 1).alias("retries"))
    got = (parsed.where(F.col("value").isNotNull()).groupBy("preset")
           .agg(F.countDistinct("lead_id").alias("enriched_leads")))
    out = asked.join(stats, "preset").join(got, "preset", "left")
    enriched = F.coalesce(F.col("enriched_leads"), F.lit(0)).cast("long")
    return out.select("preset", "requested_leads", "calls", "failed_calls", "retries",
                      enriched.alias("enriched_leads"),
                      (enriched / F.col("requested_leads")).alias("coverage"))


def coverage_sql(parsed_sql: str) -> str:
    return f"""
WITH asked AS (SELECT preset, COUNT(DISTINCT l) AS requested_leads
               FROM (SELECT preset, unnest(lead_ids) AS l FROM enrichment_calls) GROUP BY preset),
st AS (SELECT preset, COUNT(*) AS calls, COUNT(*) FILTER (WHERE status = 'error') AS failed_calls,
              COUNT(*) FILTER (WHERE attempt > 1) AS retries FROM enrichment_calls GROUP BY preset),
got AS (SELECT preset, COUNT(DISTINCT lead_id) AS enriched_leads FROM ({parsed_sql})
        WHERE value IS NOT NULL GROUP BY preset)
SELECT preset, requested_leads, calls, failed_calls, retries,
       coalesce(enriched_leads, 0) AS enriched_leads,
       coalesce(enriched_leads, 0)::DOUBLE / requested_leads AS coverage
FROM asked JOIN st USING (preset) LEFT JOIN got USING (preset)
"""

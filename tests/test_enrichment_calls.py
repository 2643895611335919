"""Batched enrichment with a stub model client that sometimes fails and misnumbers items."""

import json
import re

from pyspark.sql import functions as F

from leadspark.operators import enrich
from leadspark.plans import prepare
from leadspark.sources.enrichment import parse_enrichment_responses


def test_batches_budget_retries_and_matching(spark):
    profiles = spark.createDataFrame([(1000 + i, f"Title: role {i}") for i in range(25)],
                                     "lead_id long, profile_text string")
    batches = enrich.batch_contacts(profiles, batch_size=10)
    sizes = sorted(len(r["lead_ids"]) for r in batches.collect())
    assert sizes == [5, 10, 10]
    first = batches.where("batch = 0").first()
    assert first["lead_ids"] == list(range(1000, 1010))
    assert first["rows"].startswith("[0] Title: role 0")

    prices = spark.createDataFrame([("stub-model", 1000.0, 1000.0)],
                                   "model string, input_usd_per_mtok double, output_usd_per_mtok double")
    planned = enrich.plan_calls(batches, ["quality_score"], "stub-model", prices, budget_usd=0.5)
    admitted = planned.where("admitted").count()
    assert admitted == 2  # spend before the third batch (~0.8) is past the budget

    def factory():
        # A made-up model for the test: the first attempt on batch 0 fails, and every
        # reply also carries an out-of-range and a negative index.
        calls = {"n": 0}

        def client(prompt):
            calls["n"] += 1
            lines = [ln for ln in prompt.split("\n") if ln.startswith("[")]
            if "role 0" in prompt and calls["n"] == 1:
                raise RuntimeError("temporary failure")
            items = [{"index": i, "quality_score": 10 * i} for i in range(len(lines))]
            items += [{"index": len(lines), "quality_score": 1}, {"index": -1, "quality_score": 1}]
            return json.dumps(items), 100, 20
        return client

    calls = enrich.call_model(planned, factory, max_retries=3, backoff_s=0.0).persist()
    assert calls.where("status = 'error'").count() == 1
    assert calls.where("attempt = 2 AND status = 'ok'").count() == 1
    parsed = parse_enrichment_responses(
        calls.withColumn("requested_at", F.col("requested_at")).select(
            "call_id", "preset", "lead_ids", "requested_at", "status", "response"))
    got = {r["lead_id"]: r["value"] for r in parsed.collect()}
    assert got[1003] == "30" and got[1000] == "0"
    assert len(got) == 10 * admitted


def test_only_affordable_texts_become_prompts(spark):
    # Made-up contacts, one of them twice and one without an id; their texts differ in length.
    ids = [None, 7, *range(7, 60)]
    asked = spark.createDataFrame([(p, i, "x" * (40 + (i or 0))) for p in ("industry", "seniority") for i in ids],
                                  "preset string, lead_id long, profile_text string").withColumn("chars", F.length("profile_text"))
    prices = spark.createDataFrame([("m", 1000.0, 0.0)], "model string, input_usd_per_mtok double, output_usd_per_mtok double")

    def admitted(questions, budget):
        planned = enrich.plan_calls(enrich.batch_contacts(questions), ["industry", "seniority"], "m", prices, budget)
        return sorted((r["preset"], r["batch"], r["prompt"]) for r in planned.where("admitted").collect())

    for budget, least, most in ((0.5, 1, 5), (1.8, 7, 11), (100.0, 12, 12)):  # in the first preset, the second, never
        some = enrich.affordable(asked, "m", prices, budget)
        assert admitted(some, budget) == admitted(asked, budget)
        assert some.count() <= 10 * len(admitted(asked, budget)) + 1
        assert least <= len(admitted(asked, budget)) <= most


def _counting_client(calls, fail_on=None):
    """A made-up model for the test: answers each text with its length, items in reverse."""
    def factory():
        def client(prompt):
            calls.add(1)
            if fail_on and fail_on in prompt:
                raise RuntimeError("made up for the test: the model is busy")
            items = json.loads(prompt.split("\n", 1)[1])
            return json.dumps([{"index": i["index"], "n": len(i["text"])} for i in reversed(items)]), 10, 5
        return client
    return factory


def test_own_question_is_paid_for_once(spark, tmp_path):
    # Made-up taglines that try to break out of their place in the prompt.
    texts = ["plain", None, "two\nlines", "{count} {items}", '"}] [1] x', "", "h\u00e9 \U0001f600", "plain"] + [
        f"text {'x' * i}" for i in range(20)]
    spark.createDataFrame(list(enumerate(texts)), "lead_id long, tagline string").write.parquet(
        str(tmp_path / "contacts.parquet"))
    spark.createDataFrame([("m", 1.0, 1.0)], "model string, input_usd_per_mtok double, output_usd_per_mtok double"
                          ).write.parquet(str(tmp_path / "model_prices.parquet"))

    def ask(client):
        rows = prepare.enrich_custom_field(spark, str(tmp_path), "tagline", "Count {count}:\n{items}", "n",
                                           client, backoff_s=0.0)
        return {r["lead_id"]: r["value"] for r in rows.collect()}

    want = {i: str(len("[No data]" if t is None else t)) for i, t in enumerate(texts)}
    failing, first, second = (spark.sparkContext.accumulator(0) for _ in range(3))
    partly = ask(_counting_client(failing, fail_on="two"))
    assert failing.value == 5 and partly[2] is None  # 27 texts in three calls, one tried three times
    assert all(v in (None, want[i]) for i, v in partly.items()) and len(partly) == len(texts)
    assert ask(_counting_client(first)) == want and first.value == 1
    assert ask(_counting_client(second)) == want and second.value == 0


def _preset_client(calls, skip=None):
    """A made-up model for the test: answers 1 for each contact but the one at ``skip``."""
    def factory():
        def client(prompt):
            calls.add(1)
            preset = next(p for p in enrich.PRESET_QUESTIONS if f'"{p}": <value>' in prompt)
            n = len(re.findall(r"^\[\d+\] ", prompt, re.M))
            return json.dumps([{"index": i, preset: 1} for i in range(n) if i != skip]), 1, 1
        return client
    return factory


def test_a_rerun_sends_no_prompt_again(spark, small):
    first, second = (spark.sparkContext.accumulator(0) for _ in range(2))
    stored = prepare.enrich_leads_with_llm(spark, small, 1000.0, client=_preset_client(first)).count()
    assert first.value == stored > 0
    assert prepare.enrich_leads_with_llm(spark, small, 1000.0, client=_preset_client(second)).count() == stored
    assert second.value == 0


def test_contacts_without_an_answer_are_asked_about_again(spark, tmp_path):
    contacts = [(i, f"role {i}") for i in range(20)]
    spark.createDataFrame(contacts, "lead_id long, jobTitle string").write.parquet(str(tmp_path / "contacts.parquet"))
    spark.createDataFrame([("m", 1.0, 1.0)], "model string, input_usd_per_mtok double, output_usd_per_mtok double"
                          ).write.parquet(str(tmp_path / "model_prices.parquet"))

    def answered(client=None):
        calls = prepare.enrich_leads_with_llm(spark, str(tmp_path), client=client, backoff_s=0.0)
        return parse_enrichment_responses(calls).where("value = '1'").count()

    partly, rest, none = (spark.sparkContext.accumulator(0) for _ in range(3))
    assert answered() == 0  # the offline client
    assert answered(_preset_client(partly, skip=3)) == 18 * 8 and partly.value == 2 * 8
    assert answered(_preset_client(rest)) == 20 * 8 and rest.value == 8  # both left out, in one call per preset
    assert answered(_preset_client(none)) == 20 * 8 and none.value == 0

"""Parsing language-model enrichment replies into one value per contact and field.

A call asked for one field (its preset) for up to ten contacts, listed in
``lead_ids``; item ``index`` i of the reply belongs to ``lead_ids[i]``.
Replies are untrusted text, so parsing is strict and JVM-side:

* the whole reply must be one JSON value (prose, code fences and cut-off
  text yield nothing) - checked by parsing ``[reply]`` and requiring exactly
  one element, which rejects trailing text the JSON reader would ignore;
* items are the ``results`` array of an object, a bare array, or else the
  object's first value when that is an array;
* an item counts when it is an object whose ``index`` is a JSON integer in
  ``[0, size(lead_ids))``; a repeated index in one reply keeps the later item;
* across calls for the same contact and field the latest request wins
  (ties: larger call id).

The last two rules are one ``max_by`` per (lead, field), which Spark
aggregates partially on each executor before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.json_text import one_json_value

# Enrichment presets: the field each asks for, the training column it fills
# and that column's type.
PRESETS = (
    ("quality_score", "llm_quality", "int"),
    ("industry", "llm_industry", "string"),
    ("seniority", "llm_seniority", "string"),
    ("engagement_score", "llm_engagement", "double"),
    ("decision_maker_score", "llm_decision_maker", "double"),
    ("geography", "llm_geography", "string"),
    ("business_type", "llm_business_type", "string"),
    ("company_fit", "llm_company_fit", "int"),
)


def reply_items(reply: Column) -> Column:
    """The reply's item array as raw JSON texts (null when there is none)."""
    value = one_json_value(reply, "string")
    trimmed = F.ltrim(F.regexp_replace(reply, r"^\s+", ""))  # of a JSON string, the quote comes first
    as_object = F.from_json(value, "map<string,string>")
    picked = F.when(trimmed.startswith("["), value).when(
        trimmed.startswith("{"),
        F.when(F.map_contains_key(as_object, "results"), as_object["results"])
        .otherwise(F.try_element_at(F.map_values(as_object), F.lit(1))))
    return F.from_json(picked, "array<string>")


def enrichment_items(calls: DataFrame) -> DataFrame:
    """The items of all replies: lead_id, preset, value (text), call_id, requested_at, idx and pos in the reply.

    Replies and items are read inside ``explode``, where no filter can copy the reading to.
    """
    ok = calls.where((F.col("status") == "ok") & F.col("response").isNotNull())
    about = ["call_id", "preset", "lead_ids", "requested_at"]
    replies = ok.select(*about, F.explode(F.array(reply_items(F.col("response")))).alias("items"))
    items = replies.select(*about, F.posexplode("items").alias("pos", "item"))
    fields = F.from_json("item", "map<string,string>")
    index = F.from_json("item", "index long")["index"]
    typed = items.select(*about, "pos", F.explode(F.array(F.struct(fields.alias("m"), index.alias("idx")))).alias("read")
                         ).select(*about, "pos", "read.m", "read.idx")
    valid = typed.where(F.col("m").isNotNull() & F.col("idx").isNotNull()
                        & (F.col("idx") >= 0) & (F.col("idx") < F.size("lead_ids")))
    return valid.select(
        F.get("lead_ids", F.col("idx").cast("int")).alias("lead_id"), "preset",
        F.col("m")[F.col("preset")].alias("value"), "call_id", "requested_at", "idx", "pos")


def parse_enrichment_responses(calls: DataFrame) -> DataFrame:
    """One row per (lead_id, preset) with an item: its value text and call id."""
    best = enrichment_items(calls).groupBy("lead_id", "preset").agg(F.max_by(
        F.struct("value", "call_id"), F.struct("requested_at", "call_id", "pos")).alias("b"))
    return best.select("lead_id", "preset", "b.value", "b.call_id")


def enrichment_columns(parsed: DataFrame) -> DataFrame:
    """One row per lead with the eight ``llm_*`` columns, typed (bad values null)."""
    wide = (parsed.groupBy("lead_id")
            .pivot("preset", [p for p, _, _ in PRESETS])
            .agg(F.first("value")))
    cols = [F.col("lead_id")]
    for preset, column, type_name in PRESETS:
        text = F.col(f"`{preset}`")
        cols.append((text if type_name == "string" else text.try_cast(type_name)).alias(column))
    return wide.select(*cols)


def enrichment_text_columns(parsed: DataFrame) -> DataFrame:
    """Like ``enrichment_columns`` but every value kept as raw text."""
    wide = (parsed.groupBy("lead_id")
            .pivot("preset", [p for p, _, _ in PRESETS])
            .agg(F.first("value")))
    return wide.select("lead_id", *[F.col(f"`{p}`").alias(c) for p, c, _ in PRESETS])


PARSE_ENRICHMENT_RESPONSES_SQL = """
WITH ok AS (SELECT * FROM enrichment_calls WHERE status = 'ok' AND response IS NOT NULL
            AND json_valid(response)),
top AS (SELECT *, response::JSON AS j FROM ok),
arr AS (SELECT call_id, preset, lead_ids, requested_at,
               CASE WHEN json_type(j) = 'ARRAY' THEN j
                    WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.results') THEN j->'results'
                    WHEN json_type(j) = 'OBJECT' THEN j->(json_keys(j)[1]) END AS a
        FROM top),
items AS (SELECT call_id, preset, lead_ids, requested_at, u.pos, u.item
          FROM arr, LATERAL (SELECT generate_subscripts(json_extract(a, '$[*]'), 1) AS pos,
                                    unnest(json_extract(a, '$[*]')) AS item) u
          WHERE json_type(a) = 'ARRAY'),
v AS (SELECT call_id, preset, lead_ids, requested_at, pos, item,
             CASE WHEN json_type(item->'index') IN ('BIGINT', 'UBIGINT')
                  THEN (item->>'index')::BIGINT END AS idx
      FROM items WHERE json_type(item) = 'OBJECT'),
m AS (SELECT lead_ids[idx + 1] AS lead_id, preset, item->>preset AS value, call_id,
             requested_at, pos
      FROM v WHERE idx IS NOT NULL AND idx >= 0 AND idx < len(lead_ids))
SELECT lead_id, preset, b.value, b.call_id FROM (
  SELECT lead_id, preset,
         arg_max({'value': value, 'call_id': call_id}, (requested_at, call_id, pos)) AS b
  FROM m GROUP BY lead_id, preset)
"""

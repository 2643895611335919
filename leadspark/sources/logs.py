"""Parsing the scoring service's JSON-lines logs into typed rows.

Each log row is one line of a log file.  A line counts when it is a JSON
object whose ``timestamp`` is an ISO 8601 time (no offset means UTC); blank,
cut-off and malformed lines are skipped, and repeated lines stay repeated.
Fields are first read as text and then converted with ``try_cast``, so a
value of the wrong type becomes null without losing the rest of the line.
The parse is a per-row projection: it runs in the scan stage, with no
shuffle, and the same function serves batch and streaming reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.functions.json_text import with_json_object

# Fields of a scored lead, with their types, in log column order.
LEAD_FIELDS = (
    ("llm_quality", "int"), ("llm_engagement", "double"), ("llm_decision_maker", "double"),
    ("llm_company_fit", "int"), ("companyfoundedon", "double"), ("llm_seniority", "string"),
    ("llm_geography", "string"), ("llm_business_type", "string"), ("companysize", "string"),
    ("companytype", "string"), ("llm_industry", "string"), ("industry", "string"),
    ("companyindustry", "string"), ("languages", "string"), ("location", "string"),
    ("companylocation", "string"), ("summary", "string"), ("skills", "string"),
    ("jobtitle", "string"),
)

_TEXT = T.StringType()
_PREDICTION = T.StructType([T.StructField(n, _TEXT) for n in (
    "timestamp", "input", "score", "label", "inference_ms", "model_version")])
_INPUT = T.StructType([T.StructField(n, _TEXT) for n, _ in LEAD_FIELDS])
_REQUEST = T.StructType([T.StructField(n, _TEXT) for n in (
    "timestamp", "method", "status_code", "path", "endpoint", "response_time_ms",
    "response_ms")])


def iso_timestamp(text: Column) -> Column:
    """An ISO 8601 time as a timestamp; text without an offset is UTC."""
    has_offset = text.rlike(r"(Z|z|[+-]\d{2}(:?\d{2})?)$")
    return try_cast(F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))),
                    "timestamp")


def try_cast(value: Column | str, type_name: str) -> Column:
    """``value`` converted to ``type_name``, or null when it does not convert."""
    c = F.col(value) if isinstance(value, str) else value
    return c.try_cast(type_name)


def _typed(text: Column, type_name: str) -> Column:
    return text if type_name == "string" else try_cast(text, type_name)


def parse_prediction_lines(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed prediction-log rows with the scored lead's fields as columns.

    With ``keep_raw`` the raw ``line`` and the ``input`` object as JSON text
    (``input_json``) are kept as well.
    """
    stage = with_json_object(lines.select("source", "line"), "line", _PREDICTION.simpleString(), "j")
    stage = stage.select("source", "line", iso_timestamp(F.col("j.timestamp")).alias("ts"),
                         "j", F.from_json("j.input", _INPUT).alias("i"))
    cols = [F.col("source"), F.col("ts"),
            try_cast("j.score", "double").alias("score"), F.col("j.label").alias("label"),
            try_cast("j.inference_ms", "double").alias("inference_ms"),
            F.col("j.model_version").alias("model_version")]
    cols += [_typed(F.col(f"i.{name}"), t).alias(name) for name, t in LEAD_FIELDS]
    if keep_raw:
        cols += [F.col("line"), F.col("j.input").alias("input_json")]
    return stage.where(F.col("ts").isNotNull()).select(*cols)


def parse_request_lines(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed request-log rows; newer (path, response_time_ms) and older names both read."""
    stage = with_json_object(lines.select("source", "line"), "line", _REQUEST.simpleString(), "j").select(
        "source", "line", "j", iso_timestamp(F.col("j.timestamp")).alias("ts"))
    cols = [F.col("source"), F.col("ts"), F.col("j.method").alias("method"),
            F.coalesce("j.path", "j.endpoint").alias("endpoint"),
            try_cast("j.status_code", "int").alias("status_code"),
            F.coalesce(try_cast("j.response_time_ms", "double"),
                       try_cast("j.response_ms", "double")).alias("response_ms")]
    if keep_raw:
        cols.append(F.col("line"))
    return stage.where(F.col("ts").isNotNull()).select(*cols)


def _duck_ts(expr: str) -> str:
    return (f"TRY_CAST(CASE WHEN regexp_matches({expr}, '(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
            f"THEN {expr} ELSE {expr} || 'Z' END AS TIMESTAMPTZ)")


def _duck_typed(name: str, t: str) -> str:
    text = f"(j->'input'->>'{name}')"
    duck = {"int": "INTEGER", "double": "DOUBLE"}.get(t)
    return f"TRY_CAST({text} AS {duck}) AS {name}" if duck else f"{text} AS {name}"


PARSED_PREDICTIONS_SQL = f"""
SELECT source, ts, TRY_CAST(j->>'score' AS DOUBLE) AS score, j->>'label' AS label,
       TRY_CAST(j->>'inference_ms' AS DOUBLE) AS inference_ms, j->>'model_version' AS model_version,
       {", ".join(_duck_typed(n, t) for n, t in LEAD_FIELDS)}
FROM (SELECT source, line, j, {_duck_ts("(j->>'timestamp')")} AS ts
      FROM (SELECT source, line, line::JSON AS j FROM prediction_lines
            WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'))
WHERE ts IS NOT NULL
"""

PARSED_REQUESTS_SQL = f"""
SELECT source, ts, j->>'method' AS method, coalesce(j->>'path', j->>'endpoint') AS endpoint,
       TRY_CAST(j->>'status_code' AS INTEGER) AS status_code,
       coalesce(TRY_CAST(j->>'response_time_ms' AS DOUBLE),
                TRY_CAST(j->>'response_ms' AS DOUBLE)) AS response_ms
FROM (SELECT source, line, j, {_duck_ts("(j->>'timestamp')")} AS ts
      FROM (SELECT source, line, line::JSON AS j FROM request_lines
            WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'))
WHERE ts IS NOT NULL
"""

"""Log and enrichment-reply parsing on made-up lines, including broken ones."""

from leadspark.sources import enrichment
from leadspark.sources.enrichment import parse_enrichment_responses
from leadspark.sources.logs import parse_prediction_lines, parse_request_lines


def test_prediction_lines(spark):
    # Made-up log lines for the test: good, Z and no-offset times, blank, cut off, wrong types.
    lines = [
        ("a", '{"timestamp": "2025-01-06T10:00:00+00:00", "input": {"llm_quality": 40, '
              '"industry": " Tech\\t"}, "score": 0.61, "label": "engaged", "inference_ms": 1.5, '
              '"model_version": "0.3.0"}'),
        ("a", '{"timestamp": "2025-01-06T11:00:00Z", "input": {"llm_quality": "high"}, "score": 0.2}'),
        ("b", '{"timestamp": "2025-01-06T12:00:00", "score": 0.3}'),
        ("b", ""), ("b", "   "), ("b", '{"timestamp": "2025-01-06T13:00:00+00:00", "score": 0.'),
        ("b", '{"timestamp": "yesterday", "score": 0.5}'), ("b", "[1, 2]"),
    ]
    df = spark.createDataFrame(lines + lines[:1], "source string, line string")
    rows = parse_prediction_lines(df).orderBy("ts").collect()
    assert len(rows) == 4  # three good lines, the first one written twice
    assert rows[0]["llm_quality"] == 40 and rows[0]["industry"] == " Tech\t"
    assert rows[2]["llm_quality"] is None  # 'high' is not an integer
    assert str(rows[3]["ts"]) == "2025-01-06 12:00:00"  # no offset means UTC


def test_request_lines_accept_both_field_names(spark):
    # Made-up request-log lines for the test.
    lines = [("s", '{"timestamp": "2025-01-06T10:00:00Z", "method": "GET", "endpoint": "/health", '
                   '"status_code": 200, "response_ms": 3.5}'),
             ("s", '{"timestamp": "2025-03-06T10:00:00Z", "method": "POST", "path": "/predict", '
                   '"response_time_ms": 12.0}')]
    rows = parse_request_lines(spark.createDataFrame(lines, "source string, line string")) \
        .orderBy("ts").collect()
    assert [r["endpoint"] for r in rows] == ["/health", "/predict"]
    assert [r["response_ms"] for r in rows] == [3.5, 12.0]
    assert rows[1]["status_code"] is None


def test_enrichment_replies(spark):
    ids = [101, 102, 103]
    # Made-up model replies for the test: wrapped, bare, fenced, cut off, bad indexes.
    calls = [
        (1, "quality_score", ids, "2025-01-01 00:00:00", "ok",
         '{"results": [{"index": 0, "quality_score": 150}, {"index": 0, "quality_score": "58"},'
         ' {"index": -1, "quality_score": 9}, {"index": 3, "quality_score": 9},'
         ' {"index": 1.0, "quality_score": 9}, {"index": 2}]}'),
        (2, "industry", ids, "2025-01-01 00:00:00", "ok", '[{"index": 1, "industry": " SaaS "}]'),
        (3, "industry", ids, "2025-01-02 00:00:00", "ok", '{"data": [{"index": 1, "industry": "IT"}]}'),
        (4, "seniority", ids, "2025-01-03 00:00:00", "ok", '```json\n[{"index": 0, "seniority": "VP"}]\n```'),
        (5, "seniority", ids, "2025-01-03 00:00:00", "ok", '[{"index": 0, "seniority": "VP"'),
        (6, "geography", ids, "2025-01-03 00:00:00", "error", None),
        (7, "geography", ids, "2025-01-03 00:00:00", "ok", '[{"index": 2, "geography": "EU"}] trailing'),
    ]
    df = spark.createDataFrame(calls, "call_id long, preset string, lead_ids array<bigint>, "
                                      "requested_at string, status string, response string") \
        .withColumn("requested_at", __import__("pyspark.sql.functions", fromlist=["col"]).col(
            "requested_at").cast("timestamp"))
    got = {(r["lead_id"], r["preset"]): (r["value"], r["call_id"])
           for r in parse_enrichment_responses(df).collect()}
    assert got[(101, "quality_score")] == ("58", 1)  # the later repeated index wins
    assert got[(103, "quality_score")] == (None, 1)  # item present, field absent
    assert got[(102, "industry")] == ("IT", 3)  # latest call wins
    assert (101, "seniority") not in got and (103, "geography") not in got
    assert len(got) == 3


def test_contacts_csv_roundtrip(spark, small):
    import os
    import tempfile

    from leadspark.sources.contacts import read_contacts, read_contacts_csv, write_csv_checked
    parquet = read_contacts(spark, small)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "contacts")
    write_csv_checked(parquet, path)
    back = read_contacts_csv(spark, path)
    assert back.schema == parquet.schema
    assert back.count() == parquet.count()
    # Text survives the round trip except values equal to a missing-value token.
    same = back.join(parquet, "lead_id").where(back["summary"].eqNullSafe(parquet["summary"]))
    assert same.count() >= parquet.where("summary IS NULL OR summary <> ''").count()


def test_lines_must_be_one_json_object(spark):
    good = '{"timestamp": "2025-01-06T00:00:00Z", "score": 0.5, "input": {"summary": "a"}}'
    # Deliberately malformed lines, made up for the test.
    bad = [good + " x", good + good, good.replace('"', "'"), good + "}", good + "] [", f"[{good}]", f'"{good}"', good[:-1], ""]
    lines = spark.createDataFrame([("a", x) for x in [good, f" {good} ", *bad]], "source string, line string")
    for parse in (parse_prediction_lines, parse_request_lines):
        assert parse(lines).count() == 2


def test_replies_must_be_one_json_value(spark):
    item = '[{"index": 0, "industry": "x"}]'
    # Deliberately malformed replies, made up for the test.
    replies = [item, item + "] and more", item + "}", f'"{item}"', "Here: " + item, '{"results": ' + item + "}"]
    calls = spark.createDataFrame([(i, "industry", [i], r) for i, r in enumerate(replies)],
                                  "call_id long, preset string, lead_ids array<long>, response string").selectExpr(
        "*", "'ok' AS status", "timestamp'2025-01-06' AS requested_at")
    assert sorted(r.lead_id for r in parse_enrichment_responses(calls).collect()) == [0, 5]


def test_filters_do_not_read_replies_again(spark):
    calls = spark.createDataFrame([], "call_id long, preset string, lead_ids array<long>, requested_at timestamp, "
                                      "status string, response string")
    plan = enrichment.enrichment_items(calls.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]

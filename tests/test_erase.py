"""Erasing people must remove all of theirs and leave every other row as it is."""

import json
import tempfile

from leadspark.operators.erase import erase_people
from leadspark.sources.enrichment import parse_enrichment_responses


def _log(summary):
    return ("a.log", json.dumps({"timestamp": "2025-03-03T00:00:00Z", "input": {"summary": summary}}))


def test_only_what_belongs_to_the_people_goes(spark):
    # Made-up people: a7 asks to be forgotten, b1 and c2 do not.
    contacts = [("a7", 1, "I sell"), ("a7", 2, " "), ("b1", 3, "I build"), ("c2", 4, None)]
    scores = [(1, 0.5), (1, 0.5), (3, 0.4), (3, 0.4), (9, None)]
    lines = [_log("I sell"), _log("I sell"), _log("I sell "), _log(" "), _log(None), _log("I build"), _log("I build"),
             ("a.log", '{"summary": "I sell"'), ("a.log", "")]
    reply = ('[{"index": 0, "fit": 1.50}, {"index": 1, "fit": "x,]"}, {"index": 1, "fit": "y"}, {"index": 7, "fit": 2}, '
             '{"index": 2, "fit": {"deep": [1, 2]}}]')
    calls = [("k1", [1, 2], reply, "ok"), ("k2", [1, 3, 4], reply, "ok"), ("k3", [3, 4], reply, "ok"),
             ("k4", [3, 2], "Sorry, no.", "ok"), ("k5", [2, None], None, "error"), ("k6", [], reply, "ok"),
             ("k7", [3, 1], '{"results": [{"index": 0, "fit": 1.50}]}', "ok")]
    tables = {
        "contacts": spark.createDataFrame(contacts, "_id string, lead_id long, summary string"),
        "lead_scores": spark.createDataFrame(scores, "lead_id long, score double"),
        "prediction_lines": spark.createDataFrame(lines, "source string, line string"),
        "enrichment_calls": spark.createDataFrame(calls, "call_id string, lead_ids array<long>, response string, "
                                                         "status string").selectExpr(
            "*", "'fit' as preset", "timestamp'2025-01-01' as requested_at"),
    }
    target = tempfile.mkdtemp(prefix="erased-")
    report = erase_people(spark, tables, spark.createDataFrame([("a7",), ("zz",)], "_id string"), target).collect()
    assert [tuple(r) for r in report] == [("contacts", 4, 2, 0), ("lead_scores", 5, 2, 0), ("enrichment_calls", 7, 2, 3),
                                          ("prediction_lines", 9, 2, 0)]
    back = {name: spark.read.parquet(f"{target}/{name}.parquet") for name in tables}
    assert sorted(map(tuple, back["lead_scores"].collect()), key=repr) == sorted(scores[2:], key=repr)
    assert sorted(map(tuple, back["prediction_lines"].collect())) == sorted(lines[2:])
    left = {r.call_id: r for r in back["enrichment_calls"].collect()}
    assert left["k3"].response == reply and left["k6"].response == reply
    assert left["k2"].lead_ids == [None, 3, 4] and left["k4"].lead_ids == [3, None] and left["k4"].response is None
    assert [i["index"] for i in json.loads(left["k2"].response)["results"]] == [1, 1, 2]
    assert json.loads(left["k7"].response) == {"results": [{"index": 0, "fit": 1.5}]}

    def values(table):
        return sorted(map(tuple, parse_enrichment_responses(table).where("lead_id NOT IN (1, 2)").collect()))
    assert values(back["enrichment_calls"]) == values(tables["enrichment_calls"])

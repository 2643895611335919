"""Outreach list as CSV, and outcomes against scores, with results worked out in plain Python."""

import datetime as dt
import math

from leadspark.plans import outcomes
from leadspark.sources.contacts import write_csv_checked


def test_csv_keeps_any_text(spark, tmp_path):
    # Made-up texts that a careless CSV export would change.
    texts = ['a,b', 'say "hi"', "two\nlines", "cr\rlf\r\nend", "  spaced  ", "", None, "back\\slash", '"', "\\", "\ttab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n string, t string").coalesce(1)
    back = write_csv_checked(rows, str(tmp_path / "list"))
    assert {int(r["n"]): r["t"] for r in back.collect()} == dict(enumerate(texts))


def test_same_score_same_chance(spark, tmp_path):
    # Made-up outcomes: confident scores stop meaning engagement; middling ones are all alike.
    early, late = (dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (1, 6))
    leads = [(0.9, early, i < 40) for i in range(50)] + [(0.9, late, i < 10) for i in range(50)]
    leads += [(0.5, early, False), (0.5, late, False), (0.1, late, True), (0.1, late, False)]
    from leadspark.sources.contacts import CONTACTS_SCHEMA
    blank = dict.fromkeys(CONTACTS_SCHEMA.names)
    spark.createDataFrame([{**blank, "lead_id": i, "_id": str(i), "exported_at": at, "status": "done",
                            "lastState": "linkedinReplied" if hit else None} for i, (_, at, hit) in enumerate(leads)],
                          CONTACTS_SCHEMA).write.parquet(str(tmp_path / "contacts.parquet"))
    spark.createDataFrame([(i, s, "0.3.0", "batch", late) for i, (s, _, _) in enumerate(leads)],
                          "lead_id long, score double, model_version string, scorer string, scored_at timestamp"
                          ).write.parquet(str(tmp_path / "lead_scores.parquet"))
    got = {r["confidence"]: r for r in outcomes.concept_drift(spark, str(tmp_path)).collect()}
    p = math.erfc((0.8 - 0.2) / math.sqrt(0.5 * 0.5 * 2 / 50) / math.sqrt(2))
    assert tuple(got["high"])[1:5] == (50, 50, 0.8, 0.2) and got["high"]["drift"]
    assert math.isclose(got["high"]["p_value"], p, rel_tol=1e-9)
    assert tuple(got["medium"])[1:] == (1, 1, 0.0, 0.0, None, False)
    assert tuple(got["low"])[1:] == (0, 2, None, 0.5, None, False)

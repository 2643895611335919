"""Anonymised contacts: names leave free texts, and nothing else changes.  All people are made up."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from leadspark.operators.anonymize import without_values
from leadspark.plans.contacts import PERSONAL_COLUMNS, anonymize, contacts

NFD = "NFD"


@pytest.mark.parametrize("text,values,want", [
    ("Ann met Joanna, ann and ANN.", ["Ann"], "[removed] met Joanna, [removed] and [removed]."),
    ("José, JOSÉ, " + unicodedata.normalize(NFD, "josé") + " – Jose", ["José"], "[removed], [removed], [removed] – Jose"),
    ("José – Jose", [unicodedata.normalize(NFD, "José")], "[removed] – Jose"),
    (unicodedata.normalize(NFD, "Jos é José"), ["Jos"], unicodedata.normalize(NFD, "[removed] é José")),
    ("See x.example/in/ann-lee or Ann Lee", ["Ann", "Lee", "x.example/in/ann-lee"], "See [removed] or [removed] [removed]"),
    ("Ann2 2Ann _Ann_ Ann's", ["Ann"], "Ann2 2Ann _[removed]_ [removed]'s"),
    ("Call +1 555-0100!", ["+1 555-0100"], "Call [removed]!"),
    ("Größe GRÖSSE", ["größe"], "[removed] [removed]"),
    ("a  b\té é", [None, "", "  "], "a  b\té é"),
    ("", ["Ann"], ""), (None, ["Ann"], None),
])
def test_values_leave_the_text(text, values, want):
    assert without_values(text, values) == want


def test_export_keeps_everything_but_people(spark, odd):
    raw = contacts(spark, odd)
    planted = raw.withColumn("tagline", F.concat(F.lit("I am "), "firstname", F.lit("."))).persist()
    clean = anonymize(planted, "one").persist()
    assert not {"_id", *PERSONAL_COLUMNS} & set(clean.columns) and clean.columns[:3] == ["lead_id", "person", "exported_at"]
    assert clean.count() == raw.count()
    assert clean.where("tagline <> 'I am [removed].'").count() == planted.where("trim(firstname) = ''").count()
    same = [c for c in clean.columns if c not in ("person", "tagline", "summary", "icebreaker")]
    assert clean.select(same).exceptAll(planted.select(same)).count() == 0
    ids = clean.select("lead_id", "person").join(planted.select("lead_id", "_id"), "lead_id").distinct()
    assert ids.select("person").distinct().count() == ids.select("_id").distinct().count() == ids.select("person", "_id").distinct().count()
    again, other = anonymize(raw, "one"), anonymize(raw, "two")
    assert again.select("person").exceptAll(clean.select("person")).count() == 0
    assert other.join(clean, "person", "left_semi").count() == 0

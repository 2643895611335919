import pytest
from pyspark.sql import functions as F

from leadspark.llm import mixing
from llm.helpers import ODD, SCHEMA, documents, prose


def test_targets_share_what_capped_sources_leave():
    assert mixing.shared_targets([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    targets = mixing.shared_targets([10, 500, 490], [3, 1, 1], 3)
    assert targets == pytest.approx([30, 485, 485])
    assert mixing.shared_targets([0, 10], [1, 1], 3) == [0, 10]
    assert mixing.shared_targets([], [], 3) == []


def test_sources_reach_their_targets(spark):
    texts = prose(600) + ODD[:8]
    sources = [(None, "b", "a", "a", "é", "Z")[i % 6] for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    found = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in found) == sorted((r.doc_id, r.taken) for r in again)
    assert len(found) == len(texts)
    taken, target = {}, {}
    for r in found:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    order = ["Z", "a", "b", "é", None]
    assert [target[s] / target["Z"] for s in order][1] == pytest.approx(2)
    for s in order:
        assert taken[s] == pytest.approx(target[s], abs=5)


def test_rates_are_tilted_priors(spark):
    docs = documents(spark, prose(200), ["a", "b"] * 100)
    prior = F.when(F.col("doc_id") % 4 < 2, 1.0).otherwise(0.5)
    rows = mixing.mix_sources(docs, weights=(1, 3), prior=prior).collect()
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert sum(r.rate * r.size for r in own) == pytest.approx(own[0].target, rel=1e-6)
        # Under a ceiling of 3, the tilt multiplies rate / (3 - rate) by one number per source.
        tilts = {round((r.rate / (3 - r.rate)) / ((1 / 2) if r.doc_id % 4 < 2 else (0.5 / 2.5)), 6) for r in own}
        assert len(tilts) == 1


def test_no_documents_and_no_words(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mixing.mix_sources(documents(spark, [None, " "])).collect()] == [0, 0]

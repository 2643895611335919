"""Passages of test items: against a slow search, and what is left after removal."""

import re

import pytest

from leadspark.llm import decontamination
from llm.helpers import ODD, SCHEMA, documents, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def slow_search(texts, items, length):
    """Per text: positions of words inside hits, and the items that hit."""
    windows = [(i, w[at:at + length]) for i, t in items if (w := re.findall(WORD, lower(t)))
               for at in range(max(1, len(w) - length + 1))]
    for text in texts:
        words, inside, hit = re.findall(WORD, lower(text)), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    inside.update(range(at, at + len(window)))
                    hit.add(str(item))
        yield words, sorted(inside), sorted(hit)


def cases():
    base = prose(12, seed=8)
    long = " ".join(base[:4]).split()
    items = [(3, " ".join(long[5:20])), (20, " ".join(long[8:30]).upper()), (21, "Two-word"), (4, None), (5, " ... "),
             (6, "É one"), (7, " ".join(long[5:20]))]
    texts = [*ODD[:8], *base, " ".join(long), "x, " + "; ".join(long[6:18]) + " (two WORD) é one É one", " ".join(long[5:20] * 3)]
    return texts, items


@pytest.mark.parametrize("set_bytes", [1 << 20, 600])
def test_passages_equal_a_slow_search(spark, monkeypatch, set_bytes):
    monkeypatch.setattr(decontamination, "SET_BYTES", set_bytes)  # a small set takes several passes
    texts, items = cases()
    docs = documents(spark, texts)
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, tests, length=8).collect()}
    for i, (words, inside, hit) in enumerate(slow_search(texts, items, 8)):
        row = found[i]
        assert row.n_words == len(words) and row["items"] == hit
        assert [p for s in row.spans for p in range(s.start, s.end)] == inside
    assert sum(len(r.spans) for r in found.values()) > 3 and len(found) == len(texts)


def test_removal_of_documents_and_spans(spark):
    texts, items = cases()
    docs = documents(spark, texts)
    docs = docs.union(docs)  # repeated rows
    tests = spark.createDataFrame(items, "item_id long, text string")
    slow = list(slow_search(texts, items, 8))
    left = decontamination.decontaminate(docs, tests, length=8)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(2 * [i for i, s in enumerate(slow) if not s[1]])
    cut = decontamination.decontaminate(docs, tests, remove="spans", length=8).collect()
    assert len(cut) == 2 * len(texts)
    for row in cut:
        words, inside, _ = slow[row.doc_id]
        if inside:
            assert re.findall(WORD, lower(row.text)) == [w for k, w in enumerate(words) if k not in set(inside)]
        else:
            assert row.text == texts[row.doc_id]


def test_without_items_or_documents(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    texts, items = cases()
    found = decontamination.find_passages(documents(spark, texts), nothing).collect()
    assert len(found) == len(texts) and not any(r.spans or r["items"] for r in found)
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert decontamination.find_passages(spark.createDataFrame([], SCHEMA), tests).count() == 0


def test_very_long_text(spark):
    text = "a b c d e f g h " * 20_000
    tests = spark.createDataFrame([(1, "b c d e f g h a")], "item_id long, text string")
    row = decontamination.find_passages(documents(spark, [text]), tests, length=8).first()
    assert row.n_words == 160_000 and [tuple(s) for s in row.spans] == [(1, 159_993)]

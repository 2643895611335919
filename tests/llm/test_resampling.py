"""Importance resampling against a slow version of the same rules."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from leadspark.llm import resampling
from llm.helpers import ODD, SCHEMA, documents, prose


def slow_resample(texts, target, percent, min_words, longest, buckets, seed=2024):
    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    docs = [features(t) for t in texts]
    s, t = (Counter(b for _, f in side for b in f) for side in (docs, map(features, target)))
    big_s, big_t = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in range(buckets)]
    rows = []
    for i, (words, found) in enumerate(docs):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    can = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(can[:percent * len(can) // 100]):
        row[4] = place + 1
    return [tuple(r[:5]) for r in rows]


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 100_000)])
def test_equals_the_slow_version(spark, longest, buckets):
    texts, target = ODD + prose(80) + prose(10), prose(9, seed=4) + [None, ""]
    found = resampling.resample(documents(spark, texts), documents(spark, target), 30, 20, longest, buckets)
    assert sorted(map(tuple, found.collect())) == slow_resample(texts, target, 30, 20, longest, buckets)


def test_repeated_ids_and_nothing(spark):
    docs = spark.createDataFrame([(i, "a b c") for i in (1, 1, None, 2)], "doc_id long, text string")
    nothing = spark.createDataFrame([], SCHEMA)
    found = resampling.resample(docs, nothing, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4] and len({r.score for r in found}) == 3
    assert resampling.resample(nothing, docs).count() == 0

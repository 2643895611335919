import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from leadspark.llm import exact_dedup, rows, simhash
from leadspark.llm.groups import whole_groups
from helpers import duck
from llm.helpers import ODD, SCHEMA, documents, prose


def test_exact_duplicates_equal_brute_force(spark):
    texts = ODD + prose(40) + prose(40)
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    # A capacity of 3 forces the directory to double and buckets to split.
    found = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(documents(spark, texts), capacity=3).collect()}
    for i, t in enumerate(normal):
        first = normal.index(t)
        assert found[i] == (first, normal.count(t), i == first, hashlib.sha256(t.encode()).hexdigest())


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "b"), (2, "c")], "doc_id long, text string")
    keyed = rows.with_row_key(docs)
    found = exact_dedup.exact_duplicates(keyed, doc_id=rows.KEY)
    left = rows.only_rows(keyed, found.where("kept")).collect()
    assert sorted(map(tuple, left)) == [(1, "a"), (2, "b"), (2, "c")]


def test_directory_splits_only_overfull_buckets():
    sizes = np.array([9, 9, 1, 1, 1, 1, 1, 1])
    assert exact_dedup.build_directory(sizes, 10).tolist() == [0, 1, 2, 2, 4, 4, 4, 4]
    assert exact_dedup.build_directory(sizes, 100).tolist() == [0] * 8
    assert exact_dedup.build_directory(np.zeros(8, int), 1).tolist() == [0] * 8


def slow_fingerprint(text, size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_brute_force():
    for text in ODD[:8] + prose(30):
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def components(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("slice_size", [4096, 5])
def test_links_equal_brute_force(spark, monkeypatch, slice_size):
    monkeypatch.setattr(simhash, "SLICE", slice_size)  # small slices: groups are compared in pieces
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 6, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, n, replace=False)) for b in base for n in (0, 1, 2, 3, 4)]
    prints = sorted({*near, 0, 3, 2**64 - 1})
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    want = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "p long"), 2).collect()
    pairs = {(r.a % 2**64, r.b % 2**64) for r in links}
    assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
    assert components(prints, lambda a, b: (a, b) in pairs) == want


def test_near_duplicate_groups(spark):
    long = " ".join(prose(1, words=400)) + " " + " ".join(prose(20, seed=3))
    texts = [None, "", long, long + " end", *prose(10)]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert found[0] == found[1] == 0
    assert found[3] == (2 if (slow_fingerprint(long) ^ slow_fingerprint(long + " end")).bit_count() <= 2 else 3)
    assert len(found) == len(texts)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_exact_duplicates_equal_the_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    want = duck(folder).execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    found = exact_dedup.exact_duplicates(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    assert sorted(want) == sorted(map(tuple, found.collect()))


def test_groups_are_handed_over_whole_and_few_at_a_time():
    keys = np.repeat(np.arange(40), np.arange(40))
    table = pa.table({"k": keys, "v": np.arange(len(keys))})
    parts = list(whole_groups(iter(table.to_batches(max_chunksize=17)), ("k",), rows=50))
    assert pa.concat_tables(parts).equals(table) and max(map(len, parts)) < 50 + 17 + 40
    seen = [set(p.column("k").to_pylist()) for p in parts]
    assert sum(map(len, seen)) == len(set().union(*seen)) and len(parts) > 5

"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A text's fingerprint has 64 bits; texts that share most word shingles differ
in few of them.  Two fingerprints link when at most ``max_bits`` bits differ.

Finding the links: fingerprints within ``max_bits`` bits agree on at least
``blocks - max_bits`` of ``blocks`` equal blocks, so every such pair shares a
key made of that many blocks (for 2 bits: 2 of 4 blocks of 16 bits).  Inside
each key, Hamming distances to many reference fingerprints (pivots) are
tabulated once per member.  By the triangle inequality, two members within
``max_bits`` differ by at most that much in every table column.  Members are
sorted by the first column, pairs are discarded by the largest column
difference, and the survivors are verified bit by bit.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm.graph import connected_components
from leadspark.llm.groups import root_of, sliced_groups, whole_groups
from leadspark.llm.storage import stored
from leadspark.session import ship_package

PIVOTS = 16
SLICE = 4096
_HASH_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of ``text``, as an unsigned 64-bit number.

    A-Z is lower-cased; words are runs without ASCII white space.  Each
    shingle (repeats included) is hashed with XXH64, seed 42; a bit is set if
    it is set in over half of the hashes.  A text with fewer words than a
    shingle counts as one shingle; one without words (or null) gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[:n].tolist()
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, _HASH_CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + _HASH_CHUNK], stops[at:at + _HASH_CHUNK])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """Fingerprints of a text column as signed longs (same 64 bits)."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))
    return of(text)


@functools.cache
def _pivots() -> np.ndarray:
    return np.random.default_rng(64).integers(0, 2**64, PIVOTS, dtype=np.uint64)


def close_pairs(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys: a spanning forest.

    Returns positions of linked pairs.  Every two members within
    ``max_bits`` bits are connected by the returned pairs, which number
    fewer than the members even where all of them are close.
    """
    table = np.bitwise_count(prints[:, None] ^ _pivots()).astype(np.int16)
    order = np.lexsort((table[:, 0], key))
    key, prints, table = key[order], prints[order], table[order]
    parent, live, step, found = np.arange(len(key)), np.arange(len(key)), 1, []
    while len(live := live[live + step < len(key)]):
        live = live[(key[live] == key[live + step])
                    & (table[live + step, 0] - table[live, 0] <= max_bits)]
        near = live
        for p in range(1, PIVOTS):
            near = near[np.abs(table[near, p] - table[near + step, p]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        new = near[parent[near] != parent[near + step]]
        for i in new.tolist():
            a, b = root_of(parent, i), root_of(parent, i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((i, i + step))
        while len(new) and not np.array_equal(up := parent[parent], parent):
            parent = up
        step += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return order[pairs[:, 0]], order[pairs[:, 1]]


def _block_keys(max_bits: int) -> list[int]:
    """Masks of the fingerprint bits that make up each key."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(pair) for pair in itertools.combinations(masks, 2)]


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a, b`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has one column of distinct longs.
    """
    name = prints.columns[0]
    masks = F.array(*[F.lit(m - 2**64 if m >= 2**63 else m) for m in _block_keys(max_bits)])
    keyed = (prints.select(F.col(name).alias("print"), F.posexplode(masks).alias("key", "mask"))
             .select("print", "key", F.col("print").bitwiseAND(F.col("mask")).alias("part")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ("key", "part", "slice_a", "slice_b")
        for rows in whole_groups(batches, keys):
            changed = np.zeros(len(rows), np.int64)
            for c in (rows.column(k).to_numpy() for k in keys):
                changed[1:] |= c[1:] != c[:-1]
            values = rows.column("print").to_numpy()
            a, b = close_pairs(np.cumsum(changed), values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    work = sliced_groups(keyed, ["key", "part"], "print", SLICE)
    return work.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are connected by links.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (long) and
    ``component_id``, the smallest id in the group (null if all ids are null).
    Null texts count as empty; texts without words link with each other.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    keyed = stored(docs.select(F.col(doc_id).alias("doc_id"),
                               fingerprint_column(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    distinct = keyed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    components = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return keyed.join(named, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")

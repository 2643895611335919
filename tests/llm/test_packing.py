import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadspark.llm import packing, shards, tokens
from llm.helpers import ODD, SCHEMA, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACES = ["a  b", " a \n b", "a \n\n  b ", "tabs\t\tand  ", "it's I'll <|endoftext|> 12 a1", "   ", "a  b 　c"]


def test_ids_equal_the_tokenizer_library():
    ours, theirs = tokens.ByteBpe(FILE), Tokenizer.from_file(FILE)
    for text in SPACES + ODD[1:] + prose(20):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_pieces_join_to_their_document(spark):
    texts = ODD + prose(20, words=300)
    theirs = Tokenizer.from_file(FILE)
    pieces = tokens.token_pieces(documents(spark, texts), FILE, end_id=2, capacity=64)
    packed = packing.pack(pieces, ["doc_id", "piece"], 64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        ids = b"".join(bytes(r.ids) for r in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*theirs.encode(text or "").ids, 2]
        assert all(r.length == 64 for r in own[1:]) and [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    rows = {}
    for r in packed:
        rows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for row in rows.values():
        ends = [0, *(o + n for o, n in sorted(row))]
        assert [o for o, _ in sorted(row)] == ends[:-1] and ends[-1] <= 64
    assert len(rows) <= -(-sum(r.length for r in packed) // 64) + 2


def test_two_pieces_replace_the_smallest():
    left = np.bincount([60, 30, 25, 14], minlength=101)
    # Greedy takes 60 and 30 and leaves 10; 25 and 14 in place of 30 leave 1.
    assert dict(packing.one_sequence(left, 100)) == {60: 1, 25: 1, 14: 1}


def test_plan_uses_every_piece_once():
    counts = np.bincount(np.random.default_rng(0).integers(1, 101, 5000), minlength=101)
    plan, used = packing.plan_sequences(counts, 100), np.zeros(101, int)
    for times, pattern in plan:
        assert sum(length * n for length, n in pattern.items()) <= 100
        for length, n in pattern.items():
            used[length] += times * n
    assert (used == counts).all()
    assert sum(times for times, _ in plan) <= counts @ np.arange(101) / 100 * 1.02 + 1


def test_best_fit_decreasing_equals_plain_search():
    lengths = np.random.default_rng(2).integers(1, 65, 300)
    rows, offsets, used = shards.best_fit_decreasing(lengths, 64)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 64) - lengths[i])
    assert used == len(room)
    for row in range(used):
        inside = sorted((offsets[i], lengths[i]) for i in np.flatnonzero(rows == row))
        assert [o for o, _ in inside] == np.cumsum([0, *(n for _, n in inside)])[:-1].tolist()


def test_shards_hold_every_document(spark, tmp_path):
    texts = ODD + prose(30)
    made = shards.token_shards(documents(spark, texts), FILE, end_id=2, capacity=32, shard_rows=8)
    made.write.parquet(str(tmp_path / "shards"))
    parts = {}
    for s in spark.read.parquet(str(tmp_path / "shards")).collect():
        matrix = np.frombuffer(s.tokens, f"<u{s.token_bytes}").reshape(s.n_rows, 32)
        positions = np.frombuffer(s.positions, "<u2")
        edges = np.frombuffer(s.cumulative_lengths, "<i8")
        assert np.array_equal(np.flatnonzero(positions == 0), edges[:-1]) and edges[-1] == matrix.size
        for p in s.pieces:
            parts.setdefault(p.doc_id, []).append((p.start, matrix[p.row, p.offset:p.offset + p.length].tolist()))
    theirs = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(parts[i])), []) == [*theirs.encode(text or "").ids, 2]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    pieces = tokens.token_pieces(empty, FILE, 2).withColumn("crc", F.crc32("ids"))
    assert packing.pack(pieces, ["doc_id", "piece"]).count() == 0
    assert shards.token_shards(empty, FILE, 2).count() == 0

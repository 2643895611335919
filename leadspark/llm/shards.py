"""Packed token matrices for training, with segment lengths and positions.

Each task tokenises its documents, cuts those longer than a row without loss,
and packs the pieces by best-fit decreasing: longest first, each into the
fullest row that still has room.  A segment tree over room sizes finds that
row.  Rows are written out in shards of bounded size, so a task never holds
more than one shard and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.llm.tokens import byte_bpe, document_pieces
from leadspark.session import ship_package


class RoomTree:
    """Open rows by the room they have left; finds the least sufficient room."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self._rows[room].append(row)
        at = room + self._leaves
        while at:
            self._open[at] += 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(room, row)`` with the least room of ``need`` or more."""
        at = need + self._leaves
        while not self._open[at]:
            while at & 1:  # a right child: what follows lies further up
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if self._open[2 * at] else 2 * at + 1
        room = at - self._leaves
        while at:
            self._open[at] -= 1
            at >>= 1
        return room, self._rows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and offset of each piece, and the number of rows."""
    rows, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    tree = RoomTree(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found = capacity, used
            used += 1
        room, row = found
        rows[i], offsets[i] = row, capacity - room
        if room > length:
            tree.add(room - length, row)
    return rows, offsets, used


def shard(ids: list[bytes], capacity: int, pad_id: int, kind: np.dtype) -> dict:
    """One shard: token and position matrices, and cumulative segment lengths.

    Segments follow each other row by row; padding at a row's end is a segment.
    """
    lengths = np.array([len(i) // 4 for i in ids], np.int64)
    row, offset, n = best_fit_decreasing(lengths, capacity)
    tokens = np.full(n * capacity, pad_id, kind)
    starts = row * capacity + offset
    for a, length, part in zip(starts.tolist(), lengths.tolist(), ids):
        tokens[a:a + length] = np.frombuffer(part, "<u4")
    edges = np.unique(np.concatenate([starts, starts + lengths, np.arange(n + 1) * capacity]))
    positions = np.arange(n * capacity) - np.repeat(edges[:-1], np.diff(edges))
    return {"n_rows": n, "tokens": tokens.tobytes(), "positions": positions.astype("<u4" if capacity > 1 << 16 else "<u2").tobytes(),
            "cumulative_lengths": edges.astype("<i8").tobytes(), "row": row, "offset": offset, "length": lengths}


def token_shards(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, shard_rows: int = 1024,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Pack documents into shards of about ``shard_rows`` rows of ``capacity`` tokens.

    Returns one row per shard, ready to be written: ``shard`` (unique),
    ``n_rows``, ``token_bytes`` (2 or 4, by vocabulary size), the little-endian
    matrices ``tokens`` and ``positions`` (16-bit up to a capacity of 65,536;
    a position restarts at 0 with each segment), ``cumulative_lengths``
    (64-bit, from 0), and ``pieces``, which tells where each document went.

    Null texts count as empty and still hold ``end_id``, which also pads.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, made = byte_bpe(tokenizer), TaskContext.get().partitionId(), 0
        kind = np.dtype("<u2" if bpe.size <= 1 << 16 else "<u4")
        held: list[tuple[pa.Scalar, int, int, bytes]] = []
        size = 0

        def out() -> pa.RecordBatch:
            ids, piece, start, parts = zip(*held)
            s = shard(list(parts), capacity, end_id, kind)
            pieces = pa.StructArray.from_arrays(
                [pa.array([i.as_py() for i in ids], ids[0].type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(s["length"]), pa.array(s["row"]), pa.array(s["offset"])],
                ["doc_id", "piece", "start", "length", "row", "offset"])
            return pa.RecordBatch.from_arrays(
                [pa.array([(task << 33) + made]), pa.array([s["n_rows"]], pa.int32()), pa.array([kind.itemsize], pa.int32()),
                 *(pa.array([s[c]], pa.binary()) for c in ("tokens", "positions", "cumulative_lengths")),
                 pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces)],
                ["shard", "n_rows", "token_bytes", "tokens", "positions", "cumulative_lengths", "pieces"])

        for batch in batches:
            for row, piece, start, ids in document_pieces(batch.column(1), bpe, end_id, capacity):
                held.append((batch.column(0)[row], piece, start, ids))
                size += len(ids) // 4
                if size >= shard_rows * capacity:
                    yield out()
                    held, size, made = [], 0, made + 1
        if held:
            yield out()

    return rows.mapInArrow(packed, "shard long, n_rows int, token_bytes int, tokens binary, positions binary, "
                                   f"cumulative_lengths binary, pieces array<struct<doc_id: {id_type}, piece: int, "
                                   "start: long, length: long, row: long, offset: long>>")

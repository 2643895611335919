"""Token ids of a byte-level BPE tokenizer file, and lossless cuts of long documents."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import ship_package

#: How byte-level BPE files of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEMO = 300_000


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Ids equal those of the ``tokenizers`` library for the same file.  Merging
    is done by ``tiktoken``, which is several times faster, and remembered for
    chunks that begin at a single space, where no token can span the cut.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = _byte_of()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = list(special)
        self._memo: dict[str, bytes] = {}
        self.size = self._bpe.n_vocab

    def _ids(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        found = self._ids(" " + chunk)
        if len(self._memo) < _MEMO and len(chunk) <= 64:
            self._memo[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        # A run of white space is split as a whole, and so is a special token.
        if re.search(r" (?=\s)", text) or any(s in text for s in self._special):
            return self._ids(text)
        first, *chunks = text.split(" ")
        known = map(self._memo.get, chunks)
        return self._ids(first) + b"".join(
            [self._chunk(c) if ids is None else ids for c, ids in zip(chunks, known)])


@functools.cache
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a tokenizer file, loaded once per Python process."""
    return ByteBpe(path)


def cut_points(n: int, capacity: int) -> list[int]:
    """Starts of the pieces of ``n`` tokens, and ``n``; only the first may be short."""
    return [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]


def document_pieces(texts: pa.Array, bpe: ByteBpe, end_id: int, capacity: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Row number, piece number, start and ids of every piece of a batch of texts."""
    end = np.array([end_id], "<u4").tobytes()
    for row, text in enumerate(texts):
        ids = bpe.encode(text.as_py() or "") + end
        cuts = cut_points(len(ids) // 4, capacity)
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield row, piece, a, ids[4 * a:4 * b]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    A document is its ids and ``end_id``; a null text counts as empty.
    Returns per piece: the id, ``piece`` (from 0), ``start``, ``length`` and
    ``ids`` (little-endian unsigned 32-bit).  Only the first piece of a cut
    document may be shorter than ``capacity``.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = list(document_pieces(part.column(1), bpe, end_id, capacity))
                row, piece, start, ids = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return (rows.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")
            .withColumnRenamed("doc_id", doc_id))

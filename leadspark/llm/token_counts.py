"""Counting the tokens of a unigram tokenizer without building them.

A unigram tokenizer cuts each word into the pieces with the largest sum of
scores.  An Aho-Corasick automaton lists the vocabulary pieces that end at
each character; for every position only the best score, the piece count and
whether the last piece is unknown are kept.  Ties go to the longest last
piece, and neighbouring unknown characters count as one token, as in the
``tokenizers`` library.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import ship_package

#: Stands for the white space before a word.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
_UNKNOWN = 10.0
_MEMO = 300_000


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with scores for a unigram tokenizer.

    The files hold pieces by rank, without probabilities; by Zipf's law the
    score is minus the log of the rank.  The unknown piece comes first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    return [("<unk>", 0.0), *((model.id_to_piece(i), -math.log(rank)) for rank, i in enumerate(plain, 2))]


class UnigramCounter:
    """Counts tokens of words; ``vocabulary`` has the unknown piece first."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary[1:]:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - _UNKNOWN
        self._memo: dict[bytes, tuple[int, float]] = {}

    def best_cut(self, word: str) -> tuple[int, float]:
        """Number of tokens and score of the best cut of a word (with its space mark)."""
        n = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self._pieces.iter(word):
            ends[end].append(piece)
        best, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end, pieces in enumerate(ends, 1):
            top, start = -math.inf, end - 1
            for length, score in pieces:  # longest first, so it wins ties
                total = score + best[end - length]
                if total > top:
                    top, start = total, end - length
            if (not pieces or pieces[-1][0] > 1) and self._unknown + best[end - 1] > top:
                top, start, unknown[end] = self._unknown + best[end - 1], end - 1, True
            best[end] = top
            count[end] = count[start] + (not (unknown[end] and unknown[start]))
        return count[n], best[n]

    def text(self, text: str | None) -> tuple[int, int, float]:
        """Words, tokens and score of a text cut at ASCII white space."""
        words, tokens, total, memo = (text or "").encode().split(), 0, 0.0, self._memo
        for word in words:
            found = memo.get(word)
            if found is None:
                found = self.best_cut(SPACE + word.decode())
                if len(memo) < _MEMO and len(word) <= 64:
                    memo[word] = found
            tokens += found[0]
            total += found[1]
        return len(words), tokens, total


@functools.cache
def unigram_counter(path: str) -> UnigramCounter:
    """The counter of a vocabulary file, made once per Python process."""
    return UnigramCounter(ranked_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Number of unigram tokens of each text: ``n_words, n_tokens, score``.

    ``vocabulary`` is a sentencepiece file.  Returns one row per row of
    ``docs``; null texts count as empty and have no tokens.  Other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unigram_counter(vocabulary)
        for batch in batches:
            found = [counter.text(t.as_py()) for t in batch.column(1)]
            words, tokens, scores = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64()), pa.array(scores, pa.float64())],
                ["doc_id", "n_words", "n_tokens", "score"])

    return (rows.mapInArrow(count, f"doc_id {id_type}, n_words long, n_tokens long, score double")
            .withColumnRenamed("doc_id", doc_id))

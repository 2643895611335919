"""Scoring texts with a log-bilinear language model.

Words are grouped into units: each of the most frequent words is a unit of
its own, and the others share units by their last bytes.  The model gives the
next unit's probability from the unit before it,

    log P(next | last) = last_vector . next_vector + next_bias - log Z(last),

and a word's share within its unit is its smoothed count.  Counts of words and
of unit pairs are taken over the whole training corpus by Spark.  The pair
counts are all the model needs to know of the corpus, so the vectors are
trained on every token, with noise-contrastive estimation, on one matrix of
bounded size.  One matrix product then gives the normalised log-probabilities.

Scoring adds up unit probabilities in one pass over the texts.  Frequent words
carry their counts along; the others are joined with the table of word counts,
whose size grows with the corpus and which is never collected.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm.storage import stored
from leadspark.session import ship_package

#: Ends every text; no word contains white space.
END = b"\n"
#: Words with a unit of their own (the end among them), and units shared by the others.
OWN, SHARED = 512, 512
UNITS = OWN + SHARED
_FLUSH = 400_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs without ASCII white space, then the end."""
    return [*(text or "").encode().lower().split(), END]


def shared_unit(word: bytes) -> int:
    """Unit of a word that has none of its own."""
    return OWN + zlib.crc32(word[-4:]) % SHARED


def _shared_unit_column(word: str) -> Column:
    return (OWN + F.crc32(F.expr(f"substring({word}, greatest(length({word}) - 3, 1))")) % SHARED).cast("int")


class Frequent(dict):
    """Position of each frequent word; other words give minus one minus their unit."""

    def __missing__(self, word: bytes) -> int:
        return -1 - shared_unit(word)


@dataclass(frozen=True)
class Table:
    """What tasks need to score texts; its size is bounded by the number of frequent words."""

    words: list[bytes]        # by falling count; the first ones have a unit of their own
    logs: np.ndarray          # log10 of smoothed counts of these words
    units: np.ndarray         # unit of each of these words
    unit_logs: np.ndarray     # log10 of each unit's smoothed total
    next_logs: np.ndarray     # log10 P(next unit | last unit)

    def index(self) -> Frequent:
        return Frequent(zip(self.words, range(len(self.words))))


@dataclass(frozen=True)
class LanguageModel:
    """Counts of all training words (``word, count``), their totals, and the scoring table."""

    counts: DataFrame
    tokens: int
    distinct: int
    table: Table


def _text_rows(texts: DataFrame, text: str) -> DataFrame:
    return texts.select(F.col(text).alias("text"))


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word, count`` over all texts; counted within tasks before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                              ["word", "count"])
        for batch in batches:
            for t in batch.column(0):
                seen.update(words_of(t.as_py()))
                if len(seen) > _FLUSH:
                    yield out()
                    seen.clear()
        yield out()

    return (_text_rows(texts, text).mapInArrow(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def _most_frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """At most ``most`` words by falling count: all words above a count that keeps to the limit."""
    step = F.floor(F.log2("count") * 16).cast("int")
    sizes = sorted(((r.step, r.n) for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("n")).collect()),
                   reverse=True)
    total, least = 0, None
    for s, n in sizes:
        if total + n > most:
            break
        total, least = total + n, s
    if least is None:
        return []
    found = counts.where(step >= least).select("word", "count").toArrow()
    return sorted(zip(found["word"].to_pylist(), found["count"].to_pylist()), key=lambda x: (x[0] != END, -x[1], x[0]))


def count_pairs(texts: DataFrame, frequent: Table, text: str = "text") -> np.ndarray:
    """How often each unit follows each other one, over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent.words, frequent.units))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, units = shared.value
        index, pairs = Frequent(zip(words, range(len(words)))), np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for t in batch.column(0):
                unit = _units(index, units, words_of(t.as_py()))[1]
                np.add.at(pairs, np.append(0, unit[:-1]) * UNITS + unit, 1)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(pairs[at])], ["pair", "count"])

    rows = (_text_rows(texts, text).mapInArrow(count, "pair long, count long")
            .groupBy("pair").agg(F.sum("count").alias("count")).toArrow())  # at most UNITS squared
    pairs = np.zeros(UNITS * UNITS)
    pairs[rows["pair"].to_numpy()] = rows["count"].to_numpy()
    return pairs.reshape(UNITS, UNITS)


def _units(index: Frequent, units: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words among the frequent ones (negative: not among them), and their units."""
    at = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    return at, np.where(at >= 0, units[np.maximum(at, 0)], -1 - at) if len(units) else -1 - at


def train_bilinear(pairs: np.ndarray, size: int = 32, noise: float = 25.0, steps: int = 250,
                   rate: float = 0.05, prior: float = 10.0, seed: int = 0) -> np.ndarray:
    """log P(next | last) per pair of units, trained by noise-contrastive estimation.

    The model learns to tell each observed pair from ``noise`` pairs whose next
    unit is drawn by its overall frequency.  Noise enters by its expected
    counts.  ``prior`` draws the vectors to zero, with the weight of that many
    pairs, which matters for units seldom seen.  Rows are normalised at the end.
    """
    total, rng = max(1.0, pairs.sum()), np.random.default_rng(seed)
    real = (pairs / total).astype(np.float32)
    follow = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    false = (noise * real.sum(1)[:, None] * follow[None]).astype(np.float32)
    offset, decay = np.log(noise * follow).astype(np.float32), np.float32(prior / total)
    last, after = (rng.normal(0, 0.1, (len(pairs), size)).astype(np.float32) for _ in range(2))
    bias = np.log(follow).astype(np.float32)
    parts = [last, after, bias]
    # Rare units have small gradients; Adam's scaling lets them learn as well.
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        odds = last @ after.T + bias - offset
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        pull = real * (1 - true) - false * true
        pace = rate * (1 - step / (steps + 1))
        for p, m, s, g in zip(parts, means, squares, (pull @ after - decay * last, pull.T @ last - decay * after, pull.sum(0))):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p += pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    scores = last @ after.T + bias
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def train_language_model(texts: DataFrame, text: str = "text", frequent: int = 200_000) -> LanguageModel:
    """Learn from all rows of ``texts``; null texts count as empty.

    ``frequent`` bounds the words whose counts travel with the tasks.
    """
    ship_package(texts.sparkSession)
    counts = stored(count_words(texts, text), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts, frequent)
    words = [w for w, _ in top]
    units = np.array([i if i < OWN else shared_unit(w) for i, w in enumerate(words)], np.int64)
    logs = np.log10(np.array([c for _, c in top], float) + 0.5)

    sums = np.full(UNITS, 0.5)  # each shared unit keeps half a count for words never seen
    for unit, total in (counts.groupBy(_shared_unit_column("word").alias("unit"))
                        .agg(F.sum(F.col("count") + 0.5)).collect()):  # one row per shared unit
        sums[unit] += total
    for w, c in top[:OWN]:
        sums[shared_unit(w)] -= c + 0.5
    sums[:len(top[:OWN])] = [c + 0.5 for _, c in top[:OWN]]
    table = Table(words, logs, units, np.log10(np.maximum(sums, 0.5)), np.zeros((UNITS, UNITS), np.float32))
    next_logs = train_bilinear(count_pairs(texts, table, text)) / np.log(10)
    return LanguageModel(counts, tokens, distinct,
                         Table(words, logs, units, table.unit_logs, next_logs.astype(np.float32)))


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Log10 probability of each text under the model and under smoothed word counts.

    Returns one row per row of ``docs``: the id, ``n_tokens`` (words and the
    end), ``n_known`` (seen in training), ``base_score`` and ``score``.  A word
    never seen has the probability of half a count in both.  Null texts count
    as empty.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model.table)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        index = table.index()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                numbers, from_row, rare, times = [], [], [], []
                for i, t in enumerate(part.column(2)):
                    words = words_of(t.as_py())
                    at, unit = _units(index, table.units, words)
                    known = at >= 0
                    base = table.logs[at[known]].sum() if known.any() else 0.0
                    units = (table.next_logs[np.append(0, unit[:-1]), unit].sum(dtype=float) - table.unit_logs[unit].sum())
                    # A row of its own key carries the sums; words to look up follow.
                    row = part.column(1)[i].as_py()
                    from_row.append(i)
                    rare.append(END + str(row).encode())
                    times.append(0)
                    numbers.append((len(words), int(known.sum()), base, units))
                    others = Counter(words[k] for k in np.flatnonzero(~known))
                    from_row.extend([i] * len(others))
                    rare.extend(others)
                    times.extend(others.values())
                    numbers.extend([(0, 0, 0.0, 0.0)] * len(others))
                n_tokens, n_known, base, units = zip(*numbers)
                take = pa.array(from_row)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(take), part.column(1).take(take), pa.array(rare, pa.binary()),
                     pa.array(times, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
                     pa.array(base, pa.float64()), pa.array(units, pa.float64())],
                    ["doc_id", "row", "word", "times", "n_tokens", "n_known", "base", "units"])

    parts = rows.mapInArrow(add_up, f"doc_id {id_type}, row long, word binary, times long, n_tokens long, "
                                    "n_known long, base double, units double")
    seen = F.coalesce("count", F.lit(0))
    summed = (parts.join(model.counts, "word", "left").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(seen > 0, F.col("times")).otherwise(0))).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * F.log10(seen + 0.5)).alias("logs"), F.sum("units").alias("units")))
    scale = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return summed.select(F.col("doc_id").alias(doc_id), "n_tokens", "n_known",
                         (F.col("logs") - F.col("n_tokens") * scale).alias("base_score"),
                         (F.col("logs") + F.col("units")).alias("score"))

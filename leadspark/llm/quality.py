"""Text quality by a naive Bayes support vector machine.

A text is the set of its n-grams: byte trigrams, 5-grams of character kinds
(runs of small letters, capitals, digits and single signs), and how often a
word equals the one before it.  Each n-gram's indicator is scaled by the log ratio of its
smoothed counts in the two classes; a linear model with hinge loss is fitted
on the scaled vectors by dual coordinate descent, and its margin is turned
into a probability on labelled rows that took no part in the descent.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.functions.hashing import hash_key
from leadspark.session import ship_package

_BITS, _SHAPE_BITS = 18, 14
#: A word that equals the one before it counts once it does so 1, 2, 4, 8, ... times.
_REPEATS = 2 ** np.arange(12)
#: And once that is one word in 32, 16, 8, 4, 2.
_SHARES = np.array([32, 16, 8, 4, 2])
_SHAPES = 1 << _BITS
_MARKS = _SHAPES + (1 << _SHAPE_BITS)
SIZE = _MARKS + 1 + len(_REPEATS) + len(_SHARES)
_CHUNK = 1 << 20
#: Bytes by kind: small letters and all of other scripts, capitals, digits; the rest stand for themselves.
_KIND = bytes(97 if b >= 128 or chr(b).islower() else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b
              for b in range(256))


def _hashed(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Hashes of the runs of ``n`` bytes."""
    found = np.zeros(max(0, len(codes) - n + 1), np.uint32)
    for i in range(n):
        found = (found ^ codes[i:i + len(found)]) * np.uint32(2654435761)
        found ^= found >> np.uint32(15)
    return found >> np.uint32(32 - bits)


def ngrams(text: str | None, flags: np.ndarray) -> np.ndarray:
    """Numbers of the n-grams in ``text``; ``flags`` is a cleared scratch of ``SIZE``."""
    raw = b"\n" + (text or "").encode() + b"\n"
    codes = np.frombuffer(raw, np.uint8)
    kinds = np.frombuffer(raw.translate(_KIND), np.uint8)
    kinds = kinds[np.append(True, kinds[1:] != kinds[:-1])]
    for at in range(0, len(codes), _CHUNK):
        flags[_hashed(codes[at:at + _CHUNK + 2], 3, _BITS)] = True
        flags[_SHAPES + _hashed(kinds[at:at + _CHUNK + 4], 5, _SHAPE_BITS)] = True
    words = raw.split()
    flags[_MARKS] = not words
    repeats = sum(map(operator.eq, words, words[1:]))
    flags[_MARKS + 1:] = np.append(repeats >= _REPEATS, (repeats > 0) & (repeats * _SHARES >= len(words)))
    found = np.flatnonzero(flags)
    flags[found] = False
    return found.astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Weight per n-gram (ratio times coefficient), ratio, and the margin's scale."""

    weights: np.ndarray
    ratios: np.ndarray
    scale: float
    shift: float

    def margin(self, grams: np.ndarray) -> float:
        norm = float(np.linalg.norm(self.ratios[grams])) or 1.0
        return float(self.weights[grams].sum()) / norm

    def probability(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.margin(grams) + self.shift, -500, 500))))


def class_ratios(rows: list[np.ndarray], good: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    """Log ratio of each n-gram's share in good and in bad texts."""
    counts = np.full((2, SIZE), smooth)
    for grams, y in zip(rows, good):
        counts[int(y), grams] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def hinge_descent(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, penalty: float = 1.0,
                  passes: int = 20, seed: int = 0) -> np.ndarray:
    """Coefficients of the linear hinge-loss model, by dual coordinate descent.

    Rows have unit length, so each coordinate's exact step is its gradient.
    The rarer class weighs as much as the other.
    """
    w, y = np.zeros(SIZE), np.where(good, 1.0, -1.0)
    share = np.array([max(1, (~good).sum()), max(1, good.sum())]) / max(1, len(good))
    limit = penalty * np.where(good, 0.5 / share[1], 0.5 / share[0])
    dual, rng = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            gradient = y[i] * (w[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient, 0.0), limit[i])
            if new != dual[i]:
                w[rows[i]] += (new - dual[i]) * y[i] * values[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return w


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make a margin the log odds of the good class."""
    x = np.column_stack([margins, np.ones(len(margins))])
    n = np.array([(~good).sum(), good.sum()])
    aim = np.where(good, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    b = np.array([1.0, np.log((n[1] + 1) / (n[0] + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        b += np.linalg.solve(slope, x.T @ (aim - p) - 1e-3 * (b - [1.0, 0.0]))
    return max(float(b[0]), 1e-3), float(b[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on n-gram sets and labels; every fourth row only sets the probability scale.

    With fewer than two rows of a class the score is the share of good rows,
    or one half without any.
    """
    good = np.asarray(good, bool)
    held = np.arange(len(good)) % 4 == 3
    if min(good[~held].sum(), (~good[~held]).sum()) < 2:
        odds = np.log((good.sum() + 0.5) / ((~good).sum() + 0.5))
        return QualityModel(np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32), 1.0, float(odds))
    learn = np.flatnonzero(~held)
    ratios = class_ratios([rows[i] for i in learn], good[learn])
    values = [ratios[rows[i]] / (np.linalg.norm(ratios[rows[i]]) or 1.0) for i in learn]
    w = hinge_descent([rows[i] for i in learn], values, good[learn])
    model = QualityModel((w * ratios).astype(np.float32), ratios.astype(np.float32), 1.0, 0.0)
    aside = np.flatnonzero(held)
    return QualityModel(model.weights, model.ratios,
                        *_calibrate(np.array([model.margin(rows[i]) for i in aside]), good[aside]))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 16_000, text: str = "text",
                        doc_id: str = "doc_id", label: str = "quality") -> QualityModel:
    """Learn from documents with a label: 1 for good, 0 for bad.

    At most ``sample`` labels are used, chosen by a hash of the id, and at most
    as many documents, also where ids repeat.  Rows with a null id, text or label,
    or another label, are not learnt from.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("id"), (F.col(label) == 1).alias("good")).distinct()
              .orderBy(hash_key("id"), "good").limit(sample))
    rows = (docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "id"))  # at most ``sample`` labels

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(SIZE, bool)
        for b in batches:
            found = [ngrams(t.as_py(), flags).tobytes() for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("id").cast(pa.string()), b.column("good"), pa.array(found)],
                                             ["id", "good", "grams"])

    seen = rows.mapInArrow(extract, "id string, good boolean, grams binary")
    got = sorted(seen.orderBy(hash_key("id"), "good", "grams").limit(sample).collect(),
                 key=lambda r: (zlib.crc32(r.id.encode()), r.id, bytes(r.grams)))
    return fit([np.frombuffer(r.grams, np.int32) for r in got], np.array([r.good for r in got], bool))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add the probability that a text is good, from 0 to 1.

    Null texts count as empty.  A column called ``name`` is replaced; the
    other columns are kept.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two numbers per n-gram slot

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        flags, found = np.zeros(SIZE, bool), shared.value
        for batch in texts:
            yield pa.array([found.probability(ngrams(t.as_py(), flags)) for t in batch], pa.float64())

    return docs.withColumn(name, score(F.col(text)))

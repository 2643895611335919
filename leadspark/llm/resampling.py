"""Drawing documents that look like a target collection, by importance resampling.

A document's features are the runs of one or more consecutive words, each
hashed into one of a fixed number of buckets.  A bucket is worth the more, the
commoner it is among the target texts and the rarer among the documents; a
document weighs what its features are worth on average.  Adding Gumbel noise
to the weights and taking the highest sums draws without replacement, with
chances that follow the weights.

Texts are scanned once: separators become single spaces, an overlapped
regular expression yields the span of every run, and the CRC of the span gives
its bucket.  The buckets of each document are stored, so weighing the
documents does not read their texts again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm.storage import stored
from leadspark.operators.ordering import with_position
from leadspark.session import ship_package

#: Digits and letters stay, A-Z as a-z, and so do the bytes of all other scripts; the rest separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def run_pattern(words: int) -> regex.Pattern:
    """Matches each run of ``words`` words in a text whose words are split by single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1))


def feature_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of 1 to ``longest`` words."""
    plain = b" ".join((text or "").encode().translate(_WORD_BYTES).split())
    if not plain:
        return 0, np.empty(0, np.int64)
    found = [np.fromiter((crc32(m[0]) for m in run_pattern(n).finditer(plain, overlapped=True)), np.int64)
             for n in range(1, longest + 1)]
    return len(found[0]), np.concatenate(found) % buckets


def _featured(texts: DataFrame, text: str, keep: dict[str, Column], longest: int, buckets: int) -> DataFrame:
    """Per row: ``keep``, ``words``, and the buckets of all features as little-endian integers."""
    rows = texts.select(*[c.alias(n) for n, c in keep.items()], F.col(text).alias("text"))
    names, width = [*keep, "words", "buckets"], "<u2" if buckets <= 1 << 16 else "<u4"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets(t.as_py(), longest, buckets) for t in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([b.astype(width).tobytes() for _, b in found], pa.binary())], names)

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return rows.mapInArrow(scan, f"{kept}words long, buckets binary")


def _bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows each bucket holds."""
    width = "<u2" if buckets <= 1 << 16 else "<u4"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            joined = b"".join(b.as_py() for b in batch.column(0))
            totals += np.bincount(np.frombuffer(joined, width), minlength=buckets)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["bucket", "n"])

    sums = featured.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():  # one row per bucket
        totals[bucket] = n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in target and documents, floored."""
    n, s, t = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(documents.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, floored; fixed by the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the documents, preferring those whose words the ``target`` texts use.

    Only documents of at least ``min_words`` words can be drawn.  Returns one
    row per row of ``docs``: the id, ``n_features``, ``weight`` (thousandths, 0
    without features), ``score`` (weight plus noise) and ``rank``, 1 for the
    highest score; null for documents that were not drawn.

    Null texts have no words.  Of equal scores the smaller id comes first, null
    ids last; rows that repeat an id have the same noise and are drawn each on
    its own.  Without target texts all buckets count as equally common there.
    Other columns are ignored.  Only one count per bucket reaches the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = stored(_featured(docs, text, {"id": F.col(doc_id)}, longest, buckets), "features")
    gains = spark.sparkContext.broadcast(bucket_gains(
        _bucket_counts(found, buckets), _bucket_counts(_featured(target, text, {}, longest, buckets), buckets)))
    width = "<u2" if buckets <= 1 << 16 else "<u4"

    @F.arrow_udf("long")
    def mean_gain(features: pa.Array) -> pa.Array:
        each = (np.frombuffer(f.as_py(), width) for f in features)
        return pa.array([int(gains.value[f].sum()) // len(f) if len(f) else 0 for f in each], pa.int64())

    size = 2 if buckets <= 1 << 16 else 4
    scored = stored(found.select(
        "id", "words", F.floor(F.octet_length("buckets") / size).alias("n_features"),
        mean_gain("buckets").alias("weight"), F.monotonically_increasing_id().alias("row"))
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scores")
    can = F.col("words") >= min_words
    drawn = scored.where(can).count() * percent // 100
    placed = with_position(scored, [can.desc(), F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("row")])
    return placed.select(F.col("id").alias(doc_id), "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))

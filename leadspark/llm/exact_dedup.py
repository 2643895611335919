"""Exact duplicates through an extendible-hash index on shared files.

Every text is reduced to a 64-bit hash and a SHA-256 digest in one pass over
the corpus.  Equal texts are counted in parts before they are shuffled, so a
group that holds a large part of all rows arrives as a few rows.  The index is
cut into buckets by the leading bits of the hash: a directory starts with one
bucket and doubles while a bucket is overfull, splitting only that bucket.
Each bucket is owned by one task, which chains the entries of equal hash,
compares their digests byte by byte, and joins the parts of each text: this
decides which row stays.  A text then finds its entry in its chain.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm.storage import stored

#: Directory slots are at most two to this power; larger tables get larger buckets.
MAX_DEPTH = 16
#: In how many parts equal texts are counted, so that no task meets all of a large group.
PARTS = 8

EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM normal WINDOW same AS (PARTITION BY text_sha256)
"""


def normal_text(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def build_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of each slot, from the number of entries per slot at full depth.

    Doubles the directory while a bucket holds more than ``capacity``
    entries, and splits such buckets by their next bit.
    """
    depth, bits = 0, int(len(sizes)).bit_length() - 1
    first = np.zeros(1, np.int64)  # per slot, the first full-depth slot of its bucket
    width = np.full(1, len(sizes), np.int64)
    totals = np.append(0, np.cumsum(sizes))
    while depth < bits and (totals[first + width] - totals[first] > capacity).any():
        depth += 1
        first, width = np.repeat(first, 2), np.repeat(width, 2)
        span = len(sizes) >> depth
        over = (totals[first + width] - totals[first] > capacity) & (width > span)
        first = np.where(over, np.arange(len(first)) * span, first)
        width = np.where(over, span, width)
    return np.repeat(first, len(sizes) >> depth)


def _joined(chain: Column) -> Column:
    """One entry per digest: the smallest id and the number of copies of all its parts."""
    def join(digest: Column) -> Column:
        parts = F.filter(chain, lambda e: e["digest"] == digest)
        return F.struct(digest.alias("digest"), F.array_min(parts["keep"]).alias("keep"),
                        F.aggregate(parts["copies"], F.lit(0).cast("long"), lambda n, more: n + more).alias("copies"))
    return F.transform(F.array_distinct(chain["digest"]), join)


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     capacity: int = 4096) -> DataFrame:
    """Find the documents whose normalised texts are equal.

    ``doc_id`` may be of any ordered type; of equal texts, the row with the
    smallest id stays.  Returns one row per row of ``docs``: the id,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Null and empty
    texts are equal.  Rows that repeat an id are all kept if that id is the
    smallest; a unique row key avoids this.  Other columns are ignored.
    """
    spark = docs.sparkSession
    normal = normal_text(F.col(text))
    records = stored(docs.select(F.col(doc_id).alias("id"), F.xxhash64(normal).alias("hash"),
                                 F.sha2(normal, 256).alias("digest")), "text-hashes")
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    entries = stored(records.groupBy("hash", "digest", part).agg(F.min("id").alias("keep"), F.count("*").alias("copies"))
                     .withColumn("slot", F.shiftrightunsigned("hash", 64 - MAX_DEPTH).cast("int")), "text-entries")

    sizes = np.zeros(1 << MAX_DEPTH, np.int64)
    for slot, n in entries.groupBy("slot").count().collect():  # one row per slot at most
        sizes[slot] = n
    buckets = build_directory(sizes, max(capacity, int(sizes.sum()) >> (MAX_DEPTH - 1)))
    directory = spark.createDataFrame([(s, int(b)) for s, b in enumerate(buckets) if sizes[s]],
                                      "slot int, bucket int")
    entry = F.struct("digest", "keep", "copies")
    index = stored(entries.join(F.broadcast(directory), "slot").repartition("bucket")
                   .groupBy("bucket", "hash").agg(F.collect_list(entry).alias("chain"))
                   .select("hash", _joined(F.col("chain")).alias("chain")), "text-index")

    found = F.filter("chain", lambda e: e["digest"] == F.col("digest"))[0]
    return (records.join(index, "hash")
            .select("id", "digest", found.alias("entry"))
            .select(F.col("id").alias(doc_id), F.col("entry.keep").alias("keep_id"),
                    F.col("entry.copies").alias("group_size"),
                    F.col("id").eqNullSafe(F.col("entry.keep")).alias("kept"),
                    F.col("digest").alias("text_sha256")))

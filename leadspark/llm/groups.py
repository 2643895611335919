"""Comparing the members of many groups inside Arrow tasks.

Rows that share a key are compared with each other.  A group may hold a large
part of all rows, so groups over a size limit are cut into slices, and each
pair of slices becomes a piece of work of its own: every pair of members
still meets, but no task holds more than two slices of one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sliced_groups(rows: DataFrame, key: list[str], member: str, limit: int) -> DataFrame:
    """Spread the groups of ``rows`` over tasks; groups of one member are left out.

    Adds ``slice_a``, ``slice_b`` (the piece of work) and ``slice`` (the row's
    own slice).  Rows with equal key and piece lie together in one task.
    """
    sizes = (rows.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
             .select(*key, F.ceil(F.col("members") / limit).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64(F.lit(7), F.col(member)), F.col("slices")).cast("int")
    cut = rows.join(sizes, key).withColumn("slice", own)
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return (met.withColumn("slice_a", F.least("slice", "other"))
            .withColumn("slice_b", F.greatest("slice", "other")).drop("other", "slices")
            .repartition(*key, "slice_a", "slice_b").sortWithinPartitions(*key, "slice_a", "slice_b"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], rows: int = 1 << 15) -> Iterator[pa.Table]:
    """Cut the rows of a task, sorted by ``keys``, into tables of about ``rows`` rows that hold whole groups.

    Only one such table is in memory at a time, however many rows the task has.
    """
    held, waiting = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            waiting += batch.num_rows
        if waiting < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        differs = np.zeros(len(table), bool)
        for values in (table.column(k).to_numpy() for k in keys):
            differs |= values != values[-1]
        last = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0  # where the last group begins
        if last:
            yield table.slice(0, last).combine_chunks()
        held, waiting = table.slice(last).to_batches(), 0  # the last group may go on
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row order that brings equal keys together, and where each group starts."""
    order = np.lexsort(keys[::-1])
    changed = np.zeros(len(order), bool)
    changed[:1] = True
    for k in keys:
        s = k[order]
        changed[1:] |= s[1:] != s[:-1]
    return order, np.append(np.flatnonzero(changed), len(order))


def root_of(parent: np.ndarray, i: int) -> int:
    """Representative of ``i`` in a forest of parent positions."""
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i

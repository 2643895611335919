"""Packing token sequences by best two-fit.

Sequences have a fixed capacity, so only the number of pieces of each length
matters for the packing.  These counts (one per length) are planned on the
driver: a sequence is filled greedily with the longest pieces that fit; then
its smallest piece is replaced by two unpacked ones if they fill the expanded
gap more tightly.  Each such pattern is used as often as the counts allow, so
a plan for any number of pieces has a few thousand patterns at most.

The pieces themselves stay distributed: each gets its position among the
pieces of its length, which the plan maps to a sequence and an offset.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.llm.storage import stored
from leadspark.operators.ordering import with_position


def _two_that_fill(left: np.ndarray, above: int, most: int) -> tuple[int, int] | None:
    """Two unpacked lengths with the largest sum over ``above`` and up to ``most``."""
    for total in range(most, above, -1):
        a = np.arange(1, total // 2 + 1)
        fits = (left[a] > 0) & (left[total - a] > (a == total - a))
        if fits.any():
            b = int(a[np.argmax(fits)])
            return b, total - b
    return None


def one_sequence(left: np.ndarray, capacity: int) -> Counter:
    """Lengths of the next sequence, given the number of unpacked pieces per length."""
    left, chosen, gap = left.copy(), Counter(), capacity
    while len(fitting := np.flatnonzero(left[1:gap + 1])):
        length = int(fitting[-1]) + 1
        n = min(int(left[length]), gap // length)
        chosen[length] += n
        left[length] -= n
        gap -= n * length
    while gap and chosen:
        small = min(chosen)
        two = _two_that_fill(left, small, small + gap)
        if two is None:
            break
        chosen = chosen - Counter([small]) + Counter(two)
        left[small] += 1
        for length in two:
            left[length] -= 1
        gap += small - sum(two)
    return chosen


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, Counter]]:
    """Patterns of lengths and how often each is used, for pieces ``counts[length]``."""
    left, plan = counts.astype(np.int64).copy(), []
    while left[1:].any():
        pattern = one_sequence(left, capacity)
        times = min(int(left[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= times * n
        plan.append((times, pattern))
    return plan


def pack(pieces: DataFrame, order: list[str], capacity: int = 1024, length: str = "length") -> DataFrame:
    """Assign pieces to as few sequences of at most ``capacity`` as the method finds.

    Adds ``sequence_id`` (from 0) and ``offset``, the piece's start in its
    sequence; sequences have no gaps.  ``order`` names columns that identify a
    piece.  Lengths must be between 1 and ``capacity``.  No pieces give no rows.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in pieces.groupBy(length).count().collect():  # one row per length
        if size is None or not 1 <= size <= capacity:
            raise ValueError(f"a piece has length {size}; lengths must be from 1 to {capacity}")
        counts[size] = n

    slots, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, pattern in plan_sequences(counts, capacity):
        start = 0
        for size, n in sorted(pattern.items(), reverse=True):
            slots.append((size, int(taken[size]), int(taken[size]) + times * n, times, sequence, start))
            taken[size] += times * n
            start += n * size
        sequence += times
    plan = spark.createDataFrame(slots, "_size int, _from long, _to long, _times long, _first long, _start long")

    placed = with_position(pieces, [F.col(c) for c in order], "_position", [length])
    nth = F.col("_position") - 1 - F.col("_from")
    fits = (F.col(length) == F.col("_size")) & (F.col("_position") > F.col("_from")) & (F.col("_position") <= F.col("_to"))
    return placed.join(F.broadcast(plan), fits).select(
        *pieces.columns, (F.col("_first") + nth % F.col("_times")).alias("sequence_id"),
        (F.col("_start") + F.floor(nth / F.col("_times")) * F.col(length)).cast("long").alias("offset"))

"""How well a classifier tells two sets of rows apart by how their features combine.

Tests of one feature at a time miss a change in how features go together.
Here every feature and every pair of features is looked at: each value (or pair
of values) is a cell, and a cell's evidence is the log ratio of its counts on
the two sides.  A linear discriminant weighs the evidence of all features and
pairs, and its scores of rows that it has not seen are judged.

Numbers fall into bins between quantiles, and missing values are values of their
own.  Cells are hashed into a fixed number of slots per pair, so counts, weights
and everything else that is learnt have a bounded size, whatever the number of
distinct values.  Learning takes three passes, with whole numbers throughout, so
that the result does not depend on the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.session import ship_package

SLOTS = 1024
BINS = 8
#: Imagined rows per cell, split between the sides like all rows, that temper rare cells.
PRIOR_ROWS = 10.0
#: Evidence is kept in hundredths, so that its products add up exactly.
UNIT = 100


def _codes(numeric: Sequence[str], categorical: Sequence[str], edges: dict[str, list[float]]) -> Column:
    """One whole number per feature: the bin of a number, the hash of a text, 0 for a missing value."""
    def bin_of(name):
        x = F.col(name).cast("double")
        return sum([(x > e).cast("long") for e in edges[name]], F.lit(1).cast("long"))
    values = [bin_of(c) for c in numeric] + [F.xxhash64(c) for c in categorical]
    return F.array(*[F.when(F.col(c).isNotNull(), v).otherwise(0) for c, v in zip((*numeric, *categorical), values)])


def _cells(codes: np.ndarray) -> np.ndarray:
    """Per row, the slot of each feature and each pair of features; every pair has its own slots."""
    a, b = np.triu_indices(codes.shape[1])
    mixed = codes.astype(np.uint64)
    mixed = (mixed[:, a] * np.uint64(0x9E3779B97F4A7C15)) ^ (mixed[:, b] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(40)).astype(np.int64) % SLOTS + np.arange(len(a)) * SLOTS


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _evidence(counts: np.ndarray) -> np.ndarray:
    """Log ratio per cell of current to reference rows, in hundredths, against that of all rows."""
    ref, cur = counts
    pairs = len(ref) // SLOTS
    share = cur.sum() / max(1, cur.sum() + ref.sum())
    if not pairs or share in (0, 1):
        return np.zeros(len(ref), np.int64)
    odds = np.log((cur + PRIOR_ROWS * share) / (ref + PRIOR_ROWS * (1 - share))) - np.log(share / (1 - share))
    return np.rint(UNIT * odds).astype(np.int64)


def _summed(rows: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Add up one vector of ``size`` whole numbers per task."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = of_task(batches)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])
    found = np.zeros(size, np.int64)
    for at, n in rows.mapInArrow(parts, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        found[at] = n
    return found


@dataclass
class Separator:
    """A fitted classifier: bin edges, and per cell its evidence times its weight."""
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    edges: dict[str, list[float]]
    worth: np.ndarray

    def score(self) -> Column:
        """The higher, the more a row looks like the current side."""
        worth = self.worth

        @F.arrow_udf("double")
        def of(codes: pa.Array) -> pa.Array:
            return pa.array(worth[_cells(_matrix(codes))].sum(axis=1) if len(codes) else np.empty(0))
        return of(_codes(self.numeric, self.categorical, self.edges))


def fit_separator(rows: DataFrame, current: Column, half: Column, numeric: Sequence[str],
                  categorical: Sequence[str]) -> Separator:
    """Learn to tell rows that are ``current`` from the others.

    ``half`` (0 or 1) splits the rows in two: the weights are learnt from evidence
    that each half gives about the other, so that chance findings get no weight.
    """
    steps = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile(F.col(c).cast("double"), F.array(*map(F.lit, steps))).alias(c) for c in numeric]).first()
    edges = {c: sorted(set(found[c] or [])) for c in numeric}
    coded = rows.select(_codes(numeric, categorical, edges).alias("codes"), current.cast("long").alias("current"),
                        half.cast("long").alias("half")).persist()
    features = len(numeric) + len(categorical)
    pairs = features * (features + 1) // 2
    cells = pairs * SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(4 * cells, np.int64)
        for batch in batches:
            if batch.num_rows:
                side = (2 * batch.column(2).to_numpy() + batch.column(1).to_numpy())[:, None]
                total += np.bincount((_cells(_matrix(batch.column(0))) + side * cells).ravel(), minlength=4 * cells)
        return total

    counts = _summed(coded, count, 4 * cells).reshape(2, 2, cells)  # half, side, cell
    other = np.stack([_evidence(counts[1]), _evidence(counts[0])])

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((pairs + 2, pairs + 2), np.int64)
        for batch in batches:
            if batch.num_rows:
                now, own = batch.column(1).to_numpy(), batch.column(2).to_numpy()
                seen = other[own[:, None], _cells(_matrix(batch.column(0)))]
                table = np.column_stack([seen, now, np.ones_like(now)]).astype(float)  # exact: far below 2^53 a batch
                total += (table.T @ table).astype(np.int64)
        return total.ravel()

    sums = _summed(coded, products, (pairs + 2) ** 2).reshape(pairs + 2, pairs + 2).astype(float)
    coded.unpersist()
    n, n_current = max(1.0, sums[-1, -1]), sums[-2, -1]
    mean = sums[:-2, -1] / n
    spread = sums[:-2, :-2] / n - np.outer(mean, mean)
    gap = sums[:-2, -2] / max(1.0, n_current) - (sums[:-2, -1] - sums[:-2, -2]) / max(1.0, n - n_current)
    weights = np.linalg.solve(spread + np.eye(pairs) * (1 + np.trace(spread) / pairs), gap)
    evidence = _evidence(counts.sum(axis=0))
    worth = (evidence - np.repeat(mean, SLOTS)) * np.repeat(weights, SLOTS)
    return Separator(tuple(numeric), tuple(categorical), edges, worth)


def cross_scored(rows: DataFrame, current: Column, same: Column, numeric: Sequence[str], categorical: Sequence[str],
                 folds: int = 4, seed: int = 42) -> DataFrame:
    """Score every row by a classifier that has not seen it: columns ``engaged`` (0 or 1) and ``score``.

    Rows with equal ``same`` share a fold, so a repeat of a row is not learnt from
    either.  ``engaged`` marks the current side, as the ranking metrics expect.
    """
    ship_package(rows.sparkSession)
    draw = F.xxhash64(F.lit(seed), same)
    ready = rows.select(*numeric, *categorical, F.pmod(draw, F.lit(folds)).alias("_fold"),
                        F.pmod(F.shiftright(draw, 32), F.lit(2)).alias("_half"), current.cast("int").alias("_current")).persist()
    scored = None
    for fold in range(folds):
        mine = F.col("_fold") == fold
        model = fit_separator(ready.where(~mine), F.col("_current"), F.col("_half"), numeric, categorical)
        part = ready.where(mine).select(F.col("_current").alias("engaged"), F.round(model.score(), 9).alias("score"))
        scored = part if scored is None else scored.unionAll(part)
    return scored

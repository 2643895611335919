"""Since when rows differ, judged by all their features together (maximum mean discrepancy).

Two rows are similar by a Gaussian kernel: numbers differ by their standardised distance,
texts by being equal or not, and a missing value differs from every other value.  Mean
similarities between all pairs of rows would take a number of steps that grows with the
square of the rows.  Random Fourier features replace them: each row becomes a vector whose
products with other rows' vectors are close to the similarities, so the sum of vectors per
day is all that comparing any two periods needs.  The rows are read twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import checkpoint_dir

#: Frequencies per row vector.  The error of a discrepancy is a few hundredths of it.
FREQUENCIES = 8192
BLOCK = 512
ROWS_AT_A_TIME = 256
#: Limits on what a task keeps: directions of distinct texts (32 kB each), vectors of days (128 kB each).
KEPT_TEXTS, KEPT_DAYS = 2000, 256


def _directions(feature: str, value: str | None) -> np.ndarray:
    """The random directions of one value of a feature, the same in every task."""
    name = repr((feature, value)).encode("utf-8", "surrogatepass")
    seed = int.from_bytes(blake2b(name, digest_size=8).digest(), "little")
    return np.random.default_rng(seed).standard_normal(FREQUENCIES, dtype=np.float32)


def _day_vectors(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], width: float) -> DataFrame:
    """Per task, day and block of frequencies: the sum of the rows' vectors."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # exp(-|x - y|^2 / width) belongs to normal frequencies of variance 2 / width; unequal texts are at distance 1.
        spread = np.float32(np.sqrt(2 / width))
        numbers = spread * np.stack([_directions(c, part) for part in ("value", "missing") for c in numeric])
        texts: dict[tuple[str, str | None], np.ndarray] = {}
        days: dict[int, np.ndarray] = {}

        def direction(feature: str, value: str | None) -> np.ndarray:
            if (feature, value) not in texts:
                if len(texts) >= KEPT_TEXTS:
                    texts.clear()
                texts[feature, value] = _directions(feature, value) * spread / np.float32(np.sqrt(2))
            return texts[feature, value]

        def drained() -> pa.RecordBatch:
            blocks = [(day, at, part) for day, total in days.items() for at, part in enumerate(total.reshape(-1, BLOCK))]
            days.clear()
            return pa.RecordBatch.from_arrays([
                pa.array([b[0] for b in blocks], pa.int32()), pa.array([b[1] for b in blocks], pa.int32()),
                pa.array([b[2] for b in blocks], pa.list_(pa.float64()))], ["day", "block", "total"])

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in part.columns[1:1 + 2 * len(numeric)]])
                angle = table.astype(np.float32) @ numbers
                for name, column in zip(categorical, part.columns[1 + 2 * len(numeric):]):
                    coded = column.dictionary_encode("encode")
                    known = np.stack([direction(name, v) for v in coded.dictionary.to_pylist()])
                    angle += known[coded.indices.to_numpy(zero_copy_only=False)]
                waves = np.hstack([np.cos(angle), np.sin(angle)]).astype(np.float64)
                day = part.column(0).to_numpy()
                for d in np.unique(day):
                    days[d] = days.get(d, 0) + waves[day == d].sum(axis=0)
                if len(days) >= KEPT_DAYS:
                    yield drained()
        if days:
            yield drained()
    return rows.mapInArrow(sums, "day int, block int, total array<double>")


def shift_by_date(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Per UTC date with rows except the first: how much the rows since then differ from those before.

    ``shift`` is the squared maximum mean discrepancy of the two sides times the share of
    each side, so that it peaks where a lasting change began; ``is_onset`` marks the largest
    (the earliest, if several are equal).  Numbers that are not finite count as missing.
    """
    checkpoint_dir(rows.sparkSession)
    day = F.unix_date(F.to_date("ts")).alias("day")
    number = {c: F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")) for c in numeric}
    facts = rows.agg(*[f(number[c]).alias(f"{n}_{c}") for c in numeric for n, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    known = facts.first()
    standard = [F.coalesce((number[c] - (known[f"mean_{c}"] or 0.0)) / (known[f"sd_{c}"] or float("inf")), F.lit(0.0))
                for c in numeric]
    ready = rows.select(day, *[x.alias(f"value_{i}") for i, x in enumerate(standard)],
                        *[number[c].isNull().cast("double").alias(f"missing_{c}") for c in numeric],
                        *[F.col(c).cast("string") for c in categorical])
    vectors = _day_vectors(ready, numeric, categorical, float(len(numeric) + len(categorical)))
    totals = vectors.groupBy("day", "block").agg(
        vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total"))
    counts = rows.groupBy(day).agg(F.count(F.lit(1)).alias("n"))

    def gaps(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("day")
        n, total = block["n"].to_numpy(), np.stack(block["total"])
        before, vector = np.cumsum(n)[:-1], np.cumsum(total, axis=0)[:-1]
        since = n.sum() - before
        gap = vector / before[:, None] - (total.sum(axis=0) - vector) / since[:, None]
        part = before * since / float(n.sum()) ** 2 * (gap ** 2).sum(axis=1) / FREQUENCIES
        return pd.DataFrame({"day": block["day"].to_numpy()[1:], "n_before": before, "n_since": since, "part": part})

    parts = totals.join(counts, "day").groupBy("block").applyInPandas(
        gaps, "day int, n_before long, n_since long, part double")
    days = parts.groupBy("day", "n_before", "n_since").agg(F.sum("part").alias("shift")).checkpoint()  # one row a day
    onset = days.select(F.max_by("day", F.struct("shift", -F.col("day")))).scalar()
    return days.select(F.date_from_unix_date("day").alias("date"), "n_before", "n_since", "shift",
                       (F.col("day") == onset).alias("is_onset"))

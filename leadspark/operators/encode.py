"""Encoders fitted on training rows and applied to any rows.

Fitting produces small state: one median per numeric column, the sorted
category list of each one-hot column, a (feature, value, encoded) table for
target encoding and per-column mean and deviation.  Applying them is a
projection, plus one join per target-encoded column: a small lookup table is
broadcast, a large one is shuffled (with skew splitting).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
# Lookup tables of up to this many bytes of values are sent to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024


@dataclass
class Medians:
    values: dict[str, float]

    @staticmethod
    def fit(train: DataFrame, columns: list[str]) -> "Medians":
        row = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in columns]).first()
        return Medians({c: (float(row[c]) if row[c] is not None else 0.0) for c in columns})

    def columns(self) -> list[Column]:
        return [F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c)
                for c, v in self.values.items()]


def fill_categories(columns: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in columns]


@dataclass
class OneHot:
    """Sorted training categories per column; the first one is dropped."""
    categories: dict[str, list[str]]

    @staticmethod
    def fit(train: DataFrame, columns: list[str]) -> "OneHot":
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])
        distinct = (train.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
                    .groupBy("c").agg(F.array_sort(F.collect_list("v")).alias("vs")))
        # One row per encoded column; one-hot columns are low-cardinality by choice.
        found = {r["c"]: list(r["vs"]) for r in distinct.collect()}
        cats = {c: sorted(found.get(c, []), key=lambda s: [ord(ch) for ch in s]) for c in columns}
        return OneHot(cats)

    def dummy_names(self) -> list[str]:
        """Matrix column names ``<column>_<category>``.

        Categories compare exactly, but Spark resolves column names ignoring
        case, so a name equal to an earlier one up to case gets a ``~k``
        suffix.
        """
        seen: dict[str, int] = {}
        names = []
        for c, vs in self.categories.items():
            for v in vs[1:]:
                name = f"{c}_{v}"
                k = seen.get(name.lower(), 0) + 1
                seen[name.lower()] = k
                names.append(name if k == 1 else f"{name}~{k}")
        return names

    def columns(self) -> list[Column]:
        pairs = [(c, v) for c, vs in self.categories.items() for v in vs[1:]]
        return [(F.col(c) == F.lit(v)).cast("int").alias(name)
                for (c, v), name in zip(pairs, self.dummy_names())]

    def long_form(self, df: DataFrame, id_col: str = "lead_id") -> DataFrame:
        entries = [F.struct(F.lit(f"{c}_{v}").alias("dummy"),
                            F.coalesce((F.col(c) == F.lit(v)), F.lit(False)).cast("int").alias("value"))
                   for c, vs in self.categories.items() for v in vs[1:]]
        if not entries:
            return df.select(id_col, F.lit(None).cast("string").alias("dummy"),
                             F.lit(None).cast("int").alias("value")).limit(0)
        return df.select(id_col, F.inline(F.array(*entries)))


@dataclass
class TargetEncoder:
    """Smoothed engagement rate per (feature, value).

    encoded = prior x (1 - w) + mean x w, with w = 1 / (1 + exp(-(n - k) / f)),
    k = ``min_samples`` (20) and f = ``smoothing`` (2).  Unseen values take
    the prior.
    """
    prior: float
    stats: DataFrame  # feature, value, encoded
    columns_: list[str] = field(default_factory=list)

    @staticmethod
    def fit(train: DataFrame, columns: list[str], label: str = "engaged",
            min_samples: float = 20.0, smoothing: float = 2.0) -> "TargetEncoder":
        prior = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                          for c in columns])
        long = train.select(F.col(label).cast("double").alias("_y"), F.inline(pairs))
        g = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"),
                                                  F.avg("_y").alias("mean"))
        w = 1.0 / (1.0 + F.exp(-(F.col("n") - min_samples) / smoothing))
        stats = g.select("feature", "value", (F.lit(prior) * (1.0 - w) + F.col("mean") * w)
                         .alias("encoded"))
        return TargetEncoder(float(prior), stats, list(columns))

    def long_form(self, df: DataFrame, id_col: str = "lead_id") -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                          for c in self.columns_])
        long = df.select(id_col, F.inline(pairs))
        joined = long.join(self.stats, (long.feature == self.stats.feature)
                           & long.value.eqNullSafe(self.stats.value), "left")
        return joined.select(long[id_col], long.feature,
                             F.coalesce(self.stats.encoded, F.lit(self.prior)).alias("encoded"))

    def _small_lookups(self) -> set[str]:
        """The encoded columns whose values fit into a broadcast."""
        size = F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + 32)  # 32: the row around the value
        sizes = self.stats.groupBy("feature").agg(size.alias("bytes")).collect()  # one row per column
        return {r["feature"] for r in sizes if r["bytes"] <= BROADCAST_BYTES}

    def add_columns(self, df: DataFrame, prefix: str = "te_") -> DataFrame:
        """Add ``<prefix><feature>`` for each encoded column (unseen values take the prior).

        One left join per column against that column's lookup rows.  Small
        lookups are broadcast, so rows stay in their partitions: a shuffle by
        value would gather all rows of a frequent value in one task.
        """
        out = df
        small = self._small_lookups()
        for c in self.columns_:
            key = f"_te_key_{c}"
            lookup = self.stats.where(F.col("feature") == c).select(
                F.col("value").alias(key), F.col("encoded").alias(prefix + c))
            if c in small:
                lookup = F.broadcast(lookup)
            out = out.join(lookup, out[c].eqNullSafe(lookup[key]), "left").drop(key)
            out = out.withColumn(prefix + c, F.coalesce(F.col(prefix + c), F.lit(self.prior)))
        return out


def sigmoid_weight(n: float, min_samples: float = 20.0, smoothing: float = 2.0) -> float:
    return 1.0 / (1.0 + math.exp(-(n - min_samples) / smoothing))


@dataclass
class Scaler:
    """Training mean and population deviation per column (0 deviation -> 1)."""
    stats: dict[str, tuple[float, float]]

    @staticmethod
    def fit(train: DataFrame, columns: list[str]) -> "Scaler":
        row = train.agg(*[x for c in columns for x in (
            F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
            F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))]).first()
        out = {}
        for c in columns:
            m = float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0
            s = float(row[f"s_{c}"]) if row[f"s_{c}"] is not None else 0.0
            out[c] = (m, s if s != 0.0 else 1.0)
        return Scaler(out)

    def columns(self) -> list[Column]:
        return [((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c)
                for c, (m, s) in self.stats.items()]

"""Hourly latency summaries that can be merged, and percentiles of any period from them.

A summary holds the exact count, minimum and maximum of an hour's times and a KLL
sketch of their distribution.  Sketches of several hours merge into one that is as
exact as a sketch of all their times, so a period's percentiles need no log lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that a sketch keeps at its widest level: about 0.3% of rank error and 25 kB at most.
SKETCH_SIZE = 1000
#: The same for a whole period.  Below about 65,000 kept values nothing is thinned out
#: (which takes random choices), so that the same summaries give the same percentiles.
PERIOD_SKETCH_SIZE = 65535
SUMMARY_KEY = ("hour", "measure", "name")
PERCENTILES = (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99))


def hourly_summaries(entries: DataFrame, measure: str, name: str, value: str) -> DataFrame:
    """One summary per UTC hour and ``name`` of the times in the column ``value``.

    Entries without a time, or with one that is not a number, are left out; those
    without a name are a group of their own.
    """
    ms = F.col(value)
    times = entries.where(ms.isNotNull() & ~F.isnan(ms))
    return times.groupBy(F.date_trunc("hour", "ts").alias("hour"), F.lit(measure).alias("measure"),
                         F.col(name).alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.min(ms).alias("min_ms"), F.max(ms).alias("max_ms"),
        F.kll_sketch_agg_double(ms, SKETCH_SIZE).alias("sketch"))


def merged(summaries: DataFrame, *key: str | Column, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per ``key`` of all summaries that share it."""
    return summaries.groupBy(*key).agg(
        F.sum("n").alias("n"), F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"),
        F.kll_merge_agg_double("sketch", size).alias("sketch"))


def period_latency(summaries: DataFrame, period: Column) -> DataFrame:
    """Latency figures per ``period`` (a named expression of ``hour``), measure and name."""
    whole = merged(summaries, period, "measure", "name", size=PERIOD_SKETCH_SIZE)
    keys = [c for c in whole.columns if c not in ("n", "min_ms", "max_ms", "sketch")]
    return whole.select(*keys, "n", "min_ms", "max_ms", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(column) for column, p in PERCENTILES])

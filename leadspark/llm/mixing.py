"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the expected number of times the mix takes it.
Among all rates that bring each source to its target size, entropy balancing
picks those nearest to the prior rates: the prior tilted exponentially, with
one multiplier per source, under a ceiling:

    rate = ceiling / (1 + (ceiling - prior) / prior * exp(-multiplier))

The multipliers solve a convex dual problem by Newton's method.  A rate depends
only on source and prior rate, so sizes are added up by these two once, and each
iteration is an aggregation of that small table that returns two sums per source.
The rates are then rounded into whole copies along the documents of a source in
order of size, so that rounding errors cancel; what is left of a source's error
is closed by rounding a few documents the other way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.hashing import hash_key
from leadspark.llm.storage import stored
from leadspark.operators.ordering import running_totals


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shared_targets(sizes: list[int], weights: list[float], ceiling: float) -> list[float]:
    """Share the total size by weight; no target exceeds ``ceiling`` times its size.

    What a capped source leaves is shared again by weight among the others.
    """
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        whole = sum(weights[i] for i in free)
        over = {i for i in free if rest * weights[i] / whole > ceiling * sizes[i]}
        for i in over or free:
            targets[i] = float(ceiling * sizes[i]) if over else rest * weights[i] / whole
        if not over:
            break
        free -= over
        rest -= sum(targets[i] for i in over)
    return targets


def _balance(docs: DataFrame, ceiling: float, rounds: int = 60) -> dict[int, float]:
    """Multiplier per source number; infinite where the target equals the ceiling."""
    spark = docs.sparkSession
    found: dict[int, float] = {}
    for _ in range(rounds):
        now = spark.createDataFrame([(-1, 0.0), *found.items()], "place int, multiplier double")
        rate = _rate(ceiling)
        sums = (docs.join(F.broadcast(now), "place", "left")
                .withColumn("rate", rate).groupBy("place")
                .agg(F.first("target").alias("target"), F.sum("size").alias("size"),
                     F.sum(F.col("size") * F.col("rate")).alias("taken"),
                     F.sum(F.col("size") * F.col("rate") * (1 - F.col("rate") / ceiling)).alias("slope")).collect())
        worst = 0.0
        for s in sums:
            if s.target >= ceiling * s["size"] * (1 - 1e-12):
                found[s.place] = math.inf
            elif s.target <= 0:
                found[s.place] = -math.inf
            else:
                miss = (s.target - s.taken) / s.target
                worst = max(worst, abs(miss))
                step = (s.target - s.taken) / max(s.slope, 1e-300)
                found[s.place] = found.get(s.place, 0.0) + max(-2.0, min(2.0, step))
        if worst < 1e-9:
            break
    return found


def _rate(ceiling: float) -> Column:
    prior = F.least(F.col("prior"), F.lit(ceiling * (1 - 1e-9)))
    tilt = F.exp(-F.coalesce(F.col("multiplier"), F.lit(0.0)))
    return F.when(prior > 0, ceiling / (1 + (ceiling - prior) / prior * tilt)).otherwise(0.0)


def _closed(rounded: DataFrame, rounds: int = 8) -> DataFrame:
    """Bring each source nearer to its target, one document and one copy at a time.

    The document whose size is nearest to the gap is rounded the other way, if
    that narrows the gap.  One row per source is collected in each round.
    """
    spark = rounded.sparkSession
    gaps = {r.place: r.gap for r in rounded.groupBy("place").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")).collect()}
    turned: dict[int, int] = {}
    for _ in range(rounds):
        now = spark.createDataFrame([(-1, 0.0), *gaps.items()], "place int, gap double")
        done = spark.createDataFrame([(-1,), *[(row,) for row in turned]], "row long")
        miss = F.abs(F.abs("gap") - F.col("size"))
        can_turn = F.when(F.col("gap") > 0, F.col("copies") < F.col("rate")).otherwise(F.col("copies") > F.col("rate"))
        best = (rounded.join(F.broadcast(now), "place").where(can_turn & (miss < F.abs("gap")))
                .join(F.broadcast(done), "row", "left_anti")
                .groupBy("place").agg(F.min(F.struct(miss.alias("miss"), F.col("size"), F.col("draw"), F.col("row"))).alias("best")).collect())
        for place, pick in best:
            step = 1 if gaps[place] > 0 else -1
            turned[pick.row] = step
            gaps[place] -= step * pick["size"]
        if not best:
            break
    steps = spark.createDataFrame([(-1, 0), *turned.items()], "row long, step int")
    return (rounded.join(F.broadcast(steps), "row", "left")
            .withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop("step"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), ceiling: int = 3,
                text: str = "text", source: str = "source", doc_id: str = "doc_id",
                prior: Column | None = None, draw_by: str | None = None) -> DataFrame:
    """Choose how often each document enters a mix of the same total size.

    Sources in code-point order, null last, take ``weights`` in turn, repeated;
    a target is at most ``ceiling`` times the source's size.  ``prior`` gives
    documents unequal rates to start from (1 each by default; null or negative
    counts as 0).  No document is taken more than ``ceiling`` times.  Chance
    orders documents of equal size by a hash of ``draw_by``, the id by default.

    Returns one row per row of ``docs``: the id, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` (words).
    Documents without words get one copy.  The result depends on ids, sizes and
    sources only, so reruns agree.  Only one row per source is ever collected.
    """
    spark = docs.sparkSession
    start = F.lit(1.0) if prior is None else F.greatest(F.coalesce(prior.cast("double"), F.lit(0.0)), F.lit(0.0))
    sized = stored(docs.select(F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"),
                               word_count(F.col(text)).alias("size"), start.alias("prior"),
                               hash_key(F.col(draw_by or doc_id).cast("string")).alias("draw"),
                               F.monotonically_increasing_id().alias("row")), "sizes")
    totals = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                    key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = shared_targets([t["size"] for t in totals],
                             [weights[i % len(weights)] for i in range(len(totals))], ceiling)
    plan = spark.createDataFrame([(t.source, i, t["size"], targets[i]) for i, t in enumerate(totals)],
                                 "name string, place int, source_size long, target double")
    placed = stored(sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name"), "placed")

    alike = stored(placed.groupBy("place", "prior").agg(F.first("target").alias("target"), F.sum("size").alias("size")), "alike")
    multipliers = spark.createDataFrame([(-1, 0.0), *_balance(alike, float(ceiling)).items()],
                                        "place int, multiplier double")
    rated = placed.join(F.broadcast(multipliers), "place", "left").withColumn("rate", _rate(float(ceiling)))
    order = [F.col("size"), F.col("draw"), F.col("id")]
    # Whole millionths keep the running sum exact, whatever the order of addition.
    summed = running_totals(rated.drop("multiplier", "prior").withColumn("part", F.round(F.col("rate") * 1_000_000).cast("long")),
                            order, {"total": F.col("part")}, group=["place"])
    copies = (F.floor((F.col("total") + 500_000) / 1_000_000)
              - F.floor((F.col("total") - F.col("part") + 500_000) / 1_000_000))
    rounded = stored(summed.withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(copies).cast("int")), "copies")
    return (_closed(rounded)
            .select(F.col("id").alias(doc_id), F.col("source").alias(source), "size", "source_size", "target",
                    "rate", "copies", (F.col("size") * F.col("copies")).alias("taken")))

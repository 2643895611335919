"""Running totals and positions in a global order, without a one-task window.

A window with ``orderBy`` but no ``partitionBy`` runs in a single task, and
one partitioned by a two-valued label in two.  At scale both put the whole
table through one core.  ``running_totals`` instead

1. range-partitions the rows on (group, order) keys into ``n`` buckets, so a
   single hot key value is still split (keys include a unique tie-breaker);
2. freezes that bucketing with a reliable checkpoint, so the bucket ids seen
   by the totals job and by the final job are the same even if executors are
   lost and tasks rerun;
3. sums each bucket and group, turns those sums into offsets with a window
   per group, and broadcasts the offsets of groups that span buckets: a bucket
   continues at most one group of the bucket before it, so these are at
   most 2 ``n`` rows, however many groups there are;
4. runs the real window inside each bucket and adds the offset.

Every stage is parallel across ``n`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.session import checkpoint_dir

_BUCKET = "_bucket"


def _default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column],
    group: Sequence[str] = (),
    n_buckets: int | None = None,
    next_of: str | None = None,
) -> DataFrame:
    """Add inclusive running sums in a total order, per group.

    ``order`` must be a total order within each group (end it with a unique
    column).  ``sums`` maps output names to expressions summed cumulatively.
    With ``next_of`` set to an ascending numeric order column, also adds
    ``next_<col>``: that column's value on the following row of the group
    (null on the last row).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = n_buckets or _default_buckets(df)
    group = list(group)
    staged = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in sums.items()])
    keys = [F.col(g) for g in group] + list(order)
    ranged = staged.repartitionByRange(n, *keys).withColumn(_BUCKET, F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    aggs = [F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    if next_of:
        aggs.append(F.min(next_of).alias("_first"))
    totals = ranged.groupBy(_BUCKET, *group).agg(*aggs)
    before = Window.partitionBy(*group).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    cols = [F.col(_BUCKET)] + [F.col(g) for g in group]
    cols += [F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}")
             for name in sums]
    if next_of:
        cols.append(F.lead("_first").over(Window.partitionBy(*group).orderBy(_BUCKET))
                    .alias("_next_first"))
    offsets = totals.select(*cols)
    needed = F.lit(False)
    for name in sums:
        needed |= F.col(f"_o_{name}") != 0
    if next_of:
        needed |= F.col("_next_first").isNotNull()

    joined = ranged.join(F.broadcast(offsets.where(needed)), [_BUCKET, *group], "left")
    inside = Window.partitionBy(_BUCKET, *group).orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = [F.col(c) for c in df.columns]
    out += [(F.coalesce(f"_o_{name}", F.lit(0)) + F.sum(f"_v_{name}").over(running)).alias(name)
            for name in sums]
    if next_of:
        out.append(F.coalesce(F.lead(next_of).over(inside), F.col("_next_first"))
                   .alias(f"next_{next_of}"))
    return joined.select(*out)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  group: Sequence[str] = (), n_buckets: int | None = None) -> DataFrame:
    """Add a 1-based gap-free position in a total order (per group)."""
    return running_totals(df, order, {name: F.lit(1).cast("long")}, group, n_buckets)

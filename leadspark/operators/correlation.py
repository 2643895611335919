"""Pairwise-complete Pearson correlations and greedy choice of columns to drop.

All pair moments (count, sums, sums of squares and cross products over rows
where both columns are present) come from one aggregate, so the data is
read once and only the d x d result reaches the driver, where the greedy
choice runs on that small matrix.

Rank correlations start from the counts of each pair of values.  Average ranks
come from running totals over the distinct values.  Kendall's tau needs the
number of discordant pairs of rows, which is found bit by bit: two rows whose
second values first differ in some bit are discordant if the row with the bit
set has the smaller first value, and a running total counts these for all
bits at once, without comparing rows with each other.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.operators.ordering import running_totals


def correlation_matrix(df: DataFrame, columns: list[str]) -> dict[tuple[str, str], float | None]:
    aggs = []
    for i, (a, b) in enumerate(combinations(columns, 2)):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs += [F.count(xs).alias(f"n{i}"), F.avg(xs).alias(f"mx{i}"), F.avg(ys).alias(f"my{i}"),
                 F.avg(xs * xs).alias(f"xx{i}"), F.avg(ys * ys).alias(f"yy{i}"),
                 F.avg(xs * ys).alias(f"xy{i}")]
    row = df.agg(*aggs).first()
    out: dict[tuple[str, str], float | None] = {}
    for i, (a, b) in enumerate(combinations(columns, 2)):
        n = row[f"n{i}"]
        corr = None
        if n and n > 1:
            mx, my = row[f"mx{i}"], row[f"my{i}"]
            vx = row[f"xx{i}"] - mx * mx
            vy = row[f"yy{i}"] - my * my
            cov = row[f"xy{i}"] - mx * my
            # A column is constant if it varies only by rounding, on its own scale.
            if vx > 1e-12 * row[f"xx{i}"] and vy > 1e-12 * row[f"yy{i}"]:
                corr = max(-1.0, min(1.0, cov / math.sqrt(vx * vy)))
        out[(a, b)] = out[(b, a)] = corr
    return out


def choose_drops(corr: dict[tuple[str, str], float | None], columns: list[str], threshold: float,
                 protected: tuple[str, ...] = ()) -> list[tuple[str, str, str | None]]:
    """Pairs with |r| >= threshold, strongest first, and the member that is dropped.

    Of two columns, the one that is more correlated with all others goes; of
    a pair that has lost a member already, none.  A protected column stays.
    """
    mean_abs = {}
    for c in columns:
        vals = [abs(corr[(c, o)]) for o in columns if o != c and corr[(c, o)] is not None]
        mean_abs[c] = sum(vals) / (len(vals) + 1)  # the diagonal counts as 0
    pairs = [p for p in combinations(columns, 2) if corr[p] is not None and abs(corr[p]) >= threshold]
    pairs.sort(key=lambda p: -abs(corr[p]))  # stable: ties stay in list order
    dropped: set[str | None] = set()
    rows = []
    for a, b in pairs:
        can_go = [c for c in (a, b) if c not in protected]
        victim = None if {a, b} & dropped or not can_go else max(can_go, key=mean_abs.get)  # the first of equals
        dropped.add(victim)
        rows.append((a, b, victim))
    return rows


def correlated_pairs(df: DataFrame, columns: list[str], threshold: float = 0.9) -> DataFrame:
    """Pairs with |r| >= threshold and the member chosen for dropping."""
    corr = correlation_matrix(df, columns)
    rows = [(a, b, corr[(a, b)], victim) for a, b, victim in choose_drops(corr, columns, threshold)]
    schema = "col_a string, col_b string, correlation double, dropped_column string"
    return df.sparkSession.createDataFrame(rows, schema)


def _ranked(counts: DataFrame, value: str) -> DataFrame:
    """Per pair and value: rows with it, their average rank, and the value's number among the distinct ones."""
    sizes = counts.groupBy("pair", value).agg(F.sum("n").alias("rows"))
    found = running_totals(sizes, [F.col(value)], {"upto": F.col("rows"), "place": F.lit(1).cast("long")}, group=["pair"])
    return found.select("pair", value, F.col("rows").alias(f"{value}_rows"), F.col("place").alias(f"{value}_place"),
                        (F.col("upto") - (F.col("rows") - 1) / 2).alias(f"{value}_rank"))


def _product(a: Column, b: Column) -> Column:
    """The exact product of two counts; numbers of pairs of rows outgrow 64 bits."""
    return a.cast("decimal(19,0)") * b.cast("decimal(18,0)")


def _tied(count: str) -> Column:
    """Twice the number of pairs of rows that are tied, from the sizes of the groups of equal rows."""
    return F.sum(_product(F.col(count), F.col(count) - 1))


def rank_correlations(df: DataFrame, columns: list[str]) -> dict[tuple[str, str], tuple[float | None, float | None]]:
    """Spearman's rho and Kendall's tau-b of each pair of columns, over rows where both are present.

    Ties share their average rank.  Both are null where a side is constant.
    """
    pairs = list(combinations(columns, 2))
    each = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                     for i, (a, b) in enumerate(pairs)])
    counts = df.select(F.inline(each)).where("x IS NOT NULL AND y IS NOT NULL").groupBy("pair", "x", "y").agg(
        F.count(F.lit(1)).alias("n")).persist()
    xs, ys = _ranked(counts, "x").persist(), _ranked(counts, "y").persist()
    both = counts.join(xs, ["pair", "x"]).join(ys, ["pair", "y"]).persist()

    size = counts.groupBy("pair").agg(F.sum("n").alias("size"))  # one row per pair of columns
    u, v = (F.col(c) - (F.col("size") + 1) / 2 for c in ("x_rank", "y_rank"))
    rho = both.join(F.broadcast(size), "pair").groupBy("pair").agg(
        F.first("size").alias("size"), F.sum(F.col("n") * u * v).alias("uv"), F.sum(F.col("n") * u * u).alias("uu"),
        F.sum(F.col("n") * v * v).alias("vv"), _tied("n").alias("same"))
    ties = [side.groupBy("pair").agg(_tied(f"{c}_rows").alias(f"same_{c}")) for side, c in ((xs, "x"), (ys, "y"))]

    highest = ys.agg(F.max("y_place")).first()[0] or 0
    levels = F.array(*[F.lit(b) for b in range(int(highest).bit_length())]).cast("array<int>")
    set_here = F.expr("shiftright(y_place, bit) & 1")
    split = both.select("pair", "x", "n", "y_place", F.explode(levels).alias("bit")).groupBy(
        "pair", "bit", F.expr("shiftright(y_place, bit + 1)").alias("above"), "x").agg(
        F.sum(F.when(set_here == 1, F.col("n")).otherwise(0)).alias("ones"),
        F.sum(F.when(set_here == 0, F.col("n")).otherwise(0)).alias("zeros"))
    passed = running_totals(split, [F.col("x")], {"upto": F.col("ones")}, group=["pair", "bit", "above"])
    against = passed.groupBy("pair").agg(F.sum(_product(F.col("zeros"), F.col("upto") - F.col("ones"))).alias("against"))

    found: dict[tuple[str, str], tuple[float | None, float | None]] = {p: (None, None) for p in pairs}
    for r in rho.join(ties[0], "pair").join(ties[1], "pair").join(against, "pair").collect():  # one row per pair of columns
        twice = r["size"] * (r["size"] - 1)
        free_x, free_y = twice - int(r.same_x), twice - int(r.same_y)
        if free_x and free_y:
            surplus = twice - int(r.same_x) - int(r.same_y) + int(r.same) - 4 * int(r.against)
            found[pairs[r.pair]] = (max(-1.0, min(1.0, r.uv / math.sqrt(r.uu * r.vv))),
                                    surplus / (math.sqrt(free_x) * math.sqrt(free_y)))
    for used in (counts, xs, ys, both):
        used.unpersist()
    return found


def rank_correlated_pairs(df: DataFrame, columns: list[str], threshold: float = 0.9,
                          protected: tuple[str, ...] = ()) -> DataFrame:
    """Rank correlations of every pair of columns, and which column to drop where they are strong."""
    found = rank_correlations(df, columns)
    rho = {(a, b): r for (x, y), (r, _) in found.items() for a, b in ((x, y), (y, x))}
    victims = {(a, b): victim for a, b, victim in choose_drops(rho, columns, threshold, protected)}
    return df.sparkSession.createDataFrame([(a, b, *found[(a, b)], victims.get((a, b))) for a, b in combinations(columns, 2)],
                                           "col_a string, col_b string, spearman double, kendall double, dropped_column string")

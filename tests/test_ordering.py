"""Distributed running totals must equal a sequential scan, ties and hot keys included."""

import random

from pyspark.sql import functions as F

from leadspark.operators.ordering import running_totals, with_position


def test_running_totals_match_sequential(spark):
    rng = random.Random(7)
    # A third of the rows share one score, to exercise a hot key.
    rows = [(i, 0.5 if i % 3 == 0 else round(rng.random(), 2), rng.randint(0, 3), i % 2)
            for i in range(600)]
    df = spark.createDataFrame(rows, "id long, score double, w long, g int")
    got = running_totals(df, [F.col("score").desc(), F.col("id")], {"cum": F.col("w")},
                         group=["g"], n_buckets=7).collect()
    expect = {}
    for g in (0, 1):
        part = sorted([r for r in rows if r[3] == g], key=lambda r: (-r[1], r[0]))
        total = 0
        for r in part:
            total += r[2]
            expect[r[0]] = total
    assert {r["id"]: r["cum"] for r in got} == expect


def test_positions_are_gap_free_and_stable_under_repartition(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(200)], "id long, s double")
    a = with_position(df, [F.col("s").desc(), F.col("id")], n_buckets=3)
    b = with_position(df.repartition(11), [F.col("s").desc(), F.col("id")], n_buckets=5)
    pa = {r["id"]: r["position"] for r in a.collect()}
    pb = {r["id"]: r["position"] for r in b.collect()}
    assert pa == pb
    assert sorted(pa.values()) == list(range(1, 201))


def test_next_value(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 3.0, 1), ("a", 2.0, 1), ("b", 5.0, 1)],
                               "f string, v double, n long")
    out = running_totals(df, [F.col("v")], {"c": F.col("n")}, group=["f"], n_buckets=3,
                         next_of="v").collect()
    nxt = {(r["f"], r["v"]): r["next_v"] for r in out}
    assert nxt == {("a", 1.0): 2.0, ("a", 2.0): 3.0, ("a", 3.0): None, ("b", 5.0): None}

import math

from pyspark.sql import functions as F

from leadspark.operators.encode import Medians, OneHot, Scaler, TargetEncoder, sigmoid_weight


def test_target_encoding_formula():
    prior = 97 / 242
    w = sigmoid_weight(1)
    assert math.isclose(prior * (1 - w) + 0.0 * w, 0.4007964459336011, rel_tol=0, abs_tol=1e-15)


def test_target_encoder_unseen_takes_prior(spark):
    train = spark.createDataFrame([(1, "a", 1), (2, "a", 0), (3, "b", 1)],
                                  "lead_id long, c string, engaged int")
    enc = TargetEncoder.fit(train, ["c"])
    rows = spark.createDataFrame([(9, "zzz"), (1, "a")], "lead_id long, c string")
    got = {r["lead_id"]: r["encoded"] for r in enc.long_form(rows).collect()}
    assert math.isclose(got[9], 2 / 3)
    w = sigmoid_weight(2)
    assert math.isclose(got[1], (2 / 3) * (1 - w) + 0.5 * w)


def test_one_hot_drops_first_and_zeroes_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("C",), ("c",)], "s string")
    enc = OneHot.fit(train, ["s"])
    assert enc.categories["s"] == ["C", "a", "b", "c"]  # code-point order
    assert enc.dummy_names() == ["s_a", "s_b", "s_c"]
    rows = spark.createDataFrame([(1, "new"), (2, "C"), (3, "b")], "lead_id long, s string")
    out = {(r["lead_id"], r["dummy"]): r["value"] for r in enc.long_form(rows).collect()}
    assert all(out[(1, d)] == 0 for d in enc.dummy_names())
    assert all(out[(2, d)] == 0 for d in enc.dummy_names())
    assert out[(3, "s_b")] == 1


def test_case_only_differences_get_distinct_names():
    enc = OneHot({"x": ["A", "B", "b"]})
    assert enc.dummy_names() == ["x_B", "x_b~2"]


def test_median_even_count_and_scaler_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0), (None, None)],
                               "a double, b double")
    med = Medians.fit(df, ["a", "b"])
    assert med.values == {"a": 2.5, "b": 5.0}
    empty = Medians.fit(df.where(F.col("a").isNull()), ["a"])
    assert empty.values == {"a": 0.0}
    sc = Scaler.fit(df, ["b"])
    assert sc.stats["b"] == (5.0, 1.0)


def test_long_form_keeps_exact_category_names(spark):
    enc = OneHot({"x": ["A", "B", "b"]})
    rows = spark.createDataFrame([(1, "b"), (2, "B")], "lead_id long, x string")
    out = {(r["lead_id"], r["dummy"]): r["value"] for r in enc.long_form(rows).collect()}
    assert out == {(1, "x_B"): 0, (1, "x_b"): 1, (2, "x_B"): 1, (2, "x_b"): 0}


def test_a_frequent_value_does_not_gather_rows_in_one_partition(spark):
    train = spark.range(100).selectExpr("id AS lead_id", "if(id % 10 = 0, 'rare', 'frequent') AS c", "cast(id % 2 AS int) AS engaged")
    enc = TargetEncoder.fit(train, ["c"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the lookup's size were unknown
    try:
        encoded = enc.add_columns(train.repartition(8, "lead_id"))
        sizes = [r["count"] for r in encoded.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(sizes) == 100 and max(sizes) < 50

from leadspark.operators.monitor import score_histogram, score_stats, uptime_stats


def test_histogram_with_one_distinct_score(spark):
    df = spark.createDataFrame([(0.5, "engaged"), (0.5, None), (0.5, "engaged")],
                               "score double, label string")
    hist = score_histogram(df)
    assert hist.count() == 40  # 20 bins for each label value, null included
    filled = {(r["bin"], r["label"]): r["n"] for r in hist.where("n > 0").collect()}
    assert filled == {(1, "engaged"): 2, (1, None): 1}


def test_histogram_edges_are_right_closed(spark):
    df = spark.createDataFrame([(0.0, "a"), (0.05, "a"), (0.0500001, "a"), (1.0, "a")],
                               "score double, label string")
    got = {r["bin"]: r["n"] for r in score_histogram(df).where("n > 0").collect()}
    assert got == {1: 2, 2: 1, 20: 1}


def test_empty_logs(spark):
    empty = spark.createDataFrame([], "score double, label string")
    assert score_stats(empty).first().asDict() == {
        "n": 0, "engaged_share": 0.0, "p25": 0.0, "p50": 0.0, "p75": 0.0, "mean_score": 0.0}
    up = uptime_stats(spark.createDataFrame([], "status_code int")).first()
    assert (up["total"], up["success_rate"], up["error_rate"]) == (0, 1.0, 0.0)
    assert score_histogram(empty).count() == 0

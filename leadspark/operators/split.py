"""Reproducible stratified splits, folds, class weights and samples.

Rows are ordered within each class by a seeded MD5 key (then lead_id), so
the assignment depends only on the seed and the ids: the same in every run,
on any cluster size, and reproducible in plain SQL.  Positions within a
class come from ``running_totals``, which never funnels a class into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions.hashing import hash_key, hash_uniform
from leadspark.operators.ordering import with_position


def class_positions(labelled: DataFrame, seed: int | str = 42, label: str = "engaged",
                    id_col: str = "lead_id") -> DataFrame:
    """Add ``_pos`` (1-based, per class, by hash key then id) and ``_n_class``."""
    keyed = labelled.withColumn("_key", hash_key(id_col, seed))
    ranked = with_position(keyed, [F.col("_key"), F.col(id_col)], "_pos", group=[label])
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))
    # One row per class value: a broadcast of bounded size.
    return ranked.join(F.broadcast(sizes), label).drop("_key")


def stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int | str = 42,
                     label: str = "engaged", id_col: str = "lead_id") -> DataFrame:
    """``split`` is test for the first round(test_share x n_class) rows of each class."""
    ranked = class_positions(labelled, seed, label, id_col)
    quota = F.round(F.lit(str(test_share)).cast("decimal(12,10)") * F.col("_n_class"), 0)
    return ranked.select(
        *labelled.columns,
        F.when(F.col("_pos") <= quota, "test").otherwise("train").alias("split"))


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int | str = 42,
                     label: str = "engaged", id_col: str = "lead_id") -> DataFrame:
    """``fold`` = (position within class - 1) mod k: class-balanced folds."""
    ranked = class_positions(labelled, seed, label, id_col)
    return ranked.select(*labelled.columns,
                         ((F.col("_pos") - 1) % k).cast("int").alias("fold"))


_KEYED = """
WITH l AS ({labelled}),
r AS (SELECT lead_id, engaged,
             row_number() OVER (PARTITION BY engaged
                                ORDER BY substr(md5('42:' || lead_id::VARCHAR), 1, 16), lead_id) AS pos,
             count(*) OVER (PARTITION BY engaged) AS n_class
      FROM l)
"""


def split_sql(labelled_sql: str) -> str:
    return _KEYED.format(labelled=labelled_sql) + """
SELECT lead_id, engaged,
       CASE WHEN pos <= round(0.2 * n_class) THEN 'test' ELSE 'train' END AS split FROM r
"""


def folds_sql(labelled_sql: str) -> str:
    return _KEYED.format(labelled=labelled_sql) + """
SELECT lead_id, engaged, CAST((pos - 1) % 5 AS INTEGER) AS fold FROM r
"""


def class_weights(train: DataFrame, label: str = "engaged") -> DataFrame:
    """Per class: count, balanced weight n/(2 n_class), imbalance ratio, positive weight."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    everything = Window.partitionBy()  # at most two rows: one per class
    n = F.sum("n_class").over(everything)
    neg = F.sum(F.when(F.col(label) == 0, F.col("n_class"))).over(everything)
    pos = F.sum(F.when(F.col(label) == 1, F.col("n_class"))).over(everything)
    return counts.select(
        label, "n_class",
        (n / (F.lit(2.0) * F.col("n_class"))).alias("weight"),
        (F.max("n_class").over(everything) / F.min("n_class").over(everything))
        .cast("double").alias("imbalance_ratio"),
        F.try_divide(F.coalesce(neg, F.lit(0)).cast("double"), pos).alias("scale_pos_weight"),
    )


def class_weights_sql(split_query: str) -> str:
    return f"""
WITH s AS ({split_query}), t AS (SELECT * FROM s WHERE split = 'train'),
c AS (SELECT engaged, COUNT(*) AS n_class FROM t GROUP BY engaged)
SELECT engaged, n_class, (SELECT COUNT(*) FROM t)::DOUBLE / (2.0 * n_class) AS weight,
       (SELECT MAX(n_class) FROM c)::DOUBLE / (SELECT MIN(n_class) FROM c) AS imbalance_ratio,
       (SELECT SUM(n_class) FILTER (WHERE engaged = 0) FROM c)::DOUBLE
         / (SELECT SUM(n_class) FILTER (WHERE engaged = 1) FROM c) AS scale_pos_weight
FROM c
"""


def hash_sample(df: DataFrame, n: int = 100, seed: int | str = 42,
                id_col: str = "lead_id") -> DataFrame:
    """The first ``n`` rows by seeded hash key then id, with their 1-based rank.

    A distributed top-n (each task keeps its best ``n``), then a window over
    at most ``n`` rows.
    """
    keyed = df.withColumn("_key", hash_key(id_col, seed))
    top = keyed.orderBy("_key", id_col).limit(n)
    w = Window.orderBy("_key", id_col)  # at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def baseline_classifier(split: DataFrame, seed: int | str = "baseline",
                        label: str = "engaged", id_col: str = "lead_id") -> DataFrame:
    """Majority-class and prior-rate random predictions for each test row."""
    train = split.where(F.col("split") == "train")
    stats = train.agg(F.count_if(F.col(label) == 1).alias("_pos"),
                      F.count(F.lit(1)).alias("_n"))
    majority = stats.select(F.when(F.col("_pos") * 2 >= F.col("_n"), 1).otherwise(0)).scalar()
    prior = stats.select(F.try_divide(F.col("_pos").cast("double"), F.col("_n"))).scalar()
    test = split.where(F.col("split") == "test")
    return test.select(
        id_col, majority.cast("int").alias("majority_prediction"),
        prior.alias("prior"),
        (hash_uniform(id_col, seed) < prior).cast("int").alias("random_prediction"))

import os

import corpus_pipeline
from pyspark.sql import functions as F

from llm.helpers import ODD, SCHEMA, documents, prose


def test_stages_run_on_odd_rows_and_nothing(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(i, i % 3 and 1) for i in range(60)], "doc_id long, quality int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    texts = [t if i % 3 else " | ".join(t.split()) for i, t in enumerate(prose(60))]
    many = documents(spark, texts + texts[:6] + ODD).select("doc_id", "text", "lang", "source", "n_chars", "size")
    for docs in (many.union(many.limit(5)), spark.createDataFrame([], SCHEMA)):
        for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
            path, before = os.path.join(folder, f"{docs.columns[-1]}-{n}"), docs.columns
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
            assert n == 4 or docs.columns == before
            if n == 1 and docs.count():
                assert docs.groupBy("text").count().where("count > 1").count() == 0


def test_other_splits_keep_the_same_rows(spark, tmp_path):
    """The number of tasks that read a table can change between finding rows and keeping them."""
    texts = prose(300, seed=5)
    many = documents(spark, texts + texts).select("doc_id", "text", "lang", "source", "n_chars")
    folder, setting = str(tmp_path), "spark.sql.files.minPartitionNum"
    many.repartition(5).write.parquet(os.path.join(folder, "docs"))

    def kept(stage, later):
        spark.conf.set(setting, "2")
        try:
            found = stage(spark, spark.read.parquet(os.path.join(folder, "docs")), folder)
            spark.conf.set(setting, str(later))
            return sorted(r.doc_id for r in found.collect())
        finally:
            spark.conf.unset(setting)

    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies, corpus_pipeline.mixed_sources):
        assert kept(stage, 2) == kept(stage, 40)
    assert kept(corpus_pipeline.without_copies, 40) == list(range(300))


def test_columns_with_clashing_names_go_on(spark, tmp_path):
    names = ["_quality", "_row_key", "_place", "_copy", "_copies", "place"]
    texts = prose(40, seed=6)
    docs = documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars",
                                          *[F.lit(n).alias(n) for n in names])
    path = os.path.join(str(tmp_path), "docs")
    docs.write.parquet(path)
    docs = spark.read.parquet(path)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies, corpus_pipeline.mixed_sources):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert all(row[n] == n for row in out.collect() for n in names)

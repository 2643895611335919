"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadspark.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This fixes the rows (later reads see the same ones, also after an
    executor is lost) and cuts the lineage.  The table is removed when the
    application ends.
    """
    spark = df.sparkSession
    target = new_work_path(spark, name)
    df.write.parquet(target)
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(target)

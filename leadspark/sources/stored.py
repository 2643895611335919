"""Tables that jobs store for later steps, and tables that earlier runs may not have written yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leadspark.session import new_work_path


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written under the shared folder and read from there.

    Steps that read them many times, such as a fit, then plan and send a plain table scan
    instead of all that led to the rows, which takes longer than their work on small tables.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: str | None = None, **options) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; other errors are raised."""
    reader = spark.read.options(**options)
    try:
        return (reader.schema(schema) if schema else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None

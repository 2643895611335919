"""Loading the raw tables of a data folder.

A data folder holds one Parquet file (or directory) per table, named
``<table>.parquet``.  Only the tables a job names are read, and column
pruning and filters reach the Parquet scan because nothing is collected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadspark.session import ship_package, use_utc

TABLES = (
    "contacts",
    "enrichment_calls",
    "model_prices",
    "prediction_lines",
    "request_lines",
    "lead_scores",
    "model_runs",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder; the session is switched to UTC."""
    use_utc(spark)
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))

"""A key that tells rows apart even where their ids repeat or are null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm.storage import stored

KEY = "_row_key"


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _reads_parquet(docs: DataFrame) -> bool:
    """Whether ``docs`` is a Parquet table as it lies in its files, but for chosen rows and columns."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation" and plan.toString().rstrip().endswith(" parquet")


def with_row_key(docs: DataFrame, doc_id: str = "doc_id", key: str = KEY) -> DataFrame:
    """Add a unique, ordered key: by id, null ids last, then by place in the input.

    The place is the row's file and its number in that file, so each read of
    the same files gives the same key, however they are split among tasks.
    Rows that do not come straight from Parquet files are stored first.
    ``key`` must not be a column of ``docs`` (see ``unused``).
    """
    if not _reads_parquet(docs):
        docs = stored(docs, "rows")
    return docs.withColumn(key, F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"),
                                         F.xxhash64("_metadata.file_path").alias("file"),
                                         F.col("_metadata.row_index").alias("row")))


def place(key: str = KEY) -> Column:
    """Where the row lies: unique also where ids repeat."""
    return F.struct(f"{key}.file", f"{key}.row")


def only_rows(docs: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """The rows of ``docs`` (which has row keys) whose key is in ``keys``, without the key."""
    kept = keys.select(place(key).alias(unused(docs, "_place")))
    return docs.join(kept, place(key) == kept[kept.columns[0]], "left_semi").drop(key)

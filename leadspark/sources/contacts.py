"""The raw contact export: declared schema, name standardisation, checked writes.

The export arrives with the outreach tool's own camelCase names.  Jobs
standardise names once (strip, lower-case, inner white space to ``_``;
camelCase is not split) so later code can rely on ``laststate``,
``companysize`` and so on.  Values are never altered, except that a NaN in a
double column is a missing value and becomes null.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.session import new_work_path
from leadspark.session import ship_package
from leadspark.sources.tables import table_path, use_utc

_S, _D = T.StringType(), T.DoubleType()

# Declared schema of the contact export, in the tool's column order.
CONTACTS_SCHEMA = T.StructType([
    T.StructField("lead_id", T.LongType()),
    T.StructField("_id", _S),
    T.StructField("exported_at", T.TimestampType()),
    *[T.StructField(name, _S) for name in (
        "lastState", "status", "emailStatus", "email", "firstName", "lastName", "phone",
        "linkedinUrl", "picture", "companyPicture", "companyLinkedinUrl", "jobTitle",
        "companyName", "companyIndustry", "companySize", "companyType")],
    T.StructField("companyFoundedOn", _D),
    *[T.StructField(name, _S) for name in (
        "companyLocation", "companyDescription", "companySpecialties", "industry",
        "location", "languages", "tagline", "summary", "skills", "icebreaker")],
])


def standardize_name(name: str) -> str:
    """Strip, lower-case, and replace each run of inner white space by ``_``."""
    return re.sub(r"\s+", "_", name.strip().lower())


def column_name_map(columns: list[str]) -> list[tuple[int, str, str, bool]]:
    """(position, original, standardized, collides) for each column name."""
    std = [standardize_name(c) for c in columns]
    return [(i + 1, c, s, std.count(s) > 1) for i, (c, s) in enumerate(zip(columns, std))]


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standardized name; fail on collisions."""
    mapping = column_name_map(df.columns)
    clashes = sorted({s for _, _, s, hit in mapping if hit})
    if clashes:
        raise ValueError(f"column names collide after standardizing: {clashes}")
    return df.toDF(*[s for _, _, s, _ in mapping])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Missing values are null: a NaN in a float column becomes null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the contact export with its declared schema."""
    use_utc(spark)
    ship_package(spark)
    return spark.read.schema(CONTACTS_SCHEMA).parquet(table_path(folder, "contacts"))


# Text the export tool writes for a missing value.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "None")


def read_contacts_csv(spark: SparkSession, path: str, schema: T.StructType = CONTACTS_SCHEMA) -> DataFrame:
    """Read a headed CSV export (quoted multi-line text allowed) with a declared schema.

    Missing-value tokens become null; the result has the same columns and
    types as the Parquet export.
    """
    use_utc(spark)
    ship_package(spark)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("mode", "PERMISSIVE").schema(text_schema).csv(path))
    cols = []
    for f in schema.fields:
        c = F.when(~F.col(f.name).isin(*NA_TOKENS), F.col(f.name))
        cols.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType))
                    .alias(f.name))
    return raw.select(*cols)


def write_csv_checked(df: DataFrame, path: str) -> DataFrame:
    """Write a headed CSV (for outreach lists) and check row count on read-back.

    Returns the file's rows, all columns as text; any text reads back as it was.
    """
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.options(**exact).csv(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in df.columns])
    empty = "\0"  # the file tells empty texts from nulls, and so must the reader
    back = df.sparkSession.read.options(**exact, multiLine=True, emptyValue=empty).schema(schema).csv(path)
    back = back.select(*[F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) for c in back.columns])
    expected = written.get["rows"]
    if back.count() != expected:
        raise RuntimeError(f"wrote {expected} rows to {path} but read back another count")
    return back


def clean_contacts(raw: DataFrame) -> DataFrame:
    """Standardized names, NaN as null; rows and text unchanged."""
    return nan_to_null(standardize_columns(raw))


def write_checked(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet, read it back, and check row count and schema.

    ``df`` is computed once: its rows are counted as they are written.

    Returns the table as read back, so later steps read the stored copy and
    not the lineage that produced it.
    """
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    expected = written.get["rows"]
    back = df.sparkSession.read.parquet(path)
    if partition_by:
        back = back.select(*df.columns)
    got = back.count()
    if got != expected:
        raise RuntimeError(f"wrote {expected} rows to {path} but read back {got}")
    want = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    have = [(f.name, f.dataType.simpleString()) for f in back.schema.fields]
    if want != have:
        raise RuntimeError(f"schema of {path} changed on write: {want} != {have}")
    return back


def ingest_contact_export(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a raw export folder, standardize it, write it to ``target``, check it."""
    return write_checked(clean_contacts(read_contacts(spark, source)), target)


def ingest_contact_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the export of ``folder`` into a new table under the shared folder."""
    return ingest_contact_export(spark, folder, new_work_path(spark, "contacts_clean"))


def standardize_column_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw export column name maps to its standardized name."""
    names = spark.read.parquet(table_path(folder, "contacts")).columns
    schema = "position int, original string, standardized string, collides boolean"
    return spark.createDataFrame(column_name_map(names), schema)

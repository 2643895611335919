"""Data-quality profiles of a table: types, missingness, value frequencies.

Profiles are computed in one scan: the table is unpivoted into
``(column_name, value)`` pairs and counted by a partially aggregated
``groupBy``, so only one row per column (or per distinct value) is ever
materialised, never a column's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def data_profile(df: DataFrame) -> DataFrame:
    """One row per data type: row count, column count, columns of that type."""
    types: dict[str, int] = {}
    for f in df.schema.fields:
        name = _type_name(f.dataType)
        types[name] = types.get(name, 0) + 1
    entries = F.array(*[F.struct(F.lit(k).alias("data_type"),
                                 F.lit(v).cast("int").alias("n_type_columns"))
                        for k, v in types.items()])
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.inline(entries), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"),
    ).select("data_type", "n_rows", "n_columns", "n_type_columns")


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"`{c}`").cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def missingness_report(df: DataFrame, quasi_constant: float = 0.98,
                       high_missing: float = 0.8, moderate_missing: float = 0.4) -> DataFrame:
    """Per column: distinct values (null counts as one), missing share, top value.

    The top value counts null as a value; ties go to the non-null value with
    the smallest text.  Flags mark constant, quasi-constant (top share at
    least ``quasi_constant`` but not constant) and missing-heavy columns.
    """
    columns = df.columns
    types = F.create_map(*[x for f in df.schema.fields
                           for x in (F.lit(f.name), F.lit(_type_name(f.dataType)))])
    counts = _long_values(df, columns).groupBy("column_name", "value").count()
    per = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_unique"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0))
        .cast("long").alias("n_missing"),
        F.sum("count").alias("n_rows"),
        F.min_by("value", F.struct(-F.col("count"), F.col("value").isNull(), F.col("value")))
        .alias("top_value"),
        F.max("count").alias("top_count"),
    )
    pct = F.col("n_missing") / F.col("n_rows")
    ratio = F.col("top_count") / F.col("n_rows")
    return per.select(
        "column_name", types[F.col("column_name")].alias("data_type"),
        "n_unique", "n_missing", pct.alias("pct_missing"), "top_value",
        ratio.alias("top_ratio"),
        (F.col("n_unique") <= 1).alias("is_constant"),
        ((ratio >= quasi_constant) & (F.col("n_unique") > 1)).alias("is_quasi_constant"),
        (pct >= high_missing).alias("high_missing"),
        ((pct >= moderate_missing) & (pct < high_missing)).alias("moderate_missing"),
    )


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Count and percentage of each non-null value of ``column``, with distinct count."""
    values = df.select(F.col(f"`{column}`").alias("value")).where(F.col("value").isNotNull())
    freq = values.groupBy("value").agg(F.count(F.lit(1)).alias("frequency"))
    total = values.select(F.count(F.lit(1))).scalar()
    distinct = freq.select(F.count(F.lit(1))).scalar()
    return freq.select("value", "frequency",
                       (F.lit(100.0) * F.col("frequency") / total).alias("percentage"),
                       distinct.alias("n_distinct"))


VALUE_FREQUENCIES_SQL = """
WITH v AS (SELECT companyIndustry AS value FROM contacts WHERE companyIndustry IS NOT NULL),
f AS (SELECT value, COUNT(*) AS frequency FROM v GROUP BY value)
SELECT value, frequency, 100.0 * frequency / (SELECT COUNT(*) FROM v) AS percentage,
       (SELECT COUNT(*) FROM f) AS n_distinct
FROM f
"""


def split_values(column, sep: str = ","):
    """Pieces of a separated list, white space around each piece removed, empties dropped."""
    pieces = F.split(column, sep)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda p: p != "")


def token_frequencies(df: DataFrame, column: str, name: str, sep: str = ",") -> DataFrame:
    """Frequency of each piece of a separated-list column, across all rows."""
    pieces = df.select(F.explode(split_values(F.col(f"`{column}`"), sep)).alias(name))
    freq = pieces.groupBy(name).agg(F.count(F.lit(1)).alias("frequency"))
    total = pieces.select(F.count(F.lit(1))).scalar()
    distinct = freq.select(F.count(F.lit(1))).scalar()
    return freq.select(name, "frequency",
                       (F.lit(100.0) * F.col("frequency") / total).alias("percentage"),
                       distinct.alias("n_distinct"))


SKILL_FREQUENCIES_SQL = r"""
WITH p AS (
  SELECT regexp_replace(piece, '^\s+|\s+$', '', 'g') AS skill
  FROM (SELECT unnest(string_split(skills, ',')) AS piece FROM contacts WHERE skills IS NOT NULL)),
q AS (SELECT skill FROM p WHERE skill <> ''),
f AS (SELECT skill, COUNT(*) AS frequency FROM q GROUP BY skill)
SELECT skill, frequency, 100.0 * frequency / (SELECT COUNT(*) FROM q) AS percentage,
       (SELECT COUNT(*) FROM f) AS n_distinct
FROM f
"""


def engagement_rate_by_category(labelled: DataFrame, column: str,
                                target: str = "engaged") -> DataFrame:
    """Rows and engagement rate per non-null value of ``column``."""
    return (labelled.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("category"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(target).cast("double"))
                 .alias("engagement_rate")))


ENGAGEMENT_RATE_BY_INDUSTRY_SQL = """
SELECT industry AS category, COUNT(*) AS n, AVG(engaged::DOUBLE) AS engagement_rate
FROM (SELECT industry, CASE WHEN lastState IN ('linkedinReplied', 'linkedinInterested') THEN 1
                            WHEN status = 'done' THEN 0 END AS engaged FROM contacts)
WHERE engaged IS NOT NULL AND industry IS NOT NULL
GROUP BY industry
"""


def prune_columns(df: DataFrame, columns: list[str], max_missing: float = 0.8) -> DataFrame:
    """Mark columns to drop: over ``max_missing`` null, or at most one distinct value."""
    counts = _long_values(df, columns).groupBy("column_name", "value").count()
    per = counts.groupBy("column_name").agg(
        F.sum("count").alias("_n"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("_miss"),
        F.count("value").alias("n_distinct"),
    )
    share = F.col("_miss") / F.col("_n")
    reason = F.when(share > max_missing, "missing").when(F.col("n_distinct") <= 1, "constant")
    return per.select("column_name", share.alias("missing_share"), "n_distinct",
                      reason.alias("reason"), reason.isNotNull().alias("dropped"))


def choose_encoding(df: DataFrame, columns: list[str], max_one_hot: int = 10) -> DataFrame:
    """One-hot for columns with fewer than ``max_one_hot`` distinct values, else target."""
    distinct = (_long_values(df, columns).where(F.col("value").isNotNull())
                .select("column_name", "value").distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    # Columns that are null everywhere have no row yet; they have 0 values.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(distinct, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
    return out.select("column_name", "n_distinct",
                      F.when(F.col("n_distinct") < max_one_hot, "one_hot")
                      .otherwise("target").alias("encoding"))


def check_feature_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: nulls (NaN included), infinities, distinct finite values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"`{c}`").cast("double").alias("x")) for c in columns])
    long = df.select(F.inline(pairs))
    bad = F.col("x").isNull() | F.isnan("x")
    inf = F.col("x").isin(float("inf"), float("-inf"))
    finite = F.when(~bad & ~inf, F.col("x"))
    per = long.groupBy("column_name", finite.alias("v")).agg(
        F.count_if(bad).alias("_null"), F.count_if(inf).alias("_inf"))
    out = per.groupBy("column_name").agg(
        F.sum("_null").alias("n_null"), F.sum("_inf").alias("n_infinite"),
        F.count("v").alias("n_distinct"))
    return out.select("column_name", "n_null", "n_infinite", "n_distinct",
                      (F.col("n_distinct") <= 1).alias("constant"),
                      ((F.col("n_null") == 0) & (F.col("n_infinite") == 0)).alias("ok"))


def checked_matrix(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fail on nulls or infinities; return the report and the matrix without constant columns."""
    checked = check_feature_matrix(df, columns)
    rows = checked.collect()  # one row per column
    failing = sorted(r["column_name"] for r in rows if not r["ok"])
    if failing:
        raise ValueError(f"feature matrix has nulls or infinities in {failing}")
    report = df.sparkSession.createDataFrame(rows, checked.schema)
    return report, df.drop(*[r["column_name"] for r in rows if r["constant"]])

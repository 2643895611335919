"""Jobs over the contact export: ingest, labels, profiles, splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import erase, labels, profile, split
from leadspark.operators.anonymize import pseudonym, remove_values
from leadspark.operators.contact_state import current_state, merge_export, state_history
from leadspark.session import lasting_path, new_work_path
from leadspark.sources.contacts import clean_contacts, read_contacts, write_checked
from leadspark.sources.tables import read_table

# Personal-data columns of the export, and its id/state columns: never model inputs.
PERSONAL_COLUMNS = ("email", "firstname", "lastname", "phone", "linkedinurl", "picture",
                    "companypicture", "companylinkedinurl")
ID_STATE_COLUMNS = ("_id", "emailstatus", "laststate", "status")


def contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The export with standardized names and NaN as null."""
    return clean_contacts(read_contacts(spark, folder))


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts with a decided outcome and their engagement label."""
    return labels.label_engagement(contacts(spark, folder))


def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after labelling, class counts, positive rate and ratio."""
    return labels.label_summary(contacts(spark, folder))


def drop_personal_data(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop personal and id/state columns that are present; return the names dropped."""
    dropped = [c for c in PERSONAL_COLUMNS + ID_STATE_COLUMNS if c in df.columns]
    return df.drop(*dropped), dropped


def drop_personal_data_job(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """The export without personal-data and id/state columns, for modelling.

    The names of the dropped columns are written to ``report``, by default a
    new table under the shared folder.
    """
    kept, dropped = drop_personal_data(contacts(spark, folder))
    (spark.createDataFrame([(c,) for c in dropped], "column_name string").coalesce(1)
     .write.parquet(report or new_work_path(spark, "dropped_columns")))
    return kept


# Free texts in which people may be named, and the columns that tell how.
FREE_TEXTS = ("tagline", "summary", "icebreaker")
NAMING_COLUMNS = ("firstname", "lastname", "email", "phone", "linkedinurl")


def anonymize(export: DataFrame, secret: str) -> DataFrame:
    """Contact rows fit for long-term storage: no personal data, also not within free texts.

    ``person`` stands for the contact's id: the same in every export that is
    anonymised with the same secret.  All other columns stay as they are.
    """
    columns = []
    for c in export.columns:
        if c == "_id":
            columns.append(pseudonym("_id", secret).alias("person"))
        elif c in FREE_TEXTS:
            columns.append(remove_values(c, NAMING_COLUMNS).alias(c))
        elif c not in PERSONAL_COLUMNS:
            columns.append(F.col(c))
    return export.select(*columns)


def anonymize_contact_export(spark: SparkSession, folder: str, secret: str, target: str | None = None) -> DataFrame:
    """Write the anonymised export to ``target``, by default a new table under the shared folder."""
    return write_checked(anonymize(contacts(spark, folder), secret), target or new_work_path(spark, "contacts_anonymous"))


def latest_contact_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export, as an upsert, into its lasting state table under the shared folder."""
    raw = read_contacts(spark, folder)
    return merge_export(spark, lasting_path(spark, "contact_state", folder), raw)


def latest_contact_state_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The same current-state table computed in one aggregation, without storage."""
    return current_state(read_contacts(spark, folder))


def lead_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each contact's campaign states across exports, and the export that closed its outcome."""
    return state_history(read_contacts(spark, folder))


def data_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and columns per data type of the export."""
    return profile.data_profile(read_contacts(spark, folder))


def missingness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column missing share, distinct values, top value and quality flags."""
    return profile.missingness_report(read_contacts(spark, folder))


def value_frequencies(spark: SparkSession, folder: str, column: str = "companyIndustry") -> DataFrame:
    """Count and share of each value of one export column."""
    return profile.value_frequencies(read_contacts(spark, folder), column)


def skill_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each skill across all contacts."""
    return profile.token_frequencies(read_contacts(spark, folder), "skills", "skill")


def engagement_rate_by_category(spark: SparkSession, folder: str,
                                column: str = "industry") -> DataFrame:
    """Labelled contacts and engagement rate per value of a column."""
    lab = labels.label_engagement(contacts(spark, folder), ["lead_id", column])
    return profile.engagement_rate_by_category(lab, column)


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekly export: response precision, lift, target ratio and decision."""
    return labels.campaign_performance(labelled(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 train/test split that keeps each class's share."""
    lab = labelled(spark, folder).select("lead_id", "engaged")
    return split.stratified_split(lab)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded assignment to five class-balanced folds."""
    lab = labelled(spark, folder).select("lead_id", "engaged")
    return split.stratified_folds(lab)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts and balanced weights of the training rows."""
    train = stratified_split(spark, folder).where(F.col("split") == "train")
    return split.class_weights(train)


def baseline_sample(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The seeded sample of training leads, stored as the baseline table."""
    train = stratified_split(spark, folder).where(F.col("split") == "train")
    sample = split.hash_sample(train.select("lead_id", "engaged"), n)
    return write_checked(sample, new_work_path(spark, "baseline_sample"))


def baseline_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Majority-class and prior-rate random predictions for the test rows."""
    return split.baseline_classifier(stratified_split(spark, folder))


LABELLED_SQL = labels.LABEL_ENGAGEMENT_SQL
SPLIT_SQL = split.split_sql(LABELLED_SQL)
FOLDS_SQL = split.folds_sql(LABELLED_SQL)
CLASS_WEIGHTS_SQL = split.class_weights_sql(SPLIT_SQL)
BASELINE_SAMPLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY substr(md5('42:' || lead_id::VARCHAR), 1, 16), lead_id)
            AS INTEGER) AS rank, lead_id, engaged
FROM ({SPLIT_SQL}) WHERE split = 'train'
ORDER BY substr(md5('42:' || lead_id::VARCHAR), 1, 16), lead_id LIMIT 100
"""
DROP_PERSONAL_DATA_SQL = """
SELECT lead_id, exported_at, jobTitle AS jobtitle, companyName AS companyname,
       companyIndustry AS companyindustry, companySize AS companysize,
       companyType AS companytype,
       CASE WHEN isnan(companyFoundedOn) THEN NULL ELSE companyFoundedOn END AS companyfoundedon,
       companyLocation AS companylocation, companyDescription AS companydescription,
       companySpecialties AS companyspecialties, industry, location, languages, tagline,
       summary, skills, icebreaker
FROM contacts
"""

STANDARDIZE_COLUMN_NAMES_SQL = r"""
WITH c AS (SELECT ordinal_position::INTEGER AS position, column_name AS original,
                  regexp_replace(lower(trim(column_name)), '\s+', '_', 'g') AS standardized
           FROM information_schema.columns WHERE table_name = 'contacts')
SELECT position, original, standardized, COUNT(*) OVER (PARTITION BY standardized) > 1 AS collides
FROM c
"""

DATA_PROFILE_SQL = """
WITH t AS (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                                 WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                                 WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                                 ELSE lower(data_type) END AS data_type
           FROM information_schema.columns WHERE table_name = 'contacts')
SELECT data_type, (SELECT COUNT(*) FROM contacts) AS n_rows, (SELECT COUNT(*) FROM t)::INTEGER AS n_columns,
       COUNT(*)::INTEGER AS n_type_columns
FROM t GROUP BY data_type
"""

_BASELINE_HEX = "md5('baseline:' || lead_id::VARCHAR)"
BASELINE_CLASSIFIER_SQL = f"""
WITH sp AS ({SPLIT_SQL}),
st AS (SELECT COUNT(*) FILTER (WHERE engaged = 1) AS pos, COUNT(*) AS n FROM sp WHERE split = 'train'),
d AS (SELECT lead_id,
             ('0x' || substr({_BASELINE_HEX}, 1, 8))::UBIGINT::DOUBLE / 4294967296.0
             + ('0x' || substr({_BASELINE_HEX}, 9, 8))::UBIGINT::DOUBLE / 18446744073709551616.0 AS u
      FROM sp WHERE split = 'test')
SELECT lead_id,
       CAST(CASE WHEN (SELECT pos FROM st) * 2 >= (SELECT n FROM st) THEN 1 ELSE 0 END AS INTEGER)
         AS majority_prediction,
       (SELECT CASE WHEN n > 0 THEN pos / n END FROM st) AS prior,
       CAST(u < (SELECT CASE WHEN n > 0 THEN pos / n END FROM st) AS INTEGER) AS random_prediction
FROM d
"""


def erase_people(spark: SparkSession, folder: str, people: DataFrame) -> DataFrame:
    """Write a new data folder without anything about ``people`` (``_id``); rows removed and changed per table."""
    tables = {name: read_table(spark, folder, name) for name in erase.ERASED_TABLES}
    return erase.erase_people(spark, tables, people.select("_id").distinct(), new_work_path(spark, "erased"))

"""Feature jobs and the fitted feature matrix used for training and scoring.

``FeatureBuilder.fit`` learns, on training rows only, the numeric medians,
one-hot categories and target encodings; ``FittedFeatures.transform`` turns
any prepared lead rows (training, batch or stream) into the fixed-order
numeric matrix.  Fitted state is small and saved as JSON plus one Parquet
lookup table, so a saved model scores exactly the same later.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.functions import features as fx
from leadspark.operators import profile
from leadspark.operators.correlation import correlated_pairs, rank_correlated_pairs
from leadspark.operators.encode import (Medians, OneHot, Scaler, TargetEncoder,
                                        fill_categories)
from leadspark.plans.contacts import contacts, stratified_split
from leadspark.plans.prepare import training_rows
from leadspark.session import new_work_path

NUMERIC = ("llm_quality", "llm_engagement", "llm_decision_maker", "llm_company_fit",
           "companyfoundedon")
ONE_HOT = ("llm_seniority", "llm_geography", "llm_business_type", "companysize", "companytype")
TARGET_ENCODED = ("llm_industry", "industry", "companyindustry", "languages", "location",
                  "companylocation")
CATEGORICAL = ONE_HOT + TARGET_ENCODED


def text_features(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, size and job-role flags from summary, skills and job title."""
    return contacts(spark, folder).select("lead_id", *fx.text_feature_columns())


def company_features(spark: SparkSession, folder: str) -> DataFrame:
    """Company size rank, age, maturity band and industry group flags."""
    return contacts(spark, folder).select("lead_id", *fx.company_feature_columns())


def location_features(spark: SparkSession, folder: str) -> DataFrame:
    """Major-hub, country and same-location flags."""
    return contacts(spark, folder).select("lead_id", *fx.location_feature_columns())


def interaction_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Four combined industry, size, age, hub and founder flags."""
    return contacts(spark, folder).select("lead_id", *fx.interaction_feature_columns())


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared training rows with their train/test split."""
    return training_rows(spark, folder).join(
        stratified_split(spark, folder).select("lead_id", "split"), "lead_id")


def filled(rows: DataFrame, medians: Medians) -> DataFrame:
    return rows.select("lead_id", *medians.columns(), *fill_categories(list(CATEGORICAL)))


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Training medians for numeric gaps and UNKNOWN for categorical gaps."""
    rows = split_rows(spark, folder)
    medians = Medians.fit(rows.where(F.col("split") == "train"), list(NUMERIC))
    return filled(rows, medians)


def _filled_with_split(spark, folder):
    rows = split_rows(spark, folder).persist()
    medians = Medians.fit(rows.where(F.col("split") == "train"), list(NUMERIC))
    out = rows.select("lead_id", "engaged", "split", *medians.columns(),
                      *fill_categories(list(CATEGORICAL)))
    return out


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Dummy values of low-cardinality categories learned on training rows."""
    rows = _filled_with_split(spark, folder)
    enc = OneHot.fit(rows.where(F.col("split") == "train"), list(ONE_HOT))
    return enc.long_form(rows)


def target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed engagement rate per category learned on training rows."""
    rows = _filled_with_split(spark, folder)
    enc = TargetEncoder.fit(rows.where(F.col("split") == "train"), list(TARGET_ENCODED))
    return enc.long_form(rows)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric features scaled by training mean and population deviation."""
    rows = _filled_with_split(spark, folder)
    scaler = Scaler.fit(rows.where(F.col("split") == "train"), list(NUMERIC))
    scaled = rows.select("lead_id", *scaler.columns())
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("scaled"))
                      for c in NUMERIC])
    return scaled.select("lead_id", F.inline(pairs))


def check_feature_matrix(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Null, infinity and constant checks of the numeric features.

    Fails on nulls or infinities.  The matrix without constant features is
    written to ``target``, by default a new table under the shared folder.
    """
    filled = fill_missing_values(spark, folder)
    report, matrix = profile.checked_matrix(filled, list(NUMERIC))
    matrix.write.parquet(target or new_work_path(spark, "feature_matrix"))
    return report


CORRELATION_COLUMNS = NUMERIC + ("has_summary", "has_skills", "has_jobtitle", "summary_length",
                                 "jobtitle_length", "skills_count")


def _numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(spark, folder).select("lead_id", *NUMERIC, *fx.text_feature_columns()[:6])


def correlated_feature_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric feature pairs with |r| >= 0.9 and the member to drop."""
    return correlated_pairs(_numeric_features(spark, folder), list(CORRELATION_COLUMNS))


def rank_correlated_features(spark: SparkSession, folder: str, threshold: float = 0.9,
                             protected: tuple[str, ...] = ("summary_length", "skills_count")) -> DataFrame:
    """Rank correlations of all pairs of numeric features, and which to drop while keeping protected ones."""
    return rank_correlated_pairs(_numeric_features(spark, folder), list(CORRELATION_COLUMNS), threshold, protected)


# ----------------------------------------------------------------------------
# The feature matrix


@dataclass
class FittedFeatures:
    medians: Medians
    one_hot: OneHot
    target: TargetEncoder
    columns: list[str]

    def transform(self, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Fixed-order numeric matrix: ``lead_id``, ``keep`` columns, then features."""
        base = rows.select("lead_id", *keep, *self.medians.columns(),
                           *fill_categories(list(CATEGORICAL)), *fx.text_feature_columns())
        enc = self.target.add_columns(base)
        feats = {c: F.col(c).cast("double") for c in NUMERIC}
        feats.update({c: F.col(f"`{c}`").cast("double") for c in fx.TEXT_FEATURES})
        feats.update({c: F.coalesce(F.col(f"te_{c}"), F.lit(self.target.prior)).cast("double")
                      for c in TARGET_ENCODED})
        dummies = dict(zip(self.one_hot.dummy_names(), self.one_hot.columns()))
        out = [F.col("lead_id"), *[F.col(k) for k in keep]]
        for c in self.columns:
            if c in dummies:
                out.append(dummies[c].cast("double").alias(c))
            elif c in feats:
                out.append(feats[c].alias(c))
            else:
                out.append(F.lit(0.0).alias(c))  # aligned: absent features are 0
        return enc.select(*out)

    def save(self, path: str, spark: SparkSession) -> None:
        meta = {"medians": self.medians.values, "categories": self.one_hot.categories,
                "prior": self.target.prior, "target_columns": self.target.columns_,
                "columns": self.columns}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(os.path.join(path, "meta"))
        self.target.stats.write.mode("overwrite").parquet(os.path.join(path, "target_stats"))

    @staticmethod
    def load(path: str, spark: SparkSession) -> "FittedFeatures":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        stats = spark.read.parquet(os.path.join(path, "target_stats"))
        return FittedFeatures(Medians(meta["medians"]), OneHot(meta["categories"]),
                              TargetEncoder(meta["prior"], stats, meta["target_columns"]),
                              meta["columns"])


def fit_features(train: DataFrame, label: str = "engaged") -> FittedFeatures:
    medians = Medians.fit(train, list(NUMERIC))
    base = train.select(label, *medians.columns(), *fill_categories(list(CATEGORICAL)))
    one_hot = OneHot.fit(base, list(ONE_HOT))
    target = TargetEncoder.fit(base, list(TARGET_ENCODED), label)
    target.stats = target.stats.persist()
    columns = list(NUMERIC) + list(TARGET_ENCODED) + list(fx.TEXT_FEATURES) + one_hot.dummy_names()
    return FittedFeatures(medians, one_hot, target, columns)


def build_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric matrix of all labelled leads, encoders fitted on training rows."""
    # Fitting reads the prepared rows several times (medians, categories,
    # encodings); keep them instead of re-parsing replies for each pass.
    rows = split_rows(spark, folder).persist()
    fitted = fit_features(rows.where(F.col("split") == "train"))
    return fitted.transform(rows, keep=("engaged", "split"))


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each contact's profile is: language presence and count, and the
    share of summary, skills, job title and languages that are present."""
    return contacts(spark, folder).select("lead_id", *fx.completeness_columns())

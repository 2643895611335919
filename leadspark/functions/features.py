"""Row-level lead features as column expressions (JVM-side, codegen friendly).

All functions read standardized column names (``jobtitle``, ``companysize``,
``companyfoundedon`` ...).  Null inputs give 0 for flags and sizes, and
null for values that cannot be derived.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job-title texts for each role flag, matched anywhere ignoring case (so
# "Director" also contains "CTO").
ROLE_PATTERNS = {
    "is_founder": ("Founder", "CEO", "CTO", "Co-founder"),
    "is_director": ("Director", "VP", "Vice President"),
    "is_manager": ("Manager", "Lead", "Head of"),
    "is_sales": ("Sales", "Business Development"),
    "is_marketing": ("Marketing", "Growth", "CMO"),
    "is_tech_role": ("Engineer", "Developer", "Architect", "CTO"),
}
# Company size bands and their rank; other bands have no rank.
SIZE_RANKS = {"2-10": 1, "11-50": 2, "51-200": 3, "201-500": 4, "501-1000": 5,
              "1001-5000": 6, "5001-10000": 7}
# Industry groups.
TECH_INDUSTRIES = ("Computer Software", "Information Technology & Services", "Internet")
CONSULTING_INDUSTRIES = ("Management Consulting", "Business Consulting")
# Company locations counted as major hubs.
MAJOR_HUBS = ("Paris, FR", "New York, US", "San Francisco, US", "London, GB", "Amsterdam, NL")
REFERENCE_YEAR = 2025


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def presence(col: str) -> Column:
    """1 when the text is present (an empty string counts), else 0."""
    return F.col(col).isNotNull().cast("int")


def text_length(col: str) -> Column:
    return F.coalesce(F.length(col), F.lit(0)).cast("int")


def list_size(col: str, sep: str = ",") -> Column:
    """Pieces of a separated list, empty pieces included; null gives 0."""
    return F.coalesce(F.size(F.split(F.col(col), sep, -1)), F.lit(0)).cast("int")


def contains_any(col: str, needles) -> Column:
    low = F.lower(F.col(col))
    cond = None
    for n in needles:
        hit = low.contains(n.lower())
        cond = hit if cond is None else (cond | hit)
    return _flag(cond)


def text_feature_columns(summary="summary", skills="skills", title="jobtitle") -> list[Column]:
    cols = [presence(summary).alias("has_summary"), presence(skills).alias("has_skills"),
            presence(title).alias("has_jobtitle"), text_length(summary).alias("summary_length"),
            text_length(title).alias("jobtitle_length"), list_size(skills).alias("skills_count")]
    cols += [contains_any(title, pats).alias(name) for name, pats in ROLE_PATTERNS.items()]
    return cols


TEXT_FEATURES = ("has_summary", "has_skills", "has_jobtitle", "summary_length", "jobtitle_length",
                 "skills_count", *ROLE_PATTERNS)


def size_ordinal(col: str = "companysize") -> Column:
    mapping = F.create_map(*[x for k, v in SIZE_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, F.col(col)).cast("int")


def company_age(col: str = "companyfoundedon", as_of: int = REFERENCE_YEAR) -> Column:
    return (F.lit(float(as_of)) - F.col(col)).cast("double")


def maturity(age: Column) -> Column:
    return (F.when(age.isNull(), "UNKNOWN").when(age <= 3, "startup").when(age <= 10, "growth")
            .when(age <= 20, "mature").otherwise("established"))


def company_feature_columns(size="companysize", founded="companyfoundedon",
                            industry="industry") -> list[Column]:
    age = company_age(founded)
    return [size_ordinal(size).alias("companysize_ordinal"), age.alias("company_age"),
            maturity(age).alias("company_maturity"),
            _flag(F.col(industry).isin(*TECH_INDUSTRIES)).alias("is_tech"),
            _flag(F.col(industry).isin(*CONSULTING_INDUSTRIES)).alias("is_consulting")]


def country(col: str = "companylocation") -> Column:
    """Two capital letters after a final ', ' at the very end, else null."""
    return F.nullif(F.regexp_extract(F.col(col), r", ([A-Z]{2})\z", 1), F.lit(""))


def location_feature_columns(company_loc="companylocation", loc="location") -> list[Column]:
    c = country(company_loc)
    return [_flag(F.col(company_loc).isin(*MAJOR_HUBS)).alias("is_major_hub"),
            c.alias("company_country"), _flag(c == "FR").alias("is_france"),
            _flag(c == "US").alias("is_us"),
            _flag(F.col(loc) == F.col(company_loc)).alias("same_location")]


def interaction_columns(is_tech: Column, size_rank: Column, age: Column, hub: Column,
                        founder: Column) -> list[Column]:
    return [_flag((is_tech == 1) & (size_rank >= 5)).alias("tech_large"),
            _flag((is_tech == 1) & (age < 5)).alias("tech_young"),
            _flag((hub == 1) & (size_rank >= 6)).alias("hub_large"),
            _flag((founder == 1) & (age < 5)).alias("founder_young")]


def interaction_feature_columns() -> list[Column]:
    return interaction_columns(
        _flag(F.col("industry").isin(*TECH_INDUSTRIES)), size_ordinal(), company_age(),
        _flag(F.col("companylocation").isin(*MAJOR_HUBS)),
        contains_any("jobtitle", ROLE_PATTERNS["is_founder"]))


def _sql_any(column: str, needles) -> str:
    return " OR ".join(f"contains(lower({column}), '{n.lower()}')" for n in needles)


def _sql_flag(cond: str) -> str:
    return f"CAST(coalesce({cond}, false) AS INTEGER)"


def _sql_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


_SIZE_CASE = "CASE companySize " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in SIZE_RANKS.items()) + " END"
_FOUNDED = "CASE WHEN isnan(companyFoundedOn) THEN NULL ELSE companyFoundedOn END"

TEXT_FEATURES_SQL = f"""
SELECT lead_id,
       CAST(summary IS NOT NULL AS INTEGER) AS has_summary,
       CAST(skills IS NOT NULL AS INTEGER) AS has_skills,
       CAST(jobTitle IS NOT NULL AS INTEGER) AS has_jobtitle,
       CAST(coalesce(length(summary), 0) AS INTEGER) AS summary_length,
       CAST(coalesce(length(jobTitle), 0) AS INTEGER) AS jobtitle_length,
       CAST(coalesce(len(string_split(skills, ',')), 0) AS INTEGER) AS skills_count,
       {", ".join(_sql_flag(_sql_any("jobTitle", pats)) + " AS " + name
                  for name, pats in ROLE_PATTERNS.items())}
FROM contacts
"""

COMPANY_FEATURES_SQL = f"""
SELECT lead_id, CAST({_SIZE_CASE} AS INTEGER) AS companysize_ordinal,
       {REFERENCE_YEAR}.0 - {_FOUNDED} AS company_age,
       CASE WHEN {_FOUNDED} IS NULL THEN 'UNKNOWN'
            WHEN {REFERENCE_YEAR}.0 - {_FOUNDED} <= 3 THEN 'startup'
            WHEN {REFERENCE_YEAR}.0 - {_FOUNDED} <= 10 THEN 'growth'
            WHEN {REFERENCE_YEAR}.0 - {_FOUNDED} <= 20 THEN 'mature'
            ELSE 'established' END AS company_maturity,
       {_sql_flag(f"industry IN ({_sql_list(TECH_INDUSTRIES)})")} AS is_tech,
       {_sql_flag(f"industry IN ({_sql_list(CONSULTING_INDUSTRIES)})")} AS is_consulting
FROM contacts
"""

_COUNTRY = "NULLIF(regexp_extract(companyLocation, ', ([A-Z]{2})$', 1), '')"

LOCATION_FEATURES_SQL = f"""
SELECT lead_id, {_sql_flag(f"companyLocation IN ({_sql_list(MAJOR_HUBS)})")} AS is_major_hub,
       {_COUNTRY} AS company_country,
       {_sql_flag(f"{_COUNTRY} = 'FR'")} AS is_france, {_sql_flag(f"{_COUNTRY} = 'US'")} AS is_us,
       {_sql_flag("location = companyLocation")} AS same_location
FROM contacts
"""

INTERACTION_FLAGS_SQL = f"""
WITH f AS (
  SELECT lead_id, {_sql_flag(f"industry IN ({_sql_list(TECH_INDUSTRIES)})")} AS is_tech,
         {_SIZE_CASE} AS size_rank, {REFERENCE_YEAR}.0 - {_FOUNDED} AS age,
         {_sql_flag(f"companyLocation IN ({_sql_list(MAJOR_HUBS)})")} AS hub,
         {_sql_flag(_sql_any("jobTitle", ROLE_PATTERNS["is_founder"]))} AS founder
  FROM contacts)
SELECT lead_id, {_sql_flag("is_tech = 1 AND size_rank >= 5")} AS tech_large,
       {_sql_flag("is_tech = 1 AND age < 5")} AS tech_young,
       {_sql_flag("hub = 1 AND size_rank >= 6")} AS hub_large,
       {_sql_flag("founder = 1 AND age < 5")} AS founder_young
FROM f
"""


def completeness_columns(summary="summary", skills="skills", title="jobtitle",
                         languages="languages") -> list[Column]:
    """Presence of the four profile texts, their mean, and the number of listed languages."""
    flags = [presence(c) for c in (summary, skills, title, languages)]
    total = flags[0] + flags[1] + flags[2] + flags[3]
    return [presence(languages).alias("has_languages"), list_size(languages).alias("languages_count"),
            (total / F.lit(4.0)).alias("profile_completeness")]


PROFILE_COMPLETENESS_SQL = """
SELECT lead_id, CAST(languages IS NOT NULL AS INTEGER) AS has_languages,
       CAST(coalesce(len(string_split(languages, ',')), 0) AS INTEGER) AS languages_count,
       (CAST(summary IS NOT NULL AS INTEGER) + CAST(skills IS NOT NULL AS INTEGER)
        + CAST(jobTitle IS NOT NULL AS INTEGER) + CAST(languages IS NOT NULL AS INTEGER)) / 4.0
         AS profile_completeness
FROM contacts
"""

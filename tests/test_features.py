from leadspark.functions import features as fx


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_text_features_edge_cases(spark):
    df = _rows(spark, [(1, None, "", "Director of Sales"), (2, "x" * 3, "a,,b,", None),
                       (3, "", " Java , Go ,", "\tco-founder & ceo ")],
               "lead_id long, summary string, skills string, jobtitle string")
    out = {r["lead_id"]: r for r in df.select("lead_id", *fx.text_feature_columns()).collect()}
    assert out[1]["has_summary"] == 0 and out[1]["has_skills"] == 1
    assert out[1]["skills_count"] == 1  # '' is one piece
    assert out[2]["skills_count"] == 4  # 'a,,b,' keeps empty pieces
    assert out[2]["summary_length"] == 3 and out[2]["jobtitle_length"] == 0
    # "Director" contains "CTO": a director is flagged founder and tech role too.
    assert out[1]["is_director"] == 1 and out[1]["is_founder"] == 1 and out[1]["is_tech_role"] == 1
    assert out[1]["is_sales"] == 1
    assert out[3]["is_founder"] == 1 and out[3]["has_summary"] == 1


def test_company_and_location_features(spark):
    df = _rows(spark, [(1, "51-200", 2023.0, "Internet", "Paris, FR", "Paris, FR"),
                       (2, "51 - 200", None, "internet", "Remote", "Lyon, FR"),
                       (3, "1-10", 1990.0, None, None, "London, GB"),
                       (4, "5001-10000", 2018.0, "Internet", "Lyon, FR", "New York, US")],
               "lead_id long, companysize string, companyfoundedon double, industry string, "
               "location string, companylocation string")
    comp = {r["lead_id"]: r for r in df.select("lead_id", *fx.company_feature_columns()).collect()}
    assert comp[1]["companysize_ordinal"] == 3 and comp[1]["company_maturity"] == "startup"
    assert comp[2]["companysize_ordinal"] is None and comp[2]["company_maturity"] == "UNKNOWN"
    assert comp[2]["is_tech"] == 0 and comp[1]["is_tech"] == 1
    assert comp[3]["companysize_ordinal"] is None and comp[3]["company_maturity"] == "established"
    loc = {r["lead_id"]: r for r in df.select("lead_id", *fx.location_feature_columns()).collect()}
    assert loc[1]["is_major_hub"] == 1 and loc[1]["same_location"] == 1 and loc[1]["is_france"] == 1
    assert loc[2]["company_country"] == "FR" and loc[2]["same_location"] == 0
    assert loc[3]["same_location"] == 0
    inter = df.withColumn("jobtitle", df.companysize).select("lead_id", *fx.interaction_feature_columns())
    got = {r["lead_id"]: r for r in inter.collect()}
    assert got[4]["tech_large"] == 1 and got[4]["tech_young"] == 0 and got[4]["hub_large"] == 1
    assert got[1]["tech_young"] == 1 and got[2]["tech_young"] == 0

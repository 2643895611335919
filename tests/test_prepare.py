from leadspark.operators.enrich import NO_PROFILE, build_profile_text
from leadspark.plans.prepare import build_profile_text as profile_job
from leadspark.plans.prepare import scoring_rows, validate_leads


def test_validation_rules_and_order(spark):
    rows = [
        (1, "50", "2", "0.5", "1", "s", "a,b", "CEO"),
        (2, "150", "3", "1.5", "-0.1", "x" * 10_001, None, "t" * 501),
        (3, "high", "1.5", "abc", None, None, None, None),
        (4, None, None, None, None, None, "k" * 5_001, None),
    ]
    df = spark.createDataFrame(rows, "lead_id long, llm_quality string, llm_company_fit string, "
                                     "llm_engagement string, llm_decision_maker string, "
                                     "summary string, skills string, jobtitle string")
    got = {r["lead_id"]: (r["valid"], list(r["errors"])) for r in validate_leads(df).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["llm_quality", "llm_company_fit", "llm_engagement",
                              "llm_decision_maker", "summary", "jobtitle"])
    assert got[3] == (False, ["llm_quality", "llm_company_fit", "llm_engagement"])
    assert got[4] == (False, ["skills"])


def test_profile_text(spark):
    df = spark.createDataFrame(
        [(1, "Ana", "CTO", " ", "y" * 600), (2, "Li", None, "Lyon,\n FR", None), (3, "Al", "", None, " ")],
        "lead_id long, firstName string, jobTitle string, location string, summary string")
    out = {r["lead_id"]: r["profile_text"] for r in build_profile_text(df).collect()}
    assert out == {1: "jobTitle: CTO\nsummary: " + "y" * 500, 2: "location: Lyon, FR", 3: NO_PROFILE}
    other = spark.createDataFrame([(1, "x")], "lead_id long, other string")
    assert build_profile_text(other).first()["profile_text"] == NO_PROFILE


def test_profile_text_keeps_long_lists_whole(spark):
    skills, offers = ", ".join(f"skill {i}" for i in range(900)), ", ".join(f"service {i}" for i in range(90))
    df = spark.createDataFrame([(1, skills, offers)], "lead_id long, skills string, companySpecialties string")
    assert build_profile_text(df).first()["profile_text"] == f"skills: {skills}\ncompanySpecialties: {offers}"


def test_every_contact_gets_a_profile_and_a_score_input(spark, small):
    contacts = spark.read.parquet(f"{small}/contacts.parquet").select("lead_id")
    for rows in (profile_job(spark, small), scoring_rows(spark, small)):
        assert rows.count() == contacts.count() and contacts.join(rows, "lead_id", "left_anti").count() == 0

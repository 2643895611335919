"""Alert episodes: joined windows, and a stored log that grows without repeats."""

import datetime as dt

from leadspark.operators.alerts import rule_windows, update_alert_log
from leadspark.operators.monitor import engagement_rate_days

MONDAY = dt.datetime(2025, 3, 3)


def at(minutes):
    return MONDAY + dt.timedelta(minutes=minutes)


def windows(spark, rule, starts, quiet=()):
    rows = [(rule, at(m), True) for m in starts] + [(rule, at(m), False) for m in quiet]
    return spark.createDataFrame(rows, "rule string, started_at timestamp, alert boolean")


def log(found):
    return sorted((r.alert, r.severity, r.started_at, r.ended_at, r.windows) for r in found.collect())


def test_touching_windows_are_one_episode_and_a_rerun_extends_it(spark, tmp_path):
    path = str(tmp_path / "alerts")
    first = windows(spark, "api_down", [0, 5, 15], quiet=[10])
    want = [("api_down", "critical", at(0), at(10), 2), ("api_down", "critical", at(15), at(20), 1)]
    assert log(update_alert_log(spark, path, first)) == want
    assert log(update_alert_log(spark, path, first)) == want  # the same log again
    longer = windows(spark, "api_down", [0, 5, 15, 20, 25], quiet=[10, 30]).unionAll(windows(spark, "high_error_rate", [20]))
    want = [want[0], ("api_down", "critical", at(15), at(30), 3), ("high_error_rate", "high", at(20), at(30), 1)]
    assert log(update_alert_log(spark, path, longer)) == want
    # Only the newest part of the log: what came before stays, and the episode goes on.
    assert log(update_alert_log(spark, path, windows(spark, "api_down", [25, 30]))) == [
        want[0], ("api_down", "critical", at(15), at(35), 4), want[2]]
    # Late lines can show that a window was fine after all.
    assert log(update_alert_log(spark, path, windows(spark, "api_down", [30], quiet=[25]))) == [
        want[0], ("api_down", "critical", at(15), at(25), 2), ("api_down", "critical", at(30), at(35), 1), want[2]]
    assert len(list((tmp_path / "alerts").glob("version=*"))) == 4  # none for the unchanged log


def test_rules_on_made_up_logs(spark):
    calls = [(at(1), "/health", s, 1.0) for s in (500, 503, None, 200)] + [(at(6), "/health", 500, 1.0)] * 2
    calls += [(at(21), "/score", 200, ms) for ms in [40.0] * 18 + [51.0, 300.0]]
    requests = spark.createDataFrame(calls, "ts timestamp, endpoint string, status_code int, response_ms double")
    entries = spark.createDataFrame([(at(1440 * d), label) for d in (0, 1) for label in ["engaged"] * d + ["not_engaged"] * 9],
                                    "ts timestamp, label string")
    weeks = spark.createDataFrame([(MONDAY.date(), True)], "week_start date, dataset_drift boolean")
    found = rule_windows(requests, entries, weeks).where("alert").collect()
    assert sorted((r.rule, r.started_at) for r in found) == [
        ("api_down", at(0)), ("data_drift", at(0)), ("high_error_rate", at(0)), ("low_engagement", at(0)), ("slow_responses", at(20))]
    assert engagement_rate_days(entries).where("NOT alert").count() == 1  # one in ten is enough


def test_no_alerts_before_and_after(spark, tmp_path):
    path = str(tmp_path / "alerts")
    assert log(update_alert_log(spark, path, windows(spark, "api_down", []))) == []
    assert len(log(update_alert_log(spark, path, windows(spark, "api_down", [0])))) == 1
    assert log(update_alert_log(spark, path, windows(spark, "api_down", [], quiet=[0]))) == []
    assert log(update_alert_log(spark, path, windows(spark, "api_down", []))) == []

"""The alert log of the scoring service and its model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators.alerts import rule_windows, update_alert_log
from leadspark.plans.drift import weekly_drift
from leadspark.plans.logs import predictions, requests
from leadspark.session import lasting_path


def monitoring_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the lasting alert log up to date with both service logs; one row per episode."""
    entries = predictions(spark, folder)
    windows = rule_windows(requests(spark, folder), entries, weekly_drift(entries))
    return update_alert_log(spark, lasting_path(spark, "alerts", folder), windows)

"""Jobs over the prediction and request logs: parsing, archiving and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import monitor
from leadspark.session import lasting_path
from leadspark.sources.archive import (REQUEST_ARCHIVE_COLUMNS, append_new, archive_rows,
                                      read_archive, request_archive_rows)
from leadspark.sources.logs import parse_prediction_lines, parse_request_lines
from leadspark.sources.tables import read_table


def predictions(spark: SparkSession, folder: str, keep_raw: bool = False) -> DataFrame:
    return parse_prediction_lines(read_table(spark, folder, "prediction_lines"), keep_raw)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return parse_request_lines(read_table(spark, folder, "request_lines"))


def parse_prediction_log(spark, folder):
    """Typed prediction-log entries with the scored lead's fields as columns."""
    return predictions(spark, folder)


def parse_request_log(spark, folder):
    """Typed request-log entries, older and newer field names both read."""
    return requests(spark, folder)


def archive_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Add the log to its lasting, date-partitioned archive (rerunning it adds nothing)."""
    path = lasting_path(spark, "prediction_archive", folder)
    append_new(spark, archive_rows(predictions(spark, folder, keep_raw=True)), path)
    return read_archive(spark, path)


def score_stats(spark, folder):
    """Logged score count, engaged share, quartiles and mean."""
    return monitor.score_stats(predictions(spark, folder))


def inference_latency_stats(spark, folder):
    """Inference latency statistics per model version."""
    return monitor.inference_latency_stats(predictions(spark, folder))


def uptime_stats(spark, folder):
    """Requests, success share and error share of the service."""
    return monitor.uptime_stats(requests(spark, folder))


def score_histogram(spark, folder):
    """Twenty equal-width score bins per predicted label, empty bins kept."""
    return monitor.score_histogram(predictions(spark, folder))


def recent_predictions(spark, folder):
    """The 100 newest log entries."""
    return monitor.recent_predictions(predictions(spark, folder, keep_raw=True))


def recent_in_score_range(spark, folder):
    """Of the 20 newest entries, those with a score between 0.3 and 0.7."""
    return monitor.recent_in_score_range(predictions(spark, folder, keep_raw=True))


def monitoring_summary(spark, folder):
    """The dashboard's headline figures in one row."""
    return monitor.monitoring_summary(predictions(spark, folder), requests(spark, folder))


def endpoint_latency_stats(spark, folder):
    """Requests, errors and response-time percentiles per endpoint and method."""
    return monitor.endpoint_latency_stats(requests(spark, folder))


def health_windows(spark, folder):
    """Error rate per ten-minute window, alerting above five percent."""
    return monitor.error_rate_windows(requests(spark, folder))


def latency_alert_windows(spark, folder):
    """Approximate p95 response time per five-minute window, alerting above 50 ms."""
    return monitor.latency_windows(requests(spark, folder))


def engagement_rate_alert(spark, folder):
    """Daily engaged share of predictions, alerting under ten percent."""
    return monitor.engagement_rate_days(predictions(spark, folder))


def health_check_alerts(spark, folder):
    """Five-minute windows of health-check requests, alerting on three or more failures."""
    return monitor.health_check_windows(requests(spark, folder))


def archive_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Add request-log entries to their lasting, date-partitioned archive, once each."""
    path = lasting_path(spark, "request_archive", folder)
    lines = read_table(spark, folder, "request_lines")
    rows = request_archive_rows(parse_request_lines(lines, keep_raw=True))
    append_new(spark, rows, path, REQUEST_ARCHIVE_COLUMNS)
    return spark.read.parquet(path).select(*REQUEST_ARCHIVE_COLUMNS)

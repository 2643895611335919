"""One log of alerts, with a start and an end, from the windows of all monitoring rules.

Alerting windows of one rule that touch are one episode.  The log is stored:
what a new run covers is judged anew, and what came before is kept, so an
episode that goes on is extended instead of added again.  The number of rows
is bounded by the calendar, not by the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.operators import monitor
from leadspark.sources.stored import read_if_stored

#: Severity and width in seconds of the windows of each rule.
RULES = {
    "api_down": ("critical", 300),
    "high_error_rate": ("high", 600),
    "slow_responses": ("medium", 300),
    "data_drift": ("medium", 7 * 86400),
    "low_engagement": ("low", 86400),
}


def slow_windows(requests: DataFrame, width: str = "5 minutes", max_p95_ms: float = 50.0) -> DataFrame:
    """Exact 95th percentile of response times per window, alerting above ``max_p95_ms``."""
    p95 = F.percentile("response_ms", F.lit(0.95))
    return requests.where(F.col("response_ms").isNotNull()).groupBy(F.window("ts", width).start.alias("window_start")).agg(
        p95.alias("p95_ms"), (p95 > max_p95_ms).alias("alert"))


def rule_windows(requests: DataFrame, entries: DataFrame, weeks: DataFrame) -> DataFrame:
    """Every window of every rule: ``rule``, ``started_at`` and whether it alerts.

    ``requests`` and ``entries`` are the parsed request and prediction logs,
    ``weeks`` the weekly drift verdicts.
    """
    def of(rule: str, windows: DataFrame, start: str, alert: str = "alert") -> DataFrame:
        return windows.select(F.lit(rule).alias("rule"), F.col(start).cast("timestamp").alias("started_at"), F.col(alert).alias("alert"))

    return (of("api_down", monitor.health_check_windows(requests), "window_start")
            .unionAll(of("high_error_rate", monitor.error_rate_windows(requests), "window_start"))
            .unionAll(of("slow_responses", slow_windows(requests), "window_start"))
            .unionAll(of("data_drift", weeks, "week_start", "dataset_drift"))
            .unionAll(of("low_engagement", monitor.engagement_rate_days(entries), "day")))


def _per_rule(place: int):
    """The severity (0) or width (1) of the row's rule."""
    return F.create_map(*[F.lit(x) for rule, about in RULES.items() for x in (rule, about[place])])[F.col("rule")]


def episodes(spans: DataFrame) -> DataFrame:
    """Join the spans (``rule``, ``started_at``, ``ended_at``) of a rule that touch or overlap."""
    earlier = Window.partitionBy("rule").orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, -1)
    new = F.coalesce(F.col("started_at") > F.max("ended_at").over(earlier), F.lit(True)).cast("int")
    until = Window.partitionBy("rule").orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, 0)
    numbered = spans.withColumn("new", new).withColumn("episode", F.sum("new").over(until))
    return numbered.groupBy("rule", "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")).drop("episode")


def update_alert_log(spark: SparkSession, path: str, windows: DataFrame) -> DataFrame:
    """Bring the alert log under ``path`` up to date with ``rule_windows``; return it.

    For each rule, episodes are replaced from the first given window on, so a
    longer log, the same log or only its newest part can be given.  Columns:
    ``alert``, ``severity``, ``started_at``, ``ended_at`` and ``windows`` (how many).
    A new version is stored only if the log has changed.
    """
    windows = windows.persist()
    ended = F.timestamp_seconds(F.unix_timestamp("started_at") + _per_rule(1))
    spans = windows.where("alert").select("rule", "started_at", ended.alias("ended_at"))
    stored = read_if_stored(spark, path)
    version, before = 0, None
    if stored is not None:
        version = stored.agg(F.max("version")).first()[0]
        before = stored.where((F.col("version") == version) & F.col("rule").isNotNull()).select(
            "rule", "started_at", "ended_at").persist()
        covered = windows.groupBy("rule").agg(F.min("started_at").alias("covered_from"))  # one row per rule
        kept = before.join(F.broadcast(covered), "rule", "left").withColumn(
            "ended_at", F.least("ended_at", "covered_from")).where("started_at < ended_at")
        spans = spans.unionByName(kept.drop("covered_from"))
    now = episodes(spans).persist()
    if before is None or now.exceptAll(before).count() or before.exceptAll(now).count():
        version += 1
        # One file, so that a version is there as a whole or not at all; a row of nulls marks a version without alerts.
        mark = spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in now.dtypes])
        now.unionAll(mark).withColumn("version", F.lit(version)).coalesce(1).write.mode("append").partitionBy("version").parquet(path)
    length = F.unix_timestamp("ended_at") - F.unix_timestamp("started_at")
    for used in (windows, now, before):
        if used is not None:
            used.unpersist()
    return spark.read.parquet(path).where((F.col("version") == version) & F.col("rule").isNotNull()).select(
        F.col("rule").alias("alert"), _per_rule(0).alias("severity"), "started_at", "ended_at",
        F.floor(length / _per_rule(1)).alias("windows"))


"""Monitoring aggregates over parsed prediction and request logs.

Percentiles are exact with linear interpolation between closest ranks
(``F.percentile``): its partial aggregates are value-to-count maps, merged
per group, so memory grows with the number of distinct values (scores have
four decimals; latencies three) and not with the number of rows.  Where a
stream must keep bounded state, ``percentile_approx`` is used instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.sources.logs import PARSED_PREDICTIONS_SQL, PARSED_REQUESTS_SQL


def _is_success(status: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def score_stats(predictions: DataFrame) -> DataFrame:
    """Count, engaged share, score quartiles and mean; zeros when there are no rows."""
    q = F.percentile("score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = predictions.agg(F.count(F.lit(1)).alias("n"),
                          F.count_if(F.col("label") == "engaged").alias("_e"),
                          q.alias("_q"), F.avg("score").alias("_m"))
    zero = F.lit(0.0)
    return agg.select(
        "n", F.coalesce(F.try_divide(F.col("_e").cast("double"), F.col("n")), zero)
        .alias("engaged_share"),
        *[F.coalesce(F.col("_q")[i], zero).alias(name)
          for i, name in enumerate(("p25", "p50", "p75"))],
        F.coalesce("_m", zero).alias("mean_score"))


SCORE_STATS_SQL = f"""
WITH p AS ({PARSED_PREDICTIONS_SQL})
SELECT COUNT(*) AS n,
       coalesce(COUNT(*) FILTER (WHERE label = 'engaged')::DOUBLE / NULLIF(COUNT(*), 0), 0.0)
         AS engaged_share,
       coalesce(quantile_cont(score, 0.25), 0.0) AS p25,
       coalesce(quantile_cont(score, 0.5), 0.0) AS p50,
       coalesce(quantile_cont(score, 0.75), 0.0) AS p75,
       coalesce(AVG(score), 0.0) AS mean_score
FROM p
"""


def inference_latency_stats(predictions: DataFrame) -> DataFrame:
    """Per model version: latency count, mean, median, p95, p99, min, max."""
    rows = predictions.where(F.col("inference_ms").isNotNull())
    q = F.percentile("inference_ms", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    agg = rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg("inference_ms").alias("mean_ms"), q.alias("_q"),
        F.min("inference_ms").alias("min_ms"), F.max("inference_ms").alias("max_ms"))
    return agg.select("model_version", "n", "mean_ms",
                      F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                      F.col("_q")[2].alias("p99_ms"), "min_ms", "max_ms")


INFERENCE_LATENCY_STATS_SQL = f"""
WITH p AS ({PARSED_PREDICTIONS_SQL})
SELECT model_version, COUNT(*) AS n, AVG(inference_ms) AS mean_ms,
       quantile_cont(inference_ms, 0.5) AS p50_ms, quantile_cont(inference_ms, 0.95) AS p95_ms,
       quantile_cont(inference_ms, 0.99) AS p99_ms, MIN(inference_ms) AS min_ms,
       MAX(inference_ms) AS max_ms
FROM p WHERE inference_ms IS NOT NULL GROUP BY model_version
"""


def uptime_stats(requests: DataFrame) -> DataFrame:
    """Total requests, success share (2xx) and error share; an empty log is fully up."""
    agg = requests.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(_is_success(F.col("status_code"))).alias("_ok"))
    rate = F.coalesce(F.try_divide(F.col("_ok").cast("double"), F.col("total")), F.lit(1.0))
    return agg.select("total", rate.alias("success_rate"), (F.lit(1.0) - rate).alias("error_rate"))


UPTIME_STATS_SQL = f"""
WITH r AS ({PARSED_REQUESTS_SQL}),
a AS (SELECT COUNT(*) AS total,
             COUNT(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS ok FROM r)
SELECT total, CASE WHEN total = 0 THEN 1.0 ELSE ok::DOUBLE / total END AS success_rate,
       1.0 - CASE WHEN total = 0 THEN 1.0 ELSE ok::DOUBLE / total END AS error_rate
FROM a
"""


def score_histogram(predictions: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width, right-closed bins over the observed range, per label; empty bins kept."""
    scored = predictions.where(F.col("score").isNotNull()).select("score", "label")
    lo = scored.select(F.min("score")).scalar()
    hi = scored.select(F.max("score")).scalar()
    w = (hi - lo) / F.lit(float(bins))
    s = F.col("score")
    guess = F.least(F.greatest(F.ceil((s - lo) / w), F.lit(1)), F.lit(bins))
    # Nudge a guess that floating point put one bin off, by the bin's own edges.
    edge_lo = lo + (guess - 1) * w
    edge_hi = lo + guess * w
    nudged = (F.when((s <= edge_lo) & (guess > 1), guess - 1)
              .when((s > edge_hi) & (guess < bins), guess + 1).otherwise(guess))
    b = F.when(hi == lo, F.lit(1)).otherwise(nudged).cast("int")
    counts = scored.groupBy(b.alias("bin"), "label").agg(F.count(F.lit(1)).alias("n"))
    grid = (scored.select("label").distinct()
            .select("label", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    full = grid.join(counts, (grid.bin == counts.bin) & grid.label.eqNullSafe(counts.label),
                     "left")
    return full.select(grid.bin.alias("bin"), (lo + (grid.bin - 1) * w).alias("bin_low"),
                       (lo + grid.bin * w).alias("bin_high"), grid.label.alias("label"),
                       F.coalesce(counts.n, F.lit(0)).alias("n"))


SCORE_HISTOGRAM_SQL = f"""
WITH p AS (SELECT score, label FROM ({PARSED_PREDICTIONS_SQL}) WHERE score IS NOT NULL),
m AS (SELECT min(score) AS lo, max(score) AS hi FROM p),
b AS (SELECT i AS bin, lo + (i - 1) * ((hi - lo) / 20.0) AS bin_low,
             lo + i * ((hi - lo) / 20.0) AS bin_high, lo, hi FROM m, range(1, 21) t(i)),
l AS (SELECT DISTINCT label FROM p),
g AS (SELECT b.bin, b.bin_low, b.bin_high, l.label FROM b, l)
SELECT g.bin::INTEGER AS bin, g.bin_low, g.bin_high, g.label,
       (SELECT COUNT(*) FROM p, b b2
        WHERE b2.bin = g.bin AND p.label IS NOT DISTINCT FROM g.label
          AND ((b2.hi = b2.lo AND g.bin = 1)
               OR (b2.hi > b2.lo AND ((p.score > b2.bin_low AND p.score <= b2.bin_high)
                                       OR (g.bin = 1 AND p.score = b2.lo))))) AS n
FROM g
"""


def recent_entries(predictions: DataFrame, n: int = 100) -> DataFrame:
    """The n newest entries (ts desc, source, raw line), ranked 1..n; needs ``line``."""
    order = [F.col("ts").desc(), F.col("source"), F.col("line")]
    top = predictions.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_predictions(predictions: DataFrame, n: int = 100) -> DataFrame:
    return recent_entries(predictions, n).select("rank", "ts", "source", "score", "label",
                                                 "model_version")


def recent_in_score_range(predictions: DataFrame, lo: float = 0.3, hi: float = 0.7,
                          n: int = 20) -> DataFrame:
    """Of the n newest entries, those with lo <= score <= hi (filter after the limit)."""
    recent = recent_entries(predictions, n)
    return recent.where(F.col("score").between(lo, hi)).select("rank", "ts", "source",
                                                                "score", "label")


_RECENT_SQL = f"""
WITH p AS (SELECT *, line FROM ({PARSED_PREDICTIONS_SQL.replace("SELECT source, ts,", "SELECT source, line, ts,", 1)}))
SELECT CAST(row_number() OVER (ORDER BY ts DESC, source, line) AS INTEGER) AS rank, ts, source,
       score, label, model_version
FROM p ORDER BY ts DESC, source, line LIMIT __N__
"""
RECENT_PREDICTIONS_SQL = _RECENT_SQL.replace("__N__", "100")
RECENT_IN_SCORE_RANGE_SQL = f"""
SELECT rank, ts, source, score, label FROM ({_RECENT_SQL.replace("__N__", "20")})
WHERE score BETWEEN 0.3 AND 0.7
"""


def monitoring_summary(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Headline figures of predictions and requests in one row."""
    q = F.percentile("inference_ms", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    stats = uptime_stats(requests)
    agg = predictions.agg(F.count(F.lit(1)).alias("n_predictions"),
                          F.count_if(F.col("label") == "engaged").alias("_e"),
                          F.avg("score").alias("_m"), q.alias("_q"))
    zero = F.lit(0.0)
    return agg.select(
        "n_predictions",
        F.coalesce(F.try_divide(F.col("_e").cast("double"), F.col("n_predictions")), zero)
        .alias("engaged_share"),
        F.coalesce("_m", zero).alias("mean_score"),
        *[F.coalesce(F.col("_q")[i], zero).alias(name)
          for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))],
        stats.select("total").scalar().alias("n_requests"),
        stats.select("success_rate").scalar().alias("success_rate"))


MONITORING_SUMMARY_SQL = f"""
WITH p AS ({PARSED_PREDICTIONS_SQL}), r AS ({PARSED_REQUESTS_SQL})
SELECT COUNT(*) AS n_predictions,
       coalesce(COUNT(*) FILTER (WHERE label = 'engaged')::DOUBLE / NULLIF(COUNT(*), 0), 0.0)
         AS engaged_share,
       coalesce(AVG(score), 0.0) AS mean_score,
       coalesce(quantile_cont(inference_ms, 0.5), 0.0) AS p50_ms,
       coalesce(quantile_cont(inference_ms, 0.95), 0.0) AS p95_ms,
       coalesce(quantile_cont(inference_ms, 0.99), 0.0) AS p99_ms,
       (SELECT COUNT(*) FROM r) AS n_requests,
       (SELECT CASE WHEN COUNT(*) = 0 THEN 1.0
                    ELSE (COUNT(*) FILTER (WHERE status_code BETWEEN 200 AND 299))::DOUBLE
                         / COUNT(*) END FROM r) AS success_rate
FROM p
"""


def endpoint_latency_stats(requests: DataFrame) -> DataFrame:
    """Per endpoint and method: requests, errors and response-time statistics."""
    q = F.percentile("response_ms", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    agg = requests.groupBy("endpoint", "method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~_is_success(F.col("status_code"))).alias("errors"),
        F.avg("response_ms").alias("mean_ms"), q.alias("_q"), F.max("response_ms").alias("max_ms"))
    return agg.select("endpoint", "method", "requests", "errors", "mean_ms",
                      F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                      F.col("_q")[2].alias("p99_ms"), "max_ms")


ENDPOINT_LATENCY_STATS_SQL = f"""
WITH r AS ({PARSED_REQUESTS_SQL})
SELECT endpoint, method, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) AS errors,
       AVG(response_ms) AS mean_ms, quantile_cont(response_ms, 0.5) AS p50_ms,
       quantile_cont(response_ms, 0.95) AS p95_ms, quantile_cont(response_ms, 0.99) AS p99_ms,
       MAX(response_ms) AS max_ms
FROM r GROUP BY endpoint, method
"""


def error_rate_windows(requests: DataFrame, width: str = "10 minutes",
                       max_error_rate: float = 0.05) -> DataFrame:
    """Requests and errors per tumbling window, alerting above ``max_error_rate``."""
    agg = requests.groupBy(F.window("ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~_is_success(F.col("status_code"))).alias("errors"))
    rate = F.col("errors") / F.col("requests")
    return agg.select(F.col("w.start").alias("window_start"), "requests", "errors",
                      rate.alias("error_rate"), (rate > max_error_rate).alias("alert"))


HEALTH_WINDOWS_SQL = f"""
WITH r AS ({PARSED_REQUESTS_SQL})
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) AS errors,
       (COUNT(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299))::DOUBLE
         / COUNT(*) AS error_rate,
       (COUNT(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299))::DOUBLE
         / COUNT(*) > 0.05 AS alert
FROM r GROUP BY 1
"""


def latency_windows(requests: DataFrame, width: str = "5 minutes", max_p95_ms: float = 50.0,
                    accuracy: int = 1000) -> DataFrame:
    """p95 response time per tumbling window from a sketch of bounded size, with an alert.

    ``percentile_approx`` is off by at most ``requests / accuracy`` ranks.  It
    is read at every five-hundredth; the two values around the exact rank are
    picked from these and interpolated.  That is exact in windows of up to 250
    requests and off by 0.3% of the requests at most in larger ones.
    """
    steps = 500
    rows = requests.where(F.col("response_ms").isNotNull())
    agg = rows.groupBy(F.window("ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("response_ms", [i / steps for i in range(1, steps + 1)], accuracy).alias("values"))
    rank = 0.95 * (F.col("requests") - 1)

    def value_at(place: Column) -> Column:  # aims at the middle of the value's share of the ranks
        return F.element_at("values", F.ceil((place + 0.5) / F.col("requests") * steps).cast("int"))

    low, high = value_at(F.floor(rank)), value_at(F.ceil(rank))
    p95 = low + (high - low) * (rank - F.floor(rank))
    return agg.select(F.col("w.start").alias("window_start"), "requests", p95.alias("p95_ms"),
                      (p95 > max_p95_ms).alias("alert"))


def engagement_rate_days(predictions: DataFrame, min_share: float = 0.10) -> DataFrame:
    """Per UTC day: predictions, engaged ones, engaged share and a low-share alert."""
    agg = predictions.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == "engaged").alias("engaged"))
    share = F.col("engaged") / F.col("n")
    return agg.select("day", "n", "engaged", share.alias("engaged_share"),
                      (share < min_share).alias("alert"))


ENGAGEMENT_RATE_ALERT_SQL = f"""
WITH p AS ({PARSED_PREDICTIONS_SQL})
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS n, COUNT(*) FILTER (WHERE label = 'engaged') AS engaged,
       (COUNT(*) FILTER (WHERE label = 'engaged'))::DOUBLE / COUNT(*) AS engaged_share,
       (COUNT(*) FILTER (WHERE label = 'engaged'))::DOUBLE / COUNT(*) < 0.10 AS alert
FROM p GROUP BY 1
"""


def health_check_windows(requests: DataFrame, path: str = "/health", width: str = "5 minutes",
                         min_failures: int = 3) -> DataFrame:
    """Failed health checks per tumbling window, alerting at ``min_failures`` or more."""
    checks = requests.where(F.col("endpoint") == path)
    agg = checks.groupBy(F.window("ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~_is_success(F.col("status_code"))).alias("failed"))
    return agg.select(F.col("w.start").alias("window_start"), "checks", "failed",
                      (F.col("failed") >= min_failures).alias("alert"))


HEALTH_CHECK_ALERTS_SQL = f"""
WITH r AS ({PARSED_REQUESTS_SQL})
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, COUNT(*) AS checks,
       COUNT(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) AS failed,
       COUNT(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) >= 3 AS alert
FROM r WHERE endpoint = '/health' GROUP BY 1
"""

"""Ranking scored contacts and measuring how well scores rank engagement.

Scores come from the scoring service's export.  The current score of a
contact is the latest batch score of the production model version.  Curves
are computed on one row per distinct score (counts of engaged and not
engaged at that score) with distributed running sums, so thresholds, areas
and precisions never need a global single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions.hashing import hash_uniform
from leadspark.operators.ordering import running_totals, with_position

PRODUCTION_VERSION = "0.3.0"
# Outreach threshold and list sizes used by the sales team.
OUTREACH_THRESHOLD = 0.769
STANDARD_LIST_SIZES = (5, 10, 15, 20, 30, 40, 50, 75, 100, 150)


def current_scores(scores: DataFrame, model_version: str = PRODUCTION_VERSION,
                   scorer: str = "batch") -> DataFrame:
    """Latest score per lead of one model version and scorer; failed scorings dropped."""
    latest = (scores.where((F.col("model_version") == model_version)
                           & (F.col("scorer") == scorer))
              .groupBy("lead_id")
              .agg(F.max_by("score", "scored_at").alias("score")))
    return latest.where(F.col("score").isNotNull())


CURRENT_SCORES_SQL = """
SELECT lead_id, score FROM (
  SELECT lead_id, arg_max(score, scored_at) AS score FROM lead_scores
  WHERE model_version = '0.3.0' AND scorer = 'batch' GROUP BY lead_id)
WHERE score IS NOT NULL
"""


def rank_leads(scored: DataFrame) -> DataFrame:
    """Position 1.. by score descending, ties by lead_id, no gaps."""
    return with_position(scored.select("lead_id", "score"),
                         [F.col("score").desc(), F.col("lead_id")], "position")


RANK_LEADS_SQL = f"""
SELECT lead_id, score, row_number() OVER (ORDER BY score DESC, lead_id) AS position
FROM ({CURRENT_SCORES_SQL})
"""


def score_label(score: Column) -> Column:
    """The service's label: engaged at a score of 0.5 or more."""
    return F.when(score >= 0.5, "engaged").otherwise("not_engaged")


def score_confidence(score: Column) -> Column:
    """Confidence band of the unrounded score."""
    return F.when(score >= 0.7, "high").when(score >= 0.4, "medium").otherwise("low")


def prediction_labels(scored: DataFrame) -> DataFrame:
    s = F.col("score")
    return scored.select("lead_id", F.bround(s, 4).alias("score_4dp"),
                         score_label(s).alias("label"), score_confidence(s).alias("confidence"))


PREDICTION_LABELS_SQL = f"""
SELECT lead_id, round_even(score, 4) AS score_4dp,
       CASE WHEN score >= 0.5 THEN 'engaged' ELSE 'not_engaged' END AS label,
       CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS confidence
FROM ({CURRENT_SCORES_SQL})
"""


def priority_tier(score: Column) -> Column:
    """Outreach tier: Low (0, .6], Medium (.6, .75], High (.75, .85], Critical (.85, 1]."""
    return (F.when((score > 0) & (score <= 0.6), "Low")
            .when((score > 0.6) & (score <= 0.75), "Medium")
            .when((score > 0.75) & (score <= 0.85), "High")
            .when((score > 0.85) & (score <= 1), "Critical"))


def priority_tiers(scored: DataFrame) -> DataFrame:
    return scored.groupBy(priority_tier(F.col("score")).alias("tier")).agg(
        F.count(F.lit(1)).alias("n"))


PRIORITY_TIERS_SQL = f"""
SELECT CASE WHEN score > 0 AND score <= 0.6 THEN 'Low'
            WHEN score > 0.6 AND score <= 0.75 THEN 'Medium'
            WHEN score > 0.75 AND score <= 0.85 THEN 'High'
            WHEN score > 0.85 AND score <= 1 THEN 'Critical' END AS tier, COUNT(*) AS n
FROM ({CURRENT_SCORES_SQL}) GROUP BY 1
"""


def top_k_leads(scored: DataFrame, k: int = 20) -> DataFrame:
    """The k best-scored leads (a distributed top-k), ranked 1..k."""
    top = scored.orderBy(F.col("score").desc(), "lead_id").limit(k)
    w = Window.orderBy(F.col("score").desc(), "lead_id")  # at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lead_id", "score")


TOP_K_LEADS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, lead_id) AS INTEGER) AS rank, lead_id, score
FROM ({CURRENT_SCORES_SQL}) ORDER BY score DESC, lead_id LIMIT 20
"""


def leads_above_threshold(scored: DataFrame, threshold: float = OUTREACH_THRESHOLD) -> DataFrame:
    above = scored.where(F.col("score") >= threshold).select("lead_id", "score")
    ranked = with_position(above, [F.col("score").desc(), F.col("lead_id")], "rank")
    return ranked.select("rank", "lead_id", "score")


LEADS_ABOVE_THRESHOLD_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, lead_id) AS rank, lead_id, score
FROM ({CURRENT_SCORES_SQL}) WHERE score >= 0.769
"""


def labelled_scores(scored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Scored leads that also carry an engagement label."""
    return scored.select("lead_id", "score").join(
        labelled.select("lead_id", "engaged"), "lead_id")


def precision_at_k(scored_labelled: DataFrame, ks=STANDARD_LIST_SIZES) -> DataFrame:
    """Hits, precision, list share and lift of the top k, for each k up to n."""
    max_k = max(ks)
    n = scored_labelled.select(F.count(F.lit(1))).scalar()
    base = scored_labelled.select(F.avg(F.col("engaged").cast("double"))).scalar()
    top = scored_labelled.orderBy(F.col("score").desc(), "lead_id").limit(max_k)
    w = Window.orderBy(F.col("score").desc(), "lead_id")  # at most max(ks) rows
    ranked = top.select(F.row_number().over(w).alias("k"),
                        F.sum("engaged").over(w.rowsBetween(Window.unboundedPreceding, 0))
                        .cast("long").alias("hits"))
    rows = ranked.where(F.col("k").isin(*ks) & (F.col("k") <= n))
    precision = F.col("hits") / F.col("k")
    out = rows.select(F.col("k").cast("int").alias("k"), "hits", precision.alias("precision"),
                      (F.col("k") / n).alias("list_share"),
                      F.try_divide(precision, base).alias("lift"))
    best = Window.orderBy(F.col("precision").desc(), "k")  # at most len(ks) rows
    return out.select("*", (F.row_number().over(best) == 1).alias("is_best"))


def score_counts(scored_labelled: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per (group, distinct score): engaged and not-engaged counts."""
    group = group or []
    return scored_labelled.groupBy(*group, "score").agg(
        F.count_if(F.col("engaged") == 1).alias("pos"),
        F.count_if(F.col("engaged") == 0).alias("neg"))


def _cumulative(counts: DataFrame, group: list[str]) -> DataFrame:
    """Counts with tp/fp: leads scoring at or above each threshold."""
    return running_totals(counts, [F.col("score").desc()],
                          {"tp": F.col("pos"), "fp": F.col("neg")}, group=group)


def precision_recall_curve(scored_labelled: DataFrame) -> DataFrame:
    counts = score_counts(scored_labelled)
    total_pos = counts.select(F.sum("pos")).scalar()
    cum = _cumulative(counts, [])
    return cum.select(F.col("score").alias("threshold"), "tp", "fp",
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.try_divide(F.col("tp").cast("double"), total_pos).alias("recall"))


def roc_curve(scored_labelled: DataFrame) -> DataFrame:
    counts = score_counts(scored_labelled)
    total_pos = counts.select(F.sum("pos")).scalar()
    total_neg = counts.select(F.sum("neg")).scalar()
    cum = _cumulative(counts, [])
    return cum.select(F.col("score").alias("threshold"),
                      F.try_divide(F.col("tp").cast("double"), total_pos).alias("tpr"),
                      F.try_divide(F.col("fp").cast("double"), total_neg).alias("fpr"))


def ranking_quality(scored_labelled: DataFrame, group: list[str] | None = None) -> DataFrame:
    """n, positives, average precision and ROC AUC (ties count one half), per group.

    AP sums (recall step) x precision over thresholds, and the recall step at
    a threshold is its engaged count over all engaged.  AUC sums, over
    not-engaged leads, the engaged leads scoring above them plus half of
    those tied, over P x N.
    """
    group = group or []
    cum = _cumulative(score_counts(scored_labelled, group), group)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    agg = cum.groupBy(*group).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("_neg"),
        F.sum(F.col("pos") * precision).alias("_ap"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)).alias("_auc"))
    both = (F.col("positives") > 0) & (F.col("_neg") > 0)
    return agg.select(
        *group, "n", "positives",
        F.when(both, F.col("_ap") / F.col("positives")).alias("average_precision"),
        F.when(both, F.col("_auc") / (F.col("positives").cast("double") * F.col("_neg"))).alias("roc_auc"))


def threshold_for_precision(scored_labelled: DataFrame, target: float = 0.65) -> DataFrame:
    """Highest-recall threshold with precision >= target (ties: lowest threshold)."""
    curve = precision_recall_curve(scored_labelled)
    base = scored_labelled.select(F.avg(F.col("engaged").cast("double"))).scalar()
    pick = curve.where(F.col("precision") >= target).agg(F.max_by(
        F.struct("threshold", "precision", "recall", (F.col("tp") + F.col("fp")).alias("n")),
        F.struct(F.col("recall"), -F.col("threshold"))).alias("b"))
    return pick.select(
        F.col("b").isNotNull().alias("reachable"),
        F.col("b.threshold").alias("threshold"), F.col("b.precision").alias("precision"),
        F.col("b.recall").alias("recall"), F.col("b.n").alias("n_contacts"),
        F.try_divide(F.col("b.precision"), base).alias("lift"))


def batch_summary(scores: DataFrame) -> DataFrame:
    """Per model version and scorer: rows, mean score, predicted engaged."""
    rows = scores.where(F.col("score").isNotNull()).dropDuplicates(
        ["lead_id", "model_version", "scorer", "scored_at"])
    return rows.groupBy("model_version", "scorer").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.count_if(F.col("score") >= 0.5).alias("n_engaged"))


BATCH_SUMMARY_SQL = """
SELECT model_version, scorer, COUNT(*) AS n, AVG(score) AS mean_score,
       COUNT(*) FILTER (WHERE score >= 0.5) AS n_engaged
FROM (SELECT DISTINCT * FROM lead_scores WHERE score IS NOT NULL)
GROUP BY model_version, scorer
"""


def compare_scorings(local: DataFrame, other: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Pair two scorings per lead: OK within tolerance, FAIL beyond, SKIP if unpaired."""
    joined = local.select("lead_id", F.col("score").alias("local")).join(
        other.select("lead_id", F.col("score").alias("api")), "lead_id", "left")
    diff = F.abs(F.col("local") - F.col("api"))
    return joined.select(
        "lead_id", "local", "api", diff.alias("abs_diff"),
        F.when(F.col("api").isNull(), "SKIP").when(diff <= tolerance, "OK")
        .otherwise("FAIL").alias("status"))


def latest_non_null(scores: DataFrame, model_version: str, scorer: str) -> DataFrame:
    """Per lead, the non-null score with the latest scored_at."""
    return (scores.where((F.col("model_version") == model_version) & (F.col("scorer") == scorer)
                         & F.col("score").isNotNull())
            .groupBy("lead_id").agg(F.max_by("score", "scored_at").alias("score")))


COMPARE_SCORINGS_SQL = f"""
WITH l AS ({CURRENT_SCORES_SQL}),
a AS (SELECT lead_id, arg_max(score, scored_at) AS score FROM lead_scores
      WHERE model_version = '0.3.0' AND scorer = 'single' AND score IS NOT NULL GROUP BY lead_id)
SELECT l.lead_id, l.score AS local, a.score AS api, abs(l.score - a.score) AS abs_diff,
       CASE WHEN a.score IS NULL THEN 'SKIP' WHEN abs(l.score - a.score) <= 0.0001 THEN 'OK'
            ELSE 'FAIL' END AS status
FROM l LEFT JOIN a USING (lead_id)
"""


def ab_test_assignment(scored: DataFrame, labelled: DataFrame, model_share: float = 0.7,
                       threshold: float = OUTREACH_THRESHOLD, seed: str = "ab") -> DataFrame:
    """70/30 arms by hash draw; model arm thresholded, control the same number by draw."""
    drawn = scored.select("lead_id", "score", hash_uniform("lead_id", seed).alias("u"))
    model_arm = drawn.where((F.col("u") < model_share) & (F.col("score") >= threshold))
    n_model = model_arm.select(F.count(F.lit(1))).scalar()
    control = with_position(drawn.where(F.col("u") >= model_share).select("lead_id", "u"),
                            [F.col("u"), F.col("lead_id")], "_pos")
    control = control.where(F.col("_pos") <= n_model)
    picked = (model_arm.select("lead_id", F.lit("model").alias("arm"))
              .unionByName(control.select("lead_id", F.lit("control").alias("arm"))))
    labels = labelled.select("lead_id", "engaged")
    base = scored.join(labels, "lead_id").select(F.avg(F.col("engaged").cast("double"))).scalar()
    per = picked.join(labels, "lead_id", "left").groupBy("arm").agg(
        F.count(F.lit(1)).alias("selected"), F.count("engaged").alias("labelled"),
        F.count_if(F.col("engaged") == 1).alias("engaged"))
    arms = scored.sparkSession.createDataFrame([("model",), ("control",)], "arm string")
    per = arms.join(per, "arm", "left").select(
        "arm", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                 for c in ("selected", "labelled", "engaged")])
    precision = F.try_divide(F.col("engaged").cast("double"), F.col("labelled"))
    return per.select("arm", "selected", "labelled", "engaged", precision.alias("precision"),
                      F.try_divide(precision, base).alias("lift"))


# Reference SQL of the ranking metrics over the scored, labelled leads.
_SCORED_LABELLED_SQL = f"""
SELECT s.lead_id, s.score, l.engaged
FROM ({CURRENT_SCORES_SQL}) s
JOIN (SELECT lead_id, CASE WHEN lastState IN ('linkedinReplied', 'linkedinInterested') THEN 1
                           WHEN status = 'done' THEN 0 END AS engaged FROM contacts) l
  ON s.lead_id = l.lead_id
WHERE l.engaged IS NOT NULL
"""
_CUMULATIVE_SQL = f"""
WITH sl AS ({_SCORED_LABELLED_SQL}),
c AS (SELECT score, COUNT(*) FILTER (WHERE engaged = 1) AS pos,
             COUNT(*) FILTER (WHERE engaged = 0) AS neg FROM sl GROUP BY score),
cum AS (SELECT score, pos, neg, SUM(pos) OVER (ORDER BY score DESC) AS tp,
               SUM(neg) OVER (ORDER BY score DESC) AS fp FROM c),
tot AS (SELECT SUM(pos) AS p, SUM(neg) AS n FROM c)
"""

PRECISION_RECALL_CURVE_SQL = _CUMULATIVE_SQL + """
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN (SELECT p FROM tot) > 0 THEN tp / (SELECT p FROM tot) END AS recall
FROM cum
"""

ROC_CURVE_SQL = _CUMULATIVE_SQL + """
SELECT score AS threshold,
       CASE WHEN (SELECT p FROM tot) > 0 THEN tp / (SELECT p FROM tot) END AS tpr,
       CASE WHEN (SELECT n FROM tot) > 0 THEN fp / (SELECT n FROM tot) END AS fpr
FROM cum
"""

RANKING_QUALITY_SQL = _CUMULATIVE_SQL + """
SELECT (SELECT p + n FROM tot)::BIGINT AS n, (SELECT p FROM tot)::BIGINT AS positives,
       CASE WHEN (SELECT p FROM tot) > 0 AND (SELECT n FROM tot) > 0
            THEN SUM(pos * tp / (tp + fp)) / (SELECT p FROM tot) END AS average_precision,
       CASE WHEN (SELECT p FROM tot) > 0 AND (SELECT n FROM tot) > 0
            THEN SUM(neg * (tp - pos + pos / 2.0)) / ((SELECT p FROM tot) * (SELECT n FROM tot)) END
         AS roc_auc
FROM cum
"""

PRECISION_AT_K_SQL = f"""
WITH sl AS ({_SCORED_LABELLED_SQL}),
r AS (SELECT row_number() OVER (ORDER BY score DESC, lead_id) AS k,
             SUM(engaged) OVER (ORDER BY score DESC, lead_id ROWS UNBOUNDED PRECEDING) AS hits
      FROM sl),
t AS (SELECT COUNT(*) AS n, AVG(engaged::DOUBLE) AS base FROM sl),
p AS (SELECT k::INTEGER AS k, hits::BIGINT AS hits, hits / k AS precision,
             k / (SELECT n FROM t) AS list_share,
             CASE WHEN (SELECT base FROM t) > 0 THEN hits / k / (SELECT base FROM t) END AS lift
      FROM r WHERE k IN ({", ".join(str(k) for k in STANDARD_LIST_SIZES)}) AND k <= (SELECT n FROM t))
SELECT k, hits, precision, list_share, lift,
       row_number() OVER (ORDER BY precision DESC, k) = 1 AS is_best
FROM p
"""

THRESHOLD_FOR_PRECISION_SQL = _CUMULATIVE_SQL + f""",
pr AS (SELECT score AS threshold, tp, fp, tp / (tp + fp) AS precision, tp / (SELECT p FROM tot) AS recall
       FROM cum),
best AS (SELECT * FROM pr WHERE precision >= 0.65 ORDER BY recall DESC, threshold ASC LIMIT 1),
base AS (SELECT AVG(engaged::DOUBLE) AS b FROM ({_SCORED_LABELLED_SQL}))
SELECT (SELECT COUNT(*) FROM best) > 0 AS reachable, best.threshold, best.precision, best.recall,
       (best.tp + best.fp)::BIGINT AS n_contacts,
       CASE WHEN (SELECT b FROM base) > 0 THEN best.precision / (SELECT b FROM base) END AS lift
FROM (SELECT 1 AS one) d LEFT JOIN best ON true
"""


def score_calibration(scored_labelled: DataFrame, groups: int = 10) -> DataFrame:
    """Mean score beside the engagement rate, in ``groups`` equal parts by rising score.

    If scores read as probabilities, the two are close in every part.
    """
    placed = with_position(scored_labelled, [F.col("score"), F.col("lead_id")], "_position")
    total = scored_labelled.agg(F.count(F.lit(1)).alias("_n"))  # one row
    decile = (1 + F.floor(groups * (F.col("_position") - 1) / F.col("_n"))).cast("int")
    return (placed.join(F.broadcast(total)).groupBy(decile.alias("decile"))
            .agg(F.count(F.lit(1)).alias("leads"), F.avg("score").alias("mean_score"),
                 F.avg(F.col("engaged").cast("double")).alias("engagement_rate")))


SCORE_CALIBRATION_SQL = f"""
WITH sl AS ({_SCORED_LABELLED_SQL}),
p AS (SELECT *, row_number() OVER (ORDER BY score, lead_id) AS position, count(*) OVER () AS n FROM sl)
SELECT CAST(1 + 10 * (position - 1) // n AS INTEGER) AS decile, COUNT(*) AS leads, AVG(score) AS mean_score,
       AVG(engaged::DOUBLE) AS engagement_rate
FROM p GROUP BY 1
"""

"""Jobs over exported lead scores: ranking, outreach lists and ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import evaluate, ranking
from leadspark.plans.contacts import SPLIT_SQL as _SPLIT_SQL
from leadspark.plans.contacts import labelled, stratified_split
from leadspark.sources.tables import read_table


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """Current production batch score of each lead."""
    return ranking.current_scores(read_table(spark, folder, "lead_scores"))


def scored_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.labelled_scores(scored(spark, folder), labelled(spark, folder))


def rank_leads(spark, folder):
    """Every currently scored lead with its 1-based position by score (ties by lead_id)."""
    return ranking.rank_leads(scored(spark, folder))


def prediction_labels(spark, folder):
    """The service's label (engaged at 0.5) and confidence band per scored lead."""
    return ranking.prediction_labels(scored(spark, folder))


def priority_tiers(spark, folder):
    """How many scored leads fall in each outreach priority tier."""
    return ranking.priority_tiers(scored(spark, folder))


def top_k_leads(spark, folder, k: int = 20):
    """The k best-scored leads: who to contact first."""
    return ranking.top_k_leads(scored(spark, folder), k)


def leads_above_threshold(spark, folder, threshold: float = ranking.OUTREACH_THRESHOLD):
    """All leads at or above the outreach threshold, ranked."""
    return ranking.leads_above_threshold(scored(spark, folder), threshold)


def precision_at_k(spark, folder):
    """Precision, list share and lift of the top k labelled leads for standard list sizes."""
    return ranking.precision_at_k(scored_labelled(spark, folder))


def score_calibration(spark, folder):
    """Per score decile of labelled leads, the mean score and the observed engagement rate."""
    return ranking.score_calibration(scored_labelled(spark, folder))


def precision_recall_curve(spark, folder):
    """Precision and recall at every distinct score threshold of labelled leads."""
    return ranking.precision_recall_curve(scored_labelled(spark, folder))


def roc_curve(spark, folder):
    """True and false positive rates at every distinct score threshold."""
    return ranking.roc_curve(scored_labelled(spark, folder))


def ranking_quality(spark, folder):
    """Average precision and ROC AUC of the exported scores on labelled leads."""
    return ranking.ranking_quality(scored_labelled(spark, folder))


def threshold_for_precision(spark, folder, target: float = 0.65):
    """The threshold reaching a target precision with the most recall, or unreachable."""
    return ranking.threshold_for_precision(scored_labelled(spark, folder), target)


def batch_summary(spark, folder):
    """Per model version and scorer: scored rows, mean score, predicted engaged."""
    return ranking.batch_summary(read_table(spark, folder, "lead_scores"))


def compare_scorings(spark, folder, tolerance: float = 1e-4):
    """Batch scores reconciled with one-at-a-time scores: OK, FAIL or SKIP per lead."""
    scores = read_table(spark, folder, "lead_scores")
    local = ranking.current_scores(scores)
    single = ranking.latest_non_null(scores, ranking.PRODUCTION_VERSION, "single")
    return ranking.compare_scorings(local, single, tolerance)


def ab_test_assignment(spark, folder):
    """Model arm against a random control arm of the same size: precision and lift."""
    return ranking.ab_test_assignment(scored(spark, folder), labelled(spark, folder))


def evaluate_classifier(spark, folder):
    """Confusion counts and metrics of the exported scores on the train and test splits."""
    rows = scored(spark, folder).join(stratified_split(spark, folder), "lead_id")
    return evaluate.evaluate_scores(rows, "split", ["train", "test"])


def classification_report(spark, folder):
    """Per-class and averaged precision, recall and F1 on the test split."""
    rows = scored(spark, folder).join(stratified_split(spark, folder), "lead_id")
    return evaluate.classification_report(rows.where(F.col("split") == "test"))


# Reference SQL of the split evaluation, the class report and the A/B arms.
_SPLIT_SCORES_SQL = f"""
WITH sp AS ({_SPLIT_SQL}), s AS ({ranking.CURRENT_SCORES_SQL}),
r AS (SELECT sp.split, s.lead_id, s.score, sp.engaged FROM s JOIN sp ON s.lead_id = sp.lead_id),
conf AS (SELECT split, COUNT(*) AS n,
                COUNT(*) FILTER (WHERE score >= 0.5 AND engaged = 1) AS tp,
                COUNT(*) FILTER (WHERE score >= 0.5 AND engaged = 0) AS fp,
                COUNT(*) FILTER (WHERE score < 0.5 AND engaged = 0) AS tn,
                COUNT(*) FILTER (WHERE score < 0.5 AND engaged = 1) AS fn
         FROM r GROUP BY split)
"""

EVALUATE_CLASSIFIER_SQL = _SPLIT_SCORES_SQL + """,
c AS (SELECT split, score, COUNT(*) FILTER (WHERE engaged = 1) AS pos,
             COUNT(*) FILTER (WHERE engaged = 0) AS neg FROM r GROUP BY split, score),
cum AS (SELECT split, pos, neg, SUM(pos) OVER (PARTITION BY split ORDER BY score DESC) AS ctp,
               SUM(neg) OVER (PARTITION BY split ORDER BY score DESC) AS cfp FROM c),
rq AS (SELECT split, SUM(pos) AS p, SUM(neg) AS q, SUM(pos * ctp / (ctp + cfp)) AS ap,
              SUM(neg * (ctp - pos + pos / 2.0)) AS auc FROM cum GROUP BY split),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS pr,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rc FROM conf)
SELECT m.split, n, tp, fp, tn, fn, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
       pr AS precision, rc AS recall,
       CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END AS f1,
       CASE WHEN p > 0 AND q > 0 THEN auc / (p * q) END AS roc_auc,
       CASE WHEN p > 0 AND q > 0 THEN ap / p END AS average_precision
FROM m JOIN rq ON m.split = rq.split
"""

CLASSIFICATION_REPORT_SQL = _SPLIT_SCORES_SQL + """,
t AS (SELECT * FROM conf WHERE split = 'test'),
k AS (SELECT '0' AS class, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS pr,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS rc, tn + fp AS support FROM t
      UNION ALL
      SELECT '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END, tp + fn FROM t),
f AS (SELECT class, pr, rc, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END AS f1,
             support FROM k)
SELECT class, pr AS precision, rc AS recall, f1, support::BIGINT AS support FROM f
UNION ALL
SELECT 'macro avg', AVG(pr), AVG(rc), AVG(f1), SUM(support)::BIGINT FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN SUM(support) > 0 THEN SUM(pr * support) / SUM(support) ELSE 0.0 END,
       CASE WHEN SUM(support) > 0 THEN SUM(rc * support) / SUM(support) ELSE 0.0 END,
       CASE WHEN SUM(support) > 0 THEN SUM(f1 * support) / SUM(support) ELSE 0.0 END,
       SUM(support)::BIGINT FROM f
"""

_HEX = "md5('ab:' || lead_id::VARCHAR)"
AB_TEST_ASSIGNMENT_SQL = f"""
WITH s AS ({ranking.CURRENT_SCORES_SQL}),
l AS (SELECT lead_id, engaged FROM (
        SELECT lead_id, CASE WHEN lastState IN ('linkedinReplied', 'linkedinInterested') THEN 1
                             WHEN status = 'done' THEN 0 END AS engaged FROM contacts)
      WHERE engaged IS NOT NULL),
d AS (SELECT lead_id, score,
             ('0x' || substr({_HEX}, 1, 8))::UBIGINT::DOUBLE / 4294967296.0
             + ('0x' || substr({_HEX}, 9, 8))::UBIGINT::DOUBLE / 18446744073709551616.0 AS u
      FROM s),
m AS (SELECT lead_id FROM d WHERE u < 0.7 AND score >= 0.769),
c AS (SELECT lead_id FROM (SELECT lead_id, row_number() OVER (ORDER BY u, lead_id) AS rn
                           FROM d WHERE u >= 0.7)
      WHERE rn <= (SELECT COUNT(*) FROM m)),
picked AS (SELECT lead_id, 'model' AS arm FROM m UNION ALL SELECT lead_id, 'control' FROM c),
base AS (SELECT AVG(l.engaged::DOUBLE) AS b FROM s JOIN l ON s.lead_id = l.lead_id),
per AS (SELECT arm, COUNT(*) AS selected, COUNT(l.engaged) AS labelled,
               COUNT(*) FILTER (WHERE l.engaged = 1) AS engaged
        FROM picked LEFT JOIN l ON picked.lead_id = l.lead_id GROUP BY arm)
SELECT a.arm, coalesce(selected, 0)::BIGINT AS selected, coalesce(labelled, 0)::BIGINT AS labelled,
       coalesce(engaged, 0)::BIGINT AS engaged,
       CASE WHEN labelled > 0 THEN engaged / labelled END AS precision,
       CASE WHEN labelled > 0 AND (SELECT b FROM base) > 0
            THEN engaged / labelled / (SELECT b FROM base) END AS lift
FROM (VALUES ('model'), ('control')) a(arm) LEFT JOIN per ON a.arm = per.arm
"""

"""Model evaluation and fusion queries over held-out scores ``model_scores(row_id, model, y, p)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators import evaluate as ev
from ironwatch.session import materialize
from ironwatch.sources.tables import read


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "model_scores").select("row_id", "model", "y", "p")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores, read once and counted, for queries that combine several metrics."""
    return materialize(ev.counted(_scores(spark, tables_dir)))


def confusion_counts(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return ev.confusion_counts(_scores(spark, tables_dir), threshold)


def classification_metrics(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return ev.classification_metrics(_scores(spark, tables_dir), threshold)


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.average_precision(_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc(_scores(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.pr_curve(_scores(spark, tables_dir))


def threshold_search(spark: SparkSession, tables_dir: str, min_recall: float = ev.MIN_RECALL) -> DataFrame:
    return ev.threshold_search(_scores(spark, tables_dir), min_recall)


def threshold_table(spark: SparkSession, tables_dir: str, min_recall: float = ev.MIN_RECALL) -> DataFrame:
    return ev.threshold_table(_counts(spark, tables_dir), min_recall)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.model_comparison(_counts(spark, tables_dir))


def fusion_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.fusion_weights(_scores(spark, tables_dir))


def fused_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.fused_probability(_scores(spark, tables_dir), ev.fusion_weights(_counts(spark, tables_dir)))


def soft_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.soft_vote(_scores(spark, tables_dir))


def evaluate_single(scored: DataFrame, name: str, min_recall: float = ev.MIN_RECALL) -> DataFrame:
    """Average precision, ROC AUC and the chosen threshold's metrics of one score column ``(y, p)``."""
    s = materialize(ev.counted(scored.select(F.lit(name).alias("model"), "y", "p")))
    ap = ev.average_precision(s).select("model", "average_precision")
    auc = ev.roc_auc(s)
    chosen = ev.threshold_search(s, min_recall)
    return ap.join(auc, "model").join(chosen, "model").select(
        "model", "average_precision", "roc_auc", "threshold", "qualified", "precision", "recall", "f1", "accuracy")


def fused_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate_single(fused_probability(spark, tables_dir), "fusion")


def fusion_metric_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted mean of the models' own metrics (an estimate, not an evaluation of fused scores)."""
    scores = _counts(spark, tables_dir)
    weights = ev.fusion_weights(scores)
    comp = ev.model_comparison(scores).join(F.broadcast(weights), "model")
    w = F.col("weight")
    aggs = [F.sum(w * F.col(m)).alias(m) for m in ("average_precision", "precision", "recall", "f1", "threshold")]
    aggs.append((F.sum(F.when(F.col("roc_auc").isNotNull(), w * F.col("roc_auc")))
                 / F.sum(F.when(F.col("roc_auc").isNotNull(), w))).alias("roc_auc"))
    est = comp.agg(*aggs, F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    return est.select("average_precision", "roc_auc", "precision", "recall", "f1", "threshold",
                      F.lit(True).alias("estimated"))


def threshold_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    best = ev.model_comparison(_counts(spark, tables_dir)).where(F.col("rank") == 1)
    return best.select("model", F.col("threshold").alias("risk_alert_threshold"),
                       F.greatest(F.lit(0.9), F.col("threshold")).alias("risk_critical_threshold"))


def write_threshold_config(config: DataFrame, path: str) -> None:
    """Write the serving threshold configuration as one JSON document next to the model artifacts."""
    config.coalesce(1).write.mode("overwrite").json(path)


# --- DuckDB reference SQL ----------------------------------------------------------------------------------------
def _metrics_sql(src: str, extra: str = "") -> str:
    """precision / recall / f1 / accuracy from a relation with tn, fp, fn, tp (zero division gives 0)."""
    return f"""
SELECT *{extra},
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS accuracy
FROM ({src}) m"""


def _confusion_sql(thresholds: str) -> str:
    return f"""
SELECT s.model, g.t AS threshold,
  CAST(sum(CASE WHEN s.p < g.t AND s.y <> 1 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
  CAST(sum(CASE WHEN s.p >= g.t AND s.y <> 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
  CAST(sum(CASE WHEN s.p < g.t AND s.y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
  CAST(sum(CASE WHEN s.p >= g.t AND s.y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp
FROM model_scores s JOIN ({thresholds}) g ON g.model = s.model
GROUP BY s.model, g.t"""


def _with_f1(src: str) -> str:
    return f"""SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM ({_metrics_sql(src)}) q"""


_HALF = "SELECT DISTINCT model, 0.5::DOUBLE AS t FROM model_scores"
_GRID = "SELECT DISTINCT model, CAST(i AS DOUBLE) / 100 AS t FROM model_scores, range(1, 100) r(i)"
_GRID10 = "SELECT DISTINCT model, CAST(i AS DOUBLE) / 10 AS t FROM model_scores, range(1, 10) r(i)"

CONFUSION_COUNTS_SQL = f"SELECT model, threshold, tn, fp, fn, tp FROM ({_confusion_sql(_HALF)}) c"

CLASSIFICATION_METRICS_SQL = (f"SELECT model, threshold, accuracy, precision, recall, f1 "
                              f"FROM ({_with_f1(_confusion_sql(_HALF))}) x")

AVERAGE_PRECISION_SQL = """
WITH t AS (SELECT model, count(*) AS rows, CAST(sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives
           FROM model_scores GROUP BY model),
v AS (SELECT model, p, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, count(*) AS n FROM model_scores GROUP BY model, p),
c AS (SELECT model, p, sum(pos) OVER w AS tp, sum(n) OVER w AS k
      FROM v WINDOW w AS (PARTITION BY model ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT c.model, c.tp::DOUBLE / t.positives AS recall, c.tp::DOUBLE / c.k AS precision
      FROM c JOIN t USING (model) WHERE t.positives > 0),
s AS (SELECT model, sum((recall - coalesce(prev, 0.0)) * precision) AS ap FROM (
        SELECT *, lag(recall) OVER (PARTITION BY model ORDER BY recall, precision DESC) AS prev FROM r) x
      GROUP BY model)
SELECT t.model, t.rows, t.positives, coalesce(s.ap, 0.0) AS average_precision FROM t LEFT JOIN s USING (model)
"""

ROC_AUC_SQL = """
WITH r AS (SELECT model, y, rank() OVER (PARTITION BY model ORDER BY p) AS lo,
                  count(*) OVER (PARTITION BY model, p) AS ties FROM model_scores),
a AS (SELECT model, sum(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs,
             sum(CASE WHEN y = 1 THEN 1 ELSE 0 END)::DOUBLE AS n1, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END)::DOUBLE AS n0
      FROM r GROUP BY model)
SELECT model, CASE WHEN n1 > 0 AND n0 > 0 THEN (rs - n1 * (n1 + 1) / 2) / (n1 * n0) END AS roc_auc FROM a
"""

PR_CURVE_SQL = """
WITH t AS (SELECT model, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS positives FROM model_scores GROUP BY model),
v AS (SELECT DISTINCT model, p FROM model_scores)
SELECT v.model, v.p AS threshold,
       CAST(sum(CASE WHEN s.y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
       CAST(sum(CASE WHEN s.y = 1 THEN 0 ELSE 1 END) AS BIGINT) AS fp,
       sum(CASE WHEN s.y = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS precision,
       CASE WHEN max(t.positives) = 0 THEN 0.0
            ELSE sum(CASE WHEN s.y = 1 THEN 1 ELSE 0 END)::DOUBLE / max(t.positives) END AS recall
FROM v JOIN model_scores s ON s.model = v.model AND s.p >= v.p JOIN t ON t.model = v.model
GROUP BY v.model, v.p
"""

_SEARCH = f"""
WITH g AS ({_with_f1(_confusion_sql(_GRID))}),
b AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) AS rn FROM g WHERE recall >= 0.75),
h AS ({_with_f1(_confusion_sql(_HALF))})
SELECT h.model, coalesce(b.threshold, 0.5) AS threshold, b.model IS NOT NULL AS qualified,
       coalesce(b.precision, h.precision) AS precision, coalesce(b.recall, h.recall) AS recall,
       coalesce(b.f1, h.f1) AS f1, coalesce(b.accuracy, h.accuracy) AS accuracy
FROM h LEFT JOIN b ON b.model = h.model AND b.rn = 1
"""

THRESHOLD_SEARCH_SQL = _SEARCH

THRESHOLD_TABLE_SQL = f"""
WITH c AS ({_SEARCH}),
g AS (SELECT model, t FROM ({_GRID10}) x UNION SELECT model, threshold AS t FROM c),
m AS ({_with_f1(_confusion_sql("SELECT model, t FROM g"))})
SELECT m.model, m.threshold, m.threshold = c.threshold AS is_best, m.precision, m.recall, m.f1, m.accuracy,
       m.tn, m.fp, m.fn, m.tp
FROM m JOIN c USING (model)
"""

MODEL_COMPARISON_SQL = f"""
WITH a AS ({AVERAGE_PRECISION_SQL}), r AS ({ROC_AUC_SQL}), c AS ({_SEARCH}),
k AS ({_confusion_sql("SELECT model, threshold AS t FROM c")})
SELECT CAST(row_number() OVER (ORDER BY a.average_precision DESC, a.model) AS INTEGER) AS rank, a.model,
       a.average_precision, r.roc_auc, c.threshold, c.precision, c.recall, c.f1, c.accuracy, k.tn, k.fp, k.fn, k.tp
FROM a JOIN r USING (model) JOIN c USING (model) JOIN k ON k.model = a.model AND k.threshold = c.threshold
"""

FUSION_WEIGHTS_SQL = f"""
WITH a AS (SELECT model, greatest(average_precision, 0.0) AS w FROM ({AVERAGE_PRECISION_SQL}) x),
s AS (SELECT sum(w) AS total, count(*) AS n FROM a)
SELECT model, w / total AS weight FROM a, s WHERE n >= 2 AND total > 0
"""

FUSED_PROBABILITY_SQL = f"""
WITH w AS ({FUSION_WEIGHTS_SQL}), n AS (SELECT count(*) AS m FROM w)
SELECT s.row_id, CAST(max(s.y) AS INTEGER) AS y, sum(w.weight * s.p) AS p
FROM model_scores s JOIN w USING (model), n
GROUP BY s.row_id HAVING count(DISTINCT s.model) = max(n.m)
"""

SOFT_VOTE_SQL = """
SELECT row_id, CAST(max(y) AS INTEGER) AS y, avg(p) AS p, CAST(count(*) AS INTEGER) AS models
FROM model_scores GROUP BY row_id
"""

THRESHOLD_CONFIG_SQL = f"""
SELECT model, threshold AS risk_alert_threshold, greatest(0.9, threshold) AS risk_critical_threshold
FROM ({MODEL_COMPARISON_SQL}) c WHERE rank = 1
"""

FUSION_METRIC_ESTIMATE_SQL = f"""
WITH c AS ({MODEL_COMPARISON_SQL}), w AS ({FUSION_WEIGHTS_SQL})
SELECT sum(w.weight * c.average_precision) AS average_precision,
       sum(CASE WHEN c.roc_auc IS NOT NULL THEN w.weight * c.roc_auc END)
         / sum(CASE WHEN c.roc_auc IS NOT NULL THEN w.weight END) AS roc_auc,
       sum(w.weight * c.precision) AS precision, sum(w.weight * c.recall) AS recall, sum(w.weight * c.f1) AS f1,
       sum(w.weight * c.threshold) AS threshold, true AS estimated
FROM c JOIN w USING (model) HAVING count(*) > 0
"""

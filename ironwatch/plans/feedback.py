"""Review feedback jobs: labels, nearest-window samples, normalisation, merge, retrain gate and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.functions.exprs import clamp_api_limit
from ironwatch.operators import feedback as fb
from ironwatch.plans import state
from ironwatch.schemas import camel
from ironwatch.sources.tables import read


def review_label_map(spark: SparkSession, tables_dir: str, mode: str = "stream") -> DataFrame:
    return fb.label_reviews(read(spark, tables_dir, "alert_reviews"), mode)


def nearest_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fb.nearest_window(state.alert_upsert(spark, tables_dir), state.prediction_upsert(spark, tables_dir),
                             state.snapshot_upsert(spark, tables_dir))


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fb.review_samples(read(spark, tables_dir, "alert_reviews"), nearest_window_join(spark, tables_dir))


def alert_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the review stream: the training sample table after all reviews."""
    return _samples(spark, tables_dir).select(*fb.SAMPLE_COLUMNS)


def feedback_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fb.normalise_feedback(alert_review_job(spark, tables_dir))


def training_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ironwatch.plans.training import training_set_build
    merged = fb.merge_training(training_set_build(spark, tables_dir), feedback_normalize(spark, tables_dir))
    return merged.select(*fb.MERGED_COLUMNS, "base_rows", "feedback_rows")


def retrain_gate(spark: SparkSession, tables_dir: str, minimum: int = 10) -> DataFrame:
    labels = state.review_feedback_upsert(spark, tables_dir).agg(F.count(F.lit(1)).alias("review_labels"))
    samples = feedback_normalize(spark, tables_dir).agg(F.count(F.lit(1)).alias("feedback_samples"))
    gate = labels.crossJoin(samples)
    return gate.withColumn("retrain", ~((F.col("review_labels") < minimum) & (F.col("feedback_samples") < minimum)))


def alert_verdicts(reviews: DataFrame) -> DataFrame:
    """``alert_id`` and ``verdict``, the label of its last usable review."""
    return reviews.withColumn("verdict", fb.stream_label("review_label")).where(F.col("verdict").isNotNull()) \
        .groupBy("alert_id").agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))


def alert_rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many alerts of each type people confirmed or found false, by the last usable review of each alert."""
    alerts = state.alert_upsert(spark, tables_dir).select("alert_id", "alert_type") \
        .join(alert_verdicts(read(spark, tables_dir, "alert_reviews")), "alert_id", "left")
    counts = alerts.groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.count("verdict").alias("reviewed"),
        F.count(F.when(F.col("verdict") == 1, 1)).alias("confirmed"),
        F.count(F.when(F.col("verdict") == 0, 1)).alias("false_alarms"))
    return counts.withColumn("precision", F.when(F.col("reviewed") > 0, F.col("confirmed") / F.col("reviewed")))


def mark_alerts_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fb.mark_reviewed(state.alert_upsert(spark, tables_dir), read(spark, tables_dir, "alert_reviews"))


def review_label_export(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    reviews = read(spark, tables_dir, "alert_reviews")
    alerts = state.alert_upsert(spark, tables_dir).select("alert_id", "machine_id", "event_time", "risk_probability",
                                                        "rul", "risk_level", "alert_type")
    n = clamp_api_limit(limit)
    top = reviews.select("review_id", "alert_id", "reviewer", "review_label", "review_comment", "reviewed_at") \
        .orderBy(F.desc("reviewed_at"), F.desc("review_id")).limit(n)
    j = top.join(alerts, "alert_id", "left")
    return j.select("review_id", "alert_id", "reviewer", "review_label", "review_comment", "reviewed_at",
                    "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type")


def feedback_sample_export(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    samples = _samples(spark, tables_dir).where(F.col("sample_count").isNotNull())
    n = clamp_api_limit(limit)
    top = samples.orderBy(F.desc("reviewed_at"), F.asc("alert_id")).limit(n)
    cols = ["alert_id", "machine_id", "window_start", "window_end", "sample_count", "cycle_start", "cycle_end", "rul",
            "risk_label", "review_label", "reviewer"]
    return top.select(*[F.col(c).alias(camel(c)) for c in cols])


# --- DuckDB reference SQL ----------------------------------------------------------------------------------------
ALERT_RULE_QUALITY_SQL = f"""
WITH r AS (SELECT alert_id, CASE WHEN upper(trim(review_label)) IN ('TRUE_POSITIVE', 'CONFIRMED_RISK', 'HIGH_RISK', '1')
                                 THEN 1
                                 WHEN upper(trim(review_label)) IN ('FALSE_POSITIVE', 'NORMAL', 'LOW_RISK', '0')
                                 THEN 0 END AS verdict, reviewed_at, review_id FROM alert_reviews),
v AS (SELECT alert_id, verdict FROM r WHERE verdict IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT alert_type, count(*) AS alerts, count(verdict) AS reviewed, count(*) FILTER (verdict = 1) AS confirmed,
       count(*) FILTER (verdict = 0) AS false_alarms,
       count(*) FILTER (verdict = 1) / nullif(count(verdict), 0) AS precision
FROM ({state.ALERT_UPSERT_SQL}) a LEFT JOIN v USING (alert_id) GROUP BY alert_type
"""

REVIEW_LABEL_MAP_SQL = """
SELECT review_id, alert_id, review_label,
       CAST(CASE WHEN upper(trim(review_label)) IN ('TRUE_POSITIVE', 'CONFIRMED_RISK', 'HIGH_RISK', '1') THEN 1
                 WHEN upper(trim(review_label)) IN ('FALSE_POSITIVE', 'NORMAL', 'LOW_RISK', '0') THEN 0 END
            AS INTEGER) AS label
FROM alert_reviews
"""

_W = ["window_start", "window_end", "sample_count", "cycle_start", "cycle_end",
      *[f"{c}_{s}" for c in ("pressure", "temperature", "speed") for s in ("min", "max", "avg", "std", "trend")]]

NEAREST_WINDOW_JOIN_SQL = f"""
WITH a AS ({state.ALERT_UPSERT_SQL}), p AS ({state.PREDICTION_UPSERT_SQL}), s AS ({state.SNAPSHOT_UPSERT_SQL}),
c AS (SELECT a.alert_id, p.prediction_id, a.machine_id, abs(a.event_time - p.window_end) AS gap_ms,
             row_number() OVER (PARTITION BY a.alert_id ORDER BY abs(a.event_time - p.window_end), p.window_end,
                                p.prediction_id) AS rn
      FROM a JOIN p ON p.machine_id = a.machine_id)
SELECT c.alert_id, c.prediction_id, c.machine_id, c.gap_ms,
       {", ".join(f"coalesce(s.{x}, p.{x}) AS {x}" for x in _W)}, p.rul, p.risk_label
FROM c JOIN p ON p.prediction_id = c.prediction_id
LEFT JOIN s ON s.machine_id = p.machine_id AND s.window_end = p.window_end
WHERE c.rn = 1
"""

ALERT_REVIEW_JOB_SQL = f"""
WITH n AS ({NEAREST_WINDOW_JOIN_SQL}),
l AS ({REVIEW_LABEL_MAP_SQL}),
r AS (SELECT r.alert_id, r.review_label, r.reviewer, l.label,
             row_number() OVER (PARTITION BY r.alert_id ORDER BY r.reviewed_at DESC, r.review_id DESC) AS rn
      FROM alert_reviews r JOIN l ON l.review_id = r.review_id WHERE l.label IS NOT NULL)
SELECT n.alert_id, n.machine_id, {", ".join(f"n.{x}" for x in _W)}, n.rul, n.risk_label, r.review_label,
       r.reviewer, r.label
FROM n JOIN r ON r.alert_id = n.alert_id AND r.rn = 1
"""

MARK_ALERTS_REVIEWED_SQL = f"""
WITH a AS ({state.ALERT_UPSERT_SQL}),
r AS (SELECT alert_id, max(reviewed_at) AS reviewed_at FROM alert_reviews
      WHERE alert_id IS NOT NULL AND trim(alert_id) <> '' AND review_label IS NOT NULL AND trim(review_label) <> ''
      GROUP BY alert_id)
SELECT a.alert_id, CASE WHEN r.reviewed_at > a.updated_at THEN 'REVIEWED' ELSE a.status END AS status, r.reviewed_at
FROM a LEFT JOIN r ON r.alert_id = a.alert_id
"""

REVIEW_LABEL_EXPORT_SQL = f"""
WITH a AS ({state.ALERT_UPSERT_SQL})
SELECT r.review_id, r.alert_id, r.reviewer, r.review_label, r.review_comment, r.reviewed_at, a.machine_id,
       a.event_time, a.risk_probability, a.rul, a.risk_level, a.alert_type
FROM alert_reviews r LEFT JOIN a ON a.alert_id = r.alert_id
ORDER BY r.reviewed_at DESC, r.review_id DESC LIMIT 50
"""

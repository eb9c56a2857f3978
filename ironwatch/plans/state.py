"""Current-state tables merged from the message logs, and the latest-state caches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators import scoring, upsert
from ironwatch.schemas import PREDICTION_COLUMNS, WINDOW_FEATURES, camel
from ironwatch.sources.tables import read


def prediction_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.PREDICTIONS.merge(read(spark, tables_dir, "risk_predictions"))


def alert_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.ALERTS.merge(read(spark, tables_dir, "alert_events"))


def snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.SNAPSHOTS.merge(read(spark, tables_dir, "feature_snapshots"))


def recommendation_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.RECOMMENDATIONS.merge(read(spark, tables_dir, "maintenance_recommendations"))


def review_feedback_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.merge_review_feedback(read(spark, tables_dir, "alert_reviews"))


def latest_risk_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest prediction per machine by (window_end, event_time, prediction_id)."""
    preds = prediction_upsert(spark, tables_dir)
    return upsert.latest_by(preds, ["machine_id"], ["window_end", "event_time", "prediction_id"],
                            ["prediction_id", "window_end", "risk_probability", "risk_label", "risk_level", "rul",
                             "model_version"])


def rul_level_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = prediction_upsert(spark, tables_dir)
    return scoring.rul_level(preds).select("prediction_id", "machine_id", "window_end", "rul", "rul_level")


def latest_rul_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels = rul_level_only(spark, tables_dir)
    return upsert.latest_by(levels, ["machine_id"], ["window_end", "prediction_id"],
                            ["window_end", "rul", "rul_level"])


def latest_recommendation_by_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = read(spark, tables_dir, "maintenance_recommendations")
    return upsert.latest_by(recs, ["alert_id"], ["created_at", "recommendation_id"],
                            ["recommendation_id", "machine_id", "action", "spare_parts", "work_order_priority",
                             "similar_case_id", "score", "created_at"])


def prediction_json_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merged prediction as a camelCase JSON message (nulls omitted)."""
    preds = prediction_upsert(spark, tables_dir)
    body = F.struct(*[F.col(c).alias(camel(c)) for c in PREDICTION_COLUMNS])
    return preds.select("prediction_id", F.to_json(body).alias("value"))


# --- DuckDB reference SQL (tests compare the Spark jobs above with these) ---------------------------------------
_FEATURES = ", ".join(f"l.{c}" for c in WINDOW_FEATURES)

PREDICTION_UPSERT_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY received_at, msg_id) AS rf,
            row_number() OVER (PARTITION BY prediction_id ORDER BY received_at DESC, msg_id DESC) AS rl
  FROM risk_predictions)
SELECT f.prediction_id, f.machine_id, f.window_start, f.window_end, f.cycle_start, f.cycle_end,
       l.rul, l.risk_probability, l.risk_label, l.risk_level, l.model_version, l.event_time, l.sample_count,
       {_FEATURES}, f.received_at AS created_at, l.received_at AS updated_at
FROM o f JOIN o l ON f.prediction_id = l.prediction_id AND f.rf = 1 AND l.rl = 1
"""

ALERT_UPSERT_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY created_at, message, risk_probability) AS rf,
            row_number() OVER (PARTITION BY alert_id ORDER BY created_at DESC, message DESC,
                               risk_probability DESC) AS rl
  FROM alert_events)
SELECT f.alert_id, f.machine_id, f.event_time, l.risk_probability, l.rul, l.risk_level, f.alert_type, l.message,
       f.source, l.status, f.model_version, f.created_at, l.created_at AS updated_at
FROM o f JOIN o l ON f.alert_id = l.alert_id AND f.rf = 1 AND l.rl = 1
"""

SNAPSHOT_UPSERT_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY feature_id ORDER BY created_at, event_time, sample_count) AS rf,
            row_number() OVER (PARTITION BY feature_id ORDER BY created_at DESC, event_time DESC,
                               sample_count DESC) AS rl
  FROM feature_snapshots)
SELECT f.feature_id, f.machine_id, f.window_start, f.window_end, l.sample_count, l.cycle_start, l.cycle_end,
       {_FEATURES}, l.event_time, f.created_at, l.created_at AS updated_at
FROM o f JOIN o l ON f.feature_id = l.feature_id AND f.rf = 1 AND l.rl = 1
"""

RECOMMENDATION_UPSERT_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id, machine_id, action, similar_case_id
                               ORDER BY created_at, recommendation_id) AS rf,
            row_number() OVER (PARTITION BY alert_id, machine_id, action, similar_case_id
                               ORDER BY created_at DESC, recommendation_id DESC) AS rl
  FROM maintenance_recommendations
  WHERE alert_id IS NOT NULL AND machine_id IS NOT NULL AND action IS NOT NULL AND similar_case_id IS NOT NULL)
SELECT f.recommendation_id, f.alert_id, f.machine_id, f.action, l.spare_parts, l.work_order_priority,
       f.similar_case_id, l.score, f.created_at, l.created_at AS updated_at
FROM k f JOIN k l ON f.alert_id = l.alert_id AND f.machine_id = l.machine_id AND f.action = l.action
                 AND f.similar_case_id = l.similar_case_id AND f.rf = 1 AND l.rl = 1
UNION ALL
SELECT recommendation_id, alert_id, machine_id, action, spare_parts, work_order_priority, similar_case_id, score,
       created_at, created_at AS updated_at
FROM maintenance_recommendations
WHERE alert_id IS NULL OR machine_id IS NULL OR action IS NULL OR similar_case_id IS NULL
"""

REVIEW_FEEDBACK_UPSERT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY reviewed_at DESC, review_id DESC) AS rl,
            count(*) OVER (PARTITION BY alert_id) AS review_count
  FROM alert_reviews WHERE alert_id IS NOT NULL AND trim(alert_id) <> '')
SELECT alert_id, review_label, reviewer, review_comment,
       coalesce(event_time, CAST(floor(epoch_us(reviewed_at) / 1000) AS BIGINT)) AS event_time, review_count
FROM r WHERE rl = 1
"""

LATEST_RISK_BY_MACHINE_SQL = f"""
WITH p AS ({PREDICTION_UPSERT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY window_end DESC, event_time DESC,
                                   prediction_id DESC) AS rn FROM p)
SELECT machine_id, prediction_id, window_end, risk_probability, risk_label, risk_level, rul, model_version
FROM r WHERE rn = 1
"""

RUL_LEVEL_ONLY_SQL = f"""
WITH p AS ({PREDICTION_UPSERT_SQL})
SELECT prediction_id, machine_id, window_end, coalesce(rul, -1.0) AS rul,
       CASE WHEN rul IS NULL THEN 'UNKNOWN' WHEN rul < 30 THEN 'HIGH_RISK' WHEN rul < 70 THEN 'MEDIUM_RISK'
            ELSE 'NORMAL' END AS rul_level
FROM p
"""

LATEST_RUL_BY_MACHINE_SQL = f"""
WITH l AS ({RUL_LEVEL_ONLY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY window_end DESC, prediction_id DESC) AS rn
      FROM l)
SELECT machine_id, window_end, rul, rul_level FROM r WHERE rn = 1
"""

LATEST_RECOMMENDATION_BY_ALERT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY created_at DESC, recommendation_id DESC)
                     AS rn FROM maintenance_recommendations)
SELECT alert_id, recommendation_id, machine_id, action, spare_parts, work_order_priority, similar_case_id, score,
       created_at
FROM r WHERE rn = 1
"""

"""Dashboard and service queries over the current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.functions.exprs import clamp_api_limit, clamp_dashboard_limit, norm_text
from ironwatch.operators.frames import top_ranked
from ironwatch.plans import state


def overview_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = state.prediction_upsert(spark, tables_dir)
    high = (F.col("risk_label") == 1) | norm_text("risk_level").isin("HIGH", "CRITICAL")
    p = preds.agg(F.count(F.lit(1)).alias("predictions"),
                  F.countDistinct(F.when(high, F.col("machine_id"))).alias("high_risk_machines"))
    a = state.alert_upsert(spark, tables_dir).agg(F.count(F.lit(1)).alias("alerts"))
    r = state.recommendation_upsert(spark, tables_dir).agg(F.count(F.lit(1)).alias("recommendations"))
    f = state.review_feedback_upsert(spark, tables_dir).agg(F.count(F.lit(1)).alias("feedback"))
    # four one-row aggregates side by side
    return p.crossJoin(a).crossJoin(r).crossJoin(f)


def _distribution(df: DataFrame, key) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def risk_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = state.prediction_upsert(spark, tables_dir)
    return _distribution(preds, norm_text("risk_level").alias("risk_level")).orderBy(F.desc("count"), "risk_level")


def alert_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    alerts = state.alert_upsert(spark, tables_dir)
    return _distribution(alerts, "alert_type").orderBy(F.desc("count"), "alert_type")


def priority_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = state.recommendation_upsert(spark, tables_dir)
    return _distribution(recs, "work_order_priority").orderBy(F.desc("count"), "work_order_priority")


def review_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb = state.review_feedback_upsert(spark, tables_dir)
    label = norm_text("review_label")
    key = F.when(label != "", label).alias("review_label")
    return _distribution(fb, key).orderBy(F.desc("count"), "review_label")


def top_risk_machines(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Machines by their highest predicted probability, with the level of their latest prediction.  One
    aggregation replaces the per-machine correlated subquery."""
    preds = state.prediction_upsert(spark, tables_dir)
    per = preds.groupBy("machine_id").agg(
        F.max("risk_probability").alias("max_probability"),
        F.max_by("risk_level", F.struct("window_end", "prediction_id")).alias("latest_level"))
    per = per.where(F.col("max_probability").isNotNull())
    n = clamp_dashboard_limit(limit, 10)
    return top_ranked(per, [F.desc("max_probability"), F.asc("machine_id")], n).select(
        "rank", "machine_id", "max_probability", "latest_level")


def latest_predictions(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    preds = state.prediction_upsert(spark, tables_dir)
    n = clamp_dashboard_limit(limit, 20)
    return top_ranked(preds, [F.desc("window_end"), F.asc("prediction_id")], n).select(
        "rank", "prediction_id", "machine_id", "window_end", "risk_probability", "risk_level", "rul", "model_version")


def latest_alerts(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    alerts = state.alert_upsert(spark, tables_dir)
    n = clamp_dashboard_limit(limit, 20)
    return top_ranked(alerts, [F.desc("event_time"), F.asc("alert_id")], n).select(
        "rank", "alert_id", "machine_id", "event_time", "risk_level", "alert_type", "status")


def latest_recommendations(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    recs = state.recommendation_upsert(spark, tables_dir)
    n = clamp_dashboard_limit(limit, 20)
    return top_ranked(recs, [F.desc("updated_at"), F.desc("recommendation_id")], n).select(
        "rank", "recommendation_id", "alert_id", "machine_id", "work_order_priority", "similar_case_id", "score",
        "updated_at")


def high_risk_alerts(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    alerts = state.alert_upsert(spark, tables_dir).where(norm_text("risk_level").isin("HIGH", "CRITICAL"))
    return top_ranked(alerts, [F.desc("event_time"), F.asc("alert_id")], limit).select(
        "rank", "alert_id", "machine_id", "event_time", "risk_probability", "rul", "risk_level", "alert_type")


def machine_risk_trend(spark: SparkSession, tables_dir: str, machine_id: int = 7, from_ms: int | None = None,
                       to_ms: int | None = None) -> DataFrame:
    preds = state.prediction_upsert(spark, tables_dir).where(F.col("machine_id") == machine_id)
    if from_ms is not None:
        preds = preds.where(F.col("window_end") >= from_ms)
    if to_ms is not None:
        preds = preds.where(F.col("window_end") < to_ms)
    return preds.select("prediction_id", "window_end", "risk_probability", "rul").orderBy("window_end",
                                                                                           "prediction_id")


def risk_trend_5m(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Mean probability per five-minute bucket over the thirty minutes up to ``now_ms`` (default: the newest
    window end, computed as a one-row aggregate and broadcast)."""
    preds = state.prediction_upsert(spark, tables_dir)
    if now_ms is None:
        now = preds.agg(F.max("window_end").alias("_now"))
    else:
        now = spark.range(1).select(F.lit(now_ms).cast("bigint").alias("_now"))
    recent = preds.crossJoin(F.broadcast(now)).where(
        (F.col("window_end") >= F.col("_now") - 1_800_000) & (F.col("window_end") <= F.col("_now")))
    bucket = (F.floor(F.col("window_end") / 300_000) * 300).cast("bigint").alias("bucket")
    return recent.groupBy(bucket).agg(F.avg("risk_probability").alias("avg_probability"),
                                      F.count(F.lit(1)).alias("predictions")).orderBy("bucket")


def alerts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    alerts = state.alert_upsert(spark, tables_dir)
    return (alerts.groupBy(F.date_trunc("hour", "created_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("alerts")).orderBy("hour"))


def alerts_by_status(spark: SparkSession, tables_dir: str, status: str | None = None, limit: int = 50
                     ) -> DataFrame:
    alerts = state.alert_upsert(spark, tables_dir)
    if status is not None:
        alerts = alerts.where(F.col("status") == status)
    n = clamp_api_limit(limit)
    return top_ranked(alerts, [F.desc("created_at"), F.asc("alert_id")], n).select(
        "rank", "alert_id", "machine_id", "event_time", "risk_level", "alert_type", "status", "created_at")


def risk_history(spark: SparkSession, tables_dir: str, machine_id: int = 7, limit: int = 50) -> DataFrame:
    preds = state.prediction_upsert(spark, tables_dir).where(F.col("machine_id") == machine_id)
    n = clamp_api_limit(limit)
    order = [F.desc("window_end"), F.desc("event_time"), F.desc("prediction_id")]
    return top_ranked(preds, order, n).select(
        "rank", "prediction_id", "window_end", "risk_probability", "risk_label", "risk_level", "rul")


def recommendations_lookup(spark: SparkSession, tables_dir: str, alert_id: str | None = None,
                           machine_id: int | None = None, limit: int = 50) -> DataFrame:
    recs = state.recommendation_upsert(spark, tables_dir)
    if alert_id is not None and alert_id.strip():
        recs = recs.where(F.col("alert_id") == alert_id.strip())
    elif machine_id is not None:
        recs = recs.where(F.col("machine_id") == machine_id)
    n = clamp_api_limit(limit)
    return top_ranked(recs, [F.desc("updated_at"), F.desc("recommendation_id")], n).select(
        "rank", "recommendation_id", "alert_id", "machine_id", "action", "work_order_priority", "score",
        "updated_at")


# --- DuckDB reference SQL ----------------------------------------------------------------------------------------
_P = f"({state.PREDICTION_UPSERT_SQL})"
_A = f"({state.ALERT_UPSERT_SQL})"
_R = f"({state.RECOMMENDATION_UPSERT_SQL})"
_F = f"({state.REVIEW_FEEDBACK_UPSERT_SQL})"

OVERVIEW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM {_P} p) AS predictions,
       (SELECT count(DISTINCT machine_id) FROM {_P} p
         WHERE risk_label = 1 OR upper(trim(risk_level)) IN ('HIGH', 'CRITICAL')) AS high_risk_machines,
       (SELECT count(*) FROM {_A} a) AS alerts,
       (SELECT count(*) FROM {_R} r) AS recommendations,
       (SELECT count(*) FROM {_F} f) AS feedback
"""

RISK_LEVEL_DISTRIBUTION_SQL = f"""
SELECT upper(trim(risk_level)) AS risk_level, count(*) AS count FROM {_P} p GROUP BY 1
"""

ALERT_TYPE_DISTRIBUTION_SQL = f"SELECT alert_type, count(*) AS count FROM {_A} a GROUP BY 1"

PRIORITY_DISTRIBUTION_SQL = f"SELECT work_order_priority, count(*) AS count FROM {_R} r GROUP BY 1"

REVIEW_LABEL_DISTRIBUTION_SQL = f"""
SELECT nullif(upper(trim(review_label)), '') AS review_label, count(*) AS count FROM {_F} f GROUP BY 1
"""

TOP_RISK_MACHINES_SQL = f"""
WITH p AS {_P},
l AS (SELECT machine_id, risk_level,
             row_number() OVER (PARTITION BY machine_id ORDER BY window_end DESC, prediction_id DESC) AS rn FROM p),
m AS (SELECT machine_id, max(risk_probability) AS max_probability FROM p GROUP BY machine_id
      HAVING max(risk_probability) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY m.max_probability DESC, m.machine_id) AS INTEGER) AS rank, m.machine_id,
       m.max_probability, l.risk_level AS latest_level
FROM m JOIN l ON l.machine_id = m.machine_id AND l.rn = 1
ORDER BY m.max_probability DESC, m.machine_id LIMIT 10
"""

LATEST_PREDICTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY window_end DESC, prediction_id) AS INTEGER) AS rank, prediction_id,
       machine_id, window_end, risk_probability, risk_level, rul, model_version
FROM {_P} p ORDER BY window_end DESC, prediction_id LIMIT 20
"""

LATEST_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, alert_id) AS INTEGER) AS rank, alert_id, machine_id,
       event_time, risk_level, alert_type, status
FROM {_A} a ORDER BY event_time DESC, alert_id LIMIT 20
"""

LATEST_RECOMMENDATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, recommendation_id DESC) AS INTEGER) AS rank,
       recommendation_id, alert_id, machine_id, work_order_priority, similar_case_id, score, updated_at
FROM {_R} r ORDER BY updated_at DESC, recommendation_id DESC LIMIT 20
"""

HIGH_RISK_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, alert_id) AS INTEGER) AS rank, alert_id, machine_id,
       event_time, risk_probability, rul, risk_level, alert_type
FROM {_A} a WHERE upper(trim(risk_level)) IN ('HIGH', 'CRITICAL')
ORDER BY event_time DESC, alert_id LIMIT 50
"""

MACHINE_RISK_TREND_SQL = f"""
SELECT prediction_id, window_end, risk_probability, rul FROM {_P} p WHERE machine_id = 7
ORDER BY window_end, prediction_id
"""

RISK_TREND_5M_SQL = f"""
WITH p AS {_P}, n AS (SELECT max(window_end) AS now FROM p)
SELECT CAST(floor(window_end / 300000) * 300 AS BIGINT) AS bucket, avg(risk_probability) AS avg_probability,
       count(*) AS predictions
FROM p, n WHERE window_end BETWEEN n.now - 1800000 AND n.now GROUP BY 1
"""

ALERTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, count(*) AS alerts FROM {_A} a GROUP BY 1
"""

ALERTS_BY_STATUS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, alert_id) AS INTEGER) AS rank, alert_id, machine_id,
       event_time, risk_level, alert_type, status, created_at
FROM {_A} a ORDER BY created_at DESC, alert_id LIMIT 50
"""

RISK_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY window_end DESC, event_time DESC, prediction_id DESC) AS INTEGER) AS rank,
       prediction_id, window_end, risk_probability, risk_label, risk_level, rul
FROM {_P} p WHERE machine_id = 7 ORDER BY window_end DESC, event_time DESC, prediction_id DESC LIMIT 50
"""

RECOMMENDATIONS_LOOKUP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, recommendation_id DESC) AS INTEGER) AS rank,
       recommendation_id, alert_id, machine_id, action, work_order_priority, score, updated_at
FROM {_R} r ORDER BY updated_at DESC, recommendation_id DESC LIMIT 50
"""

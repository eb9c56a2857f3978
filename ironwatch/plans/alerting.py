"""Scoring and alert jobs over the merged prediction and snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators import alerts, scoring
from ironwatch.plans import state
from ironwatch.sources.tables import read


def fallback_risk_score(spark: SparkSession, tables_dir: str, version: str = scoring.DEFAULT_MODEL_VERSION
                        ) -> DataFrame:
    """Fallback rule score for every stored snapshot write."""
    snaps = read(spark, tables_dir, "feature_snapshots")
    scored = scoring.score_fallback(snaps, version)
    return scored.select("feature_id", "created_at", "machine_id", "window_end", "prediction_id", "risk_probability",
                         "risk_label", "risk_level", "rul", "model_version")


def rul_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = state.prediction_upsert(spark, tables_dir)
    return scoring.rul_risk(preds).select("prediction_id", "machine_id", "window_end", "rul", "risk_probability",
                                          "risk_label", "risk_level")


def service_risk_level(spark: SparkSession, tables_dir: str, alert: float = 0.70, critical: float = 0.90,
                       mode: str = "v1") -> DataFrame:
    scores = read(spark, tables_dir, "model_scores")
    return scores.select("row_id", "model", "p", (F.col("p") >= alert).cast("int").alias("risk_label"),
                         scoring.service_level(F.col("p"), alert, critical, mode).alias("risk_level"))


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.threshold_alerts(state.prediction_upsert(spark, tables_dir))


def feature_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.feature_alerts(state.prediction_upsert(spark, tables_dir))


def consecutive_risk_alerts(spark: SparkSession, tables_dir: str, within_ms: int = 120_000) -> DataFrame:
    return alerts.consecutive_alerts(state.prediction_upsert(spark, tables_dir), within_ms)


def online_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the online alert stream: all three alert kinds over the final prediction state."""
    return alerts.all_alerts(state.prediction_upsert(spark, tables_dir))


def speed_fluctuation_3x_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.speed_fluctuation_3x(state.prediction_upsert(spark, tables_dir))


def temperature_rise_3x_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.temperature_rise_3x(state.prediction_upsert(spark, tables_dir))


def pressure_jump_alerts(spark: SparkSession, tables_dir: str, ratio: float = 2.0, min_std: float = 1.0
                         ) -> DataFrame:
    return alerts.pressure_jump(state.prediction_upsert(spark, tables_dir), ratio, min_std)


def rul_drop_alerts(spark: SparkSession, tables_dir: str, windows: int = 3) -> DataFrame:
    return alerts.rul_drop(state.prediction_upsert(spark, tables_dir), windows)


def model_and_pattern_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = state.prediction_upsert(spark, tables_dir)
    return alerts.model_and_pattern(alerts.threshold_alerts(preds), alerts.consecutive_alerts(preds))


# --- DuckDB reference SQL ----------------------------------------------------------------------------------------
_P = f"({state.PREDICTION_UPSERT_SQL})"


def _n(x: str, lo: float, hi: float) -> str:
    return f"least(1.0, greatest(0.0, ({x} - {lo}) / {float(hi - lo)}))"


FALLBACK_RISK_SCORE_SQL = f"""
WITH s AS (
  SELECT *, least(1.0, greatest(0.0,
           0.5 * {_n('coalesce(temperature_avg, 0.0)', 1580.0, 1610)}
         + 0.3 * {_n('abs(coalesce(speed_trend, 0.0))', 0.0, 25)}
         + 0.2 * {_n('coalesce(pressure_std, 0.0)', 0.0, 1)})) AS p
  FROM feature_snapshots)
SELECT feature_id, created_at, machine_id, window_end,
       machine_id || '-' || window_end || '-risk-lr-v3-fallback' AS prediction_id, p AS risk_probability,
       CAST(p >= 0.70 AS INTEGER) AS risk_label,
       CASE WHEN p >= 0.90 THEN 'CRITICAL' WHEN p >= 0.70 THEN 'HIGH' ELSE 'LOW' END AS risk_level,
       -1.0 AS rul, 'risk-lr-v3-fallback' AS model_version
FROM s
"""

RUL_RISK_SCORE_SQL = f"""
WITH p AS {_P},
s AS (
  SELECT prediction_id, machine_id, window_end, coalesce(rul, -1.0) AS r,
         least(1.0, greatest(0.0, 0.85 / (1 + exp((coalesce(rul, -1.0) - 60) / 12))
           + 0.15 * (0.3 * {_n('coalesce(pressure_std, 0.0)', 0.0, 8)}
                   + 0.3 * {_n('coalesce(temperature_std, 0.0)', 0.0, 8)}
                   + 0.4 * {_n('abs(coalesce(speed_trend, 0.0))', 0.0, 25)}))) AS q
  FROM p)
SELECT prediction_id, machine_id, window_end, r AS rul, q AS risk_probability, CAST(q >= 0.70 AS INTEGER) AS risk_label,
       CASE WHEN q >= 0.90 OR r <= 30 THEN 'CRITICAL' WHEN q >= 0.70 OR r <= 60 THEN 'HIGH'
            WHEN q >= 0.45 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM s
"""

SERVICE_RISK_LEVEL_SQL = """
SELECT row_id, model, p, CAST(p >= 0.70 AS INTEGER) AS risk_label,
       CASE WHEN p >= 0.90 THEN 'CRITICAL' WHEN p >= 0.70 THEN 'HIGH' WHEN p >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END
         AS risk_level
FROM model_scores
"""

THRESHOLD_ALERTS_SQL = f"""
WITH p AS {_P},
t AS (
  SELECT 'threshold-' || machine_id || '-' || window_end AS alert_id, machine_id, window_end AS event_time,
         risk_probability, rul, risk_level, 'RISK_THRESHOLD' AS alert_type,
         'Device ' || machine_id || ' risk=' || coalesce(risk_level, 'null') || ' probability='
           || coalesce(printf('%.4f', risk_probability), 'null') || ' rul=' || coalesce(printf('%.2f', rul), 'null')
           AS message,
         'ONLINE_INFERENCE' AS source, 'OPEN' AS status, model_version,
         row_number() OVER (PARTITION BY machine_id, window_end ORDER BY prediction_id) AS rn
  FROM p WHERE risk_label IS NOT NULL AND risk_label <> 0)
SELECT alert_id, machine_id, event_time, risk_probability, rul, risk_level, alert_type, message, source, status,
       model_version
FROM t WHERE rn = 1
"""

CONSECUTIVE_RISK_ALERTS_SQL = f"""
WITH p AS {_P},
o AS (SELECT *, lag(risk_label) OVER w AS pl, lag(window_end) OVER w AS pe, lag(risk_probability) OVER w AS pp,
             lag(rul) OVER w AS pr
      FROM p WINDOW w AS (PARTITION BY machine_id ORDER BY window_end, prediction_id)),
c AS (SELECT 'cep-consecutive-' || machine_id || '-' || window_end AS alert_id, machine_id, window_end AS event_time,
             CASE WHEN pp IS NULL THEN risk_probability WHEN risk_probability IS NULL THEN pp
                  ELSE greatest(risk_probability, pp) END AS risk_probability,
             CASE WHEN pr IS NULL THEN rul WHEN rul IS NULL THEN pr ELSE least(rul, pr) END AS rul,
             risk_level, 'CEP_CONSECUTIVE_HIGH_RISK' AS alert_type, 'FLINK_CEP' AS source, 'OPEN' AS status,
             model_version, row_number() OVER (PARTITION BY machine_id, window_end ORDER BY prediction_id) AS rn
      FROM o WHERE risk_label = 1 AND pl = 1 AND window_end - pe < 120000)
SELECT alert_id, machine_id, event_time, risk_probability, rul, risk_level, alert_type, source, status, model_version
FROM c WHERE rn = 1
"""


def _three_in_a_row_sql(cond: str, slug: str, kind: str, level: str) -> str:
    return f"""
WITH p AS {_P},
o AS (SELECT *, coalesce({cond}, false) AS h FROM p),
l AS (SELECT *, lag(h, 1) OVER w AS h1, lag(h, 2) OVER w AS h2
      FROM o WINDOW w AS (PARTITION BY machine_id ORDER BY window_end, prediction_id)),
c AS (SELECT 'feature-{slug}-' || machine_id || '-' || window_end AS alert_id, machine_id, window_end AS event_time,
             risk_probability, rul, '{level}' AS risk_level, '{kind}' AS alert_type,
             row_number() OVER (PARTITION BY machine_id, window_end ORDER BY prediction_id) AS rn
      FROM l WHERE h AND h1 AND h2)
SELECT alert_id, machine_id, event_time, risk_probability, rul, risk_level, alert_type FROM c WHERE rn = 1
"""


SPEED_FLUCTUATION_3X_ALERTS_SQL = _three_in_a_row_sql("coalesce(speed_std, 0.0) >= 5", "speed_3x",
                                                      "SPEED_FLUCTUATION_3X", "HIGH")
TEMPERATURE_RISE_3X_ALERTS_SQL = _three_in_a_row_sql("coalesce(temperature_trend, 0.0) > 0", "temperature_3x",
                                                     "TEMPERATURE_RISING_3X", "MEDIUM")

MODEL_AND_PATTERN_ALERTS_SQL = f"""
WITH t AS ({THRESHOLD_ALERTS_SQL}), c AS ({CONSECUTIVE_RISK_ALERTS_SQL})
SELECT 'composite-model-cep-' || t.machine_id || '-' || t.event_time AS alert_id, t.machine_id, t.event_time,
       CASE WHEN t.risk_probability IS NULL THEN c.risk_probability WHEN c.risk_probability IS NULL
            THEN t.risk_probability ELSE greatest(t.risk_probability, c.risk_probability) END AS risk_probability,
       CASE WHEN t.rul IS NULL THEN c.rul WHEN c.rul IS NULL THEN t.rul ELSE least(t.rul, c.rul) END AS rul,
       'CRITICAL' AS risk_level, 'MODEL_AND_PATTERN' AS alert_type
FROM t JOIN c ON t.machine_id = c.machine_id AND t.event_time = c.event_time
"""

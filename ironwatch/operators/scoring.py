"""Rule-based risk and remaining-life scoring as column expressions.

Three level vocabularies exist side by side and are kept as separate functions:
  * four-step risk level LOW / MEDIUM / HIGH / CRITICAL (``rul_risk``, ``service_level`` v1);
  * three-step life level NORMAL / MEDIUM_RISK / HIGH_RISK (``rul_level``);
  * scoring-service v2 NORMAL / HIGH / CRITICAL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironwatch.functions.exprs import clamp01, norm01, zero_if_null

DEFAULT_MODEL_VERSION = "risk-lr-v3"
ALERT_THRESHOLD = 0.70
CRITICAL_THRESHOLD = 0.90


def fallback_probability() -> Column:
    """Rule score used when no model answers: hot mean temperature, unsteady speed, pressure spread."""
    return clamp01(0.5 * norm01(zero_if_null("temperature_avg"), 1580, 1610)
                   + 0.3 * norm01(F.abs(zero_if_null("speed_trend")), 0, 25)
                   + 0.2 * norm01(zero_if_null("pressure_std"), 0, 1))


def fallback_level(p: Column) -> Column:
    return (F.when(p >= CRITICAL_THRESHOLD, "CRITICAL").when(p >= ALERT_THRESHOLD, "HIGH").otherwise("LOW"))


def prediction_id(machine: Column, window_end: Column, version: Column) -> Column:
    return F.concat_ws("-", machine.cast("string"), window_end.cast("string"), version)


def score_fallback(features: DataFrame, version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Add risk_probability, risk_label, risk_level, rul (-1: no life model), model_version and prediction_id."""
    p = fallback_probability()
    model_version = F.lit(f"{version}-fallback")
    return (features.withColumn("risk_probability", p)
            .withColumn("risk_label", (F.col("risk_probability") >= ALERT_THRESHOLD).cast("int"))
            .withColumn("risk_level", fallback_level(F.col("risk_probability")))
            .withColumn("rul", F.lit(-1.0))
            .withColumn("model_version", model_version)
            .withColumn("prediction_id", prediction_id(F.col("machine_id"), F.col("window_end"), model_version)))


def rul_risk(df: DataFrame) -> DataFrame:
    """Logistic life rule plus feature spread; a null life counts as -1 (unknown), which ranks CRITICAL."""
    rul = F.coalesce(F.col("rul"), F.lit(-1.0))
    spread = (0.3 * norm01(zero_if_null("pressure_std"), 0, 8) + 0.3 * norm01(zero_if_null("temperature_std"), 0, 8)
              + 0.4 * norm01(F.abs(zero_if_null("speed_trend")), 0, 25))
    p = clamp01(0.85 / (1 + F.exp((rul - 60) / 12)) + 0.15 * spread)
    scored = df.withColumn("rul", rul).withColumn("risk_probability", p)
    p, r = F.col("risk_probability"), F.col("rul")
    level = (F.when((p >= 0.90) | (r <= 30), "CRITICAL").when((p >= 0.70) | (r <= 60), "HIGH")
             .when(p >= 0.45, "MEDIUM").otherwise("LOW"))
    return (scored.withColumn("risk_label", (p >= ALERT_THRESHOLD).cast("int")).withColumn("risk_level", level))


def rul_level(df: DataFrame) -> DataFrame:
    """Three-step life level; an unavailable life becomes -1 / UNKNOWN."""
    level = (F.when(F.col("rul").isNull(), "UNKNOWN").when(F.col("rul") < 30, "HIGH_RISK")
             .when(F.col("rul") < 70, "MEDIUM_RISK").otherwise("NORMAL"))
    return df.withColumn("rul_level", level).withColumn("rul", F.coalesce(F.col("rul"), F.lit(-1.0)))


def service_level(p: Column, alert: float = ALERT_THRESHOLD, critical: float = CRITICAL_THRESHOLD,
                  mode: str = "v1") -> Column:
    """Scoring-service levels from configurable thresholds (v1: four steps, v2: CRITICAL / HIGH / NORMAL)."""
    if mode == "v2":
        return F.when(p >= critical, "CRITICAL").when(p >= alert, "HIGH").otherwise("NORMAL")
    medium = max(0.5, 0.7 * alert)
    return (F.when(p >= critical, "CRITICAL").when(p >= alert, "HIGH").when(p >= medium, "MEDIUM")
            .otherwise("LOW"))

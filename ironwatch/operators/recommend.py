"""Maintenance recommendations from the nearest historical case.

The case library is bounded by construction (the 200 most recent recommendations, or five built-in cases), so it
is gathered into a single array row and broadcast to the alerts; every alert then scans that array with
higher-order functions.  No alert x case pair rows are produced and nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironwatch.functions.exprs import clamp01, level_rank

LIBRARY_SIZE = 200

# Built-in cases used when the history is empty: (case_id, risk_probability, rul, risk_level, alert_type).
DEFAULT_CASES = [
    ("CASE-CRITICAL-BEARING", 0.95, 20.0, "CRITICAL", "COMPOSITE_CRITICAL_RISK"),
    ("CASE-HIGH-MODEL-RISK", 0.82, 45.0, "HIGH", "MODEL_HIGH_RISK"),
    ("CASE-MEDIUM-THERMAL", 0.68, 80.0, "MEDIUM", "TEMPERATURE_RISING"),
    ("CASE-MEDIUM-SPEED", 0.62, 90.0, "MEDIUM", "SPEED_FLUCTUATION"),
    ("CASE-MEDIUM-PRESSURE", 0.60, 95.0, "MEDIUM", "PRESSURE_FLUCTUATION"),
]

# Maintenance plans by upper-cased alert type: (plan text, spare parts).  Threshold and model alerts share one.
PLANS = {
    "TEMPERATURE_RISING": ("Inspect the cooling circuit and lubrication", "coolant pump,thermal sensor,lubricant"),
    "SPEED_FLUCTUATION": ("Check rotor balance and the drive coupling", "coupling,bearing set,speed sensor"),
    "PRESSURE_FLUCTUATION": ("Inspect seals and pressure lines", "seal kit,pressure valve,pressure sensor"),
    "COMPOSITE_CRITICAL_RISK": ("Stop the machine for a full inspection",
                                "bearing set,seal kit,coolant pump,control board"),
    "CEP_CONSECUTIVE_HIGH_RISK": ("Schedule an urgent inspection for sustained high risk",
                                  "bearing set,vibration sensor"),
    "MODEL_HIGH_RISK": ("Schedule predictive maintenance for high model risk", "bearing set,filter element"),
    "RISK_THRESHOLD": ("Schedule predictive maintenance for high model risk", "bearing set,filter element"),
}
DEFAULT_PLAN = ("Perform a routine inspection", "inspection kit")


def default_library(spark: SparkSession) -> DataFrame:
    """The built-in cases."""
    return spark.createDataFrame(
        [(i + 1, *c) for i, c in enumerate(DEFAULT_CASES)],
        "case_rank int, case_id string, risk_probability double, rul double, risk_level string, alert_type string")


def case_library(recommendations: DataFrame, alerts: DataFrame, size: int = LIBRARY_SIZE) -> DataFrame:
    """The ``size`` newest recommendations joined to their current alert, numbered from the newest; the built-in
    cases when that leaves nothing."""
    order = [F.desc("created_at"), F.desc("recommendation_id")]
    newest = recommendations.orderBy(*order).limit(size).select("alert_id", "created_at", "recommendation_id")
    joined = F.broadcast(newest).join(alerts.select("alert_id", "risk_probability", "rul", "risk_level",
                                                    "alert_type"), "alert_id")
    # at most ``size`` rows: numbering them in one partition is bounded
    ranked = joined.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("case_rank"),
                           F.col("alert_id").alias("case_id"),
                           F.coalesce("risk_probability", F.lit(0.0)).alias("risk_probability"),
                           F.coalesce("rul", F.lit(0.0)).alias("rul"), "risk_level", "alert_type")
    found = ranked.agg(F.count(F.lit(1)).alias("_n"))
    defaults = default_library(recommendations.sparkSession)
    fallback = defaults.crossJoin(F.broadcast(found)).where(F.col("_n") == 0).drop("_n")
    return ranked.unionByName(fallback)


def library_array(library: DataFrame) -> DataFrame:
    """The whole (bounded) library as one sorted array column ``cases``."""
    case = F.struct("case_rank", "case_id", "risk_probability", "rul", "risk_level", "alert_type")
    return library.agg(F.array_sort(F.collect_list(case)).alias("cases"))


def _differs(a: Column, b: Column) -> Column:
    """Case-insensitive, untrimmed comparison where null never equals anything."""
    return ~F.coalesce(F.upper(a) == F.upper(b), F.lit(False))


def case_distance(p: Column, r: Column, level: Column, kind: Column, c: Column) -> Column:
    return (F.abs(p - c["risk_probability"]) + F.least(F.abs(r - c["rul"]) / 120.0, F.lit(1.0))
            + F.when(_differs(level, c["risk_level"]), 0.25).otherwise(0.0)
            + F.when(_differs(kind, c["alert_type"]), 0.2).otherwise(0.0))


def priority(level: Column) -> Column:
    up = F.upper(level)
    return (F.when(up == "CRITICAL", "P0").when(up == "HIGH", "P1").when(up == "MEDIUM", "P2").otherwise("P3"))


def nearest_case(alerts: DataFrame, library: DataFrame) -> DataFrame:
    """Most similar case per alert (earlier case on ties), the recommendation score and priority."""
    p = F.coalesce(F.col("risk_probability"), F.lit(0.0))
    r = F.coalesce(F.col("rul"), F.lit(999.0))
    j = alerts.crossJoin(F.broadcast(library_array(library)))
    init = F.struct(F.lit(float("inf")).alias("d"), F.lit(None).cast("string").alias("id"))
    best = F.aggregate(
        F.col("cases"), init,
        lambda acc, c: F.when(case_distance(p, r, F.col("risk_level"), F.col("alert_type"), c) < acc["d"],
                              F.struct(case_distance(p, r, F.col("risk_level"), F.col("alert_type"), c).alias("d"),
                                       c["case_id"].alias("id"))).otherwise(acc))
    j = j.withColumn("_best", best)
    u = F.coalesce(F.col("rul"), F.lit(120.0))
    raw = (0.5 * clamp01(p) + 0.3 * (1 - F.least(F.greatest(u, F.lit(0.0)) / 120.0, F.lit(1.0)))
           + 0.2 / (1 + F.col("_best.d")))
    score = F.floor(raw * 10000 + 0.5) / 10000
    return j.select("*", F.col("_best.id").alias("similar_case_id"), F.col("_best.d").alias("distance"),
                    score.alias("score"), priority(F.col("risk_level")).alias("work_order_priority")
                    ).drop("_best", "cases")


def plans_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(k, v[0], v[1]) for k, v in PLANS.items()], "plan_type string, plan string, parts string")


def recommend(alerts: DataFrame, library: DataFrame) -> DataFrame:
    """One recommendation per alert: plan text by alert type, parts, priority, nearest case and score."""
    matched = nearest_case(alerts, library)
    plans = plans_frame(alerts.sparkSession)
    j = matched.join(F.broadcast(plans), F.upper(F.col("alert_type")) == F.col("plan_type"), "left")
    level = F.when(F.col("risk_level").isNull() | (F.trim(F.col("risk_level")) == ""), F.lit("UNKNOWN")) \
        .otherwise(F.col("risk_level"))
    action = F.format_string("%s; level=%s; probability=%.4f; rul=%.2f",
                             F.coalesce(F.col("plan"), F.lit(DEFAULT_PLAN[0])), level,
                             F.coalesce(F.col("risk_probability"), F.lit(0.0)),
                             F.coalesce(F.col("rul"), F.lit(-1.0)))
    return j.select("alert_id", "machine_id", action.alias("action"),
                    F.coalesce(F.col("parts"), F.lit(DEFAULT_PLAN[1])).alias("spare_parts"),
                    "work_order_priority", "similar_case_id", "score")


def _vector(p: Column, rul: Column, level: Column) -> Column:
    urgency = 1 - F.least(F.greatest(F.coalesce(rul, F.lit(120.0)), F.lit(0.0)) / 120.0, F.lit(1.0))
    return F.array(F.coalesce(p, F.lit(0.0)), urgency, level_rank(level) / 4.0)


def cosine_topn(alerts: DataFrame, library: DataFrame, n: int = 3) -> DataFrame:
    """For every alert, the ``n`` cases with the highest cosine similarity of (probability, life urgency, level)
    vectors; ties by case rank."""
    a_vec = _vector(F.col("risk_probability"), F.col("rul"), F.col("risk_level"))
    j = alerts.select("alert_id", a_vec.alias("_v")).crossJoin(F.broadcast(library_array(library)))

    def cos(c: Column) -> Column:
        v = _vector(c["risk_probability"], c["rul"], c["risk_level"])
        dot = F.aggregate(F.zip_with(F.col("_v"), v, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        na = F.sqrt(F.aggregate(F.col("_v"), F.lit(0.0), lambda s, x: s + x * x))
        nb = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
        return F.when((na > 0) & (nb > 0), dot / (na * nb))

    scored = F.transform(F.col("cases"), lambda c: F.struct(F.coalesce(-cos(c), F.lit(2.0)).alias("k"),
                                                            c["case_rank"].alias("case_rank"),
                                                            c["case_id"].alias("case_id"), cos(c).alias("s")))
    top = F.slice(F.array_sort(scored), 1, n)
    out = j.select("alert_id", F.posexplode(top).alias("_pos", "_c"))
    return out.select("alert_id", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_c.case_id").alias("case_id"),
                      F.col("_c.case_rank").alias("case_rank"), F.col("_c.s").alias("similarity"))

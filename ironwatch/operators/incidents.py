"""Work orders: one for each incident of a machine instead of one for each alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironwatch.operators.recommend import priority

GAP_MS = 120_000


def _finite(name: str) -> Column:
    return F.when(~F.isnan(name) & (F.abs(name) < float("inf")), F.col(name))


def spare_parts(recommendations: DataFrame) -> DataFrame:
    """``alert_id`` and the distinct ``parts`` in its recommendations."""
    part = F.explode(F.transform(F.split("spare_parts", ","), lambda p: F.trim(p))).alias("part")
    return recommendations.select("alert_id", part).where("part <> ''").groupBy("alert_id") \
        .agg(F.collect_set("part").alias("parts"))


def work_orders(alerts: DataFrame, recommendations: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row for each longest run of a machine's alerts in which each comes less than ``gap_ms`` after the one before:
    when it began and ended, how urgent it is, and the parts to bring.

    Runs are session windows, which Spark merges while it reads the sorted alerts, so no run is held in memory."""
    rows = alerts.join(spare_parts(recommendations), "alert_id", "left") \
        .withColumn("at", F.timestamp_millis("event_time"))
    gap = f"{1000 * gap_ms - 1} microseconds"  # a session takes in what comes exactly at its end
    life = F.when(F.col("rul") >= 0, _finite("rul"))
    found = rows.groupBy("machine_id", F.session_window("at", gap)).agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"), F.count(F.lit(1)).alias("alerts"),
        F.max(_finite("risk_probability")).alias("risk_probability"), F.min(life).alias("rul"),
        F.min(priority(F.col("risk_level"))).alias("work_order_priority"), F.collect_set("parts").alias("parts"))
    parts = F.array_sort(F.array_distinct(F.flatten("parts")))
    return found.select("machine_id", "first_event", "last_event", "alerts", "risk_probability", "rul",
                        "work_order_priority", F.when(F.size(parts) > 0, F.array_join(parts, ", ")).alias("spare_parts"))

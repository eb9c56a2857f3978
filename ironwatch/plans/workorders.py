"""Maintenance work orders from the alerts that people have not found false."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators.incidents import GAP_MS, work_orders
from ironwatch.plans import state
from ironwatch.plans.feedback import alert_verdicts
from ironwatch.sources.tables import read


def maintenance_work_order_job(spark: SparkSession, tables_dir: str, gap_ms: int = GAP_MS, output_dir: str | None = None
                               ) -> DataFrame:
    """One work order for each incident; alerts whose last usable review calls them false take no part.  With
    ``output_dir``, the table of work orders is written there."""
    false_alarms = alert_verdicts(read(spark, tables_dir, "alert_reviews")).where(F.col("verdict") == 0)
    alerts = state.alert_upsert(spark, tables_dir).join(false_alarms, "alert_id", "left_anti")
    orders = work_orders(alerts, state.recommendation_upsert(spark, tables_dir), gap_ms)
    if output_dir:
        orders.write.mode("overwrite").parquet(output_dir)
    return orders

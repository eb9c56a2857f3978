"""The continuous run gives what the batch jobs give, for any batches and after any restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ironwatch.operators import alerts, notify
from ironwatch.plans import monitoring, sensor
from ironwatch.sources import files
from ironwatch.streaming.monitoring import ConditionMonitor
from tests.conftest import assert_same_rows


def _targets(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/webhook_targets.parquet")


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    """Alerts of the batch jobs, with each alert's targets found by comparing it with every one of them."""
    found = alerts.all_alerts(sensor.online_inference_job(spark, small_dir)).toPandas()
    minimum = [r["min_rank"] for r in notify.active_targets(_targets(spark, small_dir)).collect()]
    ranks = {"CRITICAL": 4, "HIGH": 3, "MEDIUM": 2, "LOW": 1}
    found["work_order_priority"] = found["risk_level"].map({"CRITICAL": "P0", "HIGH": "P1", "MEDIUM": "P2"}).fillna("P3")
    found["notified_targets"] = [sum(ranks.get(level, 0) >= m for m in minimum) for level in found["risk_level"]]
    return found.drop(columns=["source", "status"])


def test_job_over_all_messages(spark, small_dir, expected):
    found = monitoring.condition_monitoring_job(spark, small_dir)
    assert len(expected) > 0 and expected["alert_type"].nunique() > 3
    assert_same_rows(found.toPandas()[list(expected.columns)], expected)


def test_state_does_not_grow_with_the_history(spark):
    """Made-up readings: one machine reports every second for two hours."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    targets = spark.createDataFrame([], "webhook_id long, name string, webhook_type string, webhook_url string, "
                                        "min_risk_level string, enabled int")
    monitor, kept = ConditionMonitor(spark, folder, targets), []
    for i in range(3):
        time = (F.col("id") + 1_000_000) * 1000
        value = F.to_json(F.struct(F.lit(7).alias("machineId"), F.col("id").alias("cycle"), F.lit(1.5).alias("pressure"),
                                   F.lit(1.5).alias("temperature"), F.lit(1.5).alias("speed"), time.alias("eventTime")))
        monitor.process(spark.range(2400 * i, 2400 * (i + 1)).select(
            F.col("id").alias("record_id"), F.timestamp_millis(time).alias("arrival_ts"),
            F.lit("producer").alias("channel"), value.alias("value")), i)
        kept.append(spark.read.parquet(f"{monitor._state(i)['folder']}/readings").count())
    assert kept[0] == kept[1] == kept[2] < 60
    assert monitor.alerts().count() == 0 and len(files.names(spark, f"{folder}/state")) == 6

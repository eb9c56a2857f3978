"""The continuous monitoring run over the sensor messages received so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironwatch.session import work_folder
from ironwatch.sources.tables import read, table_path
from ironwatch.streaming.monitoring import ConditionMonitor
from ironwatch.streaming.windowed import sensor_stream


def condition_monitoring_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             quarantine: bool = False) -> DataFrame:
    """Take in all sensor messages that have arrived and return the current alerts, each with its work-order priority
    and how many notification targets it reaches.  With the ``output_dir`` of an earlier run, only messages that are new
    since then are read."""
    folder = output_dir or work_folder(spark, "monitoring")
    monitor = ConditionMonitor(spark, folder, read(spark, tables_dir, "webhook_targets"), quarantine)
    # as a pattern, the path may be a single file too
    stream = sensor_stream(spark, table_path(tables_dir, "{sensor_feed}"))
    stream.writeStream.foreachBatch(monitor.process).option("checkpointLocation", f"{folder}/progress") \
        .trigger(availableNow=True).start().awaitTermination()
    return monitor.alerts()

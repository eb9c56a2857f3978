"""Written warehouse tables, and readings at the end of time."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ironwatch.operators import lateness
from ironwatch.plans import sensor

LAST = 2**63 - 1


def _messages(spark, folder: str, times: list[int]) -> str:
    """Made-up messages of machine 7, one each second."""
    rows = [(i, 1000 * i, "producer", f'{{"machineId":7,"cycle":{i},"pressure":1.5,"temperature":2.5,"speed":3.5,'
                                      f'"eventTime":{t}}}') for i, t in enumerate(times)]
    frame = spark.createDataFrame(rows, "record_id long, ms long, channel string, value string")
    frame.select("record_id", F.timestamp_millis("ms").alias("arrival_ts"), "channel", "value") \
        .write.parquet(f"{folder}/sensor_feed.parquet")
    return folder


def test_reading_at_the_end_of_time_ends_no_job(spark):
    folder = _messages(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), [1000, 2000, LAST, 3000])
    features = {r["window_start"]: r for r in sensor.offline_warehouse_job(spark, folder).collect()}
    assert len(features) == 2 and features[0]["sample_count"] == 2
    last = features[max(features)]
    assert (last["sample_count"], last["window_end"]) == (1, None)
    late, = sensor.late_reading_audit(spark, folder).collect()
    assert (late["record_id"], late["watermark"]) == (3, LAST - 3000)
    assert sensor.online_inference_job(spark, folder).count() > 0


def test_reconciliation_notices_a_missing_reading(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    features = sensor.offline_warehouse_job(spark, small_dir, output_dir=folder)
    assert features.count() > 0
    detail = spark.read.parquet(f"{folder}/detail")
    verdicts = lambda d: {r["verdict"] for r in sensor.load_reconciliation(spark, small_dir, d).collect()}
    assert verdicts(detail) == verdicts(None) == {"PASS"}
    one = detail.agg(F.min("record_id")).first()[0]
    assert verdicts(detail.where(F.col("record_id") != one)) == {"FAIL"}


@pytest.mark.parametrize("rows, expected", [(10**6, 60_000), (60, 1000), (0, 1)])
def test_busy_minutes_are_cut_into_shorter_buckets(spark, rows, expected):
    feed = spark.range(3600).select(F.timestamp_millis((F.col("id") / 60 * 1000).cast("long")).alias("arrival_ts"))
    assert lateness.bucket_length(feed, rows) == expected

"""Streaming drivers give the batch results, whatever the micro-batch split, and survive a restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ironwatch.operators.upsert import ALERTS
from ironwatch.plans import alerting, sensor
from ironwatch.streaming import keyed, windowed
from tests.conftest import assert_same_rows


def _split_into_files(spark, df, order, parts, folder):
    """Write ``df`` as ``parts`` files in delivery order, oldest file first."""
    tmp = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(*order)))
    os.makedirs(folder, exist_ok=True)
    for i in range(1, parts + 1):
        ranked.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{tmp}/p{i}")
        src = glob.glob(f"{tmp}/p{i}/*.parquet")[0]
        dst = os.path.join(folder, f"{i:03d}.parquet")
        shutil.copy(src, dst)
        os.utime(dst, (1_000 + i, 1_000 + i))


def test_offline_stream_equals_batch_and_resumes(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = spark.read.parquet(f"{small_dir}/sensor_feed.parquet")
    _split_into_files(spark, feed, ["arrival_ts", "record_id"], 4, f"{work}/all")
    os.makedirs(f"{work}/feed")
    files = sorted(glob.glob(f"{work}/all/*.parquet"))
    for f in files[:2]:
        shutil.copy2(f, f"{work}/feed/")
    job = windowed.offline_warehouse(f"{work}/out")
    q = windowed.start(windowed.sensor_stream(spark, f"{work}/feed", max_files_per_trigger=1), job, f"{work}/ckpt")
    q.processAllAvailable()
    q.stop()
    for f in files[2:]:                      # more data arrives while the job is down
        shutil.copy2(f, f"{work}/feed/")
    job = windowed.offline_warehouse(f"{work}/out")
    q = windowed.start(windowed.sensor_stream(spark, f"{work}/feed", max_files_per_trigger=1), job, f"{work}/ckpt")
    q.processAllAvailable()
    q.stop()
    batch = sensor.offline_warehouse_job(spark, small_dir)
    assert_same_rows(job.features(spark).select(*batch.columns).toPandas(), batch.toPandas())
    detail = sensor.dwd_sensor_clean_build(spark, small_dir)
    assert_same_rows(job.detail(spark).select(*detail.columns).toPandas(), detail.toPandas())
    recon = sensor.load_reconciliation(spark, small_dir, job.detail(spark))
    assert recon.where(F.col("verdict") != "PASS").count() == 0


def test_online_stream_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = spark.read.parquet(f"{small_dir}/sensor_feed.parquet")
    _split_into_files(spark, feed, ["arrival_ts", "record_id"], 3, f"{work}/feed")
    job = windowed.online_inference(f"{work}/out", quarantine=True)
    q = windowed.start(windowed.sensor_stream(spark, f"{work}/feed", max_files_per_trigger=1), job, f"{work}/ckpt")
    q.processAllAvailable()
    q.stop()
    batch = sensor.online_inference_job(spark, small_dir)
    assert_same_rows(job.features(spark).select(*batch.columns).toPandas(), batch.toPandas())
    quarantined = spark.read.parquet(f"{work}/out/quarantine").drop("batch_id")
    expected = sensor.sensor_quarantine(spark, small_dir)
    assert_same_rows(quarantined.select(*expected.columns).toPandas(), expected.toPandas())


def test_alert_stream_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    preds = spark.read.parquet(f"{small_dir}/risk_predictions.parquet")
    _split_into_files(spark, preds, ["received_at", "msg_id"], 3, f"{work}/preds")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in preds.schema.fields)
    job = keyed.online_alerts(f"{work}/alerts")
    q = keyed.start(keyed.message_stream(spark, f"{work}/preds", schema, max_files_per_trigger=1), job,
                    f"{work}/ckpt")
    q.processAllAvailable()
    q.stop()
    batch = alerting.online_alert_job(spark, small_dir)
    assert_same_rows(job.current(spark).select(*batch.columns).toPandas(), batch.toPandas())

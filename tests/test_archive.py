"""Training sets from message archives, repaired feature tables, and engine lives."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ironwatch.operators import engine_life
from ironwatch.plans import engines, sensor, training
from ironwatch.schemas import FEATURE_TABLE_COLUMNS, PREDICTION_COLUMNS, camel
from ironwatch.sources import archive
from tests.conftest import assert_same_rows


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_archive_gives_the_training_set(spark, tables, request):
    folder, out = request.getfixturevalue(tables), _folder()
    messages = spark.read.parquet(f"{folder}/risk_predictions.parquet")
    archive.write_archive(messages, f"{out}/archive", ["received_at", "msg_id"], PREDICTION_COLUMNS)
    found = training.training_from_archive(spark, f"{out}/archive", out)
    log = messages.toPandas().sort_values(["received_at", "msg_id"])
    first = log.drop_duplicates(["machine_id", "window_start", "window_end", "cycle_end"])[FEATURE_TABLE_COLUMNS]
    first = first.replace([math.inf, -math.inf], None)
    first["rul"] = first.groupby("machine_id")["cycle_end"].transform("max") - first["cycle_end"]
    first["risk_label"] = (first["rul"] <= 30).astype(int)
    assert_same_rows(found.toPandas(), first)
    assert spark.read.json(f"{out}/skipped").first()["skipped_lines"] == 0
    order = [tuple(r) for r in spark.read.option("header", True).csv(f"{out}/training")
             .selectExpr("int(machine_id)", "int(cycle_end)", "bigint(window_start)").collect()]
    assert order == sorted(order)


def _line(**values) -> str:
    names = {c: 1 for c in FEATURE_TABLE_COLUMNS} | values
    return "{" + ", ".join(f'"{camel(c)}": {v}' for c, v in names.items() if v is not None) + "}"


def test_lines_that_are_no_messages_are_skipped(spark):
    """Made-up archive lines."""
    path = f"{_folder()}/archive.jsonl"
    lines = [_line(speed_avg=5), "", "  ", "[1]", "null", '{"machineId": 1', _line(speed_avg=6), _line(cycle_end=9, speed_std="null")]
    with open(path, "w") as file:
        file.write("\n".join(lines))
    read = archive.read_archive(spark, path)
    assert read.where("NOT accepted").count() == 5
    rows = {r["cycle_end"]: r for r in training.archived_training_set(read).collect()}
    assert len(rows) == 2 and rows[1]["speed_avg"] == 5 and rows[1]["rul"] == 8 and rows[9]["speed_std"] is None


def test_missing_features_and_files(spark):
    folder = _folder()
    assert archive.read_archive(spark, f"{folder}/none").count() == 0
    assert archive.read_training_csv(spark, f"{folder}/none").count() == 0
    open(f"{folder}/empty", "w").close()
    assert training.archived_training_set(archive.read_archive(spark, f"{folder}/empty")).count() == 0
    with open(f"{folder}/some", "w") as file:
        file.write(_line(speed_std=None))
    with pytest.raises(ValueError, match="speed_std"):
        archive.read_archive(spark, f"{folder}/some")


def test_backfill_replaces_only_windows_with_late_readings(spark, small_dir):
    folder = _folder()
    late = {(r["machine_id"], r["window_start"]): r["n"] for r in sensor.late_reading_audit(spark, small_dir)
            .groupBy("machine_id", "window_start").agg(F.count(F.lit(1)).alias("n")).collect()}
    before = {(r["machine_id"], r["window_start"]): r["sample_count"]
              for r in sensor.offline_warehouse_job(spark, small_dir).collect()}
    rows = sensor.late_reading_backfill_job(spark, small_dir, folder).collect()
    assert {(r["machine_id"], r["window_start"]): r["late_readings"] for r in rows} == late != {}
    for r in rows:
        key = r["machine_id"], r["window_start"]
        assert r["is_new"] == (key not in before) and r["sample_count"] - r["late_readings"] == before.get(key, 0)
    table = sensor.feature_table(spark, f"{folder}/features")
    everything = sensor.window_features_tumbling(spark, small_dir).select(*FEATURE_TABLE_COLUMNS).toPandas()
    assert_same_rows(table.read().toPandas(), everything)
    sensor.late_reading_backfill_job(spark, small_dir, folder)
    assert_same_rows(table.read().toPandas(), everything)


def test_engine_lives_beat_the_mean_guess(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    out = _folder() + "/model"
    found = engines.engine_life_benchmark_job(spark, folder, out)
    rows = found.collect()
    labels = engines.test_rul_labels(spark, folder).groupBy(*engine_life.UNIT).agg(
        F.max("cycle").alias("last"), F.min_by("rul", -F.col("cycle")).alias("rul")).collect()
    assert {tuple(r)[:5] for r in rows} == {tuple(r) for r in labels}
    mean = engines.cmapss_rul_labels(spark, folder).agg(F.avg("rul")).first()[0]
    rmse = lambda guess: math.sqrt(sum((guess(r) - r["true_rul"]) ** 2 for r in rows) / len(rows))
    assert len(rows) >= 20 and rmse(lambda r: r["predicted_rul"]) < 0.8 * rmse(lambda r: mean)
    assert all(r["predicted_rul"] >= 0 for r in rows)
    assert spark.read.json(f"{out}/errors").where("fd IS NULL").first()["rmse"] == pytest.approx(rmse(lambda r: r["predicted_rul"]))

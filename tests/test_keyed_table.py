"""Stored tables hold what merging the whole log gives, after any batches, repeats and interrupted merges."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ironwatch.operators import upsert
from ironwatch.plans import state
from ironwatch.sources.keyed_table import KeyedTable
from tests.conftest import assert_same_rows

TABLES = {"risk_predictions": upsert.PREDICTIONS, "alert_events": upsert.ALERTS, "feature_snapshots": upsert.SNAPSHOTS,
          "maintenance_recommendations": upsert.RECOMMENDATIONS}


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("name", TABLES)
def test_batches_give_the_table_of_the_whole_log(spark, odd_dir, name):
    log, merge = spark.read.parquet(f"{odd_dir}/{name}.parquet"), TABLES[name]
    table = KeyedTable(spark, _folder(), merge)
    part = F.pmod(F.xxhash64(*merge.order), F.lit(3))  # neither in order nor whole
    for i in (2, 0, 1, 0):
        table.upsert(log.where(part == i))
    assert table.versions() == [1, 2, 3, 4]
    assert_same_rows(table.read().toPandas(), merge.merge(log).toPandas())


def test_later_messages_replace_scores_and_keep_the_identity(spark):
    rows = [("a", 1, "x", "HIGH", "2026-03-02 00:00:01"), ("a", 2, "y", "LOW", "2026-03-02 00:00:03"),
            ("b", 3, "x", None, "2026-03-02 00:00:02")]
    log = spark.createDataFrame(rows, "id string, machine int, kind string, level string, at string")
    merge = upsert.KeyedMerge(("id",), ("at",), ("machine",), ("kind", "level"),
                              ("id", "machine", "kind", "level", "created_at", "updated_at"))
    table = KeyedTable(spark, _folder(), merge)
    table.upsert(log.where("machine = 2"))
    assert table.upsert(log.where("machine = 9")) == 1  # no messages, no new version
    table.upsert(log.where("machine <> 2"))
    assert sorted(map(tuple, table.read().collect())) == [
        ("a", 1, "y", "LOW", "2026-03-02 00:00:01", "2026-03-02 00:00:03"),
        ("b", 3, "x", None, "2026-03-02 00:00:02", "2026-03-02 00:00:02")]
    assert [r["machine"] for r in table.read(version=1).collect()] == [2]


def test_merge_stopped_before_the_switch_leaves_the_old_version(spark, odd_dir, monkeypatch):
    log = spark.read.parquet(f"{odd_dir}/alert_events.parquet")
    table = KeyedTable(spark, _folder(), upsert.ALERTS)
    table.upsert(log.limit(50))
    before = table.read().toPandas()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            table.upsert(log)
    assert_same_rows(table.read().toPandas(), before)
    table.upsert(log)
    assert_same_rows(table.read().toPandas(), upsert.ALERTS.merge(log).toPandas())


def test_only_touched_buckets_are_written(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/risk_predictions.parquet")
    hour = F.floor(F.col("window_end") / 3_600_000)
    table = KeyedTable(spark, _folder(), upsert.PREDICTIONS, bucket=hour)
    table.upsert(log)
    old = table._version(1)["folders"]
    last = log.agg(F.max(hour)).first()[0]
    table.upsert(log.where(hour == last))
    new = table._version(2)["folders"]
    assert len(old) > 1 and {b for b in new if new[b] != old[b]} == {str(last)}


def test_a_second_writer_fails(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/alert_events.parquet")
    table = KeyedTable(spark, _folder(), upsert.ALERTS)
    table.upsert(log.limit(5))
    with pytest.raises(Exception, match="[Ee]xist"):
        table._switch({"version": 0, "folders": {}}, log, {})
    assert table.versions() == [1]


def test_no_table_yet(spark):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, _folder(), upsert.ALERTS).read()


def test_jobs_match_their_stored_tables(spark, small_dir):
    table = KeyedTable(spark, _folder(), upsert.PREDICTIONS)
    table.upsert(spark.read.parquet(f"{small_dir}/risk_predictions.parquet"))
    assert_same_rows(table.read().toPandas(), state.prediction_upsert(spark, small_dir).toPandas())

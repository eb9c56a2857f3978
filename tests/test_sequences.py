"""Rows before each row, against a plain ordered scan."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ironwatch.operators import alerts
from ironwatch.operators.sequences import with_previous


def _rows(seed: int, count: int) -> list[tuple]:
    """Made-up predictions: one machine has most rows, times tie and leave gaps of many blocks."""
    rng = random.Random(seed)
    times = [rng.choice([0, 10_000_000, 10_000_000_000]) + 5000 * rng.randrange(200) for _ in range(count)]
    return [(rng.choice([7, 7, 7, 1, 2]), t, f"p{i:05d}", rng.choice([0, 1, 1, None]), rng.random(),
             rng.choice([None, -1.0, rng.uniform(0, 99)]), "HIGH", "v1") for i, t in enumerate(times)]


SCHEMA = ("machine_id int, window_end long, prediction_id string, risk_label int, risk_probability double, rul double, "
          "risk_level string, model_version string")


@pytest.mark.parametrize("count", [1, 2, 3])
@pytest.mark.parametrize("block_ms", [5000, 20_000, 10**12])
def test_previous_rows_match_an_ordered_scan(spark, count, block_ms):
    rows = _rows(count, 300)
    found = with_previous(spark.createDataFrame(rows, SCHEMA), ["prediction_id"], count, block_ms=block_ms)
    expected = []
    for machine in {r[0] for r in rows}:
        ids = [r[2] for r in sorted((r for r in rows if r[0] == machine), key=lambda r: (r[1], r[2]))]
        expected += [(p, *[ids[i - k] if i >= k else None for k in range(1, count + 1)]) for i, p in enumerate(ids)]
    got = found.select("prediction_id", *[F.col(f"_p{k}.prediction_id") for k in range(1, count + 1)])
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_a_busy_machine_is_spread_over_tasks(spark):
    frame = spark.range(20_000).selectExpr(
        "7 as machine_id", "id * 5000 as window_end", "cast(id as string) as prediction_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = with_previous(frame, ["prediction_id"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(r["count"] for r in sizes) < 12_000 and sum(r["count"] for r in sizes) == 20_000


def test_falling_life_skips_unknown_lives(spark):
    lives = [50.0, 40.0, None, 30.0, -1.0, 31.0, 20.0, 10.0]
    rows = [(7, 5000 * i, f"p{i}", 0, 0.5, life, "LOW", "v1") for i, life in enumerate(lives)]
    found = alerts.rul_drop(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["event_time"], r["rul"], r["rul_before"]) for r in found) == [(15_000, 30.0, 50.0), (35_000, 10.0, 31.0)]


def test_consecutive_alerts_across_blocks(spark):
    hour = 3_600_000
    rows = [(7, hour - 5000, "a", 1, 0.8, 9.0, "HIGH", "v1"), (7, hour + 5000, "b", 1, 0.9, None, "CRITICAL", "v2"),
            (7, hour + 125_000, "c", 1, 0.7, 3.0, "HIGH", "v1"), (8, hour, "d", 1, 0.7, 3.0, "HIGH", "v1")]
    alert, = alerts.consecutive_alerts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (alert["alert_id"], alert["risk_probability"], alert["rul"], alert["risk_level"]) == \
        (f"cep-consecutive-7-{hour + 5000}", 0.9, 9.0, "CRITICAL")

"""Window features: a tumbling example by hand, tie rules, trailing windows and the lateness rule, each against
a direct computation on small made-up readings."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ironwatch.operators import lateness, windows
from ironwatch.plans import sensor as plans

BASE = 1_700_000_000_000


READING = ("record_id bigint, arrival_ts timestamp, machine_id int, cycle int, pressure double, temperature double, "
           "speed double, event_time bigint")


def test_tumbling_windows_by_hand(spark):
    """Eight readings in three windows of 3 s; the sixth arrives after its window was left."""
    start = BASE + 1000  # a multiple of 3 s
    readings = [(0, 12.0), (700, 15.0), (1400, 11.0), (2900, 18.0), (3300, 30.0), (2100, 14.0), (5999, 36.0), (6000, 9.0)]
    rows = [(i, dt.datetime(2026, 1, 1, 0, 0, i), 4, i + 1, p, 100 - p, 700.0, start + at) for i, (at, p) in enumerate(readings)]
    got = {r["window_start"] - start: r for r in windows.tumbling_features(spark.createDataFrame(rows, READING), 3000).collect()}
    names = ("sample_count", "cycle_start", "cycle_end", "pressure_min", "pressure_max", "pressure_avg", "pressure_trend", "temperature_trend", "speed_std")
    assert {w: tuple(r[n] for n in names) for w, r in got.items()} == {
        0: (5, 1, 6, 11.0, 18.0, 14.0, 6.0, -6.0, 0.0), 3000: (2, 5, 7, 30.0, 36.0, 33.0, 6.0, -6.0, 0.0),
        6000: (1, 8, 8, 9.0, 9.0, 9.0, 0.0, 0.0, 0.0)}
    assert got[0]["pressure_std"] == pytest.approx(6 ** 0.5) and got[3000]["pressure_std"] == pytest.approx(3.0)


def test_latest_possible_event_time_ends_no_job(spark):
    rows = [(1, dt.datetime(2026, 1, 1), 1, 1, 1.0, 1.0, 1.0, 2**63 - 1)]
    readings = spark.createDataFrame(rows, READING)
    assert [r["window_end"] for r in windows.tumbling_features(readings).collect()] == [None]
    assert windows.assign_sliding_windows(readings, 30_000, 5_000).count() == 6


def test_trend_ties_go_to_first_delivery(spark):
    rows = [(1, dt.datetime(2026, 1, 1, 0, 0, 1), 1, 1, 10.0, 1.0, 1.0, BASE),
            (2, dt.datetime(2026, 1, 1, 0, 0, 2), 1, 2, 99.0, 1.0, 1.0, BASE),
            (3, dt.datetime(2026, 1, 1, 0, 0, 3), 1, 3, 20.0, 1.0, 1.0, BASE + 5),
            (4, dt.datetime(2026, 1, 1, 0, 0, 4), 1, 4, 77.0, 1.0, 1.0, BASE + 5)]
    df = spark.createDataFrame(rows, "record_id bigint, arrival_ts timestamp, machine_id int, cycle int, "
                                     "pressure double, temperature double, speed double, event_time bigint")
    r = windows.tumbling_features(df, 30_000).collect()[0]
    assert r["pressure_trend"] == pytest.approx(20.0 - 10.0)


def _random_readings(spark, n=300, seed=7, same_ms_ties=True):
    rnd = random.Random(seed)
    rows, t = [], dt.datetime(2026, 3, 2)
    for i in range(n):
        if not (same_ms_ties and rnd.random() < 0.2):
            t = t + dt.timedelta(milliseconds=rnd.choice([1, 300, 900, 2000, 15000, 40000]))
        machine = rnd.choice([1, 1, 1, 2, 3])
        ev = BASE + i * 500 - (2000 if i % 15 == 0 else 0) - (rnd.choice([0, 0, 0, 60000]))
        rows.append((i, t, machine, i, rnd.uniform(0, 10), rnd.uniform(50, 60), rnd.uniform(1400, 1420), ev))
    return rows, spark.createDataFrame(rows, "record_id bigint, arrival_ts timestamp, machine_id int, cycle int, "
                                             "pressure double, temperature double, speed double, event_time bigint")


def _ms(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000) if False else int(
        t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_trailing_window_matches_direct_computation(spark):
    rows, df = _random_readings(spark)
    got = {r["record_id"]: r for r in windows.trailing_features(df).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    pos = {r[0]: i for i, r in enumerate(order)}
    for r in rows[::7]:
        members = [s for s in order[:pos[r[0]] + 1] if s[2] == r[2] and _ms(s[1]) >= _ms(r[1]) - 30_000]
        g = got[r[0]]
        assert g["sample_count"] == len(members)
        assert g["pressure_max"] == max(m[4] for m in members)
        assert g["pressure_avg"] == pytest.approx(statistics.fmean(m[4] for m in members))
        assert g["pressure_std"] == pytest.approx(statistics.pstdev([m[4] for m in members]), abs=1e-9)
        first = min(members, key=lambda m: (m[7], pos[m[0]]))
        last = max(members, key=lambda m: (m[7], -pos[m[0]]))
        assert g["speed_trend"] == pytest.approx(last[6] - first[6])


def test_max_before_matches_running_maximum(spark):
    rows, df = _random_readings(spark, n=200, seed=11)
    got = {r["record_id"]: r["max_before"] for r in lateness.max_before(df, bucket_ms=5_000).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    running = None
    for r in order:
        assert got[r[0]] == running
        running = r[7] if running is None else max(running, r[7])


def test_late_audit_and_offline_counts_add_up(spark, small_dir):
    tumbling = plans.window_features_tumbling(spark, small_dir).select("machine_id", "window_start", "sample_count")
    offline = plans.offline_warehouse_job(spark, small_dir).select("machine_id", "window_start",
                                                                    F.col("sample_count").alias("kept"))
    late = plans.late_reading_audit(spark, small_dir).groupBy("machine_id", "window_start").count()
    j = tumbling.join(offline, ["machine_id", "window_start"], "left").join(late, ["machine_id", "window_start"],
                                                                             "left").fillna(0, ["kept", "count"])
    assert j.where(F.col("sample_count") != F.col("kept") + F.col("count")).count() == 0
    assert plans.late_reading_audit(spark, small_dir).where(F.col("lateness_ms") < 0).count() == 0


def test_sliding_reading_in_six_windows(spark):
    _, df = _random_readings(spark, n=50, seed=3)
    exploded = windows.assign_sliding_windows(df, 30_000, 5_000)
    per = exploded.groupBy("record_id").count().select(F.min("count"), F.max("count")).first()
    assert tuple(per) == (6, 6)
    bad = exploded.where(~((F.col("window_start") <= F.col("event_time"))
                           & (F.col("event_time") < F.col("window_start") + 30_000)))
    assert bad.count() == 0


def test_sliding_windows_are_shuffled_before_readings_are_repeated(spark):
    rows = [(i, dt.datetime(2026, 1, 1, 0, 0, 1), 1, i, 1.0 * i, 2.0, 3.0, 590_000 + 1_000 * i) for i in range(20)]
    readings = spark.createDataFrame(rows, "record_id long, arrival_ts timestamp, machine_id int, cycle int, pressure double, "
                                           "temperature double, speed double, event_time long")
    features = windows.sliding_features(readings)
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {r["window_start"]: (r["sample_count"], r["cycle_start"], r["pressure_trend"]) for r in features.collect()}
    inside = {s: [i for i in range(20) if s <= 590_000 + 1_000 * i < s + 30_000] for s in range(565_000, 610_000, 5_000)}
    assert got == {s: (len(i), i[0], i[-1] - i[0]) for s, i in inside.items()}


def test_trailing_windows_shuffle_readings_once(spark):
    rows = [(i, dt.datetime(2026, 1, 1, 0, 0, i), 1, i, 1.0 * i, 2.0, 3.0, 1_000 * i) for i in range(50)]
    readings = spark.createDataFrame(rows, "record_id long, arrival_ts timestamp, machine_id int, cycle int, pressure double, "
                                           "temperature double, speed double, event_time long")
    features = windows.trailing_features(readings)
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r["record_id"]: r["sample_count"] for r in features.collect()} == {i: min(i, 30) + 1 for i in range(50)}

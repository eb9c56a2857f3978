"""Incidents of machines, and alarms before engines fail."""

from __future__ import annotations

import os

import pytest

from ironwatch.operators.incidents import work_orders
from ironwatch.operators.upsert import ALERTS, RECOMMENDATIONS
from ironwatch.plans import engines, workorders
from ironwatch.plans.feedback import alert_verdicts


def test_a_gap_begins_a_new_incident(spark):
    """Made-up alerts: exactly the gap apart is a new incident, one millisecond less is not."""
    rows = [("a", 7, 0, 0.5, None, "LOW"), ("b", 7, 99, float("nan"), -1.0, "HIGH"), ("c", 7, 199, 0.9, 30.0, "medium"),
            ("d", 7, 198, 0.7, 20.0, None), ("e", 8, 150, None, None, "LOW")]
    alerts = spark.createDataFrame(rows, "alert_id string, machine_id int, event_time long, risk_probability double, rul double, risk_level string")
    advice = spark.createDataFrame([("a", "seal, bearing ,"), ("b", "Bearing,seal"), ("x", "belt"), ("c", " ,")],
                                   "alert_id string, spare_parts string")
    assert sorted(map(tuple, work_orders(alerts, advice, 100).collect())) == [
        (7, 0, 199, 4, 0.9, 20.0, "P1", "Bearing, bearing, seal"), (8, 150, 150, 1, None, None, "P3", None)]
    split = sorted(map(tuple, work_orders(alerts, advice, 99).collect()))
    assert [r[:4] for r in split] == [(7, 0, 0, 1), (7, 99, 99, 1), (7, 198, 199, 2), (8, 150, 150, 1)]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_work_orders_match_an_ordered_scan(spark, tables, request):
    folder = request.getfixturevalue(tables)
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    false_alarms = {r["alert_id"] for r in alert_verdicts(table("alert_reviews")).where("verdict = 0").collect()}
    alerts = [r for r in ALERTS.merge(table("alert_events")).collect() if r["alert_id"] not in false_alarms]
    parts = {}
    for r in RECOMMENDATIONS.merge(table("maintenance_recommendations")).collect():
        parts.setdefault(r["alert_id"], set()).update(p.strip() for p in r["spare_parts"].split(",") if p.strip())
    runs = []
    for r in sorted(alerts, key=lambda r: (r["machine_id"], r["event_time"])):
        if not runs or runs[-1][-1]["machine_id"] != r["machine_id"] or r["event_time"] - runs[-1][-1]["event_time"] >= 120_000:
            runs.append([])
        runs[-1].append(r)
    expected = [(run[0]["machine_id"], run[0]["event_time"], run[-1]["event_time"], len(run),
                 ", ".join(sorted(set().union(*[parts.get(r["alert_id"], set()) for r in run]))) or None) for run in runs]
    found = workorders.maintenance_work_order_job(spark, folder).select(
        "machine_id", "first_event", "last_event", "alerts", "spare_parts").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr) and len(expected) > 0


def test_most_engines_are_warned_about_in_time(spark, small_dir, tmp_path):
    rows = engines.failure_warning_backtest(spark, os.path.join(os.path.dirname(small_dir), "sf0.1"), output_dir=f"{tmp_path}/out").collect()
    assert len(rows) >= 20
    leads = [r["lead_cycles"] for r in rows]
    assert sum(lead is not None and 1 <= lead <= 60 for lead in leads) >= 0.8 * len(rows)
    assert all(r["lead_cycles"] is None or r["lead_cycles"] == r["last_cycle"] - r["warning_cycle"] for r in rows)
    assert spark.read.json(f"{tmp_path}/out/summary").count() >= 1

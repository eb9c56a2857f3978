"""Routing, channel normalisation, delivery outcomes and case matching on hand-built rows (targets, URLs,
responses and alerts below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from ironwatch.operators import notify, recommend

T = dt.datetime(2026, 3, 2)


def _targets(spark):
    rows = [(1, "a", "wework", "https://x.test/1", None, "critical", 1),
            (2, "b", None, "  https://x.test/2  ", "", "", 1),
            (3, "c", "DING", "https://x.test/3", "s", "urgent", 1),
            (4, "d", "slack", "   ", None, "LOW", 1),
            (5, "e", "generic", "https://x.test/5", None, "LOW", 0)]
    return spark.createDataFrame(rows, "webhook_id bigint, name string, webhook_type string, webhook_url string, "
                                       "webhook_sign_secret string, min_risk_level string, enabled int")


def test_active_targets_and_route(spark):
    active = {r["webhook_id"]: r for r in notify.active_targets(_targets(spark)).collect()}
    assert set(active) == {1, 2, 3}
    assert active[1]["channel"] == "WECOM" and active[1]["min_rank"] == 4
    assert active[2]["channel"] == "GENERIC" and active[2]["min_risk_level"] == "HIGH"
    assert active[2]["url"] == "https://x.test/2"
    assert active[3]["channel"] == "DINGTALK" and active[3]["min_rank"] == 0
    alerts = spark.createDataFrame([("x", " critical "), ("y", "MEDIUM"), ("z", None)],
                                   "alert_id string, risk_level string")
    pairs = {(r["alert_id"], r["webhook_id"]) for r in notify.route(alerts, notify.active_targets(_targets(spark)))
             .collect()}
    assert pairs == {("x", 1), ("x", 2), ("x", 3), ("y", 3), ("z", 3)}


def test_delivery_outcomes(spark):
    rows = [(1, "a", 1, 1, 200, '{"errcode":40001}', None, T),       # HTTP 200 but a channel error
            (2, "a", 1, 2, 200, '{"errcode":0}', None, T),
            (3, "b", 1, 1, -1, None, "timeout", T),
            (4, "b", 1, 2, 500, "oops", None, T),
            (5, "b", 1, 3, None, None, "x" * 1500, T),
            (6, "c", 9, 1, 200, "not json", None, T)]
    attempts = spark.createDataFrame(rows, "attempt_id bigint, alert_id string, webhook_id bigint, attempt int, "
                                           "http_status int, body string, error string, attempted_at timestamp")
    log = {r["alert_id"]: r for r in notify.delivery_log(attempts, _targets(spark)).collect()}
    assert (log["a"]["status"], log["a"]["attempts"], log["a"]["http_status"]) == ("SUCCESS", 2, 200)
    assert log["a"]["error_message"] is None and log["a"]["webhook_type"] == "WECOM"
    assert (log["b"]["status"], log["b"]["attempts"], log["b"]["http_status"]) == ("FAILED", 3, None)
    assert len(log["b"]["error_message"]) == 1000
    assert log["c"]["status"] == "SUCCESS" and log["c"]["webhook_type"] is None


def test_default_cases_and_nearest(spark):
    empty = spark.createDataFrame([], "recommendation_id bigint, alert_id string, created_at timestamp")
    alerts_hist = spark.createDataFrame([], "alert_id string, risk_probability double, rul double, "
                                            "risk_level string, alert_type string")
    library = recommend.case_library(empty, alerts_hist)
    assert [r["case_id"] for r in library.orderBy("case_rank").collect()] == [c[0] for c in recommend.DEFAULT_CASES]
    alerts = spark.createDataFrame([("q", 0.94, 21.0, "critical", "composite_critical_risk"),
                                    ("r", None, None, None, None)],
                                   "alert_id string, risk_probability double, rul double, risk_level string, "
                                   "alert_type string")
    got = {r["alert_id"]: r for r in recommend.nearest_case(alerts, library).collect()}
    assert got["q"]["similar_case_id"] == "CASE-CRITICAL-BEARING" and got["q"]["work_order_priority"] == "P0"
    assert got["q"]["distance"] == pytest.approx(0.01 + 1 / 120)
    expected = 0.5 * 0.94 + 0.3 * (1 - 21 / 120) + 0.2 / (1 + 0.01 + 1 / 120)
    assert got["q"]["score"] == pytest.approx(round(expected, 4))
    assert got["r"]["work_order_priority"] == "P3"

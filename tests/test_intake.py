"""Review messages, requests for notification targets, and the quality of alert rules."""

from __future__ import annotations

import random

import pytest

from ironwatch.operators import targets
from ironwatch.plans import feedback
from tests.conftest import compare_with_sql


def _plain(requests):
    """The same requests, applied one by one to a dictionary."""
    text = lambda v, default=None: v.strip() if v and v.strip() else default
    stored, outcomes = {}, []
    for r in sorted(requests, key=lambda r: r["request_no"]):
        secret = text(r["webhook_sign_secret"])
        accepted = r["action"] == "delete" or bool(text(r["name"]) and text(r["webhook_url"]))
        accepted = accepted and not (secret and r["clear_secret"])
        key, applied = r["webhook_id"], accepted and (r["action"] == "add" or r["webhook_id"] in stored)
        if applied and r["action"] == "delete":
            del stored[key]
        elif applied:
            if r["action"] == "change" and not secret and not r["clear_secret"]:
                secret = stored[key]["webhook_sign_secret"]
            stored[key] = {"webhook_id": key, "name": text(r["name"]), "webhook_type": text(r["webhook_type"], "GENERIC"),
                           "webhook_url": text(r["webhook_url"]), "webhook_sign_secret": secret,
                           "min_risk_level": text(r["min_risk_level"], "HIGH"), "enabled": 0 if r["enabled"] == 0 else 1}
        now = stored.get(key, {}) if accepted else {}
        outcomes.append((r["request_no"], accepted, applied, now.get("name"), now.get("enabled"),
                         int(now.get("webhook_sign_secret") is not None)))
    return stored, outcomes


@pytest.mark.parametrize("seed", [1, 2])
def test_requests_match_a_plain_replay(spark, seed):
    """Made-up requests; the secrets are invented for the test."""
    rng = random.Random(seed)
    requests = [{"request_no": i, "action": rng.choice(["add", "change", "change", "delete"]), "webhook_id": rng.randrange(4),
                 "name": rng.choice([f" n{i} ", f"n{i}", None, " "][:3 + seed % 2]), "webhook_type": rng.choice([None, " ding "]),
                 "webhook_url": rng.choice(["http://x ", "http://y", "http://y", ""]),
                 "webhook_sign_secret": rng.choice([None, "", f"made-up-{i}"]), "min_risk_level": rng.choice([None, "low"]),
                 "enabled": rng.choice([None, 0, 1, 2]), "clear_secret": rng.choice([None, False, True])} for i in range(60)]
    frame = spark.createDataFrame([tuple(r.values()) for r in requests], targets.REQUEST)
    stored, outcomes = _plain(requests)
    table, outcome = targets.replay(frame)
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r[c] for c in targets.STORED) for r in stored.values())
    got = outcome.select("request_no", "accepted", "applied", "name", "enabled", "sign_secret_configured").collect()
    assert sorted(map(tuple, got)) == outcomes
    assert not any("made-up" in str(v) for r in outcome.collect() for v in r)

    first, _ = targets.replay(frame.where("request_no < 30"))
    second, _ = targets.replay(frame.where("request_no >= 30"), first)
    assert sorted(map(repr, second.collect())) == sorted(map(repr, table.collect()))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_alert_rule_quality(spark, tables, request):
    folder = request.getfixturevalue(tables)
    compare_with_sql(feedback.alert_rule_quality(spark, folder), feedback.ALERT_RULE_QUALITY_SQL, folder)

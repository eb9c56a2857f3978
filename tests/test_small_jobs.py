"""Jobs with few rules, against rows worked out by hand."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from ironwatch.functions.exprs import clamp_api_limit
from ironwatch.operators import alerts, notify, recommend, scoring, training
from ironwatch.plans import dashboard, sensor, serving
from ironwatch.schemas import FEATURE_TABLE_COLUMNS, MODEL_FEATURES, WINDOW_FEATURES, camel, snake


def _prediction(spark, **values):
    """A made-up prediction; features not given are 0."""
    row = {"prediction_id": "p", "machine_id": 7, "window_end": 1000, "risk_label": 0, "risk_probability": 0.5, "rul": 9.0,
           "risk_level": "LOW", "model_version": "v"} | {c: 0.0 for c in WINDOW_FEATURES} | values
    kinds = {str: "string", int: "int", float: "double", type(None): "double"}
    return spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} {kinds[type(v)]}" for c, v in row.items()))


@pytest.mark.parametrize("values, expected", [
    ({}, set()), ({"temperature_trend": 0.1, "temperature_avg": 80.0}, {"TEMPERATURE_RISING"}),
    ({"temperature_trend": 0.1, "temperature_avg": 79.9}, set()), ({"temperature_trend": 0.0, "temperature_avg": 99.0}, set()),
    ({"speed_std": 5.0}, {"SPEED_FLUCTUATION"}), ({"speed_std": 4.99}, set()), ({"pressure_std": None}, set()),
    ({"pressure_std": 5.0, "risk_label": 1}, {"PRESSURE_FLUCTUATION", "COMPOSITE_CRITICAL_RISK"}), ({"risk_label": 1}, set())])
def test_feature_alerts(spark, values, expected):
    found = {r["alert_type"]: r for r in alerts.feature_alerts(_prediction(spark, **values)).collect()}
    assert set(found) == expected
    for kind, row in found.items():
        assert row["alert_id"] == f"feature-{kind.lower()}-7-1000"
        assert row["risk_level"] == ("CRITICAL" if kind == "COMPOSITE_CRITICAL_RISK" else "MEDIUM")


def test_pressure_jump(spark):
    rows = [_prediction(spark, prediction_id=f"p{i}", window_end=i, pressure_std=v)
            for i, v in enumerate([0.4, 0.9, 1.0, 2.0, 3.9, 8.0])]
    frame = rows[0]
    for row in rows[1:]:
        frame = frame.unionByName(row)
    found = sorted((r["event_time"], r["previous_std"], r["current_std"]) for r in alerts.pressure_jump(frame).collect())
    assert found == [(3, 1.0, 2.0), (5, 3.9, 8.0)]


@pytest.mark.parametrize("p, v1, v2", [(0.2, "LOW", "NORMAL"), (0.5, "MEDIUM", "NORMAL"), (0.7, "HIGH", "HIGH"), (0.9, "CRITICAL", "CRITICAL")])
def test_service_levels(spark, p, v1, v2):
    row = spark.range(1).select(scoring.service_level(F.lit(p)).alias("a"), scoring.service_level(F.lit(p), mode="v2").alias("b")).first()
    assert tuple(row) == (v1, v2)


def test_extended_statistics(spark, tmp_path):
    """Made-up messages: pressures 1, 2, 6 at 0, 1 and 3 seconds of one window."""
    rows = [(i, i, "producer", json.dumps({"machineId": 7, "cycle": 1, "pressure": p, "temperature": 4.0, "speed": 0.0,
                                           "eventTime": 30_000 + t})) for i, (t, p) in enumerate([(0, 1.0), (1000, 2.0), (3000, 6.0)])]
    spark.createDataFrame(rows, "record_id long, ms long, channel string, value string") \
        .select("record_id", F.timestamp_millis("ms").alias("arrival_ts"), "channel", "value").write.parquet(f"{tmp_path}/sensor_feed.parquet")
    row = sensor.extended_window_stats(spark, str(tmp_path), last_n=2).first()
    times, values = [0, 1, 3], [1, 2, 6]
    slope = sum((t - 4 / 3) * (v - 3) for t, v in zip(times, values)) / sum((t - 4 / 3) ** 2 for t in times)
    assert (row["pressure_range"], row["pressure_diff_mean"], row["pressure_last_avg"]) == (5.0, 2.5, 4.0)
    assert row["pressure_slope"] == pytest.approx(slope)
    assert row["pressure_cv"] == pytest.approx(math.sqrt(14 / 3) / 3)
    assert (row["temperature_slope"], row["speed_cv"]) == (0.0, None)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i % 3, i, 1 if i < 2 else 0, float(i)) for i in range(10)]
    frame = spark.createDataFrame(rows, "machine_id int, window_start long, risk_label int, x double")
    return frame.select("*", F.lit(50.0).alias("rul"), *[(F.col("x") if c == "speed_std" else F.lit(2.0)).alias(c) for c in MODEL_FEATURES])


def test_class_statistics(labelled):
    weights = {r["label"]: (r["rows"], r["weight"], r["neg_pos_ratio"]) for r in training.class_weights(labelled).collect()}
    assert weights == {1: (2, 2.5, 4.0), 0: (8, 0.625, 4.0)}
    shares = {r[0]: tuple(r)[1:] for r in training.class_distribution(labelled).collect()}
    assert shares[1][0] == 2 and shares[0][0] == 8 and shares[1][-1] == pytest.approx(0.2)


def test_standardised_features(labelled):
    z = training.apply_standardizer(labelled, training.fit_standardizer(labelled)).orderBy("window_start").collect()
    assert [r["speed_std"] for r in z] == pytest.approx([(i - 4.5) / math.sqrt(8.25) for i in range(10)])
    assert {r["speed_avg"] for r in z} == {0.0}


def test_histograms(labelled):
    found = training.feature_density(labelled, ["speed_std"], bins=3).where("risk_label = 0").orderBy("bin").collect()
    assert [(r["bin"], r["bin_low"], r["bin_high"], r["rows"], r["density"]) for r in found] == [
        (1, 0.0, 3.0, 1, 0.125), (2, 3.0, 6.0, 3, 0.375), (3, 6.0, 9.0, 4, 0.5)]


def test_background_sample_is_the_same_on_every_run(labelled):
    first, again = (sorted(map(tuple, training.background_sample(rows, 4).collect()))
                    for rows in (labelled, labelled.repartition(5)))
    assert first == again and len(first) == 4


def test_pages_of_the_log(spark):
    log = spark.createDataFrame([(f"a{i}", i, "SUCCESS", 1, 200, i // 2) for i in range(7)],
                                "alert_id string, webhook_id long, status string, attempts int, http_status int, logged_at int")
    pages = [[r["alert_id"] for r in notify.page(log, n, 3).collect()] for n in range(4)]
    assert pages == [["a6", "a4", "a5"], ["a2", "a3", "a0"], ["a1"], []]
    assert notify.page(log, -1, 0).first()["total"] == 7


def test_rendered_messages(spark):
    alert = spark.createDataFrame([("a", 7, 0, 0.5, None, "HIGH", "RISK_THRESHOLD", 'say "x"\n', "s", "OPEN", None)],
                                  "alert_id string, machine_id int, event_time long, risk_probability double, rul double, "
                                  "risk_level string, alert_type string, message string, source string, status string, model_version string")
    routed = spark.createDataFrame([("a", 1, "WECOM"), ("a", 2, "DINGTALK"), ("a", 3, "GENERIC")], "alert_id string, webhook_id long, channel string")
    bodies = {r["channel"]: json.loads(r["body"]) for r in notify.render_body(routed, alert).collect()}
    text = bodies["WECOM"]["markdown"]["content"]
    assert bodies["DINGTALK"]["markdown"] == {"title": "Equipment alert HIGH", "text": text}
    for part in ("machine: 7", "probability: 0.5000", "rul: -", "time: 1970-01-01 00:00:00", 'say "x"'):
        assert part in text
    assert bodies["GENERIC"]["alert_id"] == "a" and "rul" not in bodies["GENERIC"]


def test_recommendation_text_and_parts(spark):
    rows = [("a", 7, 0.81234, 20.0, "HIGH", "speed_fluctuation"), ("b", 7, None, None, " ", "OTHER")]
    frame = spark.createDataFrame(rows, "alert_id string, machine_id int, risk_probability double, rul double, risk_level string, alert_type string")
    found = {r["alert_id"]: r for r in recommend.recommend(frame, recommend.default_library(spark)).collect()}
    assert found["a"]["action"] == "Check rotor balance and the drive coupling; level=HIGH; probability=0.8123; rul=20.00"
    assert found["a"]["spare_parts"] == "coupling,bearing set,speed sensor"
    assert found["b"]["action"] == "Perform a routine inspection; level=UNKNOWN; probability=0.0000; rul=-1.00"
    assert (found["a"]["work_order_priority"], found["b"]["work_order_priority"]) == ("P1", "P3")


def test_most_similar_cases_by_angle(spark):
    frame = spark.createDataFrame([("a", 0.95, 20.0, "CRITICAL")], "alert_id string, risk_probability double, rul double, risk_level string")
    found = recommend.cosine_topn(frame, recommend.default_library(spark), 2).orderBy("rank").collect()
    assert found[0]["case_id"] == "CASE-CRITICAL-BEARING" and found[0]["similarity"] == pytest.approx(1)
    assert len(found) == 2 and found[1]["similarity"] <= found[0]["similarity"]


@pytest.mark.parametrize("given, limit", [(-1, 50), (0, 50), (7, 7), (500, 500), (501, 500)])
def test_limits_of_requests(given, limit):
    assert clamp_api_limit(given) == limit


def test_newest_prediction_is_the_first_of_the_history(spark, tmp_path):
    """Made-up predictions whose windows end together: the later event, then the larger id, comes first."""
    rows = [(i, p, 7, 0, 30_000, 1, 1, 9.0, 0.5, 0, "LOW", "v", t, 1, *[1.0] * 15, i)
            for i, (p, t) in enumerate([("7-30000-a", 5), ("7-30000-b", 5), ("7-30000-c", 4)])]
    schema = ("msg_id long, prediction_id string, machine_id int, window_start long, window_end long, cycle_start int, cycle_end int, "
              "rul double, risk_probability double, risk_label int, risk_level string, model_version string, event_time long, "
              "sample_count int, " + ", ".join(f"{c} double" for c in WINDOW_FEATURES) + ", ms long")
    spark.createDataFrame(rows, schema).withColumn("received_at", F.timestamp_millis("ms")).drop("ms") \
        .write.parquet(f"{tmp_path}/risk_predictions.parquet")
    assert [r["prediction_id"][-1] for r in dashboard.risk_history(spark, str(tmp_path)).orderBy("rank").collect()] == ["b", "a", "c"]


def test_canary_needs_exact_versions(spark, small_dir):
    rows = {r["arm"]: r for r in serving.canary_compare(spark, small_dir, candidate="risk", stable="risk").collect()}
    assert rows == {}


def test_names_and_text_lines(spark, small_dir):
    assert all(snake(camel(c)) == c for c in FEATURE_TABLE_COLUMNS) and camel("cycle_end") == "cycleEnd"
    features = sensor.window_features_tumbling(spark, small_dir)
    row = features.orderBy("machine_id", "window_start").first()
    line = sensor.dws_csv_lines(features).orderBy("machine_id", "window_start").first()["line"].split(",")
    assert len(line) == 21 and line[:6] == [str(row[c]) for c in FEATURE_TABLE_COLUMNS[:6]]
    assert line[6:] == [f"{row[c]:.6f}" for c in FEATURE_TABLE_COLUMNS[6:]]

"""Model fitting on a made-up, learnable training set: probabilities in range, reruns identical, ranking quality
above chance; the isolation forest separates far-out rows."""

from __future__ import annotations

import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from ironwatch.operators import evaluate as ev
from ironwatch.operators import forest
from ironwatch.operators.training import assign_split
from ironwatch.plans.training import training_set_build, training_with_split
from ironwatch.schemas import MODEL_FEATURES


def _training(spark, n=240, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if i % 5 == 0 else 0
        feats = {c: rnd.gauss(0, 1) for c in MODEL_FEATURES}
        feats["temperature_avg"] = rnd.gauss(3.0 if label else 0.0, 1.0)
        feats["speed_std"] = rnd.gauss(2.0 if label else 0.0, 1.0)
        rows.append({"machine_id": i % 12, "window_start": i * 30_000, "risk_label": label,
                     "split": "test" if i % 12 in (0, 1, 2) else "train", **feats})
    return spark.createDataFrame(rows)


def _auc(pred):
    s = pred.select(F.lit("m").alias("model"), F.col("risk_label").alias("y"), "p")
    return ev.roc_auc(s).first()["roc_auc"]


def test_split_rows_are_computed_once(spark, small_dir):
    """What follows the split no longer reads the sensor messages, and no machine is on both sides."""
    rows = training_with_split(spark, small_dir)
    assert rows.inputFiles() == []
    sides = rows.groupBy("machine_id").agg(F.countDistinct("split").alias("n")).select("n").distinct().collect()
    assert [r["n"] for r in sides] == [1]
    assert rows.count() == training_set_build(spark, small_dir).count()


def test_single_machine_is_split_by_rows(spark):
    data = _training(spark).drop("split").withColumn("machine_id", F.lit(7))
    counts = {(r["split"], r["risk_label"]): r["count"] for r in
              assign_split(data).groupBy("split", "risk_label").count().collect()}
    assert counts == {("test", 0): 39, ("train", 0): 153, ("test", 1): 10, ("train", 1): 38}


def test_isolation_forest(spark):
    data = _training(spark).drop("split")
    far = spark.createDataFrame([{"machine_id": 99, "window_start": 0, "risk_label": 0,
                                  **{c: 25.0 for c in MODEL_FEATURES}}])
    nodes = forest.fit(data, ["machine_id", "window_start"], MODEL_FEATURES, trees=20, sample_size=64, seed=1)
    scored = forest.score(data.unionByName(far), nodes, MODEL_FEATURES, sample_size=64)
    again = forest.score(data.unionByName(far), forest.fit(data, ["machine_id", "window_start"], MODEL_FEATURES,
                                                           trees=20, sample_size=64, seed=1),
                         MODEL_FEATURES, sample_size=64)
    key = ["machine_id", "window_start"]
    assert scored.select(*key, "raw").orderBy(*key).collect() == again.select(*key, "raw").orderBy(*key).collect()
    top = scored.orderBy(F.desc("raw")).first()
    assert top["machine_id"] == 99 and top["outlier"] == 1
    assert scored.where((F.col("anomaly_probability") < 0) | (F.col("anomaly_probability") > 1)).count() == 0

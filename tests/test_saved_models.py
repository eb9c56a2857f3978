"""Models that are saved, loaded again, exported as a table, swapped while running, and compared with live data."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from ironwatch.operators.drift import distribution_distance
from ironwatch.plans import models
from tests.test_models import _training


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _scores(model, rows):
    return [r["p"] for r in model.predict(rows).orderBy("window_start").select("p").collect()]


@pytest.fixture(scope="module")
def training(spark):
    return _training(spark).coalesce(1).persist()


def test_saved_models_are_not_trained_again(spark, training):
    folder = _folder()
    first = models.classifier(spark, "logistic_regression", lambda: training, folder)
    again = models.classifier(spark, "logistic_regression", lambda: 1 / 0, folder)
    assert _scores(first, training) == _scores(again, training)


def test_distance_of_distributions(spark):
    rng = np.random.default_rng(5)
    sides = [rng.normal(0, 1, 4000), np.round(rng.normal(0.5, 2, 3000), 1)]
    frames = [spark.createDataFrame([(float(v), None, 1.0) for v in side] + [(float("nan"), None, None)],
                                    "a double, b double, c double") for side in sides]
    points = np.concatenate(sides)
    exact = max(abs((sides[0] <= x).mean() - (sides[1] <= x).mean()) for x in points)
    found = {r["feature"]: r for r in distribution_distance(*frames, ["a", "b", "c"]).collect()}
    back = {r["feature"]: r for r in distribution_distance(*frames[::-1], ["a", "b", "c"]).collect()}
    assert found["a"]["distance"] == pytest.approx(exact, abs=0.01) == back["a"]["distance"]
    assert (found["a"]["baseline_rows"], found["a"]["live_rows"]) == (4000, 3000)
    assert found["a"]["baseline_mean"] == pytest.approx(sides[0].mean())
    assert found["b"]["distance"] is None and found["b"]["baseline_rows"] == 0 and found["c"]["distance"] == 0
    same = distribution_distance(frames[0], frames[0], ["a"]).first()
    assert same["distance"] == 0

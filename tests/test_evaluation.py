"""Evaluation metrics: differential checks against DuckDB SQL, plus hand-computed cases with ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ironwatch.operators import evaluate as ev
from ironwatch.plans import evaluation as E
from tests.conftest import compare_with_sql

CASES = {
    "confusion_counts": (E.confusion_counts, E.CONFUSION_COUNTS_SQL),
    "classification_metrics": (E.classification_metrics, E.CLASSIFICATION_METRICS_SQL),
    "average_precision": (E.average_precision, E.AVERAGE_PRECISION_SQL),
    "roc_auc": (E.roc_auc, E.ROC_AUC_SQL),
    "pr_curve": (E.pr_curve, E.PR_CURVE_SQL),
    "threshold_search": (E.threshold_search, E.THRESHOLD_SEARCH_SQL),
    "threshold_table": (E.threshold_table, E.THRESHOLD_TABLE_SQL),
    "model_comparison": (E.model_comparison, E.MODEL_COMPARISON_SQL),
    "fusion_weights": (E.fusion_weights, E.FUSION_WEIGHTS_SQL),
    "fused_probability": (E.fused_probability, E.FUSED_PROBABILITY_SQL),
    "soft_vote": (E.soft_vote, E.SOFT_VOTE_SQL),
    "threshold_config": (E.threshold_config, E.THRESHOLD_CONFIG_SQL),
    "fusion_metric_estimate": (E.fusion_metric_estimate, E.FUSION_METRIC_ESTIMATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    fn, sql = CASES[name]
    tables_dir = small_dir if which == "small" else odd_dir
    compare_with_sql(fn(spark, tables_dir), sql, tables_dir)


def _scores(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, model string, y int, p double")


def test_average_precision_with_ties(spark):
    # scores: 0.9(+), 0.8(-), 0.8(+), 0.1(-)  -> steps: v=.9 P=1 R=.5 ; v=.8 P=2/3 R=1 -> AP = .5 + .5*2/3
    s = _scores(spark, [(1, "m", 1, 0.9), (2, "m", 0, 0.8), (3, "m", 1, 0.8), (4, "m", 0, 0.1)])
    ap = ev.average_precision(s).collect()[0]
    assert ap["average_precision"] == pytest.approx(0.5 + 0.5 * 2 / 3)
    auc = ev.roc_auc(s).collect()[0]["roc_auc"]
    # pairs (pos, neg): (.9,.8)=1 (.9,.1)=1 (.8,.8)=.5 (.8,.1)=1 -> 3.5 / 4
    assert auc == pytest.approx(3.5 / 4)


def test_single_class_and_no_positive(spark):
    s = _scores(spark, [(1, "m", 0, 0.3), (2, "m", 0, 0.7)])
    assert ev.average_precision(s).collect()[0]["average_precision"] == 0.0
    assert ev.roc_auc(s).collect()[0]["roc_auc"] is None
    t = ev.threshold_search(s).collect()[0]
    assert t["threshold"] == 0.5 and t["qualified"] is False


def test_grid_threshold_is_exact_at_two_decimals(spark):
    # 0.29 * 100 is 28.999999999999996 in floating point; p = 0.29 must still count as >= 0.29
    s = _scores(spark, [(1, "m", 1, 0.29), (2, "m", 0, 0.28)])
    grid = ev.grid_confusion(s).where(F.col("threshold") == 0.29).collect()[0]
    assert grid["tp"] == 1 and grid["fp"] == 0


def test_threshold_search_prefers_lowest_threshold_on_ties(spark):
    s = _scores(spark, [(1, "m", 1, 0.6), (2, "m", 0, 0.2)])
    t = ev.threshold_search(s).collect()[0]
    assert t["threshold"] == 0.21 and t["f1"] == 1.0


def test_fusion_skipped_with_one_model(spark):
    s = _scores(spark, [(1, "m", 1, 0.6), (2, "m", 0, 0.2)])
    assert ev.fusion_weights(s).count() == 0

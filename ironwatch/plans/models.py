"""Model training, evaluation and serving jobs built on MLlib.

All jobs start from the warehouse training set (``training_set_build``) split by machine (``machine_split``)."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironwatch.operators import evaluate as ev
from ironwatch.operators import forest, linear, ml
from ironwatch.operators import training as tr
from ironwatch.operators.drift import distribution_distance
from ironwatch.operators.scoring import DEFAULT_MODEL_VERSION, score_fallback
from ironwatch.plans import evaluation, feedback, registry, state
from ironwatch.plans.training import training_set_build, training_with_split
from ironwatch.schemas import MODEL_FEATURES
from ironwatch.session import materialize

TRAINERS = {
    "logistic_regression": ml.fit_logistic,
    "random_forest": ml.fit_random_forest,
    "gbt": ml.fit_gbt,
    "mlp": ml.fit_mlp,
}


def _split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.in_fixed_order(training_with_split(spark, tables_dir))


def _split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = _split_rows(spark, tables_dir)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _test_output(fitted: ml.FittedClassifier, test: DataFrame) -> DataFrame:
    return fitted.predict(test).select("machine_id", "window_start", "risk_label", "p")


def classifier(spark: SparkSession, name: str, train: Callable[[], DataFrame], model_dir: str | None = None
               ) -> ml.FittedClassifier:
    """The classifier saved below ``model_dir``, or else one fitted to the rows of ``train`` and saved there."""
    path = os.path.join(model_dir, name) if model_dir else None
    if path and ml.saved_at(spark, path):
        return ml.FittedClassifier.load(spark, path)
    fitted = TRAINERS[name](train())
    if path:
        fitted.save(path, {"split": "machine", "seed": ml.SEED})
    return fitted


def _train_and_score(spark: SparkSession, tables_dir: str, name: str, model_dir: str | None = None) -> DataFrame:
    train, test = _split(spark, tables_dir)
    fitted = TRAINERS[name](train)
    if model_dir:
        fitted.save(os.path.join(model_dir, name), {"split": "machine", "seed": ml.SEED})
    return _test_output(fitted, test)


def train_risk_logistic(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    return _train_and_score(spark, tables_dir, "logistic_regression", model_dir)


def train_risk_random_forest(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    return _train_and_score(spark, tables_dir, "random_forest", model_dir)


def train_risk_gbt(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    return _train_and_score(spark, tables_dir, "gbt", model_dir)


def train_risk_mlp(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    return _train_and_score(spark, tables_dir, "mlp", model_dir)


def train_rul_regressor(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    train, test = _split(spark, tables_dir)
    model = ml.fit_rul_regressor(train)
    out = model.transform(ml.filled(test)).select(
        "machine_id", "window_start", "rul", F.greatest(F.lit(0.0), F.col("prediction")).alias("predicted_rul"))
    if model_dir:
        model.write().overwrite().save(os.path.join(model_dir, "rul_regressor", "model"))
        r2 = rul_errors(out).first()["r2"]
        ml._write_json(os.path.join(model_dir, "rul_regressor"), "metadata.json",
                       {"featureColumns": MODEL_FEATURES, "r2": r2, "trees": 300, "maxDepth": 10})
    return out


def rul_errors(pred: DataFrame) -> DataFrame:
    ok = pred.where(F.col("rul").isNotNull() & F.col("predicted_rul").isNotNull())
    err = F.col("predicted_rul") - F.col("rul")
    agg = ok.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("_sse"),
                 F.var_pop("rul").alias("_var"))
    return agg.select("rows", "rmse", "mae",
                      F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("rows"))).alias("r2"))


def rul_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rul_errors(train_rul_regressor(spark, tables_dir))


def isolation_forest_anomaly(spark: SparkSession, tables_dir: str, trees: int = 100, sample_size: int = 256,
                             seed: int = 42) -> DataFrame:
    rows = _split_rows(spark, tables_dir)
    nodes = forest.fit(rows.where(F.col("split") == "train"), ["machine_id", "window_start"], MODEL_FEATURES,
                       trees, sample_size, seed)
    scored = forest.score(rows, nodes, MODEL_FEATURES, sample_size)
    return scored.select("machine_id", "window_start", "raw", "anomaly_probability", "outlier")


def feature_importance(spark: SparkSession, tables_dir: str, top: int = 15) -> DataFrame:
    """Forest impurity importances (normalised) and absolute standardised logistic coefficients, top ``top`` each.
    Both are 18-number model summaries created as a small frame."""
    train, _ = _split(spark, tables_dir)
    rf = ml.fit_random_forest(train)
    lr = ml.fit_logistic(train)
    imp = rf.model.stages[-1].featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    coef = lr.model.stages[-1].coefficients.toArray()
    rows = [("random_forest", f, float(v) / total) for f, v in zip(MODEL_FEATURES, imp)]
    rows += [("logistic_regression", f, abs(float(v))) for f, v in zip(MODEL_FEATURES, coef)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "feature")).cast("int")
    return df.withColumn("rank", rank).where(F.col("rank") <= top)


GRID = [(d, lr, t, s) for d in (3, 5, 7) for lr in (0.05, 0.1) for t in (100, 300) for s in (0.8, 1.0)]


def hyperparameter_search(spark: SparkSession, tables_dir: str, parallelism: int = 12, seed: int = 42
                          ) -> DataFrame:
    """Boosted-tree grid scored by validation average precision on a second machine-level split of the train
    machines.  Boosting adds one tree after another, so a model of fewer trees is the start of one with more: only
    the largest is fitted for each depth, rate and subsample.  Fits run concurrently; the validation scores of all
    grid points are computed once and evaluated in one aggregation."""
    train, _ = _split(spark, tables_dir)
    inner = tr.machine_split(train.drop("split"), seed=seed)
    rows = tr.in_fixed_order(ml.with_balanced_weight(ml.filled(train.drop("split").join(inner, "machine_id")),
                                                  positive_ratio=True))
    fit_rows = rows.where(F.col("split") == "train")
    val_rows = rows.where(F.col("split") == "test")
    est = ml.gbt_estimator()
    pipeline_assembler = ml.assembler()
    fit_vec = pipeline_assembler.transform(fit_rows).cache()
    val_vec = pipeline_assembler.transform(val_rows)
    most = max(t for _, _, t, _ in GRID)
    fits = sorted({(d, lr, s) for d, lr, _, s in GRID}, reverse=True)  # deep trees take longest and start first

    def run(point: tuple[int, float, float]):
        d, lr, s = point
        return est.fit(fit_vec, {est.maxDepth: d, est.stepSize: lr, est.maxIter: most, est.subsamplingRate: s})

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = dict(zip(fits, pool.map(run, fits)))
    scored = None
    for i, (d, lr, t, s) in enumerate(GRID):
        p = ml.first_trees(models[d, lr, s], t).transform(val_vec).select(
            F.lit(str(i)).alias("model"), F.col("risk_label").alias("y"), vector_to_array("probability")[1].alias("p"))
        scored = p if scored is None else scored.unionByName(p)
    ap = ev.average_precision(materialize(scored)).select(F.col("model").cast("int").alias("_i"), "average_precision")
    grid = spark.createDataFrame([(i, *g) for i, g in enumerate(GRID)],
                                 "_i int, max_depth int, learning_rate double, trees int, subsample double")
    j = grid.join(ap, "_i", "left")
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("average_precision"), "_i")) == 1
    fit_vec.unpersist()
    return j.select("max_depth", "learning_rate", "trees", "subsample", "average_precision", best.alias("best"))


def _evaluate_models(test_scores: DataFrame) -> DataFrame:
    """Comparison table of several models' test scores (model, y, p), best first, and their weighted fusion, which is
    not ranked."""
    counts = materialize(ev.counted(test_scores))
    comp = ev.model_comparison(counts).drop("tn", "fp", "fn", "tp", "accuracy")
    weights = ev.fusion_weights(counts)
    fused = ev.fused_probability(test_scores, weights)
    fusion = evaluation.evaluate_single(fused, "fusion").drop("qualified", "accuracy")
    return comp.unionByName(fusion.withColumn("rank", F.lit(None).cast("int"))).select(
        "rank", "model", "average_precision", "roc_auc", "threshold", "precision", "recall", "f1")


def _fit_all(rows: DataFrame, model_dir: str | None = None) -> dict[str, ml.FittedClassifier]:
    """All four classifiers fitted to the 'train' split, saved below ``model_dir``.  They are fitted side by side, as
    each keeps a cluster waiting between its many short steps."""
    train = rows.where(F.col("split") == "train")
    with ThreadPoolExecutor(max_workers=len(TRAINERS)) as pool:
        models = dict(zip(TRAINERS, pool.map(lambda fit: fit(train), TRAINERS.values())))
    if model_dir:
        for name, fitted in models.items():
            fitted.save(os.path.join(model_dir, name), {"split": "machine", "seed": ml.SEED})
    return models


def _test_scores(models: dict[str, ml.FittedClassifier], rows: DataFrame) -> DataFrame:
    """``model``, ``row_id``, ``y`` and ``p`` of every model and row of the 'test' split."""
    test = rows.where(F.col("split") == "test")
    key = F.concat_ws("-", F.col("machine_id").cast("string"), F.col("window_start").cast("string"))
    return reduce(DataFrame.unionByName, [
        fitted.predict(test).select(F.lit(name).alias("model"), key.alias("row_id"), F.col("risk_label").alias("y"), "p")
        for name, fitted in models.items()])


def run_training(spark: SparkSession, rows: DataFrame, output_dir: str | None = None,
                 version: str | None = None) -> DataFrame:
    """Fit the four classifiers on the 'train' split of ``rows``, evaluate their test probabilities, fuse them and
    (with ``output_dir``) write artifacts and register the best model, READY then ACTIVE."""
    scores = _test_scores(_fit_all(rows, output_dir and os.path.join(output_dir, "models")), rows)
    if output_dir:
        scores.write.mode("overwrite").parquet(os.path.join(output_dir, "test_scores"))
        scores = spark.read.parquet(os.path.join(output_dir, "test_scores"))
    else:
        # every metric below reads the scores again; compute them once
        scores = materialize(scores)
    table = _evaluate_models(scores)
    if output_dir:
        table.write.mode("overwrite").parquet(os.path.join(output_dir, "comparison"))
        tr.class_distribution(rows).write.mode("overwrite").parquet(os.path.join(output_dir, "class_distribution"))
        tr.split_summary(rows).write.mode("overwrite").parquet(os.path.join(output_dir, "split_summary"))
        cfg = ev.model_comparison(scores).where(F.col("rank") == 1).select(
            "model", F.col("threshold").alias("risk_alert_threshold"),
            F.greatest(F.lit(0.9), F.col("threshold")).alias("risk_critical_threshold"))
        evaluation.write_threshold_config(cfg, os.path.join(output_dir, "threshold_config"))
        if version:
            register_best(spark, cfg, output_dir, version)
    return table


def register_best(spark: SparkSession, config: DataFrame, output_dir: str, version: str) -> None:
    """Append two registration requests for the best model (READY, then ACTIVE) to the registry log."""
    best = config.select("model").first()["model"]
    uri = os.path.join(output_dir, "models", best)
    now = F.current_timestamp()
    reqs = spark.range(2).select(
        (F.unix_micros(now) * 10 + F.col("id")).alias("request_id"), F.lit(version).alias("model_version"),
        F.lit(best).alias("model_type"), F.lit(uri).alias("model_uri"),
        F.lit(os.path.join(output_dir, "threshold_config")).alias("threshold_uri"),
        F.lit(os.path.join(uri, "metadata.json")).alias("feature_columns_uri"),
        F.lit(os.path.join(uri, "metadata.json")).alias("metadata_uri"),
        F.lit(None).cast("string").alias("optional_pmml_uri"),
        F.when(F.col("id") == 0, "READY").otherwise("ACTIVE").alias("status"),
        F.timestamp_micros(F.unix_micros(now) + F.col("id") * 1000).alias("requested_at"))
    reqs.write.mode("append").parquet(os.path.join(output_dir, "model_registry_log"))


def model_training_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       version: str | None = None) -> DataFrame:
    return run_training(spark, _split_rows(spark, tables_dir), output_dir, version)


def incremental_retrain_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            version: str = "risk-retrain") -> DataFrame:
    """Retrain on base + reviewed feedback when the gate allows.  The gate is a one-row result read on the
    driver to decide whether to launch training."""
    gate = feedback.retrain_gate(spark, tables_dir).first()
    # the merged set feeds counting, splitting and fitting: cut its (long) lineage once
    merged = materialize(feedback.training_merge(spark, tables_dir))
    counts = merged.agg(F.count(F.lit(1)).alias("merged_rows"), F.max("base_rows").alias("base_rows"),
                        F.max("feedback_rows").alias("feedback_rows"))
    registered = None
    if gate["retrain"]:
        rows = materialize(tr.assign_split(merged.where(F.col("risk_label").isNotNull())
                                           .drop("base_rows", "feedback_rows")))
        if output_dir:
            merged.write.mode("overwrite").parquet(os.path.join(output_dir, "merged_training"))
            feedback.feedback_normalize(spark, tables_dir).write.mode("overwrite").parquet(
                os.path.join(output_dir, "normalized_feedback"))
        run_training(spark, rows, output_dir, version if output_dir else None).count()
        registered = version if output_dir else None
    return counts.select(F.col("base_rows").cast("bigint"), F.col("feedback_rows").cast("bigint"),
                         F.col("merged_rows").cast("bigint"), F.lit(bool(gate["retrain"])).alias("retrained"),
                         F.lit(registered).cast("string").alias("model_version"))


def _model_kind(model_type: str | None) -> str:
    t = (model_type or "").lower()
    if any(k in t for k in ("gbt", "xgb", "lightgbm", "boost")):
        return "gbt"
    if "forest" in t or t.startswith("rf") or "random" in t:
        return "random_forest"
    if "mlp" in t or "perceptron" in t:
        return "mlp"
    return "logistic_regression"


def model_risk_scoring(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score merged snapshots with the active registered model, loaded from ``model_dir`` where it is saved there.  Rows
    with a feature that is not finite get the rule score with its own label and level.  The active row and threshold
    are one-row results."""
    active = registry.active_model(spark, tables_dir).select("model_version", "model_type").first()
    version = active["model_version"] if active else DEFAULT_MODEL_VERSION
    kind = _model_kind(active["model_type"] if active else None)
    fitted = classifier(spark, kind, lambda: _split(spark, tables_dir)[0], model_dir)
    cfg = evaluation.threshold_config(spark, tables_dir).select(F.col("risk_alert_threshold").alias("_t"),
                                                                F.col("risk_critical_threshold").alias("_c"))
    snaps = state.snapshot_upsert(spark, tables_dir)
    finite = F.lit(True)
    for c in MODEL_FEATURES:
        v = F.col(c).cast("double")
        finite = finite & (v.isNull() | (~F.isnan(v) & (F.abs(v) != float("inf"))))
    tagged = snaps.withColumn("_ok", finite)
    scored = fitted.predict(tagged.where(F.col("_ok"))).crossJoin(F.broadcast(cfg))
    level = (F.when(F.col("p") >= F.col("_c"), "CRITICAL").when(F.col("p") >= F.col("_t"), "HIGH")
             .when(F.col("p") >= F.greatest(F.lit(0.5), 0.7 * F.col("_t")), "MEDIUM").otherwise("LOW"))
    by_model = scored.select("feature_id", "machine_id", "window_end", F.col("p").alias("risk_probability"),
                             (F.col("p") >= F.col("_t")).cast("int").alias("risk_label"), level.alias("risk_level"),
                             F.lit(version).alias("model_version"))
    return by_model.unionByName(score_fallback(tagged.where(~F.col("_ok")), version).select(*by_model.columns))


def named_model_scoring(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score each merged prediction's features with the model that its version was registered as, and with the best of
    all where that is none of ours.  Each model is fitted once, or loaded from ``output_dir`` of an earlier training run,
    and applied once to the rows that name it."""
    models, best = _models_and_best(spark, tables_dir, output_dir)
    registered = registry.model_registry_state(spark, tables_dir).select(
        "model_version", F.col("model_type").alias("requested_model"))
    requests = state.prediction_upsert(spark, tables_dir).select("prediction_id", "model_version", *MODEL_FEATURES) \
        .join(F.broadcast(registered), "model_version", "left")  # one row for each registered version
    used = F.when(F.col("requested_model").isin(*models), F.col("requested_model")).otherwise("default")
    requests = materialize(requests.withColumn("used_model", used))
    return reduce(DataFrame.unionByName, [
        fitted.predict(requests.where(F.col("used_model") == name)).select(
            "prediction_id", "requested_model", "used_model", F.col("p").alias("risk_probability"))
        for name, fitted in {**models, "default": models[best]}.items()])


def _models_and_best(spark: SparkSession, tables_dir: str, output_dir: str | None
                     ) -> tuple[dict[str, ml.FittedClassifier], str]:
    """The four classifiers and the name of the one ranked first in their comparison."""
    paths = {name: os.path.join(output_dir, "models", name) for name in TRAINERS} if output_dir else {}
    if paths and all(ml.saved_at(spark, path) for path in paths.values()):
        models = {name: ml.FittedClassifier.load(spark, path) for name, path in paths.items()}
        table = spark.read.parquet(os.path.join(output_dir, "comparison"))
    else:
        rows = _split_rows(spark, tables_dir)
        models = _fit_all(rows)
        table = ev.model_comparison(materialize(_test_scores(models, rows)))
    return models, table.where("rank = 1").first()["model"]


def portable_model_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The fitted logistic model as a table of terms, written to ``output_dir`` if given."""
    table = linear.terms(spark, ml.fit_logistic(_split(spark, tables_dir)[0]))
    if output_dir:
        table.coalesce(1).write.option("header", True).csv(output_dir)
    return table


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the window features now stored have moved from those of the training set."""
    return distribution_distance(training_set_build(spark, tables_dir), state.snapshot_upsert(spark, tables_dir),
                                 MODEL_FEATURES)


def explain_linear_topk(spark: SparkSession, tables_dir: str, k: int = 5, model_dir: str | None = None) -> DataFrame:
    """Top-``k`` features by |coefficient x (x - mean) / scale| of the fitted logistic model per snapshot.  The model is
    loaded from ``model_dir`` where it is saved there."""
    fitted = classifier(spark, "logistic_regression", lambda: _split(spark, tables_dir)[0], model_dir)
    means, scales, coefs, _ = ml.linear_parameters(fitted)
    snaps = state.snapshot_upsert(spark, tables_dir)
    contrib = F.array(*[F.struct(
        (-F.abs(F.lit(w) * (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s))).alias("k"),
        F.lit(c).alias("feature"),
        (F.lit(w) * (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)).alias("contribution"))
        for c, m, s, w in zip(MODEL_FEATURES, means, scales, coefs)])
    top = F.slice(F.array_sort(contrib), 1, k)
    out = snaps.select("feature_id", F.posexplode(top).alias("_pos", "_c"))
    return out.select("feature_id", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_c.feature").alias("feature"),
                      F.col("_c.contribution").alias("contribution"))

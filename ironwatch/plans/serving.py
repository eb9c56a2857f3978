"""Serving-side jobs: which model version scores when (hot swap) and canary comparison of two versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironwatch.functions.exprs import blank, norm_text
from ironwatch.operators import evaluate as ev
from ironwatch.operators.feedback import stream_label
from ironwatch.plans import feedback
from ironwatch.sources.tables import read


def active_timeline(requests: DataFrame) -> DataFrame:
    """The active model after each registration request: (valid_from, model_version, signature).

    Activation sets the active version; a later non-active request for the active version clears it.  The log
    has one row per registration request (a configuration-sized table), so it is ordered in one partition."""
    status = F.when(blank("status"), F.lit("READY")).otherwise(norm_text("status"))
    r = requests.withColumn("_st", status).withColumn("_k", F.struct("requested_at", "request_id"))
    upto = Window.orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sig = F.concat_ws("|", "model_version", "model_uri", "threshold_uri", "feature_columns_uri", "metadata_uri",
                      F.coalesce("optional_pmml_uri", F.lit("")))
    r = r.withColumn("_last_active", F.last(F.when(F.col("_st") == "ACTIVE", F.struct(
        F.col("_k").alias("k"), F.col("model_version").alias("v"), sig.alias("sig"))), ignorenulls=True).over(upto))
    r = r.withColumn("_clears", (F.col("_st") != "ACTIVE") & (F.col("model_version") == F.col("_last_active.v")))
    r = r.withColumn("_last_clear", F.last(F.when(F.col("_clears"), F.col("_k")), ignorenulls=True).over(upto))
    on = F.col("_last_active").isNotNull() & (F.col("_last_clear").isNull()
                                              | (F.col("_last_clear") < F.col("_last_active.k")))
    return r.select(F.col("requested_at").alias("valid_from"), "request_id",
                    F.when(on, F.col("_last_active.v")).alias("model_version"),
                    F.when(on, F.col("_last_active.sig")).alias("signature"))


def model_hot_swap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every snapshot write, the model version (and its signature) active when it was written, and whether the
    signature changed since the machine's previous write: the batch trace of what the streaming hot-swap scorer
    (``ironwatch.streaming.hotswap``) does per micro-batch.  The timeline is bounded by the registry size and
    broadcast as one sorted array."""
    timeline = active_timeline(read(spark, tables_dir, "model_registry_log"))
    arr = timeline.agg(F.array_sort(F.collect_list(F.struct("valid_from", "request_id", "model_version",
                                                            "signature"))).alias("_tl"))
    snaps = read(spark, tables_dir, "feature_snapshots").select("feature_id", "machine_id", "created_at")
    j = snaps.crossJoin(F.broadcast(arr))
    current = F.element_at(F.filter("_tl", lambda e: e["valid_from"] <= F.col("created_at")), -1)
    out = j.select("feature_id", "machine_id", "created_at", F.when(F.size(F.filter(
        "_tl", lambda e: e["valid_from"] <= F.col("created_at"))) > 0, current).alias("_cur"))
    prev = F.lag("_cur.signature").over(Window.partitionBy("machine_id").orderBy("created_at", "feature_id"))
    return out.select("feature_id", "machine_id", "created_at", F.col("_cur.model_version").alias("model_version"),
                      F.col("_cur.signature").alias("signature"),
                      F.coalesce(prev != F.col("_cur.signature"), F.lit(False)).alias("swapped"))


def canary_compare(spark: SparkSession, tables_dir: str, candidate: str = "risk-gbt-v4",
                   stable: str = "risk-lr-v3", share: int = 20, tolerance: float = 0.05) -> DataFrame:
    """Machines with pmod(xxhash64(machine_id), 100) < share are the canary group scored by ``candidate``; the
    rest by ``stable``.  Live quality per arm comes from reviewed alerts: the reviewed label (stream rule) against
    the label of the alert's nearest prediction of that arm's version.  rollback = candidate F1 below stable F1 by
    more than ``tolerance``."""
    windows = feedback.nearest_window_join(spark, tables_dir).select("alert_id", "prediction_id", "machine_id",
                                                                      F.col("risk_label").alias("predicted"))
    preds = read(spark, tables_dir, "risk_predictions").select("prediction_id", "model_version").distinct()
    reviews = read(spark, tables_dir, "alert_reviews").withColumn("y", stream_label("review_label")) \
        .where(F.col("y").isNotNull()).groupBy("alert_id").agg(
            F.max_by("y", F.struct("reviewed_at", "review_id")).alias("y"))
    j = windows.join(reviews, "alert_id").join(preds, "prediction_id")
    canary = F.pmod(F.xxhash64("machine_id"), F.lit(100)) < share
    arm = F.when(canary & (F.col("model_version") == candidate), "candidate") \
        .when(~canary & (F.col("model_version") == stable), "stable")
    scored = j.withColumn("arm", arm).where(F.col("arm").isNotNull())
    cm = scored.groupBy("arm").agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.sum(F.when((F.col("predicted") == 1) & (F.col("y") == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("predicted") == 1) & (F.col("y") == 0), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((F.coalesce(F.col("predicted"), F.lit(0)) != 1) & (F.col("y") == 1), 1).otherwise(0))
        .alias("fn"),
        F.sum(F.when((F.coalesce(F.col("predicted"), F.lit(0)) != 1) & (F.col("y") == 0), 1).otherwise(0))
        .alias("tn"))
    metrics = cm.select("arm", F.when(F.col("arm") == "candidate", candidate).otherwise(stable).alias("model_version"),
                        "reviewed", *ev.metric_columns())
    stable_f1 = metrics.where(F.col("arm") == "stable").select(F.col("f1").alias("_stable_f1"))
    out = metrics.join(F.broadcast(stable_f1), how="left")
    rollback = F.when(F.col("arm") == "candidate", F.col("f1") < F.col("_stable_f1") - tolerance)
    return out.select("arm", "model_version", "reviewed", "accuracy", "precision", "recall", "f1",
                      F.coalesce(rollback, F.lit(False)).alias("rollback"))

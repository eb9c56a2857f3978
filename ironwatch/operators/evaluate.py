"""Classifier evaluation as aggregations over scored rows ``(model, y, p)``.

Ranking metrics (average precision, ROC AUC, the precision-recall curve) need, for every distinct score v of a
model, the counts of positives and negatives scoring at least v.  A window ordered by score over a whole model
would put that model's rows in one task, so the prefix sums are built in two levels:

1. rows collapse to one row per (model, distinct p) with positive / negative counts (a partial aggregation);
2. scores are cut into fixed buckets; a per-(model, bucket) total table (at most BUCKETS rows per model) gives
   the counts of all higher buckets through a small window, and a window partitioned by (model, bucket) gives
   the running counts inside a bucket.

Grid metrics (threshold search over 0.01 .. 0.99, fixed tables) use one aggregation per (model, grid step): each
row is assigned the highest grid step it reaches, and cumulative sums over at most 100 steps per model give the
counts at every threshold.  Comparisons are exact against the two-decimal grid values.

All of these depend only on how many positives and negatives have each score.  Jobs that need several metrics count them
once (``counted``) and pass the counts on instead of the scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
GRID_STEPS = 100          # thresholds k / 100 for k = 1 .. 99
MIN_RECALL = 0.75


def _div(num: Column, den: Column) -> Column:
    """Division with 0 for a zero denominator."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def counted(scores: DataFrame) -> DataFrame:
    """One row per (model, distinct p) with its positives ``pos`` and negatives ``neg``, in place of the scores."""
    pos, neg = _sides(scores)
    return scores.groupBy("model", "p").agg(F.sum(pos).cast("bigint").alias("pos"), F.sum(neg).cast("bigint").alias("neg"))


def _sides(scores: DataFrame) -> tuple[Column, Column]:
    """How many positives and negatives a row stands for, in scores or their counts."""
    if "pos" in scores.columns:
        return F.col("pos"), F.col("neg")
    return F.when(F.col("y") == 1, 1).otherwise(0), F.when(F.col("y") == 1, 0).otherwise(1)


def class_totals(scores: DataFrame) -> DataFrame:
    """Per model: rows, positives, negatives."""
    pos, neg = _sides(scores)
    return scores.groupBy("model").agg(
        F.sum(pos + neg).cast("bigint").alias("rows"), F.sum(pos).cast("bigint").alias("positives"),
        F.sum(neg).cast("bigint").alias("negatives"))


def score_steps(scores: DataFrame) -> DataFrame:
    """One row per (model, distinct p): pos / neg at p and cumulative tp / fp for the rule ``predict 1 if >= p``."""
    steps = scores if "pos" in scores.columns else counted(scores)
    bucket = F.least(F.lit(BUCKETS - 1), F.greatest(F.lit(0), F.floor(F.col("p") * BUCKETS).cast("int")))
    steps = steps.withColumn("_b", bucket)
    totals = steps.groupBy("model", "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.partitionBy("model").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("model", "_b", F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_tp0"),
                           F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_fp0"))
    inside = (Window.partitionBy("model", "_b").orderBy(F.desc("p"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = steps.withColumn("_tp1", F.sum("pos").over(inside)).withColumn("_fp1", F.sum("neg").over(inside))
    joined = steps.join(totals, ["model", "_b"])
    return joined.select("model", "p", "pos", "neg", (F.col("_tp0") + F.col("_tp1")).cast("bigint").alias("tp"),
                         (F.col("_fp0") + F.col("_fp1")).cast("bigint").alias("fp"))


def pr_curve(scores: DataFrame) -> DataFrame:
    steps = score_steps(scores).join(F.broadcast(class_totals(scores).select("model", "positives")), "model")
    return steps.select("model", F.col("p").alias("threshold"), "tp", "fp",
                        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                        _div(F.col("tp"), F.col("positives")).alias("recall"))


def average_precision(scores: DataFrame) -> DataFrame:
    """Step-wise AP: sum over distinct scores of (recall gain) x precision, i.e. sum(pos_v * P_v) / positives."""
    steps = score_steps(scores)
    ap = steps.groupBy("model").agg(F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"))
    totals = class_totals(scores)
    return totals.join(ap, "model").select(
        "model", "rows", "positives",
        F.when(F.col("positives") > 0, F.col("_s") / F.col("positives")).otherwise(F.lit(0.0))
        .alias("average_precision"))


def roc_auc(scores: DataFrame) -> DataFrame:
    """Rank-based AUC: P(random positive outscores random negative), ties one half; null with one class."""
    steps = score_steps(scores)
    totals = class_totals(scores)
    joined = steps.join(F.broadcast(totals.select("model", "positives", "negatives")), "model")
    # negatives strictly below v = negatives - fp(v)
    wins = F.col("pos") * (F.col("negatives") - F.col("fp") + 0.5 * F.col("neg"))
    u = joined.groupBy("model", "positives", "negatives").agg(F.sum(wins).alias("_u"))
    return u.select("model", F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                    F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"))


def confusion_at(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Confusion counts at per-model thresholds ``(model, threshold)`` (several per model allowed).  The
    threshold table has a few rows per model and is broadcast, so a model's scores stay where they are."""
    j = scores.join(F.broadcast(thresholds), "model")
    return j.groupBy("model", "threshold").agg(*_confusion(scores, F.col("p") >= F.col("threshold")))


def _confusion(scores: DataFrame, hit: Column) -> list[Column]:
    pos, neg = _sides(scores)
    count = lambda side, amount: F.sum(F.when(side, amount).otherwise(0)).cast("bigint")
    return [count(~hit, neg).alias("tn"), count(hit, neg).alias("fp"), count(~hit, pos).alias("fn"),
            count(hit, pos).alias("tp")]


def confusion_counts(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    return scores.groupBy("model").agg(F.lit(float(threshold)).alias("threshold"),
                                       *_confusion(scores, F.col("p") >= F.lit(threshold)))


def metric_columns(tn="tn", fp="fp", fn="fn", tp="tp") -> list[Column]:
    tn, fp, fn, tp = (F.col(c) for c in (tn, fp, fn, tp))
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    f1 = _div(2 * precision * recall, precision + recall)
    return [_div(tp + tn, tp + tn + fp + fn).alias("accuracy"), precision.alias("precision"),
            recall.alias("recall"), f1.alias("f1")]


def classification_metrics(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    cm = confusion_counts(scores, threshold)
    return cm.select("model", "threshold", *metric_columns())


def _grid_step(p: Column, steps: int) -> Column:
    """Highest k in 0..steps-1 with k / steps <= p, compared exactly against the double value of k / steps."""
    k0 = F.floor(p * steps).cast("int")
    k = (F.when(p >= (k0 + 1) / F.lit(float(steps)), k0 + 1)
         .when(p < k0 / F.lit(float(steps)), k0 - 1).otherwise(k0))
    return F.least(F.lit(steps - 1), F.greatest(F.lit(0), k))


def grid_confusion(scores: DataFrame, steps: int = GRID_STEPS) -> DataFrame:
    """Confusion counts at every threshold k / steps, k = 1 .. steps-1, per model."""
    pos, neg = _sides(scores)
    per_step = scores.groupBy("model", _grid_step(F.col("p"), steps).alias("k")).agg(
        F.sum(pos).cast("bigint").alias("pos"), F.sum(neg).cast("bigint").alias("neg"))
    totals = class_totals(scores)
    grid = totals.select("model", "positives", "negatives",
                         F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("k"))
    full = grid.join(per_step, ["model", "k"], "left").fillna(0, ["pos", "neg"])
    from_top = Window.partitionBy("model").orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    full = full.withColumn("tp", F.sum("pos").over(from_top)).withColumn("fp", F.sum("neg").over(from_top))
    return full.select("model", (F.col("k") / F.lit(float(steps))).alias("threshold"),
                       (F.col("negatives") - F.col("fp")).alias("tn"), "fp",
                       (F.col("positives") - F.col("tp")).alias("fn"), "tp")


def threshold_search(scores: DataFrame, min_recall: float = MIN_RECALL) -> DataFrame:
    """Per model: the grid threshold with the best F1 among those keeping recall >= min_recall (lowest threshold on
    ties); threshold 0.5 with qualified = false when none does."""
    grid = grid_confusion(scores).select("model", "threshold", "tn", "fp", "fn", "tp", *metric_columns())
    ok = grid.where(F.col("recall") >= min_recall)
    best = ok.groupBy("model").agg(F.max_by(F.struct("threshold", "precision", "recall", "f1", "accuracy"),
                                            F.struct(F.col("f1"), -F.col("threshold"))).alias("_b"))
    models = scores.select("model").distinct()
    at_half = classification_metrics(scores, 0.5).select("model", F.struct(
        "threshold", "precision", "recall", "f1", "accuracy").alias("_h"))
    chosen = models.join(best, "model", "left").join(at_half, "model")
    return chosen.select("model",
                         F.coalesce(F.col("_b.threshold"), F.col("_h.threshold")).alias("threshold"),
                         F.col("_b").isNotNull().alias("qualified"),
                         *[F.when(F.col("_b").isNotNull(), F.col(f"_b.{m}")).otherwise(F.col(f"_h.{m}")).alias(m)
                           for m in ("precision", "recall", "f1", "accuracy")])


def threshold_table(scores: DataFrame, min_recall: float = MIN_RECALL) -> DataFrame:
    """Metrics at 0.1 .. 0.9 plus the chosen threshold per model (marking the grid row when they coincide)."""
    grid = grid_confusion(scores, 10)
    chosen = threshold_search(scores, min_recall).select("model", F.col("threshold").alias("_best"))
    extra = confusion_at(scores, chosen.select("model", F.col("_best").alias("threshold")))
    rows = grid.unionByName(extra).dropDuplicates(["model", "threshold"])
    rows = rows.join(chosen, "model").withColumn("is_best", F.col("threshold") == F.col("_best"))
    rows = rows.select("*", *metric_columns())
    return rows.select("model", "threshold", "is_best", "precision", "recall", "f1", "accuracy", "tn", "fp", "fn",
                       "tp")


def model_comparison(scores: DataFrame, min_recall: float = MIN_RECALL) -> DataFrame:
    ap = average_precision(scores).select("model", "average_precision")
    auc = roc_auc(scores)
    chosen = threshold_search(scores, min_recall)
    cm = confusion_at(scores, chosen.select("model", "threshold"))
    table = ap.join(auc, "model").join(chosen.drop("qualified"), "model").join(cm, ["model", "threshold"])
    rank = F.row_number().over(Window.orderBy(F.desc("average_precision"), F.asc("model"))).cast("int")
    # one row per model: ranking the comparison table in a single partition is bounded by the model count
    return table.select(rank.alias("rank"), "model", "average_precision", "roc_auc", "threshold", "precision",
                        "recall", "f1", "accuracy", "tn", "fp", "fn", "tp")


def fusion_weights(scores: DataFrame) -> DataFrame:
    """w_m = max(ap_m, 0) / sum; no rows when fewer than two models or a zero sum."""
    ap = average_precision(scores).select("model", F.greatest(F.col("average_precision"), F.lit(0.0)).alias("_a"))
    tot = ap.agg(F.sum("_a").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    joined = ap.crossJoin(F.broadcast(tot)).where((F.col("_n") >= 2) & (F.col("_sum") > 0))
    return joined.select("model", (F.col("_a") / F.col("_sum")).alias("weight"))


def fused_probability(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted sum of the models' probabilities per row, for rows scored by every weighted model.  The weight
    table has one row per model and is broadcast."""
    n_models = weights.agg(F.count(F.lit(1)).alias("_m"))
    j = scores.join(F.broadcast(weights), "model")
    per_row = j.groupBy("row_id").agg(F.max("y").alias("y"), F.sum(F.col("weight") * F.col("p")).alias("p"),
                                      F.countDistinct("model").alias("_k"))
    full = per_row.crossJoin(F.broadcast(n_models)).where(F.col("_k") == F.col("_m"))
    return full.select("row_id", F.col("y").cast("int").alias("y"), "p")


def soft_vote(scores: DataFrame) -> DataFrame:
    return scores.groupBy("row_id").agg(F.max("y").cast("int").alias("y"), F.avg("p").alias("p"),
                                        F.count(F.lit(1)).cast("int").alias("models"))

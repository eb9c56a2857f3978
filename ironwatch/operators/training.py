"""Training-set construction and descriptive statistics over window features."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironwatch.functions.exprs import round_half_up
from ironwatch.schemas import FEATURE_TABLE_COLUMNS, MODEL_FEATURES, require_columns
from ironwatch.session import materialize

RISK_HORIZON = 30
TEST_RATIO = 0.2
DEFAULT_SEED = 42
#: Training rows in a partition.  Every step of an iterative fit starts one task for each.
PARTITION_ROWS = 100_000


def in_fixed_order(rows: DataFrame, keys: Sequence[str] = ("machine_id", "window_start", "window_end", "cycle_end")
                   ) -> DataFrame:
    """Training rows in a fixed order and as few partitions as their number needs.  Tree fitting draws rows by their
    place in a partition, so a rerun fits the same model only if the rows lie where they lay before."""
    kept = materialize(rows)
    partitions = max(1, -(-kept.count() // PARTITION_ROWS))
    return materialize(kept.repartition(partitions, *keys[:2]).sortWithinPartitions(*keys))


def label_windows(features: DataFrame, horizon: int = RISK_HORIZON) -> DataFrame:
    """rul = the machine's last cycle_end - cycle_end; at risk when rul <= horizon.  Repeated
    (machine, window_start, window_end, cycle_end) rows keep one.  The per-machine maximum is a small aggregate
    joined back, so a machine with many windows is never gathered into one task."""
    require_columns(features, FEATURE_TABLE_COLUMNS, "feature table")
    unique = features.dropDuplicates(["machine_id", "window_start", "window_end", "cycle_end"])
    last = unique.groupBy("machine_id").agg(F.max("cycle_end").alias("_max_cycle"))
    j = unique.join(last, "machine_id")
    rul = (F.col("_max_cycle") - F.col("cycle_end")).cast("double")
    return j.select(*FEATURE_TABLE_COLUMNS, rul.alias("rul"), (rul <= horizon).cast("int").alias("risk_label"))


def _hash_rank(*cols, seed: int) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))


def machine_split(training: DataFrame, test_ratio: float = TEST_RATIO, seed: int = DEFAULT_SEED) -> DataFrame:
    """ceil(ratio * n) machines go to 'test', chosen by a seeded hash order; one row per machine.  The machine list
    is one row per machine, so ranking it is bounded by the fleet size."""
    machines = training.select("machine_id").distinct()
    w = Window.orderBy(_hash_rank("machine_id", seed=seed), "machine_id")
    ranked = machines.select("machine_id", F.row_number().over(w).alias("_r"),
                             F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    n_test = F.ceil(F.col("_n") * F.lit(test_ratio))
    return ranked.select("machine_id", F.when(F.col("_r") <= n_test, "test").otherwise("train").alias("split"))


def assign_split(training: DataFrame, test_ratio: float = TEST_RATIO, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training rows with their split: by machine, or, for a single-machine set, a label-stratified row split."""
    known = training.where(F.col("machine_id").isNotNull())
    if known.select("machine_id").distinct().limit(2).count() != 1:
        return known.join(machine_split(known, test_ratio, seed), "machine_id")
    w = Window.partitionBy("risk_label").orderBy(_hash_rank("machine_id", "window_start", seed=seed), "window_start")
    row_rank = F.row_number().over(w)
    per_label = F.count(F.lit(1)).over(Window.partitionBy("risk_label"))
    row_split = F.when(row_rank <= F.ceil(per_label * F.lit(test_ratio)), "test").otherwise("train")
    return known.withColumn("split", row_split)


def split_summary(with_split: DataFrame) -> DataFrame:
    return with_split.groupBy("split").agg(F.count(F.lit(1)).alias("samples"),
                                           F.countDistinct("machine_id").alias("machines"),
                                           F.sum(F.when(F.col("risk_label") == 1, 1).otherwise(0)).cast("bigint")
                                           .alias("positives"))


def class_distribution(training: DataFrame, horizon: int = RISK_HORIZON) -> DataFrame:
    label = F.coalesce(F.col("risk_label"), F.when(F.col("rul").isNotNull(), (F.col("rul") <= horizon).cast("int")))
    counted = training.select(label.alias("label")).where(F.col("label").isNotNull())
    per = counted.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = per.agg(F.sum("count").alias("_total"))
    j = per.crossJoin(F.broadcast(total))
    ratio = round_half_up(F.col("count") / F.greatest(F.col("_total"), F.lit(1)), 6)
    return j.select(F.col("label").cast("int"), "count", ratio.alias("ratio"))


def class_weights(train_rows: DataFrame) -> DataFrame:
    per = train_rows.groupBy(F.col("risk_label").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    tot = per.agg(F.sum("rows").alias("_n"), F.sum(F.when(F.col("label") == 0, F.col("rows"))).alias("_n0"),
                  F.sum(F.when(F.col("label") == 1, F.col("rows"))).alias("_n1"))
    j = per.crossJoin(F.broadcast(tot))
    return j.select(F.col("label").cast("int"), "rows", (F.col("_n") / (2.0 * F.col("rows"))).alias("weight"),
                    F.when(F.coalesce(F.col("_n1"), F.lit(0)) > 0, F.coalesce(F.col("_n0"), F.lit(0)) / F.col("_n1"))
                    .alias("neg_pos_ratio"))


def fit_standardizer(train_rows: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """One row of mean / population std per feature, fitted on the given rows."""
    aggs = []
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    return train_rows.agg(*aggs)


def apply_standardizer(rows: DataFrame, stats: DataFrame, features=MODEL_FEATURES, null_as_zero: bool = False
                       ) -> DataFrame:
    """z = (x - mean) / std, 0 when std is 0 (null stays null unless ``null_as_zero``)."""
    j = rows.crossJoin(F.broadcast(stats))
    out = []
    for c in features:
        x = F.col(c).cast("double")
        if null_as_zero:
            x = F.coalesce(x, F.lit(0.0))
        mean, std = F.col(f"{c}__mean"), F.col(f"{c}__std")
        z = F.when(x.isNull(), F.lit(None).cast("double")).when(std == 0, F.lit(0.0)).otherwise((x - mean) / std)
        out.append(z.alias(c))
    keep = [c for c in rows.columns if c not in features]
    return j.select(*keep, *out)


def pca_explained(rows: DataFrame, features=MODEL_FEATURES, k: int = 3) -> list[tuple[int, float, float]]:
    """Explained-variance ratios of the first ``k`` principal components of the standardised features.

    The 18 x 18 second-moment matrix is one distributed aggregation; only that small matrix reaches the driver,
    where its eigenvalues are computed."""
    filled = rows.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    stats = fit_standardizer(filled, features)
    z = apply_standardizer(filled, stats, features)
    n = len(features)
    sums = [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"m{i}_{j}") for i in range(n) for j in range(i, n)]
    moments = z.agg(F.count(F.lit(1)).alias("_n"), *sums).first()
    rows_n = moments["_n"] or 0
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            v = (moments[f"m{i}_{j}"] or 0.0) / max(rows_n, 1)
            cov[i, j] = cov[j, i] = v
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    total = float(eig.sum())
    out, running = [], 0.0
    for i in range(min(k, n)):
        ratio = float(eig[i] / total) if total > 0 else 0.0
        running += ratio
        out.append((i + 1, ratio, running))
    return out


DENSITY_FEATURES = ["pressure_avg", "pressure_std", "temperature_avg", "temperature_trend", "speed_avg", "speed_std"]


def feature_density(training: DataFrame, features=DENSITY_FEATURES, bins: int = 20) -> DataFrame:
    """Per-class histograms: ``bins`` equal-width bins between each feature's minimum and maximum."""
    long = training.select("risk_label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features])).alias("_f"))
    long = long.select("risk_label", "_f.feature", "_f.v").where(F.col("v").isNotNull())
    rng = long.groupBy("feature").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    j = long.join(F.broadcast(rng), "feature")
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("v") - F.col("_lo")) / width).cast("int") + 1))
    per = j.groupBy("feature", "risk_label", b.alias("bin"), "_lo", "_hi").agg(F.count(F.lit(1)).alias("rows"))
    cls = F.sum("rows").over(Window.partitionBy("feature", "risk_label"))
    return per.select("feature", F.col("risk_label").cast("int"), F.col("bin").cast("int"),
                      (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                      (F.col("_lo") + F.col("bin") * width).alias("bin_high"), "rows",
                      (F.col("rows") / cls).alias("density"))


def background_sample(train_rows: DataFrame, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` rows chosen by a seeded hash of their key: the same rows on every run and partitioning."""
    order = [_hash_rank("machine_id", "window_start", seed=seed), F.col("machine_id"), F.col("window_start")]
    return train_rows.orderBy(*order).limit(n).select("machine_id", "window_start", "risk_label")


def ceil_ratio(n: int, ratio: float = TEST_RATIO) -> int:
    return int(math.ceil(ratio * n))

"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fit: every tree draws its own subsample of ``sample_size`` rows.  Each row computes a seeded hash per tree and
offers itself only to the trees whose hash falls under a rate sized to give about four times the needed
candidates; the ``sample_size`` smallest hashes per tree are kept.  Trees are grown one group per tree with
``applyInPandas`` (each group holds at most ``sample_size`` rows) and come back as a small node table.

Score: the node table (at most trees x (2 x sample_size) rows, fixed by the parameters, not by the data) is
broadcast and an Arrow-batched ``pandas_udf`` walks all trees for a batch of rows with vectorised numpy indexing.

raw = s - 0.5 where s = 2^(-E[h(x)] / c(sample_size)) is the standard anomaly score (higher = more anomalous);
outlier = raw > 0 (s above 0.5); anomaly_probability = 1 / (1 + exp(-raw)) rescaled from its range
(sigmoid(-0.5), sigmoid(0.5)] onto [0, 1].
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ironwatch.schemas import MODEL_FEATURES

# Python tasks run this module's tree-growing and scoring code; ship it with the task so workers do not need the
# package installed.
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, size int")
EULER_GAMMA = 0.5772156649015329


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful binary-search-tree lookup among n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def subsample(rows: DataFrame, key: list[str], trees: int, sample_size: int, seed: int) -> DataFrame:
    """(tree, key..., features) with at most ``sample_size`` rows per tree."""
    n = rows.agg(F.count(F.lit(1)).alias("_n"))
    j = rows.crossJoin(F.broadcast(n))
    rate = F.least(F.lit(1.0), F.lit(4.0 * sample_size) / F.col("_n"))

    def u(t):
        h = F.xxhash64(*[F.col(c) for c in key], F.lit(seed), t)
        return (F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30)))

    picks = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: u(t) < rate)
    cand = j.select("*", F.explode(picks).alias("tree")).drop("_n")
    cand = cand.withColumn("_h", F.xxhash64(*[F.col(c) for c in key], F.lit(seed), F.col("tree")))
    from pyspark.sql import Window
    w = Window.partitionBy("tree").orderBy("_h", *key)
    return cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample_size).drop("_r", "_h")


def _grow(features: list[str], key: list[str], sample_size: int, seed: int):
    limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(key).reset_index(drop=True)        # deterministic input order
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng(seed * 1_000_003 + tree)
        nodes = []                                               # (node, feature, threshold, left, right, size)

        def build(idx: np.ndarray, depth: int) -> int:
            me = len(nodes)
            nodes.append(None)
            sub = x[idx]
            if depth >= limit or len(idx) <= 1:
                nodes[me] = (me, -1, 0.0, -1, -1, len(idx))
                return me
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size == 0:
                nodes[me] = (me, -1, 0.0, -1, -1, len(idx))
                return me
            f = int(rng.choice(usable))
            thr = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] < thr
            left = build(idx[go_left], depth + 1)
            right = build(idx[~go_left], depth + 1)
            nodes[me] = (me, f, thr, left, right, len(idx))
            return me

        build(np.arange(len(x)), 0)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out

    return grow


def fit(rows: DataFrame, key: list[str], features=MODEL_FEATURES, trees: int = 100, sample_size: int = 256,
        seed: int = 42) -> DataFrame:
    """Node table of the fitted forest."""
    x = rows.select(*key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    sample = subsample(x, key, trees, sample_size, seed)
    return sample.groupBy("tree").applyInPandas(_grow(list(features), key, sample_size, seed), NODE_SCHEMA)


def _forest_arrays(nodes: pd.DataFrame):
    trees = sorted(nodes["tree"].unique())
    width = int(nodes.groupby("tree")["node"].max().max()) + 1
    shape = (len(trees), width)
    feat = np.full(shape, -1, dtype=np.int64)
    thr = np.zeros(shape)
    left = np.zeros(shape, dtype=np.int64)
    right = np.zeros(shape, dtype=np.int64)
    size = np.zeros(shape)
    pos = {t: i for i, t in enumerate(trees)}
    ti = nodes["tree"].map(pos).to_numpy()
    ni = nodes["node"].to_numpy()
    feat[ti, ni] = nodes["feature"].to_numpy()
    thr[ti, ni] = nodes["threshold"].to_numpy()
    left[ti, ni] = nodes["left"].to_numpy()
    right[ti, ni] = nodes["right"].to_numpy()
    size[ti, ni] = nodes["size"].to_numpy()
    return feat, thr, left, right, size


def score(rows: DataFrame, nodes: DataFrame, features=MODEL_FEATURES, sample_size: int = 256) -> DataFrame:
    """Add raw, anomaly_probability and outlier to ``rows``."""
    spark = rows.sparkSession
    # the fitted forest is bounded by trees x (2 x sample_size) nodes; ship it once to every executor
    forest = spark.sparkContext.broadcast(_forest_arrays(nodes.toPandas()))
    c_n = average_path(sample_size)
    leaf_c = np.vectorize(average_path)

    @pandas_udf("double")
    def mean_path(*cols: pd.Series) -> pd.Series:
        feat, thr, left, right, size = forest.value
        x = np.column_stack([c.fillna(0.0).to_numpy(dtype=float) for c in cols])
        n = len(x)
        total = np.zeros(n)
        rows_idx = np.arange(n)
        for t in range(feat.shape[0]):
            node = np.zeros(n, dtype=np.int64)
            depth = np.zeros(n)
            active = feat[t, node] >= 0
            while active.any():
                f = feat[t, node]
                go_left = x[rows_idx, np.where(f >= 0, f, 0)] < thr[t, node]
                nxt = np.where(go_left, left[t, node], right[t, node])
                node = np.where(active, nxt, node)
                depth = depth + active
                active = feat[t, node] >= 0
            total += depth + leaf_c(size[t, node])
        return pd.Series(total / feat.shape[0])

    s = F.pow(F.lit(2.0), -mean_path(*[F.col(c).cast("double") for c in features]) / F.lit(c_n))
    raw = s - F.lit(0.5)
    lo, hi = 1 / (1 + math.exp(0.5)), 1 / (1 + math.exp(-0.5))
    prob = (1 / (1 + F.exp(-F.col("raw"))) - F.lit(lo)) / F.lit(hi - lo)
    scored = rows.withColumn("raw", raw)
    return scored.withColumn("anomaly_probability", F.least(F.lit(1.0), F.greatest(F.lit(0.0), prob))) \
        .withColumn("outlier", (F.col("raw") > 0).cast("int"))

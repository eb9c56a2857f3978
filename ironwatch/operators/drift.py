"""How far the distributions of two sets of rows have moved apart, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quantiles that stand for a distribution; the distance is off by two steps at most.
QUANTILES = 500


def _values(rows: DataFrame, features: Sequence[str], side: str) -> DataFrame:
    finite = lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), c)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), finite(F.col(f).cast("double")).alias("value")) for f in features])
    return rows.select(F.lit(side).alias("side"), F.inline(pairs))


def distribution_distance(baseline: DataFrame, live: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature``, for both sides the number and mean of its finite values, and ``distance``: the largest difference
    between the shares of both sides up to any value, from 0 to 1.

    Quantiles of both sides are found in one pass with partial aggregation; the share up to x is that of the quantiles
    up to x.  Without values on either side the distance is null."""
    own = {side: F.when(F.col("side") == side, F.col("value")) for side in ("baseline", "live")}
    steps = [F.lit(i / QUANTILES) for i in range(1, QUANTILES + 1)]
    found = _values(baseline, features, "baseline").unionByName(_values(live, features, "live")).groupBy("feature").agg(
        *[F.count(v).alias(f"{side}_rows") for side, v in own.items()],
        *[F.avg(v).alias(f"{side}_mean") for side, v in own.items()],
        *[F.percentile_approx(v, F.array(*steps), 20 * QUANTILES).alias(f"_{side}") for side, v in own.items()])

    def share(side: str, x: Column) -> Column:
        return F.size(F.filter(f"_{side}", lambda q: q <= x)) / QUANTILES

    apart = F.array_max(F.transform(F.array_distinct(F.concat("_baseline", "_live")),
                                    lambda x: F.abs(share("baseline", x) - share("live", x))))
    listed = baseline.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return listed.join(F.broadcast(found), "feature", "left").select(
        "feature", *[F.coalesce(f"{side}_rows", F.lit(0)).alias(f"{side}_rows") for side in own],
        "baseline_mean", "live_mean", apart.alias("distance"))

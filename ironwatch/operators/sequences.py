"""Rows with the rows just before them, without one task per key.

A rule over successive rows of a machine needs ``lag`` over all its rows, and so one task for a machine, however busy.
Here time is cut into blocks, and ``lag`` runs within them.  Only the first rows of a block look further back, to the
last rows of the nearest block before it that has any.  These edge rows are few for each block, so ordering them by
key alone stays small: their number grows with the time covered, not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MS = 3_600_000


def with_previous(df: DataFrame, values: Sequence[str], count: int = 1, key: str = "machine_id",
                  order: Sequence[str] = ("window_end", "prediction_id"), block_ms: int = BLOCK_MS) -> DataFrame:
    """Add ``_p1`` .. ``_p<count>``: the ``values`` of the 1st .. ``count``-th row before each row of the same ``key``,
    by ``order``, whose first column is a time in milliseconds; null where there is none."""
    previous = [f"_p{i}" for i in range(1, count + 1)]
    block = F.floor(F.col(order[0]) / F.lit(block_ms))
    within = Window.partitionBy(key, "_block").orderBy(*order)
    whole = Window.partitionBy(key, "_block")
    overall = Window.partitionBy(key).orderBy(*order)
    lags = lambda window: {name: F.lag(F.struct(*values), i + 1).over(window) for i, name in enumerate(previous)}

    placed = df.withColumn("_block", block).withColumns(
        lags(within) | {"_at": F.row_number().over(within), "_rows": F.count(F.lit(1)).over(whole)})
    edges = placed.where((F.col("_at") <= count) | (F.col("_at") > F.col("_rows") - count)).withColumns(lags(overall))
    return placed.where(F.col("_at") > count).unionByName(edges.where(F.col("_at") <= count)) \
        .drop("_block", "_at", "_rows")

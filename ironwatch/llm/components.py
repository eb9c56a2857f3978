"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: values of one orderable type) with the smallest node reachable
    from it.  Returns ``node`` and ``root``; self-links, repeated links and both directions are fine, nulls are
    left out, and no links give no rows.

    Alternates two steps until nothing moves: every node ties its larger neighbours, then its smaller ones, to the
    smallest node it knows.  The number of rounds grows with the logarithm of a component's length.  Only minima
    are grouped and links joined to them, so a node with very many links is no group of its own; its part of a join
    is one that adaptive execution can split.
    """
    tidy = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = _kept(tidy)
    while True:
        links, after = _kept(_to_smallest(_to_smallest(links, larger=True), larger=False))
        if after == state:
            break
        state = after
    # now every link leads from a node to its root
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _kept(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, stored, and what identifies the set of them."""
    links = stored(links)
    return links, tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                                  F.expr("bit_xor(xxhash64(b, a, 1))")).first())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them and itself: the larger neighbours, or the smaller ones
    and the node.  Links lead from the larger (``a``) to the smaller node (``b``)."""
    if larger:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        least = near.groupBy("node").agg(F.min("other").alias("least")) \
            .select(F.col("node").alias("b"), F.least("node", "least").alias("least"))
        # the larger neighbours of a node are those that link to it
        moved = links.join(least, "b").select("a", F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(least.select("a", "least"))
    return moved.where("a <> b").distinct()

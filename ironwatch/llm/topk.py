"""Exact nearest vectors by inner product: columnar branch and bound.

Vectors are packed as columns, one for each dimension.  A block of queries meets a pack a few dimensions at a time:
what the dimensions left could still add is at most the product of the lengths of what is left of both vectors, so
candidates that cannot reach the query's best scores so far are dropped and the others moved together.  No vector is
shuffled; a task keeps the best candidates of each query and hands on only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironwatch.sources.tables import read

NEIGHBOURS = 5
QUERY_EVERY = 50
SCALE = 256
#: Dimensions between two prunings, queries in a block, and queries that are broadcast at a time; the latter come in
#: further passes over the vectors, so that no broadcast exceeds some tens of megabytes.
DIMENSIONS, BLOCK_QUERIES, PASS_QUERIES = 16, 256, 65_536
#: Share of candidates above which the next dimensions are added for all of them at once.
DENSE = 0.1

_PACK = "ids binary, size int, columns binary"
_FOUND = "block long, query int, query_id long, own long, vec_id long, score long"


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the components x of ``embedding`` as floor(SCALE * x).  Rows without an id, and vectors
    that are null or hold a null, infinite or missing number, are left out.  Scores are exact up to 2**53."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v"))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Rows of a list column; shorter vectors end in zeros, which add nothing to a product."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), max(sizes.max(initial=0), 1)))
    rows = np.repeat(np.arange(len(lists)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            columns = np.ascontiguousarray(_matrix(batch["v"]).T)
            yield pa.RecordBatch.from_pydict({
                "ids": [np.asarray(batch["vec_id"], np.int64).tobytes()],
                "size": pa.array([len(columns)], pa.int32()), "columns": [columns.tobytes()]})


class Best:
    """The ``keep`` best candidates so far of each query of a block; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, keep: int):
        # dimensions in which the queries are large come first, so that little is left soon
        self.order = np.argsort(-np.abs(queries).sum(0), kind="stable")
        self.queries, self.keep = queries[:, self.order], keep
        self.query, self.score, self.vec_id = (np.empty(0, t) for t in (np.int64, float, np.int64))
        self.least = np.full(len(queries), -np.inf)

    def add(self, ids: np.ndarray, columns: np.ndarray) -> None:
        wide = max(len(columns), len(self.order))
        columns = np.pad(columns, ((0, wide - len(columns)), (0, 0)))
        order = np.concatenate([self.order, np.arange(len(self.order), wide)])
        columns, queries = columns[order], np.pad(self.queries, ((0, 0), (0, wide - len(self.order))))
        rest_q, rest_c = (np.sqrt(np.cumsum((m ** 2)[::-1], 0)[::-1]) for m in (queries.T, columns))
        scores, pairs = np.zeros((len(queries), len(ids))), None
        for at in range(0, wide, DIMENSIONS):
            part = slice(at, at + DIMENSIONS)
            if pairs is None:
                scores += queries[:, part] @ columns[part]
            else:
                scores += np.einsum("ij,ji->i", queries[pairs[0], part], columns[part, pairs[1]])
            end = at + DIMENSIONS
            left_q, left_c = (rest_q[end], rest_c[end]) if end < wide else (np.zeros(len(queries)), np.zeros(len(ids)))
            if pairs is None:
                alive = scores + np.outer(left_q, left_c) * (1 + 1e-9) >= self.least[:, None]
                if end >= wide or alive.mean() < DENSE:
                    pairs = np.nonzero(alive)
                    scores = scores[pairs]
            else:
                alive = scores + left_q[pairs[0]] * left_c[pairs[1]] * (1 + 1e-9) >= self.least[pairs[0]]
                pairs, scores = (pairs[0][alive], pairs[1][alive]), scores[alive]
        self._merge(pairs[0], scores, ids[pairs[1]])

    def _merge(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        query, score, vec_id = (np.concatenate(x) for x in (
            (self.query, query), (self.score, score), (self.vec_id, vec_id)))
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.keep]
        full = order[rank == self.keep - 1]
        self.least[query[rank == self.keep - 1]] = score[full]
        self.query, self.score, self.vec_id = query[rank < self.keep], score[kept], vec_id[kept]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row of ``queries``, itself excepted: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``.  Both frames have ``vec_id`` and ``v`` as :func:`quantised` gives them.

    Ties go to the smaller id.  With fewer candidates all are returned; queries without any have no rows.  Rows that
    share an id are queries and candidates of their own."""
    count = queries.count()
    blocks = max(1, -(-count // BLOCK_QUERIES))
    grouped = queries.groupBy(F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).alias("block")) \
        .agg(F.collect_list("vec_id").alias("query_ids"), F.collect_list("v").alias("queries"))
    packs = vectors.mapInArrow(_packs, _PACK)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, Best]] = {}
        for batch in batches:
            for i in range(len(batch)):
                block = batch["block"][i].as_py()
                if block not in found:
                    found[block] = (np.asarray(batch["query_ids"][i].values, np.int64),
                                    Best(_matrix(batch["queries"][i].values), k + 1))
                columns = np.frombuffer(batch["columns"][i].as_py()).reshape(batch["size"][i].as_py(), -1)
                found[block][1].add(np.frombuffer(batch["ids"][i].as_py(), np.int64), columns)
        for block, (query_ids, best) in found.items():
            own = (best.queries ** 2).sum(1)
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(best.query), block), "query": best.query.astype(np.int32),
                "query_id": query_ids[best.query], "own": own[best.query].astype(np.int64), "vec_id": best.vec_id,
                "score": best.score.astype(np.int64)})

    in_pass = PASS_QUERIES // BLOCK_QUERIES
    found = None
    for first in range(0, blocks, in_pass):
        some = grouped.where(F.col("block").between(first, first + in_pass - 1))
        part = packs.crossJoin(F.broadcast(some)).mapInArrow(search, _FOUND)  # blocks by packs, not rows by rows
        found = part if found is None else found.union(part)
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    # the query's own row is one that has its id and its product with itself
    itself = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    own_rank = F.min(F.when(itself, F.col("rank"))).over(Window.partitionBy("block", "query"))
    others = top.withColumn("_own", F.coalesce(own_rank, F.lit(k + 2))).where("rank <> _own")
    rank = (F.col("rank") - (F.col("rank") > F.col("_own")).cast("int")).alias("rank")
    return others.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every ``embeddings`` row whose id is divisible by QUERY_EVERY, among all rows."""
    vectors = quantised(read(spark, tables_dir, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))

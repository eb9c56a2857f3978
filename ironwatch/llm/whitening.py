"""Whitening of embeddings: rotate and scale them so that their components are uncorrelated, with variance one.

Entries become integers on a fine grid first, so sums over any number of rows are exact and do not depend on how rows
are spread.  Copies count once.  Tasks add up the scatter of their rows about a grid point next to the mean, and only
matrices of the size of one vector squared leave them.  The scatter is factored with pivoted Cholesky steps; one-sided
Jacobi rotations make the columns of the triangular factor orthogonal.  Their squared lengths are then the eigenvalues
and their directions the components, both accurate also where eigenvalues differ by many orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.llm.storage import stored
from ironwatch.sources.tables import read

COMPONENTS, SCALE, ORIGIN = 16, 64, 1_000_000
#: Larger entries count as this one, which keeps the integers exact.
_LARGEST = 2 ** 53
_ROWS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
         "identity_error double")


def gridded(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries c of ``embedding`` as floor(SCALE * c) + ORIGIN.  Vectors that are null or
    hold a null, infinite or missing number are left out; missing last entries of shorter vectors count as zero."""
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    entry = lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(_LARGEST))),
                                         F.lit(-float(_LARGEST)))) + ORIGIN
    grid = vectors.where(F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", entry).alias("x"))
    least, most = grid.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if least == most:
        return grid
    return grid.withColumn("x", F.concat("x", F.array_repeat(F.lit(ORIGIN).cast("long"), most - F.size("x"))))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _summed(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrices ``part`` makes of blocks of points.  Tasks add theirs up before the shuffle, and the
    rows of the sum are added up in different tasks."""
    schema = f"i int, v array<{kind}>"
    dtype = np.int64 if kind == "long" else np.float64

    def rows(total: np.ndarray, numbers) -> pa.RecordBatch:
        flat = pa.array(np.ascontiguousarray(total, dtype).ravel())
        ends = pa.array(np.arange(len(total) + 1) * total.shape[1], pa.int32())
        return pa.RecordBatch.from_pydict({"i": pa.array(numbers, pa.int32()), "v": pa.ListArray.from_arrays(ends, flat)})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                block = part(_matrix(batch["x"]))
                total = block if total is None else total + block
        if total is not None:
            yield rows(total, range(len(total)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, v in zip(batch["i"].to_pylist(), _matrix(batch["v"]) if len(batch) else []):
                total[i] = total[i] + v if i in total else v
        if total:
            yield rows(np.stack(list(total.values())), list(total))

    found = points.mapInArrow(partial, schema).repartition("i").mapInArrow(merge, schema).collect()
    return np.array([row["v"] for row in sorted(found)], dtype)


# ---------------------------------------------------------------- eigenvectors

def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """F with F Fᵀ = ``scatter``, one column for each step; the largest variance left is taken first, which makes F
    triangular but for the order of its rows.  Steps end where only rounding is left, so F has as many columns as
    ``scatter`` has rank."""
    rest, columns = scatter.astype(float).copy(), []
    least = len(scatter) * np.finfo(float).eps * max(np.diag(scatter).max(initial=0), 0)
    for _ in range(len(scatter)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot] = rest[:, pivot] = 0
    return np.array(columns).T.reshape(len(scatter), -1)


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of F Fᵀ, falling, and its unit eigenvectors as columns.  Pairs of columns of F are rotated until all
    are orthogonal; a round turns disjoint pairs at once, as in a tournament in which everyone meets."""
    columns = factor.T.copy()
    count = len(columns) + len(columns) % 2
    columns = np.vstack([columns, np.zeros((count - len(columns), columns.shape[1]))])
    seats = np.arange(count)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(count - 1):
            p, q = seats[:count // 2], seats[count // 2:][::-1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            lengths = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-16 * lengths
            worst = max(worst, (np.abs(ab[turn]) / lengths[turn]).max(initial=0))
            zeta = (bb - aa) / np.where(turn, 2 * ab, 1)
            t = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)[:, None]
            c = 1 / np.hypot(1, t)
            columns[p], columns[q] = c * (a - t * b), c * (b + t * a)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-15 * max(count, 10):
            break
    values = np.einsum("ij,ij->i", columns, columns)
    order = np.argsort(-values, kind="stable")[:factor.shape[1]]
    return values[order], (columns[order] / np.sqrt(values[order])[:, None]).T


# ---------------------------------------------------------------- whitening

@dataclass
class Whitening:
    """A fitted whitening: ``n`` different points with coordinate sums ``sums``; ``values`` and ``components`` are the
    eigenvalues and eigenvectors kept, ``variance`` that of all dimensions together."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float

    @property
    def near(self) -> np.ndarray:
        """The grid point next to the mean."""
        return (2 * self.sums + self.n) // (2 * self.n)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``."""
        centred = (x - self.near) - (self.sums - self.n * self.near) / self.n
        return centred @ self.components / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The sum of (n x - sums)² over the dimensions, exactly; None where it does not fit into 64 bits."""
        offset, rest = x - self.near, self.sums - self.n * self.near
        most = self.n * (int(np.abs(offset).max(initial=0)) + 1)
        if most ** 2 * x.shape[1] < 2 ** 63:
            return ((self.n * offset - rest) ** 2).sum(1).tolist()
        exact = ((self.n * offset.astype(object) - rest.astype(object)) ** 2).sum(1)
        return [int(d) if d < 2 ** 63 else None for d in exact]


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to ``x`` of ``points``, each of which counts.  No points give None.  Dimensions that never vary, or follow
    from others, have no component, so there can be fewer than asked for."""
    sums = _summed(points, lambda x: np.concatenate([[len(x)], x.sum(0)])[None], "long")
    if not sums.size or sums.shape[1] < 2:
        return None
    n, sums = int(sums[0, 0]), sums[0, 1:]
    found = Whitening(n, sums, np.empty(0), np.empty((len(sums), 0)), 0.0)
    near = found.near

    def about_near(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(float)
        return centred.T @ centred

    rest = (sums - n * near).astype(float)
    covariance = (_summed(points, about_near, "double") - np.outer(rest, rest) / n) / n
    values, vectors = jacobi(pivoted_cholesky(covariance))
    found.values, found.components = values[:components], vectors[:, :components]
    found.variance = float(np.trace(covariance))
    return found


def identity_error(points: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened points is from the identity, at most in any entry."""
    if not len(fitted.values):
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return np.vstack([white.T @ white, white.sum(0)])

    total = _summed(points, moments, "double") / fitted.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(fitted.values))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened ``embedding`` of every usable row of ``vectors``, one row for each component, largest variance first.

    ``n`` counts the different vectors behind the fit, ``deviation`` is the sum of squares of n x - (their sum),
    ``explained`` the component's share of the whole variance, and ``identity_error`` how well the fit holds.  Rows that
    share an id are whitened separately.  With no variance at all, as with a single vector, there are no rows."""
    spark, grid = vectors.sparkSession, gridded(vectors)
    points = stored(grid.select("x").distinct())
    fitted = fit(points, components)
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], _ROWS)
    error, kept = identity_error(points, fitted), len(fitted.values)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                each = pa.array(np.repeat(np.arange(len(x)), kept))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(each), "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(each), fitted.n), "deviation": pa.array(fitted.deviation(x), pa.int64()).take(each),
                    "whitened": fitted.apply(x).ravel(), "explained": np.tile(fitted.values / fitted.variance, len(x)),
                    "identity_error": np.full(len(each), error)})

    return grid.mapInArrow(rows, _ROWS)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first COMPONENTS whitened coordinates of all ``embeddings``."""
    return whiten(read(spark, tables_dir, "embeddings"))

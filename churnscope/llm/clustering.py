"""Exact k-means on integer vectors, with a pivot table that rules centroids out.

Every vector's distances to a few fixed pivots are computed once and stored
beside it.  In each round, the triangle inequality turns the differences
between a vector's and a centroid's pivot distances into a lower bound of
their own distance; only centroids whose bound does not exceed the best
distance found so far get an exact integer distance.  Rounds are scans of
the stored table: tasks return sums per cluster, so no vector is shuffled.

Defined results: vectors of another length, or with NULL or non-finite
components, are left out, and so are those with a component beyond
``component_limit``, whose squared distances would not fit 64 bits.  A vector
that occurs several times counts as often.  With fewer vectors than clusters,
each starts one; a table without vectors gives empty results.  Columns other
than ``vec_id`` and ``embedding`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from churnscope.llm.components import stored
from churnscope.session import run_folder

PIVOTS, PIVOT_CANDIDATES = 8, 256


def component_limit(dims: int) -> int:
    """The largest component for which a squared distance between two vectors fits 64 bits."""
    return int((2 ** 62 / dims) ** 0.5) // 2


def integer_vectors(vectors: DataFrame, dims: int, scale: float) -> DataFrame:
    """vec_id and the components times ``scale``, rounded down, of every usable vector."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = (F.size("embedding") == dims) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    limit = component_limit(dims)
    return (vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("v"))
            .where(F.forall("v", lambda x: x.between(-limit, limit))))


def square(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between matching rows (or one row) of integer vectors."""
    return np.square(a - b).sum(axis=-1)


def spread_pivots(candidates: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` vectors, each the farthest from those before it."""
    chosen = candidates[:1]
    while 0 < len(chosen) < n:
        gap = np.min([square(candidates, p) for p in chosen], axis=0)
        if not gap.max():
            break
        chosen = np.vstack([chosen, candidates[gap.argmax()]])
    return chosen


@dataclass
class Centroids:
    """Centroids with their distances to the pivots."""
    places: np.ndarray
    pivots: np.ndarray

    def nearest(self, v: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (ties: the smaller number) and the squared distance."""
        from_pivots = np.sqrt([square(self.places, p) for p in self.pivots])
        bound = np.abs(to_pivots[:, :, None] - from_pivots[None]).max(axis=1)
        # Square roots are rounded; the slack keeps a centroid whose bound only seems to exceed the best distance.
        bound -= 1e-9 * (1 + to_pivots.max(axis=1, keepdims=True) + from_pivots.max())
        cluster = bound.argmin(axis=1)
        best = square(v, self.places[cluster])
        for c in range(len(self.places)):
            left = np.flatnonzero(bound[:, c] <= np.sqrt(best))
            d = square(v[left], self.places[c])
            won = (d < best[left]) | ((d == best[left]) & (c < cluster[left]))
            cluster[left[won]], best[left[won]] = c, d[won]
        return cluster, best


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def pivot_table(table: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add every vector's distances to the pivots."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(1), np.int64)
                distances = np.sqrt([square(v, p) for p in pivots]).T
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(distances), pa.list_(pa.float64()))], ["vec_id", "v", "to_pivots"])

    return table.mapInArrow(measure, StructType(list(table.schema)).add("to_pivots", ArrayType(DoubleType())))


def cluster_sums(table: DataFrame, centroids: Centroids) -> dict[int, tuple[int, list[int]]]:
    """Size and component sums of each non-empty cluster; every task sends one row per cluster."""
    k, dims = centroids.places.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(0), np.int64)
                cluster, _ = centroids.nearest(v, _matrix(batch.column(1), float))
                size += np.bincount(cluster, minlength=k)
                np.add.at(sums, cluster, v)
        held = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(size[held]), pa.array(
            list(sums[held]), pa.list_(pa.int64()))], ["cluster", "size", "sums"])

    parts = table.select("v", "to_pivots").mapInArrow(add_up, "cluster int, size long, sums array<long>")
    rows = (parts.select("cluster", "size", F.posexplode("sums").alias("place", "total"))
            .groupBy("cluster", "place").agg(F.sum("size").alias("size"), F.sum(F.col("total").cast("decimal(38,0)"))
                                             .alias("total")).orderBy("cluster", "place").collect())
    found: dict[int, tuple[int, list[int]]] = {}
    for r in rows:
        found.setdefault(r["cluster"], (r["size"], []))[1].append(int(r["total"]))
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: float = 64.0,
                    seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Assign every usable vector to a cluster.

    ``vectors`` has the columns vec_id and embedding.  Centroids start as the
    vectors whose ids hash lowest with ``seed``.  Returns (vec_id, cluster,
    squared distance) and (cluster, centroid, size, inertia), one row per
    non-empty cluster.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "clustering")
    table = integer_vectors(vectors.select("vec_id", "embedding"), dims, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r["v"] for r in table.orderBy(order, "v").limit(max(clusters, PIVOT_CANDIDATES)).collect()]
    candidates = np.array(first, np.int64).reshape(len(first), dims)
    pivots = spread_pivots(candidates, PIVOTS)
    table = stored(pivot_table(table, pivots), folder, "pivot_table")
    centroids = Centroids(candidates[:clusters].copy(), pivots)
    for _ in range(rounds):
        for c, (size, sums) in cluster_sums(table, centroids).items():
            centroids.places[c] = [total // size for total in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = centroids.nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), float))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    members = stored(table.mapInArrow(assign, StructType([table.schema["vec_id"]]).add("cluster", "integer")
                                      .add("distance", "long")), folder, "members")
    places = spark.createDataFrame([(c, [int(x) for x in place]) for c, place in enumerate(centroids.places)],
                                   "cluster int, centroid array<long>")
    totals = members.groupBy("cluster").agg(F.count("*").alias("size"), F.try_sum("distance").alias("inertia"))
    return members, places.join(totals, "cluster")

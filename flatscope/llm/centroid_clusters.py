"""Clusters of whole-number vectors, with distances read from lookup tables.

Components are whole numbers, so only a few different values occur in each
dimension. For every batch of vectors, a table holds the squared difference
between each occurring value of a dimension and each centroid. A distance is then
the sum of one table entry per dimension, and NumPy gathers the entries of all
vectors at once. All arithmetic is exact, so the result depends neither on
how rows are dealt out nor on the order of sums.

A task adds up the members of each cluster, and Spark sums over the tasks. The
driver only sees one row per centroid and dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm.common import in_units, points_of, stored


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances between all points and all centroids."""
    total = np.zeros((len(points), len(centroids)), dtype=np.int64)
    for component, centre in zip(points.T, centroids.T):
        values, place = np.unique(component, return_inverse=True)
        total += ((values[:, None] - centre) ** 2)[place]
    return total


def _next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each centroid's nearest points; one without points stays."""
    shared = points.sparkSession.sparkContext.broadcast(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        size, total = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in batches:
            rows = points_of(batch, "point", centroids.shape[1])
            own = distances(rows, centroids).argmin(axis=1)
            size += np.bincount(own, minlength=len(size))
            for c in np.unique(own):
                total[c] += rows[own == c].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(size), dtype=np.int32), "size": size, "total": list(total)})

    sums = (points.select("point").mapInArrow(add_up, "cluster int, size bigint, total array<bigint>").where("size > 0")
            .select("cluster", "size", F.posexplode("total").alias("dimension", "part"))
            .groupBy("cluster", "dimension").agg(F.sum("size").alias("size"),
                                                 F.sum(F.col("part").cast("decimal(20,0)")).alias("total")))
    out = centroids.copy()
    for row in sums.collect():  # one row per centroid and dimension
        out[row["cluster"], row["dimension"]] = int(row["total"]) // row["size"]
    return out


def cluster(spark: SparkSession, vectors: DataFrame, length: int, k: int, rounds: int, start_order: Column,
            per_one: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``k`` centroids.

    Components count in whole ``1 / per_one``, rounded down. The first vectors in
    ``start_order`` are the first centroids; there are fewer if vectors are fewer.
    Returns ``vec_id``, ``cluster`` and ``distance`` (squared, in those units) of
    every vector, and the final centroids. Ties go to the smaller cluster number.

    Vectors of another length, null ones, and those with null or non-finite
    components are left out. Repeated rows count each. A row without an id is
    clustered too, but starts a cluster only if ids run out. Components
    beyond 2^27 units count as that. An empty table gives an empty result.
    """
    points = stored(spark, vectors.where(F.size("embedding") == length)
                    .select("vec_id", in_units(F.col("embedding"), per_one).alias("point"), start_order.alias("start"))
                    .where("point IS NOT NULL"), "cluster-points")
    first = points.orderBy(F.col("start").asc_nulls_last(), "vec_id", "point").limit(k).collect()
    centroids = np.array([row["point"] for row in first], dtype=np.int64).reshape(-1, length)
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    for _ in range(rounds):
        centroids = _next_centroids(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = distances(points_of(batch, "point", length), centroids)
            own = near.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(own.astype(np.int32)), pa.array(near.min(axis=1))],
                                             ["vec_id", "cluster", "distance"])

    return points.select("vec_id", "point").mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), centroids

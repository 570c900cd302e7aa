"""Approximate nearest neighbours by an inverted multi-index.

Each vector is cut into two halves, and each half has its own centroids. A
vector lies in the cell of its two nearest centroids, so a few centroids make
many cells. A query visits cells in falling order of the summed inner products
of its halves with the two centroids, taken from a heap, until the visited
cells hold enough entries. The entries of those cells are ranked by their exact
inner product with the query.

Centroids, and the share of entries that a search visits, are fitted on a
bounded sample: the share is what sample queries need to find the wanted part
of their true neighbours. Every vector is indexed.

Neighbouring cells share a shelf of bounded size, and a very full cell has several
shelves. A query goes once to each shelf that holds cells it visits, and the
queries of a shelf are cut into blocks, so no task holds more than one shelf and one
block. Queries visit their best cells in a first round and several times more entries
in each later one. They take along the score of the last neighbour they would keep, and
a shelf returns only entries that reach it. So the rows that a query collects
hardly grow with the number of vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatscope.llm.common import stored

SAMPLE = 10_000
SAMPLE_QUERIES = 200
ENTRIES_PER_CELL = 500
ENTRIES_PER_SHELF = 40_000
QUERIES_PER_BLOCK = 4_000
SCORES_AT_ONCE = 2_000_000
FIRST_VISIT, VISIT_GROWTH = 2_000, 8  # entries in the first round, and how many times more after each next one
MOST_CENTROIDS = 512


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of the two halves, entries per cell, and how many entries a search visits."""

    left: np.ndarray
    right: np.ndarray
    entries: np.ndarray
    visited: int

    def cells_for(self, query: np.ndarray, start: int, end: int) -> list[int]:
        """Non-empty cells, best first, from the ``start``-th entry met to the ``end``-th."""
        cut = self.left.shape[1]
        a, b = self.left @ query[:cut], self.right @ query[cut:]
        order_a, order_b = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
        heap, found, total = [(-(a[order_a[0]] + b[order_b[0]]), 0, 0)], [], 0
        while heap and total < end:
            _, i, j = heapq.heappop(heap)
            cell = int(order_a[i]) * len(b) + int(order_b[j])
            if self.entries[cell]:
                if total >= start:
                    found.append(cell)
                total += int(self.entries[cell])
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[order_a[i]] + b[order_b[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[order_a[i + 1]] + b[order_b[0]]), i + 1, 0))
        return found


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids ** 2).sum(axis=1) / 2).argmax(axis=1)


def _centroids(points: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Plain k-means from evenly spaced sample points."""
    out = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(steps):
        own = nearest_centroid(points, out)
        size = np.bincount(own, minlength=k)
        total = np.zeros_like(out)
        np.add.at(total, own, points)
        out[size > 0] = total[size > 0] / size[size > 0, None]
    return out


def _cells(points: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    cut = left.shape[1]
    return nearest_centroid(points[:, :cut], left) * len(right) + nearest_centroid(points[:, cut:], right)


def _share_to_visit(sample: np.ndarray, left: np.ndarray, right: np.ndarray, k: int, recall: float) -> float:
    """The share of entries after which sample queries have met ``recall`` of their true neighbours."""
    cells = _cells(sample, left, right)
    entries = np.bincount(cells, minlength=len(left) * len(right))
    everything = MultiIndex(left, right, entries, len(sample))
    needed = []
    for i in range(0, len(sample), max(1, len(sample) // SAMPLE_QUERIES)):
        score = sample @ sample[i]
        score[i] = -np.inf
        order = everything.cells_for(sample[i], 0, len(sample))
        met = np.zeros(len(entries), dtype=np.int64)
        met[order] = np.cumsum(entries[order])
        needed.append(met[cells[np.argsort(-score, kind="stable")[:k]]])
    return float(np.quantile(np.concatenate(needed), recall)) / len(sample)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that can be searched: finite, not zero and without nulls."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col("embedding").cast("array<double>")
    return vectors.select("vec_id", v.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.coalesce(F.forall("embedding", finite), F.lit(False))
        & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def build(spark: SparkSession, vectors: DataFrame, k: int, recall: float) -> tuple[DataFrame, MultiIndex | None]:
    """Index ``vectors``; returns them with their ``cell``, and the index (none for no vectors).

    All vectors must have the length that most of the sample has; others are left out.
    """
    good = usable(vectors)
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["embedding"]
    if not len(sample):
        return good.withColumn("cell", F.lit(0)), None
    dim = int(sample.map(len).mode()[0])
    points = _matrix(sample[sample.map(len) == dim])
    good = good.where(F.size("embedding") == dim)
    count = good.count()
    per_half = min(MOST_CENTROIDS, len(points), max(2, round((count / ENTRIES_PER_CELL) ** 0.5)))
    left, right = _centroids(points[:, :dim // 2], per_half), _centroids(points[:, dim // 2:], per_half)

    @F.arrow_udf("int")
    def cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            points = batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            yield pa.array(_cells(points, left, right).astype(np.int32))
    placed = stored(spark, good.withColumn("cell", cell("embedding")), "vector-cells")
    entries = np.zeros(per_half ** 2, dtype=np.int64)
    for row in placed.groupBy("cell").count().collect():  # at most MOST_CENTROIDS squared rows
        entries[row["cell"]] = row["count"]
    visited = int(np.ceil(_share_to_visit(points, left, right, k, recall) * count)) + k + 1
    return placed, MultiIndex(left, right, entries, visited)


def _reaching(entries: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` entries of one shelf for each query, of those in its cells that reach its least score."""
    nothing = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    if not len(entries) or not len(queries):
        return nothing
    ids, points, cells = entries["vec_id"].to_numpy(), _matrix(entries["embedding"]), entries["cell"].to_numpy()
    own, asked, least = queries["query_id"].to_numpy(), _matrix(queries["query"]), queries["least"].to_numpy(dtype=float)
    visits = queries["cells"].explode().astype(int).to_numpy()
    visitor = np.repeat(np.arange(len(queries)), queries["cells"].map(len))
    best, found = np.full((len(queries), k), -np.inf), [nothing]
    for cell in np.unique(visits):
        here, visitors = np.flatnonzero(cells == cell), visitor[visits == cell]
        for part in np.array_split(visitors, -(-len(visitors) * max(1, len(here)) // SCORES_AT_ONCE)):
            # One sum per pair in a fixed order, so equal vectors get equal scores.
            scores = np.einsum("id,jd->ij", asked[part], points[here], optimize=False)
            scores[own[part][:, None] == ids[here]] = -np.inf
            best[part] = -np.partition(-np.hstack([best[part], scores]), k - 1, axis=1)[:, :k]
            needed = np.maximum(least[part], best[part].min(axis=1))[:, None]
            i, j = np.nonzero((scores >= needed) & np.isfinite(scores))
            found.append(pd.DataFrame({"query_id": own[part][i], "vec_id": ids[here][j], "score": scores[i, j]}))
    rows = pd.concat([f for f in found if len(f)] or [nothing]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return rows[rows.groupby("query_id").cumcount() < k]


def search(spark: SparkSession, vectors: DataFrame, is_query: F.Column, k: int = 20,
           recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest vectors to each vector that ``is_query`` selects, by inner product.

    Takes ``vec_id`` and ``embedding`` and returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``. A vector is not its own neighbour. Ties go to
    the smaller id. Vectors that are null or zero, or hold nulls or values that
    are not finite, are neither queries nor neighbours, and neither are those of
    another length than most. ``recall`` is the part of the true neighbours that
    sample queries must find.
    """
    placed, index = build(spark, vectors, k, recall)
    if index is None:
        return placed.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                             F.lit(0.0).alias("score"))
    before = np.cumsum(index.entries) - index.entries
    first, shelves = before // ENTRIES_PER_SHELF, np.maximum(1, -(-index.entries // ENTRIES_PER_SHELF))
    shared = spark.sparkContext.broadcast((index, first, shelves))
    full = np.flatnonzero(index.entries)
    of_cell = spark.createDataFrame(pd.DataFrame({"cell": full, "first": first[full], "shelves": shelves[full]}),
                                    "cell int, first int, shelves int")  # at most MOST_CENTROIDS squared rows
    entries = placed.join(F.broadcast(of_cell), "cell").select(
        "vec_id", "embedding", "cell", (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("shelves"))).alias("shelf"))
    asked = placed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    best = asked.select("query_id", F.lit(None).cast("bigint").alias("vec_id"), F.lit(None).cast("double").alias("score")).limit(0)
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    seen = 0
    while seen < index.visited:
        upto = min(index.visited, max(FIRST_VISIT, seen * VISIT_GROWTH))
        least = best.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
        new = _visit(entries, asked.join(least, "query_id", "left").fillna(float("-inf"), ["least"]), shared, seen, upto, k)
        best = stored(spark, best.unionByName(new).withColumn("rank", F.row_number().over(in_order))
                      .where(F.col("rank") <= k).select("query_id", "vec_id", "score"), "nearest-vectors")
        seen = upto
    return best.select("query_id", F.row_number().over(in_order).alias("rank"), "vec_id", "score")


def _visit(entries: DataFrame, queries: DataFrame, shared, start: int, end: int, k: int) -> DataFrame:
    """What each query finds in the cells that it meets from its ``start``-th entry to its ``end``-th."""
    @F.arrow_udf("array<struct<shelf:bigint,cells:array<int>>>")
    def shelves_for(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, first, shelves = shared.value
        kind = pa.list_(pa.struct([("shelf", pa.int64()), ("cells", pa.list_(pa.int32()))]))
        for batch in batches:
            out = []
            for query in batch.to_pylist():
                on_shelf: dict[int, list[int]] = {}
                for cell in index.cells_for(np.array(query, dtype=float), start, end):
                    for shelf in range(first[cell], first[cell] + shelves[cell]):
                        on_shelf.setdefault(shelf, []).append(cell)
                out.append([{"shelf": shelf, "cells": cells} for shelf, cells in on_shelf.items()])
            yield pa.array(out, type=kind)

    sent = queries.select("query_id", "query", "least", F.explode(shelves_for("query")).alias("to")).select(
        "query_id", "query", "least", "to.cells", F.col("to.shelf").alias("to_shelf"))
    blocks = (sent.groupBy("to_shelf").agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_BLOCK).cast("int").alias("blocks")))
    sent = sent.join(blocks, "to_shelf").withColumn("to_block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int")).drop("blocks")
    needed = (entries.join(blocks.withColumnRenamed("to_shelf", "shelf"), "shelf")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    return (needed.groupBy("shelf", "block").cogroup(sent.groupBy("to_shelf", "to_block"))
            .applyInPandas(lambda entries, queries: _reaching(entries, queries, k), "query_id bigint, vec_id bigint, score double"))

"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and each part position has its own codebook,
learned by ball k-means. The parts nearest to an entry form its ball. An entry
can only take parts away from a ball whose radius reaches half the way to it, so
only those neighbours matter to a ball. A part nearer to its entry than half the
way to the nearest neighbour is in the stable core, and stays without any further
distance. The others lie in rings, cut at half the way to each neighbour; a part
is compared exactly with just the neighbours whose ring it has reached.

Components are whole numbers and all bounds are compared exactly, so the codes
are those that comparing every part with every entry would give. Each round
writes the codes next to the vectors, where the next round finds its balls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm.common import discard, in_units, points_of, stored


def nearest_entries(parts: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the lower number, and its squared distance.

    ``codes`` are entries that parts were nearest to before, or any others; good ones save work.
    """
    codes, gaps = codes.copy(), ((entries[:, None] - entries) ** 2).sum(axis=2)
    distance = ((parts - entries[codes]) ** 2).sum(axis=1)
    balls = [np.flatnonzero(codes == ball) for ball in range(len(entries))]
    for ball, members in enumerate(balls):
        if not len(members):
            continue
        # Squared distances: half the way to a neighbour is within reach if its gap is at most 4 times the distance.
        reach = 4 * distance[members]
        neighbours = np.flatnonzero(gaps[ball] <= reach.max())
        neighbours = neighbours[neighbours != ball]
        neighbours = neighbours[np.argsort(gaps[ball][neighbours], kind="stable")]
        ring = np.searchsorted(gaps[ball][neighbours], reach, side="right")  # 0: the stable core
        for passed, other in enumerate(neighbours):
            rows = members[ring > passed]
            new = ((parts[rows] - entries[other]) ** 2).sum(axis=1)
            better = (new < distance[rows]) | ((new == distance[rows]) & (other < codes[rows]))
            distance[rows[better]], codes[rows[better]] = new[better], other
    return codes, distance


def _assigned(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``coded`` with the codes and errors under ``codebooks``."""
    shared = coded.sparkSession.sparkContext.broadcast(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        places, _, width = books.shape
        for batch in batches:
            points = points_of(batch, "point", places * width)
            codes = points_of(batch, "code", places)
            error = np.zeros(len(points), dtype=np.int64)
            for i, entries in enumerate(books):
                codes[:, i], distance = nearest_entries(points[:, i * width:(i + 1) * width], codes[:, i], entries)
                error += distance
            values = pa.array(codes.ravel().astype(np.int32))
            ends = pa.array(np.arange(0, codes.size + 1, places, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("kept"), batch.column("point"), pa.ListArray.from_arrays(ends, values),
                                              pa.array(error)], ["kept", "point", "code", "error"])
    return coded.mapInArrow(assign, coded.schema)


def _next_codebooks(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each entry's parts; an entry without parts stays."""
    places, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = np.zeros(places * entries, dtype=np.int64), np.zeros((places * entries, width), dtype=np.int64)
        for batch in batches:
            parts = points_of(batch, "point", places * width).reshape(-1, places, width)
            codes = points_of(batch, "code", places) + np.arange(places) * entries
            size += np.bincount(codes.ravel(), minlength=len(size))
            for entry in np.unique(codes):
                place = entry // entries
                total[entry] += parts[codes[:, place] == entry, place].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"entry": np.arange(len(size), dtype=np.int32), "size": size, "total": list(total)})

    sums = (coded.select("point", "code").mapInArrow(add_up, "entry int, size bigint, total array<bigint>").where("size > 0")
            .select("entry", "size", F.posexplode("total").alias("dimension", "part"))
            .groupBy("entry", "dimension").agg(F.sum("size").alias("size"),
                                               F.sum(F.col("part").cast("decimal(20,0)")).alias("total")))
    out = codebooks.copy()
    for row in sums.collect():  # one row per entry and component
        out[row["entry"] // entries, row["entry"] % entries, row["dimension"]] = int(row["total"]) // row["size"]
    return out


def compress(spark: SparkSession, vectors: DataFrame, keep: list[str], places: int = 8, entries: int = 16,
             rounds: int = 6, per_one: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks for ``vectors`` (``vec_id``, ``embedding``) and encode every vector.

    Components count in whole ``1 / per_one``, rounded down. The vectors with the
    smallest ids are the first entries; there are fewer if vectors are fewer.
    Returns ``kept`` (a struct of the ``keep`` columns), ``code`` (an entry number
    per part), ``error`` (the squared distance to the entries, in those units), and
    the codebooks by part, entry and component.

    Null vectors and those with null or non-finite components are left out, and so
    are vectors of another length than the one with the smallest id. That length
    must be a multiple of ``places``. Repeated rows count each. Components
    beyond 2^27 units count as that. An empty table gives an empty result.
    """
    rows = vectors.select(F.struct(*keep).alias("kept"), "vec_id", in_units(F.col("embedding"), per_one).alias("point"))
    in_order = rows.where(F.size("point") > 0).orderBy(F.col("vec_id").asc_nulls_last(), "point")
    smallest = in_order.limit(1).collect()
    length = len(smallest[0]["point"]) if smallest else places
    if length % places:
        raise ValueError(f"vectors of {length} components can't be cut into {places} equal parts")
    rows = rows.where(F.size("point") == length)
    first = np.array([row["point"] for row in in_order.where(F.size("point") == length).limit(entries).collect()], dtype=np.int64)
    codebooks = first.reshape(-1, places, length // places).transpose(1, 0, 2).copy()
    coded = rows.select("kept", "point", F.array_repeat(F.lit(0), places).alias("code"), F.lit(0).cast("bigint").alias("error"))
    if not len(first):
        return coded.drop("point"), codebooks
    coded = stored(spark, coded, "vector-codes")
    for _ in range(rounds):
        before, coded = coded, stored(spark, _assigned(coded, codebooks), "vector-codes")
        discard(spark, before)
        codebooks = _next_codebooks(coded, codebooks)
    return _assigned(coded, codebooks).drop("point"), codebooks

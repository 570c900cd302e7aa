"""Mixing sources to target weights by entropy balancing.

A mix takes each document at some rate of copies. Of all rates that give every
source its target number of words, the balanced ones stay closest to one copy
per document in relative entropy. They are exponentials of the document's size
times one multiplier per source, cut at the most copies allowed. The
multipliers minimise a convex dual, which Newton steps solve: each step is one
aggregation over the number of documents per source and size.

Rates are then rounded into whole copies. Documents of a source are ordered by
size, and copies are dealt where the running total of rates passes a half, so
the words taken stay near the target and a rerun takes the same copies.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm.common import WORD, stored
from flatscope.operators.running_totals import with_total_before

_UNIT = 1_000_000  # rates are summed in millionths, as whole numbers


def targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Words to take from each source: by weight, but at most ``most`` times its size.

    What a source can't give is shared among the others by weight, until none is above its bound.
    """
    out, free, left = {}, {s for s in sizes if weights.get(s, 0) > 0}, total
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > most * sizes[s]}
        if not full:
            return {s: 0.0 for s in sizes} | out | {s: level * weights[s] for s in free}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
        free -= full
    return {s: 0.0 for s in sizes} | out


def _rate(multiplier: F.Column, share: F.Column, most: float) -> F.Column:
    return F.exp(F.least(multiplier * share, F.lit(math.log(most))))


def solve_multipliers(spark: SparkSession, counts: DataFrame, sizes: dict, documents: dict, wanted: dict,
                      most: float, tolerance: float = 1e-5, steps: int = 60) -> dict:
    """The multiplier of each source, for document sizes as parts of the source's mean size.

    ``counts`` has the number ``n`` of documents per ``source`` and ``size``. A
    Newton step that would leave the interval known to hold the answer is
    replaced by its middle.
    """
    mean = {s: sizes[s] / documents[s] for s in sizes if sizes[s]}
    low = {s: -50 * mean[s] for s in mean}
    high = {s: math.log(most) * mean[s] for s in mean}  # here even one word has the highest rate
    done = {s: high[s] if wanted[s] >= most * sizes[s] * (1 - 1e-9) else low[s]
            for s in mean if not 0 < wanted[s] < most * sizes[s] * (1 - 1e-9)}
    now = {s: min(max(math.log(wanted[s] / sizes[s]), low[s]), high[s]) for s in mean if s not in done}
    share, size = F.col("size") / F.col("mean"), F.col("n") * F.col("size")
    rate = _rate(F.col("multiplier"), share, most)
    for _ in range(steps):
        if not now:
            break
        asked = spark.createDataFrame(pa.table({
            "own": pa.array(list(now), pa.string()), "multiplier": list(now.values()), "mean": [mean[s] for s in now]}))
        found = (counts.join(F.broadcast(asked), F.col("source").eqNullSafe(F.col("own")))
                 .groupBy("own").agg(F.sum(size * rate).alias("taken"),
                                     F.sum(F.when(rate < most, size * share * rate).otherwise(0.0)).alias("slope"))
                 .collect())
        for s, taken, slope in found:
            off = taken - wanted[s]
            if abs(off) <= tolerance * wanted[s] or high[s] - low[s] < 1e-12:
                done[s] = now.pop(s)
                continue
            (high if off > 0 else low)[s] = now[s]
            step = now[s] - off / slope if slope else math.inf
            now[s] = step if low[s] < step < high[s] else (low[s] + high[s]) / 2
    return done | now


def mix(spark: SparkSession, docs: DataFrame, weights, share: float = 1.5, most: int = 2, keep: tuple = ()) -> DataFrame:
    """Take about ``share`` times all words of ``docs`` (``doc_id``, ``text``, ``source``), by source weight.

    ``weights`` maps the sorted sources to a weight each; there is one weight
    per source, so sources are few. Returns ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (words wanted from its source),
    ``copies`` (0 to ``most``) and ``taken`` (words). A null text has no words.
    Null is a source of its own, and the last one. Every row counts by itself,
    also without an id or with one that others have. Columns in ``keep`` are
    returned too, and can tell such rows apart. An empty table gives an empty result.
    Texts are read once; later steps see only their sizes.
    """
    sized = stored(spark, docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"), *keep),
        "document-sizes")
    counts = stored(spark, sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    totals = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("words"), F.sum("n").alias("n")).collect()
    sizes, documents = {r.source: r.words for r in totals}, {r.source: r.n for r in totals}
    by_weight = weights(sorted(sizes, key=lambda s: (s is None, s or "")))
    wanted = targets(sizes, by_weight, share * sum(sizes.values()), most)
    solved = solve_multipliers(spark, counts, sizes, documents, wanted, most)
    sources = spark.createDataFrame(pa.table({
        "own": pa.array(list(sizes), pa.string()), "source_size": pa.array(list(sizes.values()), pa.int64()),
        "target": [float(wanted[s]) for s in sizes], "multiplier": [float(solved.get(s, 0)) for s in sizes],
        "mean": [max(sizes[s], 1) / documents[s] for s in sizes]}))
    rated = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("own"))).drop("own")
             .withColumn("rate", F.round(_UNIT * _rate(F.col("multiplier"), F.col("size") / F.col("mean"), most)).cast("bigint"))
             .withColumn("deal", F.xxhash64("doc_id")))
    passed = lambda total: F.floor((total + _UNIT // 2) / _UNIT)
    return (with_total_before(spark, rated, ["source"], ["size", "deal", "doc_id", *keep], "rate")
            .withColumn("copies", (passed(F.col("total_before") + F.col("rate")) - passed(F.col("total_before"))).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), *keep))

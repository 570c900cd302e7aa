"""Counts of rows that are lower in one order and active at a time, in groups of any size.

Comparing each row with its whole group takes work that grows with the square of the
group. Here rows are dealt out by ranges of (group, value), so a task gets many small
groups or a part of a large one. Inside a part, both orders are settled by sorting. What a large
group's other parts add depends on the day only: rows in lower parts all have lower
values. So parts exchange one number per day, and rows move once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.operators.lookups import sized_broadcast
from flatscope.sources.sinks import written_once

ROWS_PER_PART = 200_000  # what a task holds at once


def sums_before(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each place, the summed weights of earlier places with lower ranks; ``ranks`` holds 0, 1, ... once each.

    Places are split by the highest binary digit of their rank, then by the next one. Two
    places part at one digit, and there the higher one counts the lower ones before it.
    """
    found, place = np.zeros(len(ranks), dtype=np.int64), np.arange(len(ranks))
    for digit in reversed(range(len(ranks).bit_length())):
        upper = (ranks >> digit & 1).astype(bool)
        before = np.concatenate([[0], np.cumsum(np.where(upper, 0, weights))])
        start = ranks >> digit + 1 << digit + 1  # ranks with the same higher digits lie together from here on
        found[place[upper]] += (before[:-1] - before[start])[upper]
        order = np.argsort(ranks >> digit, kind="stable")
        ranks, weights, place = ranks[order], weights[order], place[order]
    return found


def _active_inside(keys: list[str], value: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fill ``active`` and ``active_lower`` of a part's rows from the rows of that part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        group = rows.select(keys).to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        level = np.unique(rows[value].to_numpy(), return_inverse=True)[1]
        start, ends = rows["_start"].to_numpy(), np.flatnonzero(rows["_end"].is_valid())
        # A row comes, may go, and asks for the rows present on its first day.
        own = np.concatenate([np.arange(len(start)), ends, np.arange(len(start))])
        change = np.repeat([1, -1, 0], [len(start), len(ends), len(start)])
        day = np.concatenate([start, rows["_end"].drop_null().to_numpy(), start])
        asks = np.arange(len(own)) >= len(start) + len(ends)
        by_day = np.lexsort((asks, day, group[own]))  # changes of a day come before its questions
        by_value = np.lexsort((~asks, level[own], group[own]))  # and equal values after them
        rank = np.empty(len(own), dtype=np.int64)
        rank[by_day] = np.arange(len(own))
        present, lower = np.empty_like(rank), np.empty_like(rank)
        present[by_day] = np.cumsum(change[by_day])
        lower[by_value] = sums_before(rank[by_value], change[by_value])
        per_group = np.bincount(group[own], weights=change).astype(np.int64)
        earlier = (np.cumsum(per_group) - per_group)[group]  # both orders begin with all earlier groups
        for name, counts in (("active", present), ("active_lower", lower)):
            rows = rows.set_column(rows.column_names.index(name), name, pa.array(counts[asks] - earlier))
        yield from rows.to_batches()
    return count


def _active_outside(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For groups in several parts, what other parts add to the counts of each ``_part`` and day."""
    group = F.struct(*keys).alias("_group")
    # A group is split where one part ends and the next begins, so there are fewer of these than parts.
    split = F.broadcast(rows.groupBy(group).agg(F.sort_array(F.collect_set("_part")).alias("_parts")).where(F.size("_parts") > 1))
    changes = F.array(F.struct(F.col("_start").alias("_day"), F.lit(1).alias("_change")),
                      F.struct(F.col("_end").alias("_day"), F.lit(-1).alias("_change")))
    by_part = (rows.select(group, "_part", F.inline(changes)).where("_day IS NOT NULL").join(split, "_group", "left_semi")
               .groupBy("_group", "_day", "_part").agg(F.sum("_change").alias("_change"))
               .groupBy("_group", "_day").agg(F.map_from_entries(F.collect_list(F.struct("_part", "_change"))).alias("_changes")))
    daily = (by_part.join(split, "_group").select("_group", "_day", "_changes", F.explode("_parts").alias("_part"))
             .withColumn("_active", F.sum(F.coalesce(F.col("_changes")[F.col("_part")], F.lit(0)))
                         .over(Window.partitionBy("_group", "_part").orderBy("_day"))))
    day = Window.partitionBy("_group", "_day")
    return daily.select("_group", "_part", F.col("_day").alias("_start"), (F.sum("_active").over(day) - F.col("_active")).alias("_others"),
                        F.coalesce(F.sum("_active").over(day.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_lower"))


def with_active_counts(df: DataFrame, keys: list[str], value: str, start: str, end: str) -> DataFrame:
    """Add ``active`` and ``active_lower`` to each row: rows of its group that are active on its ``start``.

    A row is active on the days from ``start`` to before ``end``, without end if
    that is null. ``active_lower`` counts those with a strictly lower ``value``. A row doesn't count
    itself. ``value`` and ``start`` must not be null. Null keys are groups of their own.
    """
    rows = written_once(df.withColumns({"_start": F.unix_date(start), "_end": F.unix_date(end)}), "active-rows")
    parts = (rows.repartitionByRange(rows.count() // ROWS_PER_PART + 1, *keys, value)
             .withColumns({"_part": F.spark_partition_id(), "active": F.lit(0).cast("bigint"), "active_lower": F.lit(0).cast("bigint")}))
    counted = written_once(parts.mapInArrow(_active_inside(keys, value), parts.schema), "active-parts")
    outside = written_once(_active_outside(counted, keys), "active-days")
    itself = F.when(F.col("_end").isNull() | (F.col("_end") > F.col("_start")), 1).otherwise(0)
    return (counted.withColumn("_group", F.struct(*keys)).join(sized_broadcast(outside), ["_group", "_part", "_start"], "left")
            .withColumns({"active": F.col("active") + F.coalesce("_others", F.lit(0)) - itself,
                          "active_lower": F.col("active_lower") + F.coalesce("_lower", F.lit(0))})
            .select(*df.columns, "active", "active_lower"))

"""Group profiles with exact medians and totals from one pass over the rows.

A report that needs means and medians would otherwise read and join its rows once for
each. Here rows are first counted into cells: one per group and combination of the
columns whose medians are wanted. Such columns (rooms, balconies, floors) have few
values, so there are few cells, however many rows. A cell also holds the sums that
means need. Everything else comes from the cells, in a single chain of steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.operators.quantiles import Percentile, position_of

_ALL = ""  # the measure whose single row per group carries the totals


def count_cells(rows: DataFrame, keys: list[str], columns: list[str], sums: list[str]) -> DataFrame:
    """One row per group and combination of ``columns``: rows ``n``, and for each of ``sums`` its sum and count."""
    return rows.groupBy(*keys, *columns).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"{c}_sum") for c in sums], *[F.count(c).alias(f"{c}_count") for c in sums])


def profile_cells(cells: DataFrame, keys: list[str], percentiles: list[Percentile], totals: dict[str, Column]) -> DataFrame:
    """One row per group: exact discrete ``percentiles`` of cell columns, and ``totals``.

    Each of ``totals`` is an aggregate over cells. A percentile is null if its column has no value in the group.
    """
    types = {f.name: f.dataType for f in cells.schema.fields}
    columns = sorted({p.column for p in percentiles})
    measures = F.array(F.struct(F.lit(_ALL).alias("_measure"), F.lit(None).cast("double").alias("_value")), *[
        F.struct(F.lit(c).alias("_measure"), F.col(c).cast("double").alias("_value")) for c in columns])
    counted = (cells.select("*", F.inline(measures)).where((F.col("_measure") == _ALL) | F.col("_value").isNotNull())
               .groupBy(*keys, "_measure", "_value").agg(F.sum("n").alias("_n"), *[t.alias(name) for name, t in totals.items()]))
    values = Window.partitionBy(*keys, "_measure")
    placed = (counted.withColumn("_upto", F.sum("_n").over(values.orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_of", F.sum("_n").over(values)))
    hit = {p.name: (F.col("_measure") == p.column) & (F.col("_upto") >= position_of(F.col("_of"), p.prob))
           & (F.col("_upto") - F.col("_n") < position_of(F.col("_of"), p.prob)) for p in percentiles}
    needed = reduce(lambda a, b: a | b, hit.values(), F.col("_measure") == _ALL)
    return placed.where(needed).groupBy(*keys).agg(
        *[F.max(F.when(hit[p.name], F.col("_value"))).cast(types[p.column]).alias(p.name) for p in percentiles],
        *[F.first(F.when(F.col("_measure") == _ALL, F.col(name)), ignorenulls=True).alias(name) for name in totals])


def mean_of(cells: DataFrame, column: str) -> Column:
    """Aggregate over cells: the exact mean of a decimal column, from its sums and counts."""
    kind = cells.schema[f"{column}_sum"].dataType  # as for a sum over rows, so the quotient has the same digits
    n = F.sum(f"{column}_count")
    return F.when(n > 0, F.sum(f"{column}_sum").cast(kind) / n.cast("decimal(20,0)"))

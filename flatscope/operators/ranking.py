"""Ranks and top-n lists within groups that stay spread out under skew.

A plain ``rank().over(Window.partitionBy(key).orderBy(value))`` sorts each
group in one task, so a place holding a third of all listings would be
ranked by a single executor.

:func:`rank_desc_within` counts the rows of each value, and adds up the counts of all
higher values of the group. :mod:`flatscope.operators.running_totals` deals that sum
out over as many tasks as there are values to sort.

:func:`top_n_within` numbers rows in a plain window. Spark keeps only the first
``n`` rows of each group in every task before it moves rows, so a large group
sends few rows to the task that ranks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.operators.quantiles import null_safe_join
from flatscope.operators.running_totals import with_total_before


def rank_desc_within(df: DataFrame, keys: list[str], value: str, out: str = "rank") -> DataFrame:
    """Add ``out``: 1 + the rows of the same group with a strictly higher ``value``.

    ``value`` must be a non-null number. Ties share a rank and the next rank skips
    (1, 1, 3). Null keys are groups of their own.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rk_rows"), (-F.col(value)).alias("_rk_order"))
    higher = with_total_before(df.sparkSession, counts, keys, ["_rk_order"], "_rk_rows", "_rk_higher")
    ranks = higher.select(*keys, value, (F.col("_rk_higher") + 1).alias(out))
    return null_safe_join(df, ranks, [*keys, value])


def top_n_within(df: DataFrame, keys: list[str], order: list[Column], n: int, out: str = "position") -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered 1..n in ``out``.

    ``order`` must be a total order (end it with a unique column) so that
    the result is deterministic.
    """
    return (df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .where(F.col(out) <= n))

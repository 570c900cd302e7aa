"""Positions among the rows of one kind, in groups of any size.

To find the nearest rows of another kind, each row needs to know how many of them come
before it in the order of its group. :mod:`flatscope.operators.running_totals`
counts them without sorting a large group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.running_totals import with_total_before


def sold_positions(df: DataFrame, keys: list[str], value: str, id_col: str, is_target: Column, out: str) -> DataFrame:
    """``df`` with ``out``: the count of target rows at or before each row.

    Rows are ordered by (``value``, ``id_col``) within ``keys``; a target row
    (``is_target`` true) gets its own 1-based position among the target rows,
    any other row the number of target rows before it. Rows with a null key,
    value or id are dropped.
    """
    rows = df.dropna(subset=[*keys, value, id_col]).withColumn("_nb_target", F.when(is_target, 1).otherwise(0))
    counted = with_total_before(df.sparkSession, rows, keys, [value, id_col], "_nb_target", "_nb_before")
    return counted.withColumn(out, (F.col("_nb_before") + F.col("_nb_target")).cast("long")).drop("_nb_before", "_nb_target")

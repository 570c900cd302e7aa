"""Joins against small lookup tables, broadcast only behind a size check.

The place and settlement-type lookups are small, but they are inputs like any
other, so their size is measured before they are broadcast. A lookup of at most
``max_bytes`` is copied to every executor and the large side is not shuffled; a
larger one takes an ordinary shuffle join. The size is remembered per DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BROADCAST_BYTES = 32 << 20
_VALUE_BYTES = 8


def _bytes_of(field: T.StructField) -> Column | None:
    """What a value of varying length takes beyond its fixed part, or None for other types."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.octet_length(field.name)
    if isinstance(field.dataType, (T.ArrayType, T.MapType)):
        return F.greatest(F.size(field.name), F.lit(0)) * _VALUE_BYTES
    return None


def measured_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take, measured once and remembered on the DataFrame."""
    known = getattr(df, "_flatscope_bytes", None)
    if known is None:
        varying = [F.coalesce(F.sum(size), F.lit(0)) for size in map(_bytes_of, df.schema.fields) if size is not None]
        rows, *lengths = df.agg(F.count(F.lit(1)), *varying).first()
        known = df._flatscope_bytes = rows * _VALUE_BYTES * (len(df.columns) + 1) + sum(lengths)
    return known


def sized_broadcast(lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``lookup`` with a broadcast hint when it takes at most ``max_bytes``."""
    return F.broadcast(lookup) if measured_bytes(lookup) <= max_bytes else lookup


def lookup_join(df: DataFrame, lookup: DataFrame, on: str, how: str = "inner",
                max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Attach lookup columns by ``on``; the lookup key must be unique."""
    return df.join(sized_broadcast(lookup, max_bytes), on, how)


def metro_id(city: DataFrame, metro_name: str) -> "F.Column":
    """The code of the place named ``metro_name``, as a scalar subquery.

    Null when no place has that name; the smallest code if several have.
    """
    return city.where(F.col("city") == F.lit(metro_name)).agg(F.min("city_id")).scalar()

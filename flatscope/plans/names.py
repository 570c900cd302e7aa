"""One clean name per place and settlement type.

The lookups hold some names twice, spelled with other letter case or spaces, or with
``е`` in place of ``ё``. Reports by name would split such a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.lookups import lookup_join
from flatscope.sources.tables import ListingTables


def tidy(name: str | Column) -> Column:
    """A name without outer spaces, and with single spaces inside."""
    return F.regexp_replace(F.trim(name), " +", " ")


def name_key(name: str | Column) -> Column:
    """Equal for names that differ only in letter case, spaces, or ``ё`` and ``е``."""
    return F.translate(F.lower(tidy(name)), "ё", "е")


def unified_names(lookup: DataFrame, code: str, name: str, flats: DataFrame) -> DataFrame:
    """``code`` and the one name that all codes of the same name share.

    Of a name's spellings, that with the most flats wins, ties to the first in
    code-point order. Codes without a name are absent.
    """
    named = lookup.where(F.col(name).isNotNull()).select(code, name_key(name).alias("_key"), tidy(name).alias("_tidy"))
    used = flats.groupBy(code).agg(F.count(F.lit(1)).alias("_flats"))
    spellings = (named.join(used, code, "left").groupBy("_key", "_tidy")
                 .agg(F.coalesce(F.sum("_flats"), F.lit(0)).alias("_flats")))
    chosen = spellings.groupBy("_key").agg(F.min(F.struct(-F.col("_flats"), "_tidy"))["_tidy"].alias(name))
    return named.join(chosen, "_key").select(code, name)


def unify_lookup_names(tables: ListingTables) -> DataFrame:
    """Every flat with the unified names of its place and settlement type.

    A name is null when the flat's code is null, unknown or has no name.
    Lookups that already hold unified names give the same output.
    """
    flats = tables.flats.select("id", "city_id", "type_id")
    rows = lookup_join(flats, unified_names(tables.city, "city_id", "city", flats), "city_id", "left")
    rows = lookup_join(rows, unified_names(tables.settlement_type, "type_id", "type", flats), "type_id", "left")
    return rows.select("id", "city", "type")

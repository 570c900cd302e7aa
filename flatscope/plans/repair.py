"""Flats with mistyped ceiling heights corrected and missing attributes filled in.

A model drops every flat that lacks one of its attributes. Most gaps can be filled with
what is typical: for the surroundings, ceiling and balconies, the median of the same
place, and for living and kitchen area, the median share of the total area among flats with as many rooms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.operators.lookups import lookup_join
from flatscope.operators.quantiles import BRACKET, Percentile, exact_percentiles
from flatscope.session import fresh_dir
from flatscope.sources.sinks import write_table

BY_PLACE = ("airports_nearest", "balcony", "ceiling_height", "parks_around3000", "ponds_around3000")
BY_ROOMS = ("kitchen_area", "living_area")
MISTYPED = (20, 50)  # heights in decimetres, typed as metres


def _typical(rows: DataFrame, group: str, columns: dict[str, str]) -> tuple[DataFrame, dict]:
    """Medians of each group, as a written table, and of all rows. ``columns`` maps a column to its percentile method."""
    specs = [Percentile(f"{c}_typical", c, "0.5", method) for c, method in columns.items()]
    path = fresh_dir(rows.sparkSession, f"typical_by_{group}")
    write_table(exact_percentiles(rows.where(F.col(group).isNotNull()), [group], specs), path)
    return rows.sparkSession.read.parquet(path), exact_percentiles(rows, [], specs).first().asDict()


def repair_flats(flats: DataFrame) -> DataFrame:
    """Every flat with its attributes corrected or filled, and the names of those ``changed``.

    A group without any known value, and a flat without a group, take the median
    of all flats. Without that, or without a total area to take a share of, a gap stays.
    Filled values never count in a median.
    """
    height = F.col("ceiling_height")
    mistyped = F.coalesce(height.between(*MISTYPED), F.lit(False))
    rows = flats.withColumns({"_mistyped": mistyped, "ceiling_height": F.when(mistyped, height / 10).otherwise(height)})
    shares = flats.where("total_area > 0").select("rooms", *[(F.col(c) / F.col("total_area")).alias(c) for c in BY_ROOMS])
    places, everywhere = _typical(rows, "city_id", {c: "counts" for c in BY_PLACE})
    sizes, all_sizes = _typical(shares, "rooms", {c: BRACKET for c in BY_ROOMS})
    rows = lookup_join(lookup_join(rows, places, "city_id", "left"), sizes, "rooms", "left")
    typical = lambda c, overall: F.coalesce(f"{c}_typical", F.lit(overall[f"{c}_typical"]).cast("double"))
    filled = {c: typical(c, everywhere) for c in BY_PLACE} | {c: F.col("total_area") * typical(c, all_sizes) for c in BY_ROOMS}
    changed = [F.when((F.col(c).isNull() & filled[c].isNotNull()) | (F.col("_mistyped") if c == "ceiling_height" else F.lit(False)), c)
               for c in sorted(filled)]
    value = lambda c: F.coalesce(c, filled[c]).alias(c)
    return rows.select("id", *map(value, ("ceiling_height", "balcony", "living_area", "kitchen_area", "airports_nearest",
                                          "parks_around3000", "ponds_around3000")),
                       F.array_compact(F.array(*changed)).alias("changed"))

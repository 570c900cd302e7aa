"""Listing matching: near-duplicate ads and sold comparables.

No job compares every pair of listings in a place. They join on what must be
equal, or work on sorted order within a group, so the work grows with the
number of listings.

Near duplicates
    A later ad is linked to an earlier one if what rarely changes about a flat
    is equal (place, type, rooms, building height, living and kitchen area,
    ceiling, balconies, distance to the airport; unknown equals unknown), and
    total area, floor and price are within a tolerance. Each ad is linked to
    the latest such earlier ad only. Links are pairs and never form chains, so
    a row of small differences can't tie unlike flats together.

Relisting
    Ads of exactly the same flat, in order of publication: how long it was off
    the market between two of them, and how the price changed.

Sold comparables
    For each open listing (no removal yet) with a known area and place, the
    ``k`` sold listings of the same place and room count with the closest
    total area. In one place and room count, sorted by (area, id), the ``k``
    nearest areas always lie among the ``k`` sold listings just before the
    open one and the ``k`` just after it, so each open listing looks at no
    more than ``2k`` candidates and the answer is still exact. Ties in area
    gap go to the sold listing nearer in (area, id) order, the smaller area
    first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions import columns as C
from flatscope.operators.dominance import with_active_counts
from flatscope.operators.lookups import lookup_join
from flatscope.operators.neighbours import sold_positions
from flatscope.plans.market import EXTRACTION_DATE, priced_place_rows
from flatscope.plans.reports import kept_flats
from flatscope.sources.tables import ListingTables

SAME_COLUMNS = ("city_id", "type_id", "rooms", "floors_total", "living_area", "kitchen_area",
                "ceiling_height", "balcony", "airports_nearest")
# Flats that lack most of these can't be told apart.
TELLING_COLUMNS = ("living_area", "kitchen_area", "ceiling_height", "balcony", "airports_nearest")

# Default tolerances: one square metre of area, five percent of price, one floor.
AREA_TOLERANCE = 1.0
PRICE_TOLERANCE = 0.05
FLOOR_TOLERANCE = 1

COMPARABLES = 5


def _telling() -> F.Column:
    """Whether at least two of the columns that tell flats apart are known."""
    return sum(F.col(c).isNotNull().cast("int") for c in TELLING_COLUMNS) >= 2


def near_duplicate_listings(tables: ListingTables, area_tolerance: float = AREA_TOLERANCE,
                            price_tolerance: float = PRICE_TOLERANCE,
                            floor_tolerance: int = FLOOR_TOLERANCE) -> DataFrame:
    """Ads that probably offer the flat of an earlier ad again, one row per later ad.

    Reads every advertised flat, untrimmed, with a known area, floor, price and
    publication date, and at least two known telling columns. ``earlier_id`` is
    the latest earlier ad within all tolerances. ``price_tolerance`` is
    relative to the earlier price.
    """
    rows = (tables.flats.join(tables.advertisement, "id")
            .where(_telling() & (F.col("last_price") > 0))
            .where("total_area IS NOT NULL AND floor IS NOT NULL AND first_day_exposition IS NOT NULL")
            .select("id", *SAME_COLUMNS, "total_area", "floor", "last_price", "first_day_exposition"))
    # Areas within the tolerance lie in the same band or in neighbouring ones.
    band = F.floor(F.col("total_area") / area_tolerance)
    later = rows.withColumn("_band", F.explode(F.array(band - 1, band, band + 1))).alias("x")
    earlier = rows.withColumn("_band", band).alias("y")
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    same = x("_band") == y("_band")
    for c in SAME_COLUMNS:
        same = same & x(c).eqNullSafe(y(c))
    order = lambda side: F.struct(side("first_day_exposition"), side("id"))
    near = ((F.round(F.abs(x("total_area") - y("total_area")), 6) <= area_tolerance)
            & (F.abs(x("floor") - y("floor")) <= floor_tolerance)
            & (F.abs(x("last_price") - y("last_price")) <= price_tolerance * y("last_price"))
            & (order(y) < order(x)))
    values = ("first_day_exposition", "id", "total_area", "floor", "last_price")
    best = (later.join(earlier, same & near)
            .groupBy(*[x(c).alias(c) for c in values]).agg(F.max(F.struct(*[y(c).alias(c) for c in values])).alias("e")))
    return best.select(
        "id", F.col("e.id").alias("earlier_id"),
        F.datediff("first_day_exposition", "e.first_day_exposition").alias("days_apart"),
        F.round(F.col("total_area") - F.col("e.total_area"), 6).alias("area_change"),
        (F.col("floor") - F.col("e.floor")).alias("floor_change"),
        (100 * (F.col("last_price") / F.col("e.last_price") - 1)).alias("price_change_pct"))


def relisting_gaps(tables: ListingTables) -> DataFrame:
    """For each ad of a flat whose previous ad had ended by then: days off the market and price change.

    Two ads offer the same flat if all columns of ``flats`` but the id are equal
    and at least two telling columns are known. An ad whose predecessor was
    still open, or ended later, gives no row.
    """
    same = [c for c in tables.flats.columns if c != "id"]
    rows = tables.flats.where(_telling()).join(tables.advertisement, "id").where("first_day_exposition IS NOT NULL")
    before = F.lag(F.struct("id", "last_price", C.removal_date("first_day_exposition", "days_exposition").alias("removed_on")))
    change = F.when(F.col("p.last_price") > 0, 100 * (F.col("last_price") / F.col("p.last_price") - 1))
    return (rows.withColumn("p", before.over(Window.partitionBy(*same).orderBy("first_day_exposition", "id")))
            .where("p.removed_on <= first_day_exposition")
            .select("id", F.col("p.id").alias("previous_id"), "p.removed_on",
                    F.col("first_day_exposition").alias("relisted_on"),
                    F.datediff("first_day_exposition", "p.removed_on").alias("gap_days"),
                    change.alias("price_change_pct")))


def dwelling_register(tables: ListingTables, as_of: date = EXTRACTION_DATE) -> DataFrame:
    """One row per flat across its repeated ads, with the days that it was really on the market.

    Ads offer the same flat by the rule of :func:`relisting_gaps`; a flat that
    can't be told apart has one ad. ``days_on_market`` counts the days before
    ``as_of`` on which at least one ad was active, each day once. The ads of a flat follow one another by date and id.
    """
    same = [c for c in tables.flats.columns if c != "id"]
    ended = F.coalesce(C.removal_date("first_day_exposition", "days_exposition"), F.lit(as_of))
    rows = (tables.flats.join(tables.advertisement, "id").where("first_day_exposition IS NOT NULL")
            .withColumn("_alone", F.when(~_telling(), F.col("id"))).withColumn("_end", F.least(ended, F.lit(as_of))))
    earlier = Window.partitionBy(*same, "_alone").orderBy("first_day_exposition", "id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("first_day_exposition", F.max("_end").over(earlier))  # days of earlier ads are counted with those
    ad = F.struct("first_day_exposition", "id", "last_price")
    flats = rows.withColumn("_days", F.greatest(F.datediff("_end", start), F.lit(0))).groupBy(*same, "_alone").agg(
        F.min(ad).alias("first"), F.max(ad).alias("last"), F.count(F.lit(1)).alias("ads"),
        F.bool_or(F.col("days_exposition").isNull()).alias("is_open"), F.sum("_days").cast("int").alias("days_on_market"))
    return flats.select(
        F.col("first.id").alias("first_id"), F.col("last.id").alias("last_id"), "ads",
        F.col("first.first_day_exposition").alias("first_published"), "is_open", "days_on_market",
        F.when(F.col("first.last_price") > 0, 100 * (F.col("last.last_price") / F.col("first.last_price") - 1)).alias("price_change_pct"))


def rival_listings(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """How many comparable ads each clean priced listing met when it was published, and how many were cheaper.

    Rivals are ads of the same place name and rooms that were active on that day, others of the same day included.
    Prices per square metre are compared, by the last asking prices.
    """
    rows = priced_place_rows(tables, kept).where("rooms IS NOT NULL AND first_day_exposition IS NOT NULL").select(
        "id", "city", "rooms", "unit_price", "first_day_exposition",
        C.removal_date("first_day_exposition", "days_exposition").alias("removed_on"))
    counted = with_active_counts(rows, ["city", "rooms"], "unit_price", "first_day_exposition", "removed_on")
    return counted.select("id", "city", "rooms", "unit_price", F.col("active").alias("rivals"), F.col("active_lower").alias("cheaper_rivals"))


def similar_listings(tables: ListingTables, kept: DataFrame | None = None, k: int = COMPARABLES) -> DataFrame:
    """For every open clean listing, its ``k`` nearest sold listings by total area.

    Both sides are trimmed listings with a place code and an area; sold
    listings also need a price. Rooms must match (an unknown room count
    matches only unknown). ``neighbour`` numbers the comparables from 1,
    nearest first; an open listing with fewer than ``k`` sold listings in its
    place and room count gets them all, one with none is absent.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    flats = kept_flats(tables, kept)
    rows = (flats.join(tables.advertisement, "id")
            .where(F.col("city_id").isNotNull() & F.col("total_area").isNotNull())
            .select("id", "city_id", F.coalesce(F.col("rooms"), F.lit(-1)).alias("_rooms"),
                    "total_area", "last_price", "days_exposition"))
    sold_flag = F.col("days_exposition").isNotNull()
    rows = rows.where(~sold_flag | F.col("last_price").isNotNull())
    keys = ["city_id", "_rooms"]
    placed = sold_positions(rows, keys, "total_area", "id", sold_flag, "_pos")
    sold = placed.where(sold_flag).select(
        *keys, F.col("_pos").alias("_rank"), F.col("id").alias("sold_id"),
        F.col("total_area").alias("sold_area"), F.col("last_price").alias("sold_price"),
        F.col("days_exposition").alias("sold_days_on_market"))
    # The open listing sits between sold positions _pos and _pos + 1.
    wanted = (placed.where(~sold_flag)
              .select("id", *keys, "total_area", "_pos",
                      F.explode(F.sequence(F.greatest(F.col("_pos") - (k - 1), F.lit(1)),
                                           F.col("_pos") + k)).alias("_rank")))
    candidates = wanted.join(sold, [*keys, "_rank"])
    gap = F.abs(F.col("sold_area") - F.col("total_area"))
    order_gap = F.abs(F.col("_rank") * 2 - F.col("_pos") * 2 - 1)
    nearest = Window.partitionBy("id").orderBy(gap, order_gap, F.col("_rank"))
    picked = candidates.withColumn("neighbour", F.row_number().over(nearest)).where(F.col("neighbour") <= k)
    named = lookup_join(picked, tables.city, "city_id", "left")
    return named.select(
        "id", "city", "neighbour", "sold_id", "total_area", "sold_area",
        gap.alias("area_gap"), "sold_price",
        C.round2(C.unit_price_double("sold_price", "sold_area")).alias("sold_unit_price"),
        "sold_days_on_market")

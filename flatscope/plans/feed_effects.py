"""What the ad change feed changes: sales after price cuts, and moves between report segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions import columns as C
from flatscope.operators.feed_merge import latest_messages
from flatscope.operators.lookups import lookup_join
from flatscope.plans.feed import states_at
from flatscope.plans.reports import METRO_NAME, URBAN_TYPE, kept_flats, resolve_metro
from flatscope.sources.tables import ListingTables

CUTS_UNTIL, CLOSED_UNTIL = "2019-06-10T03:00:00", "2019-08-09T03:00:00"
# Depth of a cut: the most that is left of the old price, in percent.
CUT_DEPTHS = ((90, "10_plus"), (95, "5_to_10"))


def cut_depth(new: str | Column, old: str | Column) -> Column:
    """How far a price fell, in classes; a raised or equal price is no cut. Exact, so 90 % of the old price is 10 % off."""
    new, old = C.col(new).cast(C.PRICE_DECIMAL), C.col(old).cast(C.PRICE_DECIMAL)
    depth = F.when(new >= old, "no_cut")
    for left, label in CUT_DEPTHS:
        depth = depth.when(new * 100 <= old * left, label)
    return depth.otherwise("under_5")


def price_cut_effect(tables: ListingTables, messages: DataFrame, start: str = CUTS_UNTIL, end: str = CLOSED_UNTIL,
                     metro_id: str | Column | None = None, metro_name: str = METRO_NAME) -> DataFrame:
    """Share of open listings that closed from ``start`` to ``end``, by region and by their price cut before.

    Reads listings that were open with a price in the extracted table, and still
    open at ``start``. Cuts after ``start`` don't count. ``messages`` are the valid
    feed messages; the states at both instants come from one pass over them.
    """
    states = states_at(tables, messages, {"start": start, "end": end})
    opened = tables.advertisement.where("days_exposition IS NULL AND last_price > 0").select("id", "last_price")
    rows = (tables.flats.select("id", "city_id").join(opened, "id").join(states, "id")
            .where("start IS NOT NULL AND start.days_exposition IS NULL"))
    return (rows.groupBy(C.region("city_id", resolve_metro(tables, metro_id, metro_name)).alias("region"),
                         cut_depth("start.last_price", "last_price").alias("cut"))
            .agg(F.count(F.lit(1)).alias("listings"), F.count("end.days_exposition").alias("closed"))
            .withColumn("closed_share", C.percent2("closed", "listings")))


def segment_transitions(tables: ListingTables, messages: DataFrame, kept: DataFrame | None = None,
                        metro_id: str | Column | None = None, metro_name: str = METRO_NAME,
                        urban_type: str = URBAN_TYPE) -> DataFrame:
    """Clean urban listings by region, time-on-market state before the feed, and state after it.

    A state is the segment report's bucket, ``open`` for an ad without a duration,
    or ``absent`` before the feed if the listing had no ad. Summed over either
    state, the counts of closed listings are those of the segment report before
    or after the feed. ``repriced`` counts changed prices.
    """
    urban = tables.settlement_type.where(F.col("type") == urban_type).select("type_id")
    flats = lookup_join(kept_flats(tables, kept).select("id", "type_id", "city_id"), urban, "type_id")
    values = F.struct("days_exposition", "last_price")
    rows = (flats.join(tables.advertisement.select("id", values.alias("before")), "id", "left")
            .join(latest_messages(messages).select("id", values.alias("message")), "id", "left")
            .withColumn("after", F.coalesce("message", "before")).where("after IS NOT NULL"))
    state = lambda ad: (F.when(F.col(ad).isNull(), "absent").when(F.col(f"{ad}.days_exposition").isNull(), "open")
                        .otherwise(C.activity_category(f"{ad}.days_exposition")))
    return rows.groupBy(C.region("city_id", resolve_metro(tables, metro_id, metro_name)).alias("region"),
                        state("before").alias("state_before"), state("after").alias("state_after")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("before.last_price") != F.col("after.last_price"), 1)).alias("repriced"))

"""Market aggregates over clean listings: places, types, prices, time on market.

All functions take the listing tables and return lazy DataFrames. "Clean"
listings are the trimmed flats (:func:`flatscope.operators.trimming.trim`)
inner-joined to their ads; pass ``kept`` to reuse flats trimmed once. Place
names are compared exactly as stored, so codes sharing a name merge and
names differing by case or a trailing space stay apart.

Rounded means and shares are computed on exact decimals and rounded half
away from zero (see :mod:`flatscope.functions.columns`). Rankings and
per-place top lists use the skew-safe operators of
:mod:`flatscope.operators.ranking`, and per-group percentiles the exact,
distributed paths of :mod:`flatscope.operators.quantiles`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions import columns as C
from flatscope.operators.lookups import lookup_join
from flatscope.operators.quantiles import BRACKET, Percentile, exact_percentiles, null_safe_join
from flatscope.operators.ranking import rank_desc_within, top_n_within
from flatscope.operators.trimming import LISTING_RULES, bound_values, outlier_bounds
from flatscope.plans.reports import (
    MEDIANS, METRO_NAME, URBAN_TYPE, kept_flats, resolve_metro, segment_profile, segment_rows)
from flatscope.sources.tables import ListingTables

# The extraction date of the tables: open ads are observed up to this day.
EXTRACTION_DATE = date(2019, 5, 11)


# ---------------------------------------------------------------- row builders

def advertised(tables: ListingTables, kept: DataFrame | None = None, trimmed: bool = True,
               metro_id: str | Column | None = None, metro_name: str = METRO_NAME) -> DataFrame:
    """Flats joined to their ads on id, with ``region``; trimmed unless told otherwise."""
    flats = kept_flats(tables, kept) if trimmed else tables.flats
    metro = resolve_metro(tables, metro_id, metro_name)
    return (flats.join(tables.advertisement, "id")
            .withColumn("region", C.region("city_id", metro)))


def with_place(rows: DataFrame, tables: ListingTables) -> DataFrame:
    """Attach the place name; rows whose code is unknown or whose name is null drop."""
    return lookup_join(rows, tables.city.where(F.col("city").isNotNull()), "city_id")


def with_type(rows: DataFrame, tables: ListingTables) -> DataFrame:
    """Attach the settlement type name; rows with an unknown code drop."""
    return lookup_join(rows, tables.settlement_type, "type_id")


def priced_place_rows(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """Clean listings with a price and a place name, with the unrounded unit price."""
    rows = with_place(advertised(tables, kept), tables).where(F.col("last_price").isNotNull())
    return rows.withColumn("unit_price", C.unit_price_double())


def share_in(part: str, parent: list[str]) -> Column:
    """A count column as a rounded percentage of its sum over ``parent``."""
    return C.percent2(F.col(part), F.sum(part).over(Window.partitionBy(*parent)))


# ------------------------------------------------------------ listing labels

def listing_labels(tables: ListingTables, metro_id: str | Column | None = None,
                   metro_name: str = METRO_NAME) -> DataFrame:
    """Every advertised flat, untrimmed, with region, bucket, removal date and unit price."""
    rows = advertised(tables, trimmed=False, metro_id=metro_id, metro_name=metro_name)
    return rows.select(
        "id", "region",
        C.activity_category("days_exposition").alias("activity_category"),
        C.removal_date("first_day_exposition", "days_exposition").alias("removal_date"),
        C.unit_price_double().alias("unit_price"))


# ------------------------------------------------------------- per place code

def medians_by_place(tables: ListingTables) -> DataFrame:
    """Lower medians of rooms, balconies, floor and area per place code, untrimmed."""
    flats = tables.flats
    counts = flats.groupBy("city_id").agg(F.count(F.lit(1)).alias("listings"))
    specs = list(MEDIANS) + [Percentile("total_area_median", "total_area", "0.5")]
    medians = exact_percentiles(flats, ["city_id"], specs)
    return (null_safe_join(counts, medians, ["city_id"], "left")
            .select("city_id", "listings", "rooms_median", "balcony_median", "floor_median",
                    "total_area_median"))


AREA_PERCENTILES = (("p01", "0.01"), ("p25", "0.25"), ("p50", "0.5"), ("p75", "0.75"), ("p99", "0.99"))


def area_percentiles_by_place(tables: ListingTables) -> DataFrame:
    """Exact discrete percentiles of total area per place code, untrimmed."""
    flats = tables.flats
    counts = flats.groupBy("city_id").agg(F.count("total_area").alias("areas"))
    specs = [Percentile(name, "total_area", p) for name, p in AREA_PERCENTILES]
    pct = exact_percentiles(flats, ["city_id"], specs)
    return (null_safe_join(counts, pct, ["city_id"], "left")
            .select("city_id", "areas", *[name for name, _ in AREA_PERCENTILES]))


# ------------------------------------------------------------ per place name

def listings_per_place(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """Clean listings and sold listings per exact place name."""
    rows = with_place(advertised(tables, kept), tables)
    counts = rows.groupBy("city").agg(F.count(F.lit(1)).alias("listings"),
                                      F.count("days_exposition").alias("sold"))
    return counts.select("city", "listings", "sold",
                         C.percent2("sold", "listings").alias("sales_share"))


def top_places(tables: ListingTables, kept: DataFrame | None = None, k: int = 15,
               include_metro: bool = False, metro_name: str = METRO_NAME) -> DataFrame:
    """The ``k`` places with most clean listings, numbered from 1."""
    counts = listings_per_place(tables, kept).select("city", "listings")
    if not include_metro:
        counts = counts.where(F.col("city") != F.lit(metro_name))
    top = counts.orderBy(F.col("listings").desc(), F.col("city").asc()).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("listings").desc(), F.col("city").asc())
    return (top.select(F.row_number().over(w).alias("position"), "city", "listings")
            .orderBy("position"))


def types_per_place(tables: ListingTables) -> DataFrame:
    """Distinct settlement type names per place name, untrimmed."""
    rows = with_place(with_type(tables.flats.select("city_id", "type_id"), tables), tables)
    return (rows.groupBy("city").agg(F.array_sort(F.collect_set("type")).alias("_types"))
            .select("city", F.array_join("_types", ", ").alias("types"),
                    F.size("_types").cast("int").alias("type_count")))


def unit_price_by_place_month(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """Mean unit price per place name and publication month."""
    rows = (priced_place_rows(tables, kept)
            .where(F.col("first_day_exposition").isNotNull()))
    return rows.groupBy("city", C.month_start("first_day_exposition").alias("month_start")).agg(
        F.count(F.lit(1)).alias("listings"),
        C.mean2(C.unit_price()).alias("avg_unit_price"))


def rolling_unit_price(tables: ListingTables, kept: DataFrame | None = None,
                       months: int = 3) -> DataFrame:
    """Trailing ``months``-month mean unit price per place, by publication month.

    Listings are first summed per place and month (count and exact decimal
    sum of unit prices). Each monthly sum is then copied to itself and the
    following ``months - 1`` months and summed again, so a month's window
    covers its own listings and those of the months before it, with empty
    months counting as empty. Only months that have listings are kept.
    """
    rows = (priced_place_rows(tables, kept)
            .where(F.col("first_day_exposition").isNotNull()))
    monthly = rows.groupBy("city", C.month_start("first_day_exposition").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(C.unit_price()).alias("s"))
    spread = monthly.select(
        "city", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("lag"), "n", "s",
        F.col("month_start").alias("source_month"))
    spread = spread.select("city", F.add_months("source_month", F.col("lag")).alias("month_start"),
                           "n", "s")
    window = spread.groupBy("city", "month_start").agg(
        F.sum("n").alias("rolling_listings"), F.sum("s").alias("_s"))
    present = monthly.select("city", "month_start")
    return (window.join(present, ["city", "month_start"], "left_semi")
            .select("city", "month_start", "rolling_listings",
                    C.round2(F.col("_s") / F.col("rolling_listings").cast(C.COUNT_DECIMAL))
                    .alias("rolling_unit_price")))


def median_unit_price_by_place(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """Exact lower median of the unrounded unit price per place name."""
    rows = priced_place_rows(tables, kept)
    counts = rows.groupBy("city").agg(F.count(F.lit(1)).alias("listings"))
    med = exact_percentiles(rows, ["city"],
                            [Percentile("median_unit_price", "unit_price", "0.5", BRACKET)])
    return counts.join(med, "city", "left").select("city", "listings", "median_unit_price")


def price_rank_in_place(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """Every clean priced listing ranked by unit price within its place name."""
    rows = priced_place_rows(tables, kept).select("id", "city", "unit_price")
    ranked = rank_desc_within(rows, ["city"], "unit_price", out="rank_in_place")
    sizes = rows.groupBy("city").agg(F.count(F.lit(1)).alias("place_listings"))
    return (ranked.join(sizes, "city")
            .select("id", "city", "unit_price", F.col("rank_in_place").cast("long").alias("rank_in_place"),
                    "place_listings",
                    (F.col("rank_in_place") / F.col("place_listings")).alias("percentile")))


def top_listings_per_place(tables: ListingTables, kept: DataFrame | None = None, n: int = 3) -> DataFrame:
    """The ``n`` clean listings with the highest unit price in every place."""
    rows = priced_place_rows(tables, kept).select("id", "city", "unit_price")
    top = top_n_within(rows, ["city"], [F.col("unit_price").desc(), F.col("id").asc()], n)
    return top.select("city", F.col("position").cast("int").alias("position"), "id", "unit_price")


def segment_medians(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact lower median unit price and listing count per segment."""
    med = exact_percentiles(rows, keys, [Percentile("segment_median", "unit_price", "0.5", BRACKET)])
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("segment_listings"))
    return sizes.join(med, keys, "left")


def fair_price_ratio(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """Each listing's unit price against the median of its place and room count."""
    rows = (priced_place_rows(tables, kept).where(F.col("rooms").isNotNull())
            .select("id", "city", "rooms", "unit_price", "days_exposition"))
    seg = segment_medians(rows, ["city", "rooms"])
    return (rows.join(seg, ["city", "rooms"])
            .select("id", "city", "rooms", "unit_price", "segment_median", "segment_listings",
                    (F.col("unit_price") / F.col("segment_median")).alias("ratio"),
                    "days_exposition"))


def underpriced_listings(tables: ListingTables, kept: DataFrame | None = None,
                         max_ratio: float = 0.7, min_segment: int = 10) -> DataFrame:
    """Open listings priced well below their place and room-count median."""
    fair = fair_price_ratio(tables, kept)
    return (fair.where(F.col("days_exposition").isNull()
                       & (F.col("ratio") <= F.lit(max_ratio))
                       & (F.col("segment_listings") >= F.lit(min_segment)))
            .select("id", "city", "rooms", "unit_price", "segment_median", "ratio"))


def monthly_flow_by_place(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """Publications, removals, net change and running open count per place and month."""
    rows = (with_place(advertised(tables, kept), tables)
            .where(F.col("first_day_exposition").isNotNull()))
    events = F.array(
        F.struct(C.month_start("first_day_exposition").alias("m"), F.lit(1).alias("pub"),
                 F.lit(0).alias("rem")),
        F.struct(C.month_start(C.removal_date("first_day_exposition", "days_exposition")).alias("m"),
                 F.lit(0).alias("pub"), F.lit(1).alias("rem")))
    flat = (rows.select("city", F.inline(events))
            .where(F.col("m").isNotNull()))
    monthly = flat.groupBy("city", F.col("m").alias("month_start")).agg(
        F.sum("pub").cast("long").alias("publications"), F.sum("rem").cast("long").alias("removals"))
    running = Window.partitionBy("city").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    net = F.col("publications") - F.col("removals")
    return monthly.select("city", "month_start", "publications", "removals", net.alias("net"),
                          F.sum(net).over(running).alias("cumulative_open"))


# -------------------------------------------------------- types and regions

def sales_share_by_type(tables: ListingTables, kept: DataFrame | None = None,
                        metro_id: str | Column | None = None) -> DataFrame:
    """Listings, sold listings, their share and mean days to sale per type and region."""
    rows = with_type(advertised(tables, kept, metro_id=metro_id), tables)
    out = rows.groupBy("type", "region").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("days_exposition").alias("sold"),
        C.mean2(C.as_measure("days_exposition")).alias("avg_days"))
    return out.select("type", "region", "listings", "sold",
                      C.percent2("sold", "listings").alias("sales_share"), "avg_days")


def unit_price_variants(tables: ListingTables, kept: DataFrame | None = None,
                        metro_id: str | Column | None = None) -> DataFrame:
    """The three unit-price averages of the reports, side by side per region."""
    rows = (advertised(tables, kept, metro_id=metro_id)
            .where(F.col("last_price").isNotNull() & F.col("total_area").isNotNull())
            .select("region", C.unit_price().alias("_ratio"),
                    F.col("last_price").cast(C.PRICE_DECIMAL).alias("_price"),
                    C.as_measure("total_area").alias("_area")))
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("listings"),
        C.mean2("_ratio").alias("mean_of_ratios"),
        C.mean2(F.round("_ratio", 2)).alias("mean_of_rounded"),
        C.ratio2(F.sum("_price"), F.sum("_area")).alias("ratio_of_sums"))


def rooms_mix_by_region(tables: ListingTables, kept: DataFrame | None = None,
                        metro_id: str | Column | None = None) -> DataFrame:
    """Share of each room count among closed urban clean listings, per region."""
    rows = segment_rows(tables, kept, metro_id)
    counts = rows.groupBy("region", "rooms").agg(F.count(F.lit(1)).alias("listings"))
    return counts.select("region", "rooms", "listings", share_in("listings", ["region"]).alias("share"))


def days_on_market_percentiles(tables: ListingTables, kept: DataFrame | None = None,
                               metro_id: str | Column | None = None) -> DataFrame:
    """Exact 10th, 50th and 90th percentile of days on market per region and type."""
    rows = (with_type(advertised(tables, kept, metro_id=metro_id), tables)
            .where(F.col("days_exposition").isNotNull()))
    counts = rows.groupBy("region", "type").agg(F.count(F.lit(1)).alias("sold"))
    pct = exact_percentiles(rows, ["region", "type"], [
        Percentile("p10", "days_exposition", "0.1"),
        Percentile("p50", "days_exposition", "0.5"),
        Percentile("p90", "days_exposition", "0.9")])
    return counts.join(pct, ["region", "type"], "left").select("region", "type", "sold", "p10", "p50", "p90")


def sell_through_by_cohort(tables: ListingTables, kept: DataFrame | None = None,
                           metro_id: str | Column | None = None) -> DataFrame:
    """Share of each publication-month cohort sold within 30, 90 and 180 days, per region."""
    rows = (advertised(tables, kept, metro_id=metro_id)
            .where(F.col("first_day_exposition").isNotNull()))
    d = F.col("days_exposition")
    out = rows.groupBy(C.month_start("first_day_exposition").alias("cohort"), "region").agg(
        F.count(F.lit(1)).alias("listings"),
        *[F.count(F.when(d <= days, F.lit(1))).alias(f"_n{days}") for days in (30, 90, 180)])
    return out.select("cohort", "region", "listings",
                      *[C.percent2(f"_n{days}", "listings").alias(f"within_{days}")
                        for days in (30, 90, 180)])


def survival_by_region(tables: ListingTables, kept: DataFrame | None = None,
                       metro_id: str | Column | None = None,
                       observed_until: date = EXTRACTION_DATE) -> DataFrame:
    """Kaplan-Meier estimate of the share of listings unsold after each day, per region.

    A closed listing has its event at floor(days_exposition); an open one is
    censored at its age on ``observed_until``. Listings are first counted per
    region and time, so the windows below run over distinct times only.
    """
    rows = (advertised(tables, kept, metro_id=metro_id)
            .where(F.col("first_day_exposition").isNotNull()))
    closed = F.col("days_exposition").isNotNull()
    time = F.when(closed, F.floor("days_exposition").cast("int")).otherwise(
        F.datediff(F.lit(observed_until), F.col("first_day_exposition")))
    per_time = rows.groupBy("region", time.alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(closed, F.lit(1))).alias("sold"))
    later = Window.partitionBy("region").orderBy(F.col("day").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_risk = per_time.withColumn("at_risk", F.sum("_n").over(later)).where(F.col("sold") > 0)
    factor = F.lit(1.0) - F.col("sold") / F.col("at_risk")
    upto = Window.partitionBy("region").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    survival = F.aggregate(F.collect_list(factor).over(upto), F.lit(1.0), lambda acc, x: acc * x)
    return at_risk.select("region", "day", "at_risk", "sold", survival.alias("survival"))


FLOOR_FIRST, FLOOR_LAST, FLOOR_OTHER = "first", "last", "other"


def floor_position_premium(tables: ListingTables, kept: DataFrame | None = None,
                           metro_id: str | Column | None = None) -> DataFrame:
    """Mean unit price of ground, top and other floors per region."""
    rows = (advertised(tables, kept, metro_id=metro_id)
            .where(F.col("last_price").isNotNull()))
    position = (F.when(F.col("floor") == 1, F.lit(FLOOR_FIRST))
                .when(F.col("floor") == F.col("floors_total"), F.lit(FLOOR_LAST))
                .otherwise(F.lit(FLOOR_OTHER)))
    return rows.groupBy("region", position.alias("position")).agg(
        F.count(F.lit(1)).alias("listings"), C.mean2(C.unit_price()).alias("avg_unit_price"))


# Total-area bands: exclusive upper edge in m2 and label; larger areas are 100_plus.
AREA_BANDS = ((30, "under_30"), (50, "30_to_50"), (70, "50_to_70"), (100, "70_to_100"))
AREA_BAND_TOP = "100_plus"


def area_band(area: str | Column) -> Column:
    a = C.col(area)
    expr = None
    for edge, label in AREA_BANDS:
        expr = F.when(a < edge, F.lit(label)) if expr is None else expr.when(a < edge, F.lit(label))
    return expr.otherwise(F.lit(AREA_BAND_TOP))


def area_band_unit_price(tables: ListingTables, kept: DataFrame | None = None,
                         metro_id: str | Column | None = None) -> DataFrame:
    """Mean unit price and sell-through per total-area band and region."""
    rows = advertised(tables, kept, metro_id=metro_id)
    out = rows.groupBy("region", area_band("total_area").alias("area_band")).agg(
        F.count(F.lit(1)).alias("listings"),
        C.mean2(C.unit_price()).alias("avg_unit_price"),
        F.count("days_exposition").alias("_sold"))
    return out.select("region", "area_band", "listings", "avg_unit_price",
                      C.percent2("_sold", "listings").alias("sales_share"))


PRICE_BAND_WIDTH = 1_000_000
PRICE_BAND_TOP = 30


def price_histogram(tables: ListingTables, metro_id: str | Column | None = None) -> DataFrame:
    """Listings per million-wide asking-price band and region, untrimmed.

    Band 30 holds every price of 30 million or more and band -1 every
    negative price.
    """
    rows = (advertised(tables, trimmed=False, metro_id=metro_id)
            .where(F.col("last_price").isNotNull()))
    p = F.col("last_price")
    band = (F.when(p < 0, F.lit(-1))
            .when(p >= PRICE_BAND_TOP * PRICE_BAND_WIDTH, F.lit(PRICE_BAND_TOP))
            .otherwise(F.floor(p / PRICE_BAND_WIDTH).cast("int")))
    counts = rows.groupBy("region", band.alias("band")).agg(F.count(F.lit(1)).alias("listings"))
    return counts.select("region", "band", "listings", share_in("listings", ["region"]).alias("share"))


def stale_open_listings(tables: ListingTables, as_of: date = EXTRACTION_DATE,
                        min_days: int = 365) -> DataFrame:
    """Ads still open at least ``min_days`` after publication, as of ``as_of``."""
    age = F.datediff(F.lit(as_of), F.col("first_day_exposition"))
    ads = (tables.advertisement
           .where(F.col("days_exposition").isNull() & F.col("first_day_exposition").isNotNull()
                  & (age >= min_days))
           .select("id", "first_day_exposition", age.cast("int").alias("age_days"), "last_price"))
    flats = tables.flats.select("id", "city_id")
    rows = ads.join(flats, "id", "left")
    rows = lookup_join(rows, tables.city, "city_id", "left")
    return rows.select("id", "city", "first_day_exposition", "age_days", "last_price")


def yoy_unit_price(tables: ListingTables, kept: DataFrame | None = None,
                   metro_id: str | Column | None = None) -> DataFrame:
    """Mean unit price per region and publication year, with the change on the year before."""
    rows = (advertised(tables, kept, metro_id=metro_id)
            .where(F.col("first_day_exposition").isNotNull() & F.col("last_price").isNotNull()))
    yearly = rows.groupBy("region", F.year("first_day_exposition").alias("year")).agg(
        F.count(F.lit(1)).alias("listings"), C.mean2(C.unit_price()).alias("avg_unit_price"))
    before = yearly.select("region", (F.col("year") + 1).alias("year"),
                           F.col("avg_unit_price").alias("_prev"))
    cur = F.col("avg_unit_price").cast("decimal(20,2)")
    prev = F.col("_prev").cast("decimal(20,2)")
    change = F.when(prev != 0, C.round2(cur * 100 / prev - 100))
    return (yearly.join(before, ["region", "year"], "left")
            .select("region", "year", "listings", "avg_unit_price", change.alias("change_pct")))


# ------------------------------------------------------------ calendar flows

def seasonality_by_year_month(tables: ListingTables, kept: DataFrame | None = None,
                              urban_type: str = URBAN_TYPE) -> DataFrame:
    """Publications and removals of clean urban listings per calendar year and month."""
    urban = tables.settlement_type.where(F.col("type") == F.lit(urban_type)).select("type_id")
    rows = lookup_join(kept_flats(tables, kept).select("id", "type_id"), urban, "type_id")
    rows = rows.join(tables.advertisement.where(F.col("first_day_exposition").isNotNull()), "id")
    removal = C.removal_date("first_day_exposition", "days_exposition")
    events = F.array(
        F.struct(F.col("first_day_exposition").alias("d"), F.lit(1).alias("pub"), F.lit(0).alias("rem")),
        F.struct(removal.alias("d"), F.lit(0).alias("pub"), F.lit(1).alias("rem")))
    flat = rows.select(F.inline(events)).where(F.col("d").isNotNull())
    return flat.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.sum("pub").cast("long").alias("publications"), F.sum("rem").cast("long").alias("removals"))


def active_listings_by_month(tables: ListingTables, metro_id: str | Column | None = None,
                             first_month: date = date(2014, 11, 1),
                             last_month: date = date(2019, 5, 1)) -> DataFrame:
    """Listings on the market at every month end, with new and removed listings, per region.

    Each listing adds one at its publication month and removes one at the
    month of its removal (or of its publication, when the recorded removal
    comes earlier, since such a listing is never on the market). The number
    on the market at a month end is the running sum of those changes, over a
    grid of every region and month, so months without any change still show.
    """
    rows = (advertised(tables, trimmed=False, metro_id=metro_id)
            .where(F.col("first_day_exposition").isNotNull()))
    first = F.col("first_day_exposition")
    removal = C.removal_date(first, "days_exposition")
    events = F.array(
        F.struct(C.month_start(first).alias("m"), F.lit(1).alias("delta"),
                 F.lit(1).alias("new"), F.lit(0).alias("removed")),
        # greatest() skips nulls, so an open listing (no removal date) must
        # get no closing event at all rather than one at its publication.
        F.struct(F.when(removal.isNotNull(), C.month_start(F.greatest(first, removal))).alias("m"),
                 F.lit(-1).alias("delta"), F.lit(0).alias("new"), F.lit(0).alias("removed")),
        F.struct(C.month_start(removal).alias("m"), F.lit(0).alias("delta"),
                 F.lit(0).alias("new"), F.lit(1).alias("removed")))
    flat = rows.select("region", F.inline(events)).where(F.col("m").isNotNull())
    monthly = flat.groupBy("region", "m").agg(
        F.sum("delta").cast("long").alias("delta"), F.sum("new").cast("long").alias("new_listings"),
        F.sum("removed").cast("long").alias("removed"))
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    grid = (monthly.sparkSession.range(1)
            .select(F.explode(F.array(F.lit(C.METRO), F.lit(C.HINTERLAND))).alias("region"))
            .select("region", F.explode(months).alias("m")))
    both = grid.join(monthly, ["region", "m"], "full")
    running = Window.partitionBy("region").orderBy("m").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = both.select("region", "m",
                      F.sum(F.coalesce("delta", F.lit(0))).over(running).alias("active"),
                      F.coalesce("new_listings", F.lit(0)).alias("new_listings"),
                      F.coalesce("removed", F.lit(0)).alias("removed"))
    return (out.where((F.col("m") >= F.lit(first_month)) & (F.col("m") <= F.lit(last_month)))
            .select("region", F.last_day("m").alias("month_end"),
                    F.col("active").cast("long").alias("active"), "new_listings", "removed"))


# ----------------------------------------------------------- segment variants

def segment_cube(tables: ListingTables, kept: DataFrame | None = None,
                 metro_id: str | Column | None = None, total_label: str = "all") -> DataFrame:
    """Listings and mean unit price for every subset of region, type and bucket.

    A key left out of a subtotal shows as ``total_label``.
    """
    rows = with_type(advertised(tables, kept, metro_id=metro_id), tables)
    rows = rows.select("region", "type",
                       C.activity_category("days_exposition").alias("activity_category"),
                       C.unit_price().alias("_ratio"))
    keys = ["region", "type", "activity_category"]
    cube = rows.cube(*keys).agg(
        F.count(F.lit(1)).alias("listings"), C.mean2("_ratio").alias("avg_unit_price"),
        *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    return cube.select(
        *[F.when(F.col(f"_g_{k}") == 1, F.lit(total_label)).otherwise(F.col(k)).alias(k) for k in keys],
        "listings", "avg_unit_price")


def rooms_group(rooms: str | Column) -> Column:
    """Room count as text for 0 to 5, '6+' above, 'unknown' when missing."""
    r = C.col(rooms)
    return (F.when(r.isNull(), F.lit("unknown"))
            .when(r >= 6, F.lit("6+"))
            .otherwise(r.cast("string")))


def rooms_by_bucket_pivot(tables: ListingTables, kept: DataFrame | None = None,
                          metro_id: str | Column | None = None) -> DataFrame:
    """Closed urban clean listings by room group against time-on-market bucket, per region."""
    rows = segment_rows(tables, kept, metro_id)
    pivot = (rows.groupBy("region", rooms_group("rooms").alias("rooms_group"))
             .pivot("activity_category", list(C.ACTIVITY_ORDER))
             .agg(F.count(F.lit(1))))
    counts = [F.coalesce(F.col(label), F.lit(0)).cast("long").alias(label) for label in C.ACTIVITY_ORDER]
    total = sum((F.coalesce(F.col(label), F.lit(0)) for label in C.ACTIVITY_ORDER), F.lit(0))
    return pivot.select("region", "rooms_group", *counts, total.cast("long").alias("total"))


def segment_report_by_year(tables: ListingTables, kept: DataFrame | None = None,
                           metro_id: str | Column | None = None) -> DataFrame:
    """The segment report split by publication year; shares within year and region."""
    rows = (segment_rows(tables, kept, metro_id)
            .where(F.col("first_day_exposition").isNotNull())
            .withColumn("year", F.year("first_day_exposition")))
    return segment_profile(rows, ["year", "region", "activity_category"])


def quarter_index(d: str | Column) -> Column:
    """Quarters since year 0: year * 4 + quarter - 1."""
    c = C.col(d)
    return F.year(c) * 4 + F.quarter(c) - 1


def quarter_end(index: str | Column) -> Column:
    i = C.col(index)
    return F.last_day(F.make_date(F.floor(i / 4).cast("int"), (F.pmod(i, F.lit(4)) * 3 + 3).cast("int"),
                                  F.lit(1)))


def segment_report_as_of(tables: ListingTables, kept: DataFrame | None = None,
                         metro_id: str | Column | None = None,
                         first_quarter_end: date = date(2015, 3, 31),
                         last_quarter_end: date = date(2019, 3, 31)) -> DataFrame:
    """The segment report as it stood at each quarter end, from ads removed by then.

    A listing counts at quarter end q when it was published and removed on
    or before q, so each closed listing is copied once to every quarter end
    from the one that follows its removal (and publication) to the last.
    """
    rows = segment_rows(tables, kept, metro_id).where(F.col("first_day_exposition").isNotNull())
    removal = C.removal_date("first_day_exposition", "days_exposition")
    known = F.greatest(removal, F.col("first_day_exposition"))
    lo = F.greatest(quarter_index(known), quarter_index(F.lit(first_quarter_end)))
    hi = quarter_index(F.lit(last_quarter_end))
    copies = (rows.withColumn("_lo", lo)
              .where(F.col("_lo") <= hi)
              .withColumn("_q", F.explode(F.sequence(F.col("_lo"), hi)))
              .withColumn("as_of", quarter_end("_q"))
              .drop("_lo", "_q"))
    return segment_profile(copies, ["as_of", "region", "activity_category"])


# ------------------------------------------------------------ trimming views

RULE_ORDER = ("total_area", "rooms", "balcony", "ceiling_high", "ceiling_low")


def trim_impact(tables: ListingTables) -> DataFrame:
    """Flats failing each outlier rule, and those failing that rule alone."""
    bounds = outlier_bounds(tables.flats)
    b = bound_values(bounds)
    fails = {
        "total_area": F.col("total_area").isNull() | F.coalesce(F.col("total_area") >= b["total_area_limit"], F.lit(False)),
        "rooms": F.coalesce(F.col("rooms") >= b["rooms_limit"], F.lit(False)),
        "balcony": F.coalesce(F.col("balcony") >= b["balcony_limit"], F.lit(False)),
        "ceiling_high": F.coalesce(F.col("ceiling_height") >= b["ceiling_height_limit_h"], F.lit(False)),
        "ceiling_low": F.coalesce(F.col("ceiling_height") <= b["ceiling_height_limit_l"], F.lit(False)),
    }
    flags = tables.flats.select(*[fails[r].cast("int").alias(r) for r in RULE_ORDER])
    n_failed = sum((F.col(r) for r in RULE_ORDER), F.lit(0))
    totals = flags.agg(
        *[F.sum(r).alias(f"f_{r}") for r in RULE_ORDER],
        *[F.sum(F.when((F.col(r) == 1) & (n_failed == 1), F.lit(1)).otherwise(F.lit(0))).alias(f"o_{r}")
          for r in RULE_ORDER])
    bound_of = {"total_area": "total_area_limit", "rooms": "rooms_limit", "balcony": "balcony_limit",
                "ceiling_high": "ceiling_height_limit_h", "ceiling_low": "ceiling_height_limit_l"}
    entries = F.array(*[F.struct(F.lit(r).alias("rule"),
                                 F.col(f"f_{r}").cast("long").alias("failing"),
                                 F.col(f"o_{r}").cast("long").alias("only_rule")) for r in RULE_ORDER])
    per_rule = totals.select(F.inline(entries))
    bound_rows = bounds.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(bound_of[r]).cast("double").alias("bound"))
        for r in RULE_ORDER])))
    return (per_rule.join(bound_rows, "rule")
            .select("rule", "bound", F.coalesce("failing", F.lit(0)).alias("failing"),
                    F.coalesce("only_rule", F.lit(0)).alias("only_rule")))


# ------------------------------------------------------- approximate variants

def approx_outlier_bounds(tables: ListingTables, accuracy: int = 10000) -> DataFrame:
    """The five outlier bounds from mergeable quantile sketches.

    Each bound is a value of its column whose rank is within n / accuracy
    of the exact position; with the default that is a tenth of the allowed
    0.001 * n. One pass, partial sketches per task, no sort.
    """
    flats = tables.flats
    out = []
    types = {f.name: f.dataType for f in flats.schema.fields}
    for rule in LISTING_RULES:
        if rule.upper_p is not None:
            out.append(F.percentile_approx(rule.column, float(rule.upper_p), accuracy)
                       .cast(types[rule.column]).alias(rule.upper_name))
        if rule.lower_p is not None:
            out.append(F.percentile_approx(rule.column, float(rule.lower_p), accuracy)
                       .cast(types[rule.column]).alias(rule.lower_name))
    return flats.agg(*out)


def approx_unit_price_quantiles_by_place(tables: ListingTables, kept: DataFrame | None = None,
                                         accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of unit price per place, rank error at most n / accuracy."""
    rows = priced_place_rows(tables, kept)
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("city").agg(F.count(F.lit(1)).alias("listings"), q.alias("_q"))
            .select("city", "listings", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def approx_days_on_market_median(tables: ListingTables, kept: DataFrame | None = None,
                                 accuracy: int = 1000) -> DataFrame:
    """Approximate median days on market per place and room count."""
    rows = (with_place(advertised(tables, kept), tables)
            .where(F.col("days_exposition").isNotNull() & F.col("rooms").isNotNull()))
    return rows.groupBy("city", "rooms").agg(
        F.count(F.lit(1)).alias("sold"),
        F.percentile_approx("days_exposition", 0.5, accuracy).alias("median_days"))


# ------------------------------------------------------------------- ranking

def promising_segments(tables: ListingTables, kept: DataFrame | None = None,
                       metro_id: str | Column | None = None, days: int = 90,
                       observed_until: date = EXTRACTION_DATE, doubt: float = 50.0) -> DataFrame:
    """All segments (region, type, room group), ranked by how much faster than the market they sell.

    The rate is the share of listings sold within ``days``, among those
    published early enough to show it. ``score`` is that rate as a percentage
    of the market's, after adding ``doubt`` listings that sell like the market,
    so a few lucky sales don't put a segment on top. 100 is the market. A
    segment without any listing old enough has no rate and scores 100.
    """
    rows = with_type(advertised(tables, kept, metro_id=metro_id), tables)
    rows = rows.withColumn("rooms_group", rooms_group("rooms"))
    keys = ["region", "type", "rooms_group"]
    d = F.col("days_exposition")
    old = F.datediff(F.lit(observed_until), F.col("first_day_exposition")) >= days
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"), F.count(d).alias("sold"),
        F.count(F.when(old, F.lit(1))).alias("_old"), F.count(F.when(old & (d <= days), F.lit(1))).alias("_fast"),
        C.mean2(C.unit_price()).alias("avg_unit_price"))
    med = exact_percentiles(rows, keys, [Percentile("median_days", "days_exposition", "0.5")])
    every = Window.partitionBy(F.lit(0))  # one row per segment
    market_rate = F.sum("_fast").over(every) / F.greatest(F.sum("_old").over(every), F.lit(1))
    rate = (F.col("_fast") + F.lit(doubt) * F.col("_market")) / (F.col("_old") + F.lit(doubt))
    ranked = (agg.join(med, keys, "left").withColumn("_market", market_rate)
              .withColumn("sell_within_90", C.percent2("_fast", "_old"))
              .withColumn("score", F.when(F.col("_market") > 0, F.round(100 * rate / F.col("_market"), 4)).otherwise(100.0)))
    order = every.orderBy(F.col("score").desc(), *[F.col(k) for k in keys])
    return ranked.select(F.row_number().over(order).alias("position"), *keys, "listings", "sold",
                         "sell_within_90", "median_days", "avg_unit_price", "score")


def price_index_by_month(tables: ListingTables, kept: DataFrame | None = None,
                         metro_id: str | Column | None = None) -> DataFrame:
    """A chained, mix-adjusted index of asking price per square metre, per region.

    Clean priced listings are split into strata by room group and area band
    and dated by publication month. For each region, the relative of a month
    against the previous month that has listings compares the strata present
    in both: the weighted mean unit price of month m over that of the
    previous month, each stratum weighted by its number of listings over the
    whole period. The index is 100 in a region's first month and multiplies
    by each relative after it, so a shift of supply towards larger or smaller
    flats does not move it. A month sharing no stratum with its predecessor
    carries the index forward (relative 1). Every step after the first
    aggregate runs over (region, stratum, month) cells, not listings.
    """
    rows = (advertised(tables, kept, metro_id=metro_id)
            .where(F.col("last_price").isNotNull() & F.col("first_day_exposition").isNotNull()
                   & F.col("total_area").isNotNull()))
    strata = ["region", "_rooms", "_band"]
    cells = (rows.select("region", rooms_group("rooms").alias("_rooms"),
                         area_band("total_area").alias("_band"),
                         C.month_start("first_day_exposition").alias("month_start"),
                         C.unit_price_double().alias("_unit"))
             .groupBy(*strata, "month_start")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("_unit").alias("_p")))
    weights = cells.groupBy(*strata).agg(F.sum("_n").alias("_w"))
    months = cells.groupBy("region", "month_start").agg(F.sum("_n").alias("listings"))
    previous = Window.partitionBy("region").orderBy("month_start")
    months = months.withColumn("_prev", F.lag("month_start").over(previous))
    now = cells.join(weights, strata)
    before = cells.select(*strata, F.col("month_start").alias("_prev"), F.col("_p").alias("_p_prev"))
    matched = (now.join(months.select("region", "month_start", "_prev"), ["region", "month_start"])
               .join(before, [*strata, "_prev"]))
    relatives = matched.groupBy("region", "month_start").agg(
        (F.sum(F.col("_w") * F.col("_p")) / F.sum(F.col("_w") * F.col("_p_prev"))).alias("_r"),
        F.count(F.lit(1)).alias("strata_matched"))
    chained = months.join(relatives, ["region", "month_start"], "left")
    running = previous.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log_r = F.log(F.coalesce(F.col("_r"), F.lit(1.0)))
    return chained.select(
        "region", "month_start", "listings",
        F.coalesce(F.col("strata_matched"), F.lit(0)).cast("long").alias("strata_matched"),
        F.round(F.lit(100.0) * F.exp(F.sum(log_r).over(running)), 4).alias("price_index"))

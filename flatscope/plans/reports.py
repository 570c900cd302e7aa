"""The three market reports and the listing rows they start from.

* :func:`segment_report` profiles closed urban listings by region (the main
  city or not) and time-on-market bucket.
* :func:`seasonality_report` sets the monthly publication profile beside the
  monthly removal profile and ranks the months by each count.
* :func:`locality_report` profiles the busiest places outside the main city.

Every report starts from the trimmed flats (see
:mod:`flatscope.operators.trimming`). Pass ``kept`` to reuse flats that were
trimmed once for several reports; otherwise each report trims on its own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions import columns as C
from flatscope.operators.cells import count_cells, mean_of, profile_cells
from flatscope.operators.lookups import lookup_join, metro_id as metro_id_of
from flatscope.operators.quantiles import Percentile
from flatscope.operators.trimming import trim
from flatscope.sources.tables import ListingTables

# Defaults of the market reports: the main city's place name, the settlement
# type of cities and towns, and the publication years with incomplete data.
METRO_NAME = "Северград"
URBAN_TYPE = "город"
EXCLUDED_YEARS = (2014, 2019)
TOP_PLACES = 15

MEDIANS = (
    Percentile("rooms_median", "rooms", "0.5"),
    Percentile("balcony_median", "balcony", "0.5"),
    Percentile("floor_median", "floor", "0.5"),
)


def kept_flats(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """The trimmed flats: ``kept`` if given, else trimmed from ``tables.flats``."""
    return kept if kept is not None else trim(tables.flats)


def resolve_metro(tables: ListingTables, metro_id: str | Column | None, metro_name: str) -> Column:
    if metro_id is None:
        return metro_id_of(tables.city, metro_name)
    return F.lit(metro_id) if isinstance(metro_id, str) else metro_id


def year_not_in(d: str | Column, years) -> Column:
    """The year of date ``d`` is none of ``years``; a null date fails.

    Written as date ranges, which Parquet row-group statistics can skip, rather
    than as ``year(d) NOT IN (...)``, which no scan can use.
    """
    c = C.col(d)
    cond = c.isNotNull()
    for y in years:
        cond = cond & ((c < F.lit(date(y, 1, 1))) | (c > F.lit(date(y, 12, 31))))
    return cond


def urban_listings(tables: ListingTables, kept: DataFrame, urban_type: str,
                   flats_cols: list[str], ads: DataFrame) -> DataFrame:
    """Trimmed urban flats joined to the given advertisement rows on id."""
    urban = tables.settlement_type.where(F.col("type") == F.lit(urban_type)).select("type_id")
    flats = lookup_join(kept.select("id", "type_id", *flats_cols), urban, "type_id")
    return flats.join(ads, "id")


def _ordered_segments(df: DataFrame, keys_first: list[str]) -> DataFrame:
    region_order = F.when(F.col("region") == C.METRO, F.lit(0)).otherwise(F.lit(1))
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys_first], region_order,
                      C.activity_rank("activity_category").asc_nulls_last())


def segment_profile(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Segment metrics of rows that carry region, activity_category, _ratio and _area.

    ``keys`` are the grouping keys; the share is taken within all keys but the
    activity category.
    """
    cells = count_cells(rows, keys, [m.column for m in MEDIANS], ["_ratio", "_area"])
    out = profile_cells(cells, keys, list(MEDIANS), {
        "count_flats": F.sum("n"),
        "avg_meter_price": C.round2(mean_of(cells, "_ratio")),
        "avg_total_area": C.round2(mean_of(cells, "_area"))})
    parent = [k for k in keys if k != "activity_category"]
    share = C.percent2(F.col("count_flats"), F.sum("count_flats").over(Window.partitionBy(*parent)))
    return out.select(*keys, "count_flats", "avg_meter_price", "avg_total_area",
                      "rooms_median", "balcony_median", "floor_median",
                      share.alias("flats_share"))


def segment_rows(tables: ListingTables, kept: DataFrame | None = None,
                 metro_id: str | Column | None = None, metro_name: str = METRO_NAME,
                 urban_type: str = URBAN_TYPE) -> DataFrame:
    """Closed urban clean listings with region, bucket, unit price and area."""
    ads = (tables.advertisement.where(F.col("days_exposition").isNotNull())
           .select("id", "first_day_exposition", "days_exposition", "last_price"))
    rows = urban_listings(tables, kept_flats(tables, kept), urban_type,
                          ["city_id", "total_area", "rooms", "balcony", "floor"], ads)
    metro = resolve_metro(tables, metro_id, metro_name)
    return rows.select(
        "id",
        C.region("city_id", metro).alias("region"),
        C.activity_category("days_exposition").alias("activity_category"),
        C.unit_price().alias("_ratio"),
        C.as_measure("total_area").alias("_area"),
        "rooms", "balcony", "floor", "first_day_exposition", "days_exposition")


def segment_report(tables: ListingTables, kept: DataFrame | None = None,
                   metro_id: str | Column | None = None, metro_name: str = METRO_NAME,
                   urban_type: str = URBAN_TYPE) -> DataFrame:
    """Closed urban listings profiled by region and time-on-market bucket.

    One row per region and bucket present: listing count, mean unit price
    and area (2 decimals), lower medians of rooms, balconies and floor, and
    the bucket's share of its region. Ordered main city first, then buckets
    from shortest to longest.
    """
    rows = segment_rows(tables, kept, metro_id, metro_name, urban_type)
    return _ordered_segments(segment_profile(rows, ["region", "activity_category"]), [])


def _profile_rows(tables: ListingTables, kept: DataFrame | None, urban_type: str,
                  excluded_years) -> DataFrame:
    ads = (tables.advertisement
           .where(year_not_in("first_day_exposition", excluded_years))
           .select("id", "first_day_exposition", "days_exposition", "last_price"))
    return urban_listings(tables, kept_flats(tables, kept), urban_type, ["total_area"], ads)


def _month_metrics(rows: DataFrame, month: Column, names: tuple[str, str, str, str]) -> DataFrame:
    month_name, count_name, price_name, area_name = names
    return rows.groupBy(month.alias(month_name)).agg(
        F.count(F.lit(1)).alias(count_name),
        C.mean2(C.unit_price()).alias(price_name),
        C.mean2(C.as_measure("total_area")).alias(area_name))


START_NAMES = ("month_start", "start_count", "avg_start_meter_price", "avg_start_total_area")
END_NAMES = ("month_end", "end_count", "avg_end_meter_price", "avg_end_total_area")


def publication_profile(tables: ListingTables, kept: DataFrame | None = None,
                        urban_type: str = URBAN_TYPE, excluded_years=EXCLUDED_YEARS) -> DataFrame:
    """Urban clean listings counted and priced by calendar month of publication."""
    rows = _profile_rows(tables, kept, urban_type, excluded_years)
    return _month_metrics(rows, F.month("first_day_exposition"), START_NAMES)


def removal_profile(tables: ListingTables, kept: DataFrame | None = None,
                    urban_type: str = URBAN_TYPE, excluded_years=EXCLUDED_YEARS) -> DataFrame:
    """Closed urban clean listings by calendar month of removal.

    Years are filtered on publication, so a listing published in 2018 and
    removed in 2019 counts.
    """
    rows = (_profile_rows(tables, kept, urban_type, excluded_years)
            .where(F.col("days_exposition").isNotNull()))
    month = F.month(C.removal_date("first_day_exposition", "days_exposition"))
    return _month_metrics(rows, month, END_NAMES)


def seasonality_report(tables: ListingTables, kept: DataFrame | None = None,
                       urban_type: str = URBAN_TYPE, excluded_years=EXCLUDED_YEARS) -> DataFrame:
    """Publication and removal profiles side by side, months ranked by each count.

    Both profiles come from one pass: every listing yields a publication
    event and, when closed, a removal event, and one aggregation groups them
    by kind and month. The profiles are then full-joined on the month without
    merging keys, so a month with removals only has a null ``month``. Ranks
    put missing counts first and share positions on ties (1, 1, 3).
    """
    rows = _profile_rows(tables, kept, urban_type, excluded_years)
    events = F.array(
        F.struct(F.lit("start").alias("kind"), F.month("first_day_exposition").alias("m")),
        F.when(F.col("days_exposition").isNotNull(),
               F.struct(F.lit("end").alias("kind"),
                        F.month(C.removal_date("first_day_exposition", "days_exposition")).alias("m"))))
    exploded = (rows.select(C.unit_price().alias("_ratio"), C.as_measure("total_area").alias("_area"),
                            F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
                .select("e.kind", "e.m", "_ratio", "_area"))
    grouped = exploded.groupBy("kind", "m").agg(
        F.count(F.lit(1)).alias("n"), C.mean2("_ratio").alias("price"), C.mean2("_area").alias("area"))
    start = grouped.where(F.col("kind") == "start").select(
        F.col("m").alias("month_start"), F.col("n").alias("start_count"),
        F.col("price").alias("avg_start_meter_price"), F.col("area").alias("avg_start_total_area"))
    end = grouped.where(F.col("kind") == "end").select(
        F.col("m").alias("month_end"), F.col("n").alias("end_count"),
        F.col("price").alias("avg_end_meter_price"), F.col("area").alias("avg_end_total_area"))
    return season_join(start, end)


def season_join(start: DataFrame, end: DataFrame) -> DataFrame:
    """Full join of the two monthly profiles and the two rankings."""
    joined = start.join(end, start["month_start"] == end["month_end"], "full")
    everything = Window.partitionBy(F.lit(0))
    return (joined.select(
        F.col("month_start").cast("int").alias("month"),
        "start_count", "avg_start_meter_price", "avg_start_total_area",
        F.rank().over(everything.orderBy(F.col("start_count").desc_nulls_first())).cast("long").alias("start_rank"),
        "end_count", "avg_end_meter_price", "avg_end_total_area",
        F.rank().over(everything.orderBy(F.col("end_count").desc_nulls_first())).cast("long").alias("end_rank"))
        .orderBy(F.col("month").asc_nulls_last(), F.col("end_rank")))


def locality_rows(tables: ListingTables, kept: DataFrame | None = None,
                  exclude_name: str | None = METRO_NAME) -> DataFrame:
    """Clean listings with place name and type; ``exclude_name`` drops one place."""
    places = tables.city
    if exclude_name is not None:
        places = places.where(F.col("city") != F.lit(exclude_name))
    else:
        places = places.where(F.col("city").isNotNull())
    flats = kept_flats(tables, kept).select("id", "type_id", "city_id", "total_area",
                                            "rooms", "balcony", "floor")
    flats = lookup_join(flats, places, "city_id")
    flats = lookup_join(flats, tables.settlement_type, "type_id")
    ads = tables.advertisement.select("id", "days_exposition", "last_price")
    return flats.join(ads, "id")


def place_profile(rows: DataFrame) -> DataFrame:
    """The locality metrics per exact place name, unordered."""
    measured = rows.select(
        "city", "type", "rooms", "balcony", "floor", F.round(C.unit_price(), 2).alias("_price"), C.as_measure("total_area").alias("_area"),
        C.as_measure("days_exposition").alias("_days"), C.as_measure("rooms").alias("_rooms"), C.as_measure("balcony").alias("_balcony"))
    cells = count_cells(measured, ["city"], ["type", *[m.column for m in MEDIANS]], ["_price", "_area", "_days", "_rooms", "_balcony"])
    mean = lambda column: C.round2(mean_of(cells, column))
    profile = profile_cells(cells, ["city"], list(MEDIANS), {
        "union_type": F.when(F.count("type") > 0, F.array_join(F.array_sort(F.collect_set("type")), ", ")),
        "total_flats": F.sum("n"), "_sold": F.sum("_days_count"), "avg_sq_meter_price": mean("_price"), "avg_total_area": mean("_area"),
        "avg_days_exposition": mean("_days"), "avg_rooms": mean("_rooms"), "avg_balcony": mean("_balcony")})
    return profile.select("city", "union_type", "total_flats",
                          C.percent2("_sold", "total_flats").alias("sales_share"),
                          "avg_sq_meter_price", "avg_total_area", "avg_days_exposition",
                          "avg_rooms", "avg_balcony", "rooms_median", "balcony_median", "floor_median")


def locality_report(tables: ListingTables, kept: DataFrame | None = None,
                    metro_name: str = METRO_NAME, k: int = TOP_PLACES) -> DataFrame:
    """The ``k`` places outside the main city with the most clean listings.

    Places are grouped by exact name, so codes sharing a name merge. Ties on
    the count go to the name that sorts first.
    """
    profile = place_profile(locality_rows(tables, kept, metro_name))
    return profile.orderBy(F.col("total_flats").desc(), F.col("city").asc()).limit(k)


def locality_report_full(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """The locality metrics for every named place, the main city included."""
    profile = place_profile(locality_rows(tables, kept, None))
    return profile.orderBy(F.col("total_flats").desc(), F.col("city").asc())


def listing_view(tables: ListingTables) -> DataFrame:
    """One wide row per flat that has an ad, with type and place names.

    Untrimmed. Lookups are left joins on unique codes, so they neither add
    nor remove rows; an unknown or null code gives a null name.
    """
    flats = tables.flats.select("id", "city_id", "type_id", "total_area", "rooms", "balcony",
                                "ceiling_height", "floor", "floors_total")
    rows = flats.join(tables.advertisement, "id")
    rows = lookup_join(rows, tables.settlement_type, "type_id", "left")
    rows = lookup_join(rows, tables.city, "city_id", "left")
    return rows.select("id", "city_id", "city", "type_id", "type", "total_area", "rooms", "balcony",
                       "ceiling_height", "floor", "floors_total", "first_day_exposition",
                       "days_exposition", "last_price")

"""Data-quality checks of the listing tables.

Rules are evaluated as boolean columns over one pass of each table, so the
per-rule counts and the quarantine list come from the same flags. Lookups
are small and joined with a size-checked broadcast; checks against the
other large table (flats without an ad, ads without a flat) are shuffle
joins on the listing id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.lookups import lookup_join
from flatscope.sources.tables import ListingTables

FLATS_RULES = ("flats_duplicate_id", "flats_unknown_city", "flats_unknown_type", "flats_bad_area",
               "flats_floor_above_total", "flats_without_ad")
AD_RULES = ("ad_without_flat", "ad_missing_date", "ad_bad_price")


def _marker(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(name, F.lit(True))


def flats_rule_flags(tables: ListingTables) -> DataFrame:
    """Every flats row with its id and one boolean column per flats rule."""
    flats = tables.flats.select("id", "city_id", "type_id", "total_area", "floor", "floors_total")
    id_counts = tables.flats.groupBy("id").agg(F.count(F.lit(1)).alias("_copies"))
    rows = (flats.join(id_counts, "id", "left")
            .join(_marker(tables.advertisement, "id", "_has_ad"), "id", "left"))
    rows = lookup_join(rows, _marker(tables.city, "city_id", "_known_city"), "city_id", "left")
    rows = lookup_join(rows, _marker(tables.settlement_type, "type_id", "_known_type"), "type_id", "left")
    rules: dict[str, Column] = {
        "flats_duplicate_id": F.coalesce(F.col("_copies") > 1, F.lit(False)),
        "flats_unknown_city": F.col("_known_city").isNull(),
        "flats_unknown_type": F.col("_known_type").isNull(),
        "flats_bad_area": F.col("total_area").isNull() | (F.col("total_area") <= 0),
        "flats_floor_above_total": F.coalesce(F.col("floor") > F.col("floors_total"), F.lit(False)),
        "flats_without_ad": F.col("_has_ad").isNull(),
    }
    return rows.select("id", *[rules[r].alias(r) for r in FLATS_RULES])


def ad_rule_flags(tables: ListingTables) -> DataFrame:
    """Every advertisement row with its id and one boolean column per ad rule."""
    ads = tables.advertisement.select("id", "first_day_exposition", "last_price")
    rows = ads.join(_marker(tables.flats, "id", "_has_flat"), "id", "left")
    rules = {
        "ad_without_flat": F.col("_has_flat").isNull(),
        "ad_missing_date": F.col("first_day_exposition").isNull(),
        "ad_bad_price": F.col("last_price").isNull() | (F.col("last_price") <= 0),
    }
    return rows.select("id", *[rules[r].alias(r) for r in AD_RULES])


def _rule_counts(flags: DataFrame, rules, table: str) -> DataFrame:
    sums = flags.agg(*[F.count(F.when(F.col(r), F.lit(1))).alias(r) for r in rules])
    entries = F.array(*[F.struct(F.lit(r).alias("check"), F.lit(table).alias("table_name"),
                                 F.col(r).cast("long").alias("bad_rows")) for r in rules])
    return sums.select(F.inline(entries))


def validate_listing_tables(tables: ListingTables) -> DataFrame:
    """Offending row counts for all nine key and reference rules."""
    return (_rule_counts(flats_rule_flags(tables), FLATS_RULES, "flats")
            .unionByName(_rule_counts(ad_rule_flags(tables), AD_RULES, "advertisement")))


def quarantine_listings(tables: ListingTables) -> DataFrame:
    """One row per distinct flats id and broken rule."""
    flags = flats_rule_flags(tables)
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in FLATS_RULES]),
                      lambda x: x.isNotNull())
    return (flags.select("id", F.explode(broken).alias("check"))
            .distinct())


def orphan_keys(tables: ListingTables) -> DataFrame:
    """Codes used by flats that their lookup table lacks, with the rows using them."""
    def orphans(key: str, lookup: DataFrame, kind: str) -> DataFrame:
        used = tables.flats.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("listings"))
        known = lookup.select(key).distinct()
        return (used.join(known, key, "left_anti")
                .select(F.lit(kind).alias("kind"), F.col(key).alias("code"), "listings"))
    return (orphans("city_id", tables.city, "city")
            .unionByName(orphans("type_id", tables.settlement_type, "type")))


def place_name_conflicts(tables: ListingTables) -> DataFrame:
    """Place names held by two or more codes, with the flats rows using those codes."""
    names = (tables.city.where(F.col("city").isNotNull())
             .groupBy("city").agg(F.array_sort(F.collect_set("city_id")).alias("city_ids"))
             .where(F.size("city_ids") >= 2))
    codes = names.select("city", F.explode("city_ids").alias("city_id"))
    used = lookup_join(tables.flats.select("city_id"), codes, "city_id").groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"))
    return (names.join(used, "city", "left")
            .select("city", "city_ids", F.coalesce("listings", F.lit(0)).alias("listings")))


_NUMERIC = ("int", "bigint", "double", "smallint", "tinyint", "float")


def column_profile(tables: ListingTables) -> DataFrame:
    """Counts, nulls, distinct values, range and mean of every numeric column.

    Each table is unpivoted to (column, value) pairs once, nulls included.
    One grouping on (column, value), with map-side partial counts, yields
    every statistic, so no per-column distinct aggregate and no re-scan runs.
    """
    parts = []
    for name, df in (("flats", tables.flats), ("advertisement", tables.advertisement)):
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() in _NUMERIC]
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                            for c in cols])
        long = df.select(F.inline(entries))
        per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        value = F.col("v").isNotNull()
        stats = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(~value, F.col("n"))).alias("nulls"),
            F.count("v").alias("distinct_values"),
            F.min("v").alias("min_value"), F.max("v").alias("max_value"),
            (F.sum(F.col("v") * F.col("n")) / F.sum(F.when(value, F.col("n")))).alias("mean_value"))
        listed = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        part = (listed.join(stats, "column_name", "left")
                .select(F.lit(name).alias("table_name"), "column_name",
                        F.coalesce("rows", F.lit(0)).alias("rows"),
                        F.coalesce("nulls", F.lit(0)).alias("nulls"),
                        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                        "min_value", "max_value", "mean_value"))
        parts.append(part)
    return parts[0].unionByName(parts[1])


REPOST_KEYS = ("city_id", "type_id", "total_area", "rooms", "floor", "floors_total", "last_price")


def repost_candidates(tables: ListingTables) -> DataFrame:
    """Groups of two or more advertised flats with identical attributes and price."""
    rows = tables.flats.join(tables.advertisement, "id")
    complete = rows
    for k in REPOST_KEYS:
        complete = complete.where(F.col(k).isNotNull())
    groups = complete.groupBy(*REPOST_KEYS).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.min("first_day_exposition").alias("first_published"))
    return groups.where(F.col("group_size") >= 2).select("first_id", "group_size", "ids", "first_published")

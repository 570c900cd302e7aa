"""Declared schemas of the listing tables and the ad change feed.

A listing is one ``flats`` row (the dwelling) plus one ``advertisement`` row
(its ad), sharing the listing ``id``. ``settlement_type`` and ``city`` are
lookups keyed by code. ``ad_snapshots`` is a change feed: each message is the
full state of one ad at ``snapshot_at``.
"""

from pyspark.sql import types as T

FLATS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("city_id", T.StringType()),
    T.StructField("type_id", T.StringType()),
    T.StructField("total_area", T.DoubleType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("ceiling_height", T.DoubleType()),
    T.StructField("floors_total", T.IntegerType()),
    T.StructField("living_area", T.DoubleType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("is_apartment", T.BooleanType()),
    T.StructField("open_plan", T.BooleanType()),
    T.StructField("kitchen_area", T.DoubleType()),
    T.StructField("balcony", T.DoubleType()),
    T.StructField("airports_nearest", T.DoubleType()),
    T.StructField("parks_around3000", T.DoubleType()),
    T.StructField("ponds_around3000", T.DoubleType()),
])

ADVERTISEMENT = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("first_day_exposition", T.DateType()),
    T.StructField("days_exposition", T.DoubleType()),
    T.StructField("last_price", T.DoubleType()),
])

SETTLEMENT_TYPE = T.StructType([
    T.StructField("type_id", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
])

CITY = T.StructType([
    T.StructField("city_id", T.StringType(), False),
    T.StructField("city", T.StringType()),
])

AD_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType(), False),
    T.StructField("id", T.LongType()),
    T.StructField("first_day_exposition", T.DateType()),
    T.StructField("days_exposition", T.DoubleType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType(), False),
])

SCHEMAS = {
    "flats": FLATS,
    "advertisement": ADVERTISEMENT,
    "settlement_type": SETTLEMENT_TYPE,
    "city": CITY,
    "ad_snapshots": AD_SNAPSHOTS,
}

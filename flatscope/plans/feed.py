"""Batch jobs over the ad change feed: validation, upsert, history and lateness.

A feed message is valid when it names a known listing, has a snapshot
instant, a positive price, a non-negative or missing duration, and a
publication day that is not after the snapshot's UTC date. Repeated copies
of a message share its ``snapshot_id`` and are identical, so deduplication
keeps one row per ``snapshot_id``.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions import columns as C
from flatscope.operators.feed_merge import (
    VALUE_COLUMNS, extracted_at, latest_messages, merge_feed)
from flatscope.operators.lookups import lookup_join
from flatscope.operators.quantiles import BRACKET, Percentile, exact_percentiles
from flatscope.sources.tables import ListingTables

FEED_COLUMNS = ("snapshot_id", "id", "first_day_exposition", "days_exposition", "last_price",
                "snapshot_at", "received_at")

# Validation rules in the order they are checked; a message is quarantined
# under the first rule it breaks.
RULE_ORDER = ("missing_id", "unknown_id", "missing_snapshot_at", "bad_price", "negative_duration",
              "bad_publication")


def known_listing_ids(tables: ListingTables) -> DataFrame:
    """Distinct listing ids of flats and advertisement, with a marker column."""
    return (tables.flats.select("id").unionByName(tables.advertisement.select("id"))
            .distinct().withColumn("_known", F.lit(True)))


def rejection_reason(known: Column) -> Column:
    """The first broken rule of a feed row, or null when the row is valid.

    ``known`` is true when the row's id is a known listing id.
    """
    first_day = F.col("first_day_exposition")
    return (F.when(F.col("id").isNull(), F.lit("missing_id"))
            .when(known.isNull() | ~known, F.lit("unknown_id"))
            .when(F.col("snapshot_at").isNull(), F.lit("missing_snapshot_at"))
            .when(F.col("last_price").isNull() | (F.col("last_price") <= 0), F.lit("bad_price"))
            .when(F.col("days_exposition") < 0, F.lit("negative_duration"))
            .when(first_day.isNull() | (first_day > C.utc_date("snapshot_at")), F.lit("bad_publication")))


def checked_feed(feed: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Feed rows, one per snapshot_id, each with its ``reason`` (null when valid)."""
    unique = feed.dropDuplicates(["snapshot_id"])
    joined = unique.join(known_ids, "id", "left")
    return joined.select(*FEED_COLUMNS, rejection_reason(F.col("_known")).alias("reason"))


def ingest(feed: DataFrame, tables: ListingTables) -> DataFrame:
    """Valid feed messages, one per snapshot_id, columns unchanged."""
    return (checked_feed(feed, known_listing_ids(tables))
            .where(F.col("reason").isNull()).select(*FEED_COLUMNS))


def quarantine(feed: DataFrame, tables: ListingTables) -> DataFrame:
    """Invalid feed messages, one per snapshot_id, with the first rule broken."""
    return (checked_feed(feed, known_listing_ids(tables))
            .where(F.col("reason").isNotNull()).select("snapshot_id", "reason"))


def merged_advertisement(feed: DataFrame, tables: ListingTables,
                         messages: DataFrame | None = None) -> DataFrame:
    """The advertisement table with every listing at its latest valid state."""
    valid = messages if messages is not None else ingest(feed, tables)
    return merge_feed(tables.advertisement, valid)


# A listing's history is numbered in one task while it has at most this many
# versions; longer histories are cut into time bands first.
HISTORY_ROWS_PER_BAND = 2_000_000


def ad_history(feed: DataFrame, tables: ListingTables, messages: DataFrame | None = None,
               rows_per_band: int = HISTORY_ROWS_PER_BAND) -> DataFrame:
    """Every version of every ad: the extracted row first, then valid messages in order.

    Versions are ordered by (source, start, arrival, message id), the
    extracted row being source 0. ``valid_to`` is the next version's start.
    One small aggregate finds the longest history; when it exceeds
    ``rows_per_band`` versions, histories are cut into time bands at
    approximate quantiles of their start, each band is numbered on its own,
    and a per-band summary supplies the offsets and the start of the next
    band, so a listing with a flood of messages is spread over many tasks.
    """
    valid = messages if messages is not None else ingest(feed, tables)
    base = tables.advertisement.select(
        "id", F.lit(0).alias("_src"), extracted_at().alias("valid_from"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("long").alias("snapshot_id"), *VALUE_COLUMNS)
    msgs = valid.select("id", F.lit(1).alias("_src"), F.col("snapshot_at").alias("valid_from"),
                        "received_at", "snapshot_id", *VALUE_COLUMNS)
    versions = base.unionByName(msgs)
    order = ["_src", "valid_from", "received_at", "snapshot_id"]
    largest = versions.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    if largest <= rows_per_band:
        by_id = Window.partitionBy("id").orderBy(*order)
        numbered = (versions
                    .withColumn("version", (F.row_number().over(by_id) - 1).cast("int"))
                    .withColumn("valid_to", F.lead("valid_from").over(by_id)))
    else:
        numbered = _banded_history(versions, order, math.ceil(largest / rows_per_band))
    return numbered.select("id", "version", "valid_from", "valid_to", *VALUE_COLUMNS,
                           F.col("valid_to").isNull().alias("is_current"))


def _banded_history(versions: DataFrame, order: list[str], bands: int) -> DataFrame:
    """Version numbers and ends computed per (listing, time band), then stitched."""
    start = F.unix_micros("valid_from")
    probs = [i / bands for i in range(1, bands)]
    splits = (versions.where(F.col("_src") == 1).groupBy("id")
              .agg(F.percentile_approx(start, probs, 10000).alias("_splits")))
    # The extracted row is band -1; a message falls in the band counting the
    # splits below its start, so equal starts always share a band.
    band = F.when(F.col("_src") == 0, F.lit(-1)).otherwise(
        F.coalesce(F.size(F.filter("_splits", lambda x: x < F.unix_micros("valid_from"))), F.lit(0)))
    tagged = versions.join(splits, "id", "left").withColumn("_band", band).drop("_splits")
    in_band = Window.partitionBy("id", "_band").orderBy(*order)
    local = (tagged.withColumn("_local", F.row_number().over(in_band))
             .withColumn("_next", F.lead("valid_from").over(in_band)))
    summary = tagged.groupBy("id", "_band").agg(
        F.count(F.lit(1)).alias("_size"), F.min("valid_from").alias("_first"))
    by_band = Window.partitionBy("id").orderBy("_band")
    summary = summary.select(
        "id", "_band",
        F.coalesce(F.sum("_size").over(by_band.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead("_first").over(by_band).alias("_next_band_first"))
    return (local.join(summary, ["id", "_band"])
            .withColumn("version", (F.col("_offset") + F.col("_local") - 1).cast("int"))
            .withColumn("valid_to", F.coalesce("_next", "_next_band_first")))


def states_at(tables: ListingTables, messages: DataFrame, instants: dict[str, datetime | str]) -> DataFrame:
    """Each listing's ad state at several UTC instants, from one pass over the feed.

    One struct of ad values per name in ``instants``: the last version that
    started on or before that instant, or null if there is none. It is found as a grouped
    ``max`` over (source, start, arrival, message id), so no per-listing sort is needed.
    """
    version = lambda source, start, arrival, message: F.struct(
        F.lit(source).alias("src"), start.alias("t"), arrival.cast("timestamp").alias("r"), message.cast("long").alias("s"),
        *VALUE_COLUMNS).alias("v")
    base = tables.advertisement.select("id", version(0, extracted_at(), F.lit(None), F.lit(None)))
    later = messages.select("id", version(1, F.col("snapshot_at"), F.col("received_at"), F.col("snapshot_id")))
    as_text = lambda t: t.astimezone(timezone.utc).replace(tzinfo=None).isoformat() if isinstance(t, datetime) else t
    last = base.unionByName(later).groupBy("id").agg(*[
        F.max(F.when(F.col("v.t") <= C.utc_instant(as_text(t)), F.col("v"))).alias(name) for name, t in instants.items()])
    return last.select("id", *[F.when(F.col(name).isNotNull(), F.struct(*[F.col(f"{name}.{c}") for c in VALUE_COLUMNS])).alias(name)
                               for name in instants])


def price_as_of(feed: DataFrame, tables: ListingTables, as_of: datetime | str = "2019-07-01T00:00:00",
                messages: DataFrame | None = None) -> DataFrame:
    """Each listing's ad state at the UTC instant ``as_of``; listings without one are absent."""
    valid = messages if messages is not None else ingest(feed, tables)
    return (states_at(tables, valid, {"state": as_of}).where("state IS NOT NULL")
            .select("id", "state.*", F.col("state.days_exposition").isNull().alias("is_open")))


def feed_lateness(feed: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Messages, late messages and the largest lag per UTC arrival day."""
    unique = feed.dropDuplicates(["snapshot_id"])
    lag_us = F.unix_micros("received_at") - F.unix_micros("snapshot_at")
    lag_s = F.floor(lag_us / F.lit(1_000_000)).cast("long")
    return unique.groupBy(C.utc_date("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(lag_us > late_after_seconds * 1_000_000, F.lit(1))).alias("late_messages"),
        F.max(lag_s).alias("max_lag_seconds"))


def approx_listings_touched_by_day(feed: DataFrame, tables: ListingTables,
                                   relative_sd: float = 0.005,
                                   messages: DataFrame | None = None) -> DataFrame:
    """Distinct listings changed per UTC day of snapshot_at, from HyperLogLog sketches.

    Sketches merge across tasks, so a busy day costs a fixed few kilobytes
    of state however many listings it touches. The estimate is capped by the
    exact message count and is at least 1.
    """
    valid = messages if messages is not None else ingest(feed, tables)
    out = valid.groupBy(C.utc_date("snapshot_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("id", relative_sd).alias("_est"))
    return out.select("day", "messages",
                      F.greatest(F.least("_est", "messages"), F.lit(1)).cast("long").alias("listings_estimate"))


def price_cut_summary(feed: DataFrame, tables: ListingTables,
                      messages: DataFrame | None = None) -> DataFrame:
    """Asking-price changes reported by the feed, per place name.

    Compares the extracted price with the price of the winning message of
    each listing. The change is computed in exact decimals and its exact
    lower median is rounded to two decimals.
    """
    valid = messages if messages is not None else ingest(feed, tables)
    winners = latest_messages(valid).select("id", F.col("last_price").alias("new_price"))
    old = (tables.advertisement.where(F.col("last_price").isNotNull() & (F.col("last_price") > 0))
           .select("id", F.col("last_price").alias("old_price")))
    rows = old.join(winners, "id")
    rows = rows.join(tables.flats.select("id", "city_id"), "id")
    rows = lookup_join(rows, tables.city.where(F.col("city").isNotNull()), "city_id")
    new = F.col("new_price").cast(C.PRICE_DECIMAL)
    prev = F.col("old_price").cast(C.PRICE_DECIMAL)
    rows = rows.withColumn("change_pct", (new - prev) * 100 / prev)
    counts = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("new_price") < F.col("old_price"), F.lit(1))).alias("cut"),
        F.count(F.when(F.col("new_price") > F.col("old_price"), F.lit(1))).alias("raised"))
    med = exact_percentiles(rows, ["city"], [Percentile("_median", "change_pct", "0.5", BRACKET)])
    return (counts.join(med, "city", "left")
            .select("city", "listings", "cut", "raised", C.round2("_median").alias("median_change_pct")))

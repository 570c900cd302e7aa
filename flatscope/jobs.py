"""Runnable jobs: each takes a session and the folder that holds the tables.

A tables folder holds one Parquet table per name (``flats.parquet``,
``advertisement.parquet``, ``settlement_type.parquet``, ``city.parquet``,
``ad_snapshots.parquet``). Every job loads what it needs under the declared
schemas. Most return a lazy DataFrame. Jobs whose result is a table that
other people read (the reports, checks, quarantines, the merged feed) write
it below the shared folder the session names in ``spark.checkpoint.dir`` and
return the table as read back, so the answer does not depend on recomputing
the lineage and a lost executor cannot change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.operators import trimming
from flatscope.plans import feed, feed_effects, forecast, market, matching, models, names, quality, repair, reports
from flatscope.plans import price_drivers as drivers
from flatscope.session import fresh_dir, lasting_dir
from flatscope.sources.sinks import publish, write_ordered_report, write_table
from flatscope.sources.sinks import publish_reports as publish_report_tables
from flatscope.sources.tables import ListingTables, load_feed, load_listing_tables


# ------------------------------------------------------------------ helpers

def _written(spark: SparkSession, df: DataFrame, name: str, order: list | None = None) -> DataFrame:
    """Write ``df`` to a new folder for this run and return it read back."""
    path = fresh_dir(spark, name)
    if order:
        write_ordered_report(df, path, order)
        return spark.read.parquet(path).orderBy(*order)
    write_table(df, path)
    return spark.read.parquet(path)


def _trimmed(spark: SparkSession, tables: ListingTables, with_ads: bool = False) -> DataFrame:
    """Trim once, write the clean flats (and their ads if asked), and return the clean flats."""
    kept = trimming.trim(tables.flats)
    path = fresh_dir(spark, "clean")
    write_table(kept, f"{path}/flats")
    if with_ads:
        write_table(trimming.keep_ids(tables.advertisement, kept), f"{path}/advertisement")
    return spark.read.parquet(f"{path}/flats")


# --------------------------------------------------------- cleaning, reports

def outlier_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five percentile bounds over all flats."""
    return trimming.outlier_bounds(load_listing_tables(spark, tables_dir).flats)


def trim_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flats inside every percentile bound, written with their ads as clean tables."""
    kept = _trimmed(spark, load_listing_tables(spark, tables_dir), with_ads=True)
    return kept


def segment_order() -> list:
    """Report order of the segment report: main city first, buckets by length."""
    return [F.when(F.col("region") == "metro", 0).otherwise(1),
            F.when(F.col("activity_category") == "up_to_month", 1)
            .when(F.col("activity_category") == "up_to_quarter", 2)
            .when(F.col("activity_category") == "up_to_half_year", 3)
            .when(F.col("activity_category") == "over_half_year", 4)]


def season_order() -> list:
    """Report order of the seasonality report: by month, a removal-only month last."""
    return [F.col("month").asc_nulls_last(), F.col("end_rank")]


def locality_order() -> list:
    """Report order of the locality report: busiest place first, then by name."""
    return [F.col("total_flats").desc(), F.col("city").asc()]


def segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed urban listings by region and time-on-market bucket, written in report order."""
    df = reports.segment_report(load_listing_tables(spark, tables_dir))
    return _written(spark, df, "segment_report", segment_order())


def publication_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publication_profile(load_listing_tables(spark, tables_dir))


def removal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.removal_profile(load_listing_tables(spark, tables_dir))


def seasonality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly publications beside removals, ranked, written in report order."""
    df = reports.seasonality_report(load_listing_tables(spark, tables_dir))
    return _written(spark, df, "seasonality_report", season_order())


def locality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen busiest places outside the main city, written in report order."""
    df = reports.locality_report(load_listing_tables(spark, tables_dir))
    return _written(spark, df, "locality_report", locality_order())


def locality_report_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.locality_report_full(load_listing_tables(spark, tables_dir))


def listing_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_view(load_listing_tables(spark, tables_dir))


def publish_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Trim once, publish the three market reports, and return their written row counts.

    Reports go to ``output_dir`` (default: the lasting ``reports`` folder of
    these tables), one folder per report. Every run publishes a new version, which
    :func:`flatscope.sources.sinks.read_published` returns from then on.
    """
    tables = load_listing_tables(spark, tables_dir)
    kept = trimming.trim(tables.flats)  # the bounds are computed here, once for all reports
    target = output_dir or lasting_dir(spark, tables_dir, "reports")
    return publish_report_tables(spark, target, {
        "segment_report": (reports.segment_report(tables, kept), segment_order()),
        "seasonality_report": (reports.seasonality_report(tables, kept), season_order()),
        "locality_report": (reports.locality_report(tables, kept), locality_order()),
    })


def refresh_reports_after_feed(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Apply the valid feed to the ads, then rebuild the bounds and publish all reports.

    The merged advertisement table is written first, so the reports read a
    stable table rather than re-running the merge three times. Returns the
    row counts of the published reports and of the merged table.
    """
    tables = load_listing_tables(spark, tables_dir)
    raw = load_feed(spark, tables_dir)
    merged = publish(spark, feed.merged_advertisement(raw, tables), lasting_dir(spark, tables_dir, "advertisement_after_feed"))
    updated = tables.replace(advertisement=merged.drop("updated_at"))
    kept = trimming.trim(updated.flats)
    target = output_dir or lasting_dir(spark, tables_dir, "reports_after_feed")
    counts = publish_report_tables(spark, target, {
        "segment_report": (reports.segment_report(updated, kept), segment_order()),
        "seasonality_report": (reports.seasonality_report(updated, kept), season_order()),
        "locality_report": (reports.locality_report(updated, kept), locality_order()),
    })
    merged_rows = merged.agg(
        F.lit("merged_advertisement").alias("report"), F.count(F.lit(1)).alias("row_count"))
    return counts.unionByName(merged_rows)


# ---------------------------------------------------------------- quality

def validate_listing_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = quality.validate_listing_tables(load_listing_tables(spark, tables_dir))
    return _written(spark, df, "validate_listing_tables")


def quarantine_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = quality.quarantine_listings(load_listing_tables(spark, tables_dir))
    return _written(spark, df, "quarantine_listings")


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_keys(load_listing_tables(spark, tables_dir))


def place_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.place_name_conflicts(load_listing_tables(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(load_listing_tables(spark, tables_dir))


def unify_lookup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flat with one clean place name and type name, written as a table."""
    return _written(spark, names.unify_lookup_names(load_listing_tables(spark, tables_dir)), "unified_names")


def repost_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repost_candidates(load_listing_tables(spark, tables_dir))


def near_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.near_duplicate_listings(load_listing_tables(spark, tables_dir))


def relisting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.relisting_gaps(load_listing_tables(spark, tables_dir))


def dwelling_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flat across its repeated ads, written as a table."""
    return _written(spark, matching.dwelling_register(load_listing_tables(spark, tables_dir)), "dwelling_register")


def repair_flats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flats with mistyped heights corrected and gaps filled, written as a table."""
    return _written(spark, repair.repair_flats(load_listing_tables(spark, tables_dir).flats), "repaired_flats")


def rival_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many comparable, and how many cheaper, ads each listing met on its first day."""
    return matching.rival_listings(load_listing_tables(spark, tables_dir))


def similar_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.similar_listings(load_listing_tables(spark, tables_dir))


# ------------------------------------------------------------------- feed

def _valid_messages(spark: SparkSession, tables_dir: str) -> tuple[ListingTables, DataFrame, DataFrame]:
    """Validate the feed once, write valid messages and the quarantine, read both back."""
    tables = load_listing_tables(spark, tables_dir)
    checked = feed.checked_feed(load_feed(spark, tables_dir), feed.known_listing_ids(tables))
    path = fresh_dir(spark, "feed")
    write_table(checked, path)
    stored = spark.read.parquet(path)
    valid = stored.where(F.col("reason").isNull()).select(*feed.FEED_COLUMNS)
    rejected = stored.where(F.col("reason").isNotNull()).select("snapshot_id", "reason")
    return tables, valid, rejected


def ingest_ad_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, deduplicated feed messages; invalid ones lie in the same table, with a reason."""
    return _valid_messages(spark, tables_dir)[1]


def quarantine_ad_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid feed messages and the first rule that each one breaks."""
    tables = load_listing_tables(spark, tables_dir)
    checked = feed.checked_feed(load_feed(spark, tables_dir), feed.known_listing_ids(tables))
    return _written(spark, checked.where("reason IS NOT NULL").select("snapshot_id", "reason"), "quarantine_ad_snapshots")


def merge_ad_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The advertisement table after upserting the latest valid state of every listing."""
    tables, valid, _ = _valid_messages(spark, tables_dir)
    return publish(spark, feed.merged_advertisement(None, tables, valid), lasting_dir(spark, tables_dir, "advertisement"))


def ad_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, valid, _ = _valid_messages(spark, tables_dir)
    return _written(spark, feed.ad_history(None, tables, valid), "ad_history")


def price_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_listing_tables(spark, tables_dir)
    return feed.price_as_of(load_feed(spark, tables_dir), tables)


def feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_lateness(load_feed(spark, tables_dir))


def approx_listings_touched_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_listing_tables(spark, tables_dir)
    return feed.approx_listings_touched_by_day(load_feed(spark, tables_dir), tables)


def price_cut_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_listing_tables(spark, tables_dir)
    return feed.price_cut_summary(load_feed(spark, tables_dir), tables)


def price_cut_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether open listings left the market sooner after a price cut, by region and depth of the cut."""
    tables, valid, _ = _valid_messages(spark, tables_dir)
    return feed_effects.price_cut_effect(tables, valid)


def segment_transitions_after_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the feed moves clean urban listings between the segment report's buckets."""
    tables, valid, _ = _valid_messages(spark, tables_dir)
    return feed_effects.segment_transitions(tables, valid)


# ---------------------------------------------------------------- market

def _market(name: str):
    """A job that loads the listing tables and runs ``market.<name>`` on them."""
    fn = getattr(market, name)

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(load_listing_tables(spark, tables_dir))
    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = fn.__doc__
    return job


listing_labels = _market("listing_labels")
medians_by_place = _market("medians_by_place")
area_percentiles_by_place = _market("area_percentiles_by_place")
listings_per_place = _market("listings_per_place")
sales_share_by_type = _market("sales_share_by_type")
unit_price_variants = _market("unit_price_variants")
types_per_place = _market("types_per_place")
top_places = _market("top_places")
rooms_mix_by_region = _market("rooms_mix_by_region")
trim_impact = _market("trim_impact")
segment_report_by_year = _market("segment_report_by_year")
seasonality_by_year_month = _market("seasonality_by_year_month")
active_listings_by_month = _market("active_listings_by_month")
unit_price_by_place_month = _market("unit_price_by_place_month")
median_unit_price_by_place = _market("median_unit_price_by_place")
days_on_market_percentiles = _market("days_on_market_percentiles")
sell_through_by_cohort = _market("sell_through_by_cohort")
survival_by_region = _market("survival_by_region")
floor_position_premium = _market("floor_position_premium")
area_band_unit_price = _market("area_band_unit_price")
segment_cube = _market("segment_cube")
rooms_by_bucket_pivot = _market("rooms_by_bucket_pivot")
price_histogram = _market("price_histogram")
stale_open_listings = _market("stale_open_listings")
yoy_unit_price = _market("yoy_unit_price")
rolling_unit_price = _market("rolling_unit_price")
price_rank_in_place = _market("price_rank_in_place")
top_listings_per_place = _market("top_listings_per_place")
fair_price_ratio_rows = _market("fair_price_ratio")
underpriced_listings = _market("underpriced_listings")
monthly_flow_by_place = _market("monthly_flow_by_place")
approx_outlier_bounds = _market("approx_outlier_bounds")
approx_unit_price_quantiles_by_place = _market("approx_unit_price_quantiles_by_place")
approx_days_on_market_median = _market("approx_days_on_market_median")
segment_report_as_of = _market("segment_report_as_of")
promising_segments = _market("promising_segments")


def fair_price_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's unit price against its place and room-count median."""
    return fair_price_ratio_rows(spark, tables_dir).drop("days_exposition")


def iterative_trim(spark: SparkSession, tables_dir: str, rounds: int = 3) -> DataFrame:
    """Repeat the trimming on the survivors; one row per round with kept rows and bounds.

    Each round's survivors are written to the shared folder and read back,
    so the lineage of round ``r`` is one scan, not ``r`` nested trims.
    """
    current = load_listing_tables(spark, tables_dir).flats
    base = fresh_dir(spark, "iterative_trim")
    summaries = []
    for r in range(1, rounds + 1):
        bounds = trimming.outlier_bounds(current)
        bpath = f"{base}/bounds_{r}"
        write_table(bounds, bpath)
        stored_bounds = spark.read.parquet(bpath)
        kept = trimming.trim(current, stored_bounds)
        path = f"{base}/round_{r}"
        write_table(kept, path)
        current = spark.read.parquet(path)
        summaries.append(current.agg(F.count(F.lit(1)).alias("kept"))
                         .join(stored_bounds, how="left")
                         .select(F.lit(r).alias("round"), "kept", *trimming.BOUND_COLUMNS))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# ---------------------------------------------------------------- models

def forecast_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected publications per place and coming month, written as a table."""
    return _written(spark, forecast.forecast_publications(load_listing_tables(spark, tables_dir)), "publication_forecast")


def price_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect of each flat attribute on the price per square metre, at equal place and year."""
    return drivers.price_drivers(load_listing_tables(spark, tables_dir))


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the asking-price model on older listings, save it, and predict newer ones."""
    tables = load_listing_tables(spark, tables_dir)
    base = fresh_dir(spark, "price_model")
    predictions = models.price_model(tables, model_path=f"{base}/model")
    write_table(predictions, f"{base}/predictions")
    return spark.read.parquet(f"{base}/predictions")


def days_on_market_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_listing_tables(spark, tables_dir)
    base = fresh_dir(spark, "days_on_market_model")
    predictions = models.days_on_market_model(tables, model_path=f"{base}/model")
    write_table(predictions, f"{base}/predictions")
    return spark.read.parquet(f"{base}/predictions")


def price_index_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_index_by_month(load_listing_tables(spark, tables_dir))


def place_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.place_clusters(load_listing_tables(spark, tables_dir))

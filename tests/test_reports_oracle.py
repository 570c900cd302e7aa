"""Reports against DuckDB SQL over the same tables."""

import re

import pytest

from flatscope import jobs
from flatscope.operators.trimming import trim
from flatscope.plans import reports
from flatscope.sources.tables import load_listing_tables
from tests.conftest import tables_dir

ORDERED = {"segment_report", "seasonality_report", "locality_report", "locality_report_full"}

CASES = ["outlier_bounds", "trim_outliers", "segment_report", "publication_profile",
         "removal_profile", "seasonality_report", "locality_report", "ingest_ad_snapshots",
         "quarantine_ad_snapshots", "merge_ad_snapshots", "listings_per_place", "top_places",
         "types_per_place", "orphan_keys", "medians_by_place", "place_name_conflicts",
         "sales_share_by_type", "rooms_mix_by_region", "trim_impact", "stale_open_listings",
         "seasonality_by_year_month", "repost_candidates", "validate_listing_tables",
         "listing_labels", "price_histogram", "area_percentiles_by_place", "median_unit_price_by_place",
         "days_on_market_percentiles", "unit_price_by_place_month", "locality_report_full",
         "quarantine_listings", "price_rank_in_place", "top_listings_per_place", "fair_price_ratio",
         "feed_lateness", "ad_history", "price_as_of", "underpriced_listings", "monthly_flow_by_place",
         "active_listings_by_month", "sell_through_by_cohort", "floor_position_premium",
         "area_band_unit_price", "yoy_unit_price", "segment_report_by_year", "rolling_unit_price",
         "unit_price_variants", "rooms_by_bucket_pivot", "segment_cube", "listing_view",
         "segment_report_as_of", "survival_by_region", "iterative_trim", "relisting_gaps",
         "unify_lookup_names", "price_cut_effect", "segment_transitions_after_feed", "dwelling_register", "repair_flats", "rival_listings"]


def test_top_listings_are_cut_before_rows_move(spark):
    plan = jobs.top_listings_per_place(spark, tables_dir())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2  # once in each task, and once per place


@pytest.mark.parametrize("report", [reports.segment_report, reports.locality_report, reports.locality_report_full])
def test_reports_scan_flats_and_ads_once(spark, report):
    tables = load_listing_tables(spark, tables_dir())
    kept = trim(tables.flats)  # the bounds are computed here
    plan = report(tables, kept)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("total_area#") and len(re.findall(r"Relation \[.*total_area#", plan)) == 1
    assert len(re.findall(r"Relation \[.*days_exposition#", plan)) == 1

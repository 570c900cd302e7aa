"""Published reports round-trip; feed summaries against direct computations."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from flatscope import jobs
from flatscope.plans import market, reports
from flatscope.sources.sinks import publish, read_published
from flatscope.sources.tables import load_listing_tables
from tests.conftest import tables_dir


def _ordered(df):
    return [tuple(r) for r in df.collect()]


def test_published_reports_equal_the_jobs_and_reruns_replace_them(spark, scratch):
    d = tables_dir("sf0.01")
    for _ in range(2):
        counts = {r.report: r.row_count for r in jobs.publish_reports(spark, d, scratch).collect()}
    expected = {"segment_report": jobs.segment_report, "seasonality_report": jobs.seasonality_report,
                "locality_report": jobs.locality_report}
    assert set(counts) == set(expected)
    for name, job in expected.items():
        written = _ordered(read_published(spark, f"{scratch}/{name}"))
        assert written == _ordered(job(spark, d)), name
        assert counts[name] == len(written)


def test_reports_after_feed_use_the_merged_ads(spark, scratch):
    d = tables_dir("sf0.01")
    counts = {r.report: r.row_count for r in jobs.refresh_reports_after_feed(spark, d, scratch).collect()}
    merged = jobs.merge_ad_snapshots(spark, d)
    assert counts["merged_advertisement"] == merged.count()
    tables = load_listing_tables(spark, d).replace(advertisement=merged.drop("updated_at"))
    expected = sorted(tuple(r) for r in reports.segment_report(tables).collect())
    assert sorted(tuple(r) for r in read_published(spark, f"{scratch}/segment_report").collect()) == expected


def test_a_failed_run_leaves_the_old_version(spark, scratch):
    first = publish(spark, spark.range(5), scratch)
    reader = read_published(spark, scratch)
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(
            F.raise_error(F.lit("made to fail")).cast("bigint"))), scratch)
    assert read_published(spark, scratch).count() == 5
    publish(spark, spark.range(3), scratch)
    assert read_published(spark, scratch).count() == 3
    assert first.count() == reader.count() == 5  # a reader of the old version isn't disturbed


def test_price_cut_summary_matches_exact_decimals(spark):
    d = tables_dir("sf0.01")
    tables = load_listing_tables(spark, d)
    merged = {r.id: r.last_price for r in jobs.merge_ad_snapshots(spark, d).where("updated_at is not null").collect()}
    place = {r.id: r.city for r in tables.flats.join(tables.city, "city_id").where("city is not null").collect()}
    changes = defaultdict(list)
    for r in tables.advertisement.where("last_price is not null and last_price > 0").collect():
        if r.id in merged and r.id in place:
            old, new = Decimal(repr(r.last_price)), Decimal(repr(merged[r.id]))
            changes[place[r.id]].append((old, new, (new - old) * 100 / old))
    got = {r.city: r for r in jobs.price_cut_summary(spark, d).collect()}
    assert set(got) == set(changes)
    for city, rows in changes.items():
        r = got[city]
        assert r.listings == len(rows)
        assert r.cut == sum(1 for o, n, _ in rows if n < o)
        assert r.raised == sum(1 for o, n, _ in rows if n > o)
        values = sorted(c for *_, c in rows)
        median = values[math.ceil(len(values) / 2) - 1].quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert abs(Decimal(repr(r.median_change_pct)) - median) <= Decimal("0.01"), city


def test_listings_touched_estimate_is_close(spark):
    d = tables_dir("sf0.01")
    exact = defaultdict(set)
    for r in jobs.ingest_ad_snapshots(spark, d).collect():
        exact[r.snapshot_at.date()].add(r.id)
    got = {r.day: r for r in jobs.approx_listings_touched_by_day(spark, d).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day].listings_estimate - len(ids)) <= 0.03 * len(ids) + 1, day


def test_approx_median_days_within_rank_error(spark):
    d = tables_dir("sf0.01")
    tables = load_listing_tables(spark, d)
    rows = (market.with_place(market.advertised(tables), tables)
            .where("days_exposition is not null and rooms is not null")
            .select("city", "rooms", "days_exposition").collect())
    groups = defaultdict(list)
    for r in rows:
        groups[(r.city, r.rooms)].append(r.days_exposition)
    got = jobs.approx_days_on_market_median(spark, d).collect()
    assert {(r.city, r.rooms) for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[(r.city, r.rooms)])
        n = len(vals)
        target = math.ceil(0.5 * n)
        lo = sum(1 for v in vals if v < r.median_days) + 1
        hi = sum(1 for v in vals if v <= r.median_days)
        assert r.sold == n
        assert lo - n / 1000 - 1 <= target <= hi + n / 1000 + 1, (r.city, r.rooms)

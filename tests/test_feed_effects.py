"""Effects of the ad feed, on given tables and on small ones worked out by hand."""

from collections import Counter

from pyspark.sql import functions as F

from flatscope import jobs
from flatscope.plans import feed, feed_effects, names, reports
from flatscope.sources.tables import load_feed, load_listing_tables
from tests.conftest import tables_dir


def test_states_at_two_instants_equal_single_ones(spark):
    tables, raw = load_listing_tables(spark, tables_dir("odd")), load_feed(spark, tables_dir("odd"))
    valid = feed.ingest(raw, tables)
    instants = {"a": "2019-05-11T03:00:00", "b": "2019-07-20T12:00:00"}
    both = feed.states_at(tables, valid, instants)
    for name, instant in instants.items():
        one = feed.price_as_of(None, tables, instant, valid).drop("is_open")
        assert sorted(map(str, both.where(f"{name} IS NOT NULL").select("id", f"{name}.*").collect())) == sorted(map(str, one.collect()))


def test_cuts_are_classed_exactly(spark):
    prices = [(90.0, "10_plus"), (90.001, "5_to_10"), (95.0, "5_to_10"), (95.001, "under_5"), (99.999, "under_5"), (100.0, "no_cut"), (101.0, "no_cut")]
    rows = spark.createDataFrame([(p * 3_330.0, 333_000.0, label) for p, label in prices], "new double, old double, label string")
    assert all(r.cut == r.label for r in rows.withColumn("cut", feed_effects.cut_depth("new", "old")).collect())


def test_transitions_add_up_to_both_segment_reports(spark):
    d = tables_dir("sf0.01")
    tables = load_listing_tables(spark, d)
    moves = jobs.segment_transitions_after_feed(spark, d).collect()
    merged = tables.replace(advertisement=jobs.merge_ad_snapshots(spark, d).drop("updated_at"))
    for state, source in (("state_before", tables), ("state_after", merged)):
        totals = Counter()
        for r in moves:
            totals[r.region, r[state]] += r.listings
        expected = {(r.region, r.activity_category): r.count_flats for r in reports.segment_report(source).collect()}
        assert {k: n for k, n in totals.items() if k[1] not in ("open", "absent")} == expected


def test_unified_names_stay_on_a_second_run(spark):
    tables = load_listing_tables(spark, tables_dir("odd"))
    first = names.unify_lookup_names(tables)
    unified = tables.replace(
        city=tables.city.select("city_id").join(names.unified_names(tables.city, "city_id", "city", tables.flats), "city_id", "left"),
        settlement_type=names.unified_names(tables.settlement_type, "type_id", "type", tables.flats))
    assert sorted(map(str, names.unify_lookup_names(unified).collect())) == sorted(map(str, first.collect()))


def test_the_commonest_spelling_names_a_place(spark):
    lookup = spark.createDataFrame([("a", " Lake  side"), ("b", "LAKE SIDE "), ("c", "Lake side"), ("d", None), ("e", "Ёлка"), ("f", "елка")], "code string, name string")
    flats = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("d",), ("x",)], "code string")
    got = {r.code: r.name for r in names.unified_names(lookup, "code", "name", flats).collect()}
    assert got == {"a": "LAKE SIDE", "b": "LAKE SIDE", "c": "LAKE SIDE", "e": "Ёлка", "f": "Ёлка"}
    more = flats.union(flats.where(F.col("code") == "c"))
    assert {r.name for r in names.unified_names(lookup.limit(3), "code", "name", more).collect()} == {"Lake side"}

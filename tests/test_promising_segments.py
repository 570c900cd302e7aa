"""Promising segments: every segment is ranked, by its rate of quick sales and not by its size."""

from datetime import date

from flatscope.plans import market
from flatscope.sources import schemas
from flatscope.sources.tables import ListingTables, load_listing_tables
from tests.conftest import tables_dir


def test_every_segment_is_ranked(spark):
    tables = load_listing_tables(spark, tables_dir("sf0.01"))
    rows = market.with_type(market.advertised(tables), tables).withColumn("rooms_group", market.rooms_group("rooms"))
    segments = {tuple(r) for r in rows.select("region", "type", "rooms_group").distinct().collect()}
    got = sorted(market.promising_segments(tables).collect())
    assert {(r.region, r.type, r.rooms_group) for r in got} == segments
    assert [r.position for r in got] == list(range(1, len(segments) + 1))
    assert all(a.score >= b.score for a, b in zip(got, got[1:]))


def test_small_fast_segment_outranks_large_slow_one(spark):
    def flats(start, n, rooms):
        return [(i, "c1", "t1", 50.0, rooms, 2.7, 9, None, 3, *[None] * 7) for i in range(start, start + n)]
    groups = [(0, 400, 1, 200.0), (1000, 40, 2, 30.0), (2000, 1, 3, 30.0)]
    rows = [f for start, n, rooms, _ in groups for f in flats(start, n, rooms)] + flats(3000, 30, 4)
    ads = [(i, date(2018, 1, 1), days, 5e6) for start, n, _, days in groups for i in range(start, start + n)]
    ads += [(i, date(2019, 5, 1), 2.0, 5e6) for i in range(3000, 3030)]  # too young to count
    tables = ListingTables(
        flats=spark.createDataFrame(rows, schemas.FLATS), advertisement=spark.createDataFrame(ads, schemas.ADVERTISEMENT),
        settlement_type=spark.createDataFrame([("t1", "town")], schemas.SETTLEMENT_TYPE),
        city=spark.createDataFrame([("c1", "one")], schemas.CITY))
    got = market.promising_segments(tables, kept=tables.flats).orderBy("position").collect()
    assert [r.rooms_group for r in got] == ["2", "3", "4", "1"]
    assert [r.sell_within_90 for r in got] == [100.0, 100.0, None, 0.0]
    assert got[2].score == 100.0

"""Near-duplicate ads and sold comparables against brute-force versions."""

import math
import random
from collections import defaultdict
from contextlib import contextmanager
from datetime import date

import pytest

from flatscope.operators.neighbours import sold_positions
from flatscope.operators.ranking import rank_desc_within
from flatscope.plans import matching
from flatscope.sources import schemas
from flatscope.sources.tables import ListingTables, load_listing_tables
from pyspark.sql import functions as F
from tests.conftest import tables_dir


@contextmanager
def shuffle_partitions(spark, parts):
    """So many parts in every shuffle, also of small tables."""
    names = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_sold_positions_counts_targets_before_each_row(spark):
    data = [(1, "x", 10.0, True), (2, "x", 10.0, False), (3, "x", 10.0, True), (4, "x", 12.5, False),
            (5, "x", 31.0, True), (6, "x", 8.0, False), (7, "y", 10.0, True), (8, "x", None, True)]
    df = spark.createDataFrame(data, "id long, g string, v double, t boolean")
    expected = {}
    for i, g, v, t in data:
        if v is None:
            continue
        before = [o for o in data if o[1] == g and o[2] is not None and (o[2], o[0]) <= (v, i) and o[3]]
        expected[i] = len(before)
    # Many parts force splits inside group "x", ties at 10.0 included.
    for parts in (1, 2, 20):
        with shuffle_partitions(spark, parts):
            got = {r.id: r.pos for r in sold_positions(df, ["g"], "v", "id", F.col("t"), "pos").collect()}
        assert got == expected, parts


def test_ranks_of_a_group_with_a_third_of_all_rows(spark):
    rng = random.Random(4)
    data = [(rng.choice(["hot", "hot", f"g{i % 9}", f"h{i % 9}", None, f"k{i}"]), float(rng.randint(0, 300)), i) for i in range(3000)]
    groups = defaultdict(list)
    for g, v, _ in data:
        groups[g].append(v)
    with shuffle_partitions(spark, 20):
        got = rank_desc_within(spark.createDataFrame(data, "g string, v double, id long"), ["g"], "v").collect()
    assert len(got) == len(data)
    assert all(r["rank"] == 1 + sum(v > r.v for v in groups[r.g]) for r in got)


def _tables(spark, flats, ads, cities=(("c1", "one"), ("c2", "two"))):
    return ListingTables(
        flats=spark.createDataFrame(flats, schemas.FLATS),
        advertisement=spark.createDataFrame(ads, schemas.ADVERTISEMENT),
        settlement_type=spark.createDataFrame([("t1", "town")], schemas.SETTLEMENT_TYPE),
        city=spark.createDataFrame(list(cities), schemas.CITY))


def _flat(i, city, area, rooms, floor, floors_total=9, type_id="t1"):
    return (i, city, type_id, area, rooms, 2.7, floors_total, None, floor, None, None, None, None,
            None, None, None)


def brute_comparables(rows, k):
    """rows: (id, city, rooms, area, sold). Nearest k sold per open listing, by the stated rule."""
    blocks = defaultdict(list)
    for r in rows:
        blocks[(r[1], -1 if r[2] is None else r[2])].append(r)
    out = {}
    for members in blocks.values():
        sold = sorted((m for m in members if m[4]), key=lambda m: (m[3], m[0]))
        for o in (m for m in members if not m[4]):
            c = sum(1 for s in sold if (s[3], s[0]) < (o[3], o[0]))
            keyed = sorted(((abs(s[3] - o[3]), abs(2 * (r + 1) - 2 * c - 1), r + 1, s[0])
                            for r, s in enumerate(sold)))
            out.update({(o[0], n + 1): sid for n, (*_, sid) in enumerate(keyed[:k])})
    return out


def test_similar_listings_on_made_up_rows(spark):
    flats = [_flat(1, "c1", 40.0, 1, 2), _flat(2, "c1", 42.0, 1, 3), _flat(3, "c1", 44.0, 1, 4),
             _flat(4, "c1", 41.0, 1, 5), _flat(5, "c1", 41.0, 1, 6), _flat(6, "c1", 60.0, 1, 1),
             _flat(7, "c1", 41.0, 1, 7), _flat(8, "c1", 41.0, None, 1), _flat(9, "c1", 50.0, None, 1),
             _flat(10, "c2", 41.0, 1, 1), _flat(11, None, 41.0, 1, 1), _flat(12, "c1", None, 1, 1),
             _flat(13, "c1", 39.0, 1, 2), _flat(14, "c1", 43.0, 1, 2)]
    sold_days = {1: 5.0, 2: 7.0, 3: 9.0, 5: 3.0, 6: 4.0, 9: 2.0, 13: 1.0, 14: 8.0, 12: 2.0, 11: 1.0}
    ads = [(i, date(2018, 1, 1), sold_days.get(i), 1_000_000.0 + i) for i in range(1, 15)]
    tables = _tables(spark, flats, ads)
    for k in (1, 2, 3, 8):
        got = {(r.id, r.neighbour): r.sold_id
               for r in matching.similar_listings(tables, kept=tables.flats, k=k).collect()}
        rows = [(f[0], f[1], f[4], f[3], f[0] in sold_days) for f in flats
                if f[1] is not None and f[3] is not None]
        assert got == brute_comparables(rows, k), k


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_similar_listings_on_the_tables(spark, scale):
    tables = load_listing_tables(spark, tables_dir(scale))
    kept = matching.kept_flats(tables)
    joined = kept.join(tables.advertisement, "id").where("city_id is not null and total_area is not null")
    rows = [(r.id, r.city_id, r.rooms, r.total_area, r.days_exposition is not None)
            for r in joined.where("days_exposition is null or last_price is not null").collect()]
    expected = brute_comparables(rows, 3)
    # Many parts split every busy place and room count over several sorts.
    for parts in (8, 100):
        with shuffle_partitions(spark, parts):
            got = {(r.id, r.neighbour): r.sold_id for r in matching.similar_listings(tables, kept=kept, k=3).collect()}
        assert got == expected, parts


def _known(flat):
    """The same flat with a known kitchen, so that it can be told apart."""
    return flat[:11] + (8.0,) + flat[12:]


def test_near_duplicates_link_to_the_latest_earlier_ad_without_chains(spark):
    flats = [_known(_flat(i, "c1", 50.0 + 0.9 * i, 2, 3)) for i in range(6)]  # each 0.9 from the next
    flats += [_known(_flat(10, "c1", 50.0, 2, 5)), _known(_flat(11, "c2", 50.0, 2, 3)), _flat(12, "c1", 50.0, 2, 3),
              _known(_flat(13, "c1", 50.5, 2, 4)), _known(_flat(14, None, 50.0, 2, 3)), _known(_flat(15, None, 51.0, 2, 2))]
    prices = {13: 5.2e6, 5: 5.5e6}
    ads = [(f[0], date(2018, 1, 1 + f[0]), None, prices.get(f[0], 5.0e6)) for f in flats]
    got = {r.id: r.earlier_id for r in matching.near_duplicate_listings(_tables(spark, flats, ads)).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 13: 10, 15: 14}


def test_near_duplicates_stay_within_tolerances_and_few(spark):
    shares = []
    for scale in ("sf0.01", "sf0.1"):
        tables = load_listing_tables(spark, tables_dir(scale))
        rows = matching.near_duplicate_listings(tables).collect()
        assert len({r.id for r in rows}) == len(rows)
        assert all(abs(r.area_change) <= 1 and abs(r.floor_change) <= 1 and abs(r.price_change_pct) <= 5 + 1e-9
                   and r.days_apart >= 0 for r in rows)
        shares.append(len(rows) / tables.flats.count())
    assert 0.003 < min(shares) and max(shares) < 0.01, shares

"""Ad version history: the banded path for long histories equals the plain one."""

from datetime import datetime, timedelta

import pytest

from flatscope.plans import feed
from flatscope.sources import schemas
from flatscope.sources.tables import ListingTables, load_feed, load_listing_tables
from tests.conftest import tables_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_banded_history_equals_plain_history(spark, scale):
    d = tables_dir(scale)
    tables = load_listing_tables(spark, d)
    valid = feed.ingest(load_feed(spark, d), tables).cache()
    plain = feed.ad_history(None, tables, valid)
    banded = feed.ad_history(None, tables, valid, rows_per_band=2)
    assert _rows(banded) == _rows(plain)
    valid.unpersist()


def test_hot_listing_history_matches_brute_force(spark):
    # A made-up feed where one listing has most of the messages, some at the same instant.
    start = datetime(2019, 6, 1)
    msgs = []
    for i in range(300):
        at = start + timedelta(hours=(i // 3))
        msgs.append((1000 + i, 1, datetime(2019, 1, 1).date(), None, 100.0 + i, at, at + timedelta(minutes=i % 7)))
    msgs += [(5000, 2, datetime(2019, 1, 1).date(), 5.0, 50.0, start, start)]
    valid = spark.createDataFrame(msgs, schemas.AD_SNAPSHOTS)
    ads = spark.createDataFrame([(1, datetime(2019, 1, 1).date(), None, 90.0),
                                 (2, datetime(2019, 1, 1).date(), None, 40.0),
                                 (3, datetime(2019, 1, 1).date(), 3.0, 10.0)], schemas.ADVERTISEMENT)
    empty = spark.createDataFrame([], schemas.FLATS)
    tables = ListingTables(empty, ads, spark.createDataFrame([], schemas.SETTLEMENT_TYPE),
                           spark.createDataFrame([], schemas.CITY))
    got = _rows(feed.ad_history(None, tables, valid, rows_per_band=40)
                .select("id", "version", "valid_from", "valid_to", "last_price"))
    extracted = datetime(2019, 5, 11, 3, 0)
    expected = []
    for lid, price in ((1, 90.0), (2, 40.0), (3, 10.0)):
        own = sorted((m[5], m[6], m[0], m[4]) for m in msgs if m[1] == lid)
        starts = [extracted] + [o[0] for o in own]
        prices = [price] + [o[3] for o in own]
        for v, (t, p) in enumerate(zip(starts, prices)):
            expected.append((lid, v, t, starts[v + 1] if v + 1 < len(starts) else None, p))
    assert got == sorted(expected)

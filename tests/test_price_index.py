"""The chained mix-adjusted price index against a brute-force version."""

import math
from collections import defaultdict

from flatscope.plans import market
from flatscope.plans.reports import kept_flats
from flatscope.sources.tables import load_listing_tables
from tests.conftest import tables_dir


def _rooms(r):
    return "unknown" if r is None else ("6+" if r >= 6 else str(r))


def _band(a):
    for edge, label in market.AREA_BANDS:
        if a < edge:
            return label
    return market.AREA_BAND_TOP


def brute_index(rows):
    """rows: (region, rooms, area, month, unit price) -> {(region, month): (listings, matched, index)}."""
    cells = defaultdict(list)
    for region, rooms, area, month, unit in rows:
        cells[(region, _rooms(rooms), _band(area), month)].append(unit)
    weight = defaultdict(int)
    for (region, r, b, _), units in cells.items():
        weight[(region, r, b)] += len(units)
    out = {}
    for region in {k[0] for k in cells}:
        months = sorted({k[3] for k in cells if k[0] == region})
        level = 100.0
        for i, m in enumerate(months):
            listings = sum(len(u) for k, u in cells.items() if k[0] == region and k[3] == m)
            matched, num, den = 0, 0.0, 0.0
            if i:
                for (reg, r, b, mm), units in cells.items():
                    prev = cells.get((reg, r, b, months[i - 1]))
                    if reg == region and mm == m and prev:
                        matched += 1
                        w = weight[(reg, r, b)]
                        num += w * sum(units) / len(units)
                        den += w * sum(prev) / len(prev)
            if matched:
                level *= num / den
            out[(region, m)] = (listings, matched, level)
    return out


def test_price_index_matches_brute_force(spark):
    tables = load_listing_tables(spark, tables_dir("sf0.01"))
    kept = kept_flats(tables)
    got = {(r.region, r.month_start): (r.listings, r.strata_matched, r.price_index)
           for r in market.price_index_by_month(tables, kept).collect()}
    rows = [(r.region, r.rooms, r.total_area, r.first_day_exposition.replace(day=1),
             r.last_price / r.total_area)
            for r in market.advertised(tables, kept)
            .where("last_price is not null and first_day_exposition is not null and total_area is not null")
            .collect()]
    expected = brute_index(rows)
    assert got.keys() == expected.keys()
    for key, (n, matched, level) in expected.items():
        assert got[key][:2] == (n, matched), key
        assert math.isclose(got[key][2], level, rel_tol=1e-6, abs_tol=1e-4), (key, got[key], level)

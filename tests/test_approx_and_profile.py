"""Approximate quantiles within their stated rank error, and the column profile against pandas."""

import math

import pandas as pd
import pytest

from flatscope.operators.trimming import LISTING_RULES
from flatscope.plans import market, quality
from flatscope.sources.tables import load_listing_tables
from tests.conftest import tables_dir


def _rank_error(values, v, p):
    """Distance from ceil(p * n) to the nearest position that value v occupies among values."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(p * n)
    lo = sum(1 for x in vals if x < v) + 1
    hi = sum(1 for x in vals if x <= v)
    if lo <= target <= hi:
        return 0
    return min(abs(target - lo), abs(target - hi))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_outlier_bounds_within_rank_error(spark, scale):
    tables = load_listing_tables(spark, tables_dir(scale))
    accuracy = 10000
    (row,) = market.approx_outlier_bounds(tables, accuracy).collect()
    flats = tables.flats.select("total_area", "rooms", "balcony", "ceiling_height").toPandas()
    for rule in LISTING_RULES:
        values = [v for v in flats[rule.column] if not pd.isna(v)]
        for name, p in ((rule.upper_name, rule.upper_p), (rule.lower_name, rule.lower_p)):
            if name is None:
                continue
            allowed = len(values) / accuracy + 1
            assert _rank_error(values, row[name], float(p)) <= allowed, name


def test_approx_unit_price_quartiles_within_rank_error(spark):
    tables = load_listing_tables(spark, tables_dir("sf0.01"))
    accuracy = 1000
    got = market.approx_unit_price_quantiles_by_place(tables, accuracy=accuracy).collect()
    rows = market.priced_place_rows(tables).select("city", "unit_price").toPandas()
    by_city = rows.groupby("city")["unit_price"].apply(list).to_dict()
    assert {r.city for r in got} == set(by_city)
    for r in got:
        values = by_city[r.city]
        assert r.listings == len(values)
        for col, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_error(values, r[col], p) <= len(values) / accuracy + 1, (r.city, col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_matches_pandas(spark, scale):
    tables = load_listing_tables(spark, tables_dir(scale))
    got = {(r.table_name, r.column_name): r for r in quality.column_profile(tables).collect()}
    listed = set()
    for name, df in (("flats", tables.flats), ("advertisement", tables.advertisement)):
        numeric = [f.name for f in df.schema.fields
                   if f.dataType.simpleString() in ("int", "bigint", "double")]
        frame = df.select(*numeric).toPandas()
        listed |= {(name, c) for c in numeric}
        for c in numeric:
            r = got[(name, c)]
            values = frame[c].dropna().astype(float)
            assert r.rows == len(frame), (name, c)
            assert r.nulls == int(frame[c].isna().sum()), (name, c)
            assert r.distinct_values == values.nunique(), (name, c)
            if len(values):
                assert r.min_value == values.min() and r.max_value == values.max(), (name, c)
                assert math.isclose(r.mean_value, values.mean(), rel_tol=1e-9, abs_tol=1e-9), (name, c)
            else:
                assert r.min_value is None and r.max_value is None and r.mean_value is None
    assert set(got) == listed

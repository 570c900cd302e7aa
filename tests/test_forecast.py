"""Forecast publications against the months that followed, and against last year's counts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flatscope.plans.forecast import expected_totals, forecast_publications
from flatscope.plans.reports import kept_flats
from flatscope.sources.tables import load_listing_tables
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_errors_are_well_below_those_of_last_years_counts(spark, scale):
    tables = load_listing_tables(spark, tables_dir(scale))
    rows = (kept_flats(tables).join(tables.advertisement, "id").join(tables.city, "city_id")
            .groupBy("city", F.trunc("first_day_exposition", "month").alias("m")).count().collect())
    actual = {(r.city, r.m): r["count"] for r in rows}
    got = forecast_publications(tables).collect()
    places = {c for c, m in actual if c is not None and m is not None and m < date(2019, 1, 1)}
    assert {(r.city, r.month_start) for r in got} == {(c, date(2019, m, 1)) for c in places for m in range(1, 5)}
    assert len(got) == 4 * len(places) and all(r.forecast >= 0 for r in got)
    of = lambda r, year: actual.get((r.city, date(year, r.month_start.month, 1)), 0)
    assert sum((r.forecast - of(r, 2019)) ** 2 for r in got) <= 0.6 * sum((of(r, 2018) - of(r, 2019)) ** 2 for r in got)


def test_later_listings_change_nothing(spark):
    tables = load_listing_tables(spark, tables_dir("sf0.001"))
    known = tables.replace(advertisement=tables.advertisement.where("first_day_exposition < '2019-01-01'"))
    assert sorted(forecast_publications(tables).collect()) == sorted(forecast_publications(known).collect())


def test_totals_follow_season_and_growth():
    counts = {date(2017 + n // 12, n % 12 + 1, 1): 10 * (1 + n // 12) + n % 12 for n in range(24)}
    got = expected_totals(counts, date(2019, 1, 1), 13)
    growth = sum(20 + n for n in range(6, 12)) / sum(10 + n for n in range(6, 12))
    assert got[date(2019, 3, 1)] == pytest.approx(22 * growth) and got[date(2020, 1, 1)] == pytest.approx(20 * growth ** 2)
    assert expected_totals({}, date(2019, 1, 1), 2) == {date(2019, 1, 1): 0, date(2019, 2, 1): 0}

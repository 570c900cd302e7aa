"""Trimming and the three market reports against answers worked out by hand for fourteen made-up listings."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flatscope.operators import trimming
from flatscope.plans import reports
from flatscope.sources import schemas
from flatscope.sources.tables import ListingTables, SchemaMismatch, conform

# id, city_id, type_id, total_area, rooms, balcony, ceiling_height, floor, first_day_exposition, days_exposition, last_price
LISTINGS = [
    (1, "C0", "T1", 40, 1, 0, 2.5, 2, date(2016, 1, 10), 30, 4000000),
    (2, "C0", "T1", 60, 2, 1, 2.75, 8, date(2016, 1, 31), 1, 7200000),
    (3, "C0", "T1", 50, None, None, None, 5, date(2016, 2, 1), 90, 5500000),
    (4, "C0", "T1", 80, 3, 2, 3.0, 3, date(2014, 12, 1), 181, 8000000),
    (5, "C1", "T1", 30, 1, 1, 2.5, 4, date(2018, 12, 20), 31, 2000000),
    (6, "C1", "T1", 45, 2, None, 2.75, 9, date(2017, 2, 15), None, 3600000),
    (7, "C1", "T2", 64, 2, 2, None, 1, date(2017, 6, 1), 91, 4001000),
    (8, "C2", "T1", 50, 2, None, 2.5, 6, date(2019, 1, 5), 180, 3000000),
    # Each of the next five lies exactly on one bound, and the last has no area.
    (9, "C0", "T1", 300, 2, 1, 2.75, 1, date(2016, 3, 1), 10, 9000000),
    (10, "C0", "T1", 70, 7, 1, 2.75, 1, date(2016, 3, 1), 10, 9000000),
    (11, "C1", "T1", 70, 2, 5, 2.75, 1, date(2016, 3, 1), 10, 9000000),
    (12, "C1", "T1", 70, 2, 1, 2.0, 1, date(2016, 3, 1), 10, 9000000),
    (13, "C2", "T1", 70, 2, 1, 9.0, 1, date(2016, 3, 1), 10, 9000000),
    (14, "C2", "T1", None, 2, 1, 2.75, 1, date(2016, 3, 1), 10, 9000000),
]
NAMES = ("id", "city_id", "type_id", "total_area", "rooms", "balcony", "ceiling_height", "floor",
         "first_day_exposition", "days_exposition", "last_price")


def _table(spark, rows, schema):
    """``rows`` (dicts) under ``schema``; whole numbers become floats where a column holds doubles."""
    doubles = {f.name for f in schema if f.dataType.typeName() == "double"}
    value = lambda row, name: float(row[name]) if name in doubles and row.get(name) is not None else row.get(name)
    return spark.createDataFrame([tuple(value(r, f.name) for f in schema) for r in rows], schema)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [dict(zip(NAMES, r)) for r in LISTINGS]
    return ListingTables(
        flats=_table(spark, rows, schemas.FLATS),
        advertisement=_table(spark, rows, schemas.ADVERTISEMENT),
        settlement_type=spark.createDataFrame([("T1", "city"), ("T2", "settlement"), ("T3", "village")], schemas.SETTLEMENT_TYPE),
        city=spark.createDataFrame([("C0", "Metro"), ("C1", "Alder"), ("C2", "Birch")], schemas.CITY))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_values_on_a_bound_are_trimmed(tables):
    assert sorted(r.id for r in trimming.trim(tables.flats).select("id").collect()) == list(range(1, 9))


def test_segment_report(tables):
    assert _rows(reports.segment_report(tables, metro_name="Metro", urban_type="city")) == [
        ("metro", "up_to_month", 2, 110000.0, 50.0, 1, 0.0, 2, 50.0),
        ("metro", "up_to_quarter", 1, 110000.0, 50.0, None, None, 5, 25.0),
        ("metro", "over_half_year", 1, 100000.0, 80.0, 3, 2.0, 3, 25.0),
        ("hinterland", "up_to_quarter", 1, 66666.67, 30.0, 1, 1.0, 4, 50.0),
        ("hinterland", "up_to_half_year", 1, 60000.0, 50.0, 2, None, 6, 50.0)]


def test_seasonality_report_keeps_months_with_removals_only(tables):
    assert _rows(reports.seasonality_report(tables, urban_type="city", excluded_years=(2014, 2019))) == [
        (1, 2, 110000.0, 50.0, 2, 1, 66666.67, 30.0, 3),
        (2, 2, 95000.0, 47.5, 2, 2, 110000.0, 50.0, 2),
        (12, 1, 66666.67, 30.0, 4, None, None, None, 1),
        (None, None, None, None, 1, 1, 110000.0, 50.0, 3)]


def test_locality_report(tables):
    assert _rows(reports.locality_report(tables, metro_name="Metro")) == [
        ("Alder", "city, settlement", 3, 66.67, 69727.43, 46.33, 61.0, 1.67, 1.5, 2, 1.0, 4),
        ("Birch", "city", 1, 100.0, 60000.0, 50.0, 180.0, 2.0, None, 2, None, 6)]


def test_a_missing_or_mistyped_column_fails_the_load(tables):
    with pytest.raises(SchemaMismatch):
        conform(tables.flats.drop("rooms"), schemas.FLATS, "flats")
    with pytest.raises(SchemaMismatch):
        conform(tables.flats.withColumn("total_area", F.lit("large")), schemas.FLATS, "flats")

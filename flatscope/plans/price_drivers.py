"""How much each attribute of a flat moves its price per square metre.

Places and years differ in price for reasons of their own, so attributes are
compared only among listings of the same place and publication year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.operators.fixed_effects import fit_within_groups
from flatscope.plans.reports import kept_flats
from flatscope.sources.tables import ListingTables

# Attribute name and the expression over listing columns that measures it.
ATTRIBUTES = {
    "ln_total_area": "ln(total_area)",
    "rooms": "rooms",
    "ceiling_height": "ceiling_height",
    "first_floor": "int(floor = 1)",
    "last_floor": "int(floor = floors_total)",
    "airport_km": "airports_nearest / 1000",
    "parks": "parks_around3000",
    "ponds": "ponds_around3000",
}


def driver_rows(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """Log unit price, place, year and attributes of the listings where all are known."""
    rows = kept_flats(tables, kept).join(tables.advertisement, "id").where("last_price > 0 AND total_area > 0")
    return rows.select("city_id", F.year("first_day_exposition").alias("year"),
                       F.log(F.col("last_price") / F.col("total_area")).alias("ln_unit_price"),
                       *[F.expr(measure).cast("double").alias(name) for name, measure in ATTRIBUTES.items()]).dropna()


def price_drivers(tables: ListingTables, kept: DataFrame | None = None) -> DataFrame:
    """One row per attribute: its effect on the log price per square metre, and the effect's standard error.

    All attributes are fitted together, with an intercept for each place and
    year. Multiplying all prices by one factor changes nothing. The job fails if
    the listings don't determine one best fit.
    """
    fit = fit_within_groups(driver_rows(tables, kept), ["city_id", "year"], "ln_unit_price", list(ATTRIBUTES))
    rows = [(name, b, e, fit.rows) for name, b, e in zip(ATTRIBUTES, fit.coefficients, fit.std_errors)]
    return tables.flats.sparkSession.createDataFrame(
        rows, "attribute string, coefficient double, std_error double, listings bigint")

"""Expected publications per place for the months to come.

Single places have few ads a month, so their own ups and downs say little. The season
and the trend come from all places together: the same month a year earlier, times
the growth of recent months over those a year before. Each place takes the share of
the total that it had in the last twelve months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.functions import columns as C
from flatscope.operators.lookups import lookup_join
from flatscope.plans.reports import kept_flats
from flatscope.sources.tables import ListingTables

TREND_MONTHS = 6


def _months_on(start: date, n: int) -> date:
    """The first day of the month ``n`` months after that of ``start``."""
    months = start.year * 12 + start.month - 1 + n
    return date(months // 12, months % 12 + 1, 1)


def expected_totals(counts: dict[date, int], cutoff: date, months: int) -> dict[date, float]:
    """Expected publications of all places together in each month from ``cutoff`` on."""
    of = lambda first, last: sum(counts.get(_months_on(cutoff, n), 0) for n in range(first, last))
    recent, before = of(-TREND_MONTHS, 0), of(-TREND_MONTHS - 12, -12)
    growth = recent / before if before else 1.0
    return {_months_on(cutoff, n): of(n % 12 - 12, n % 12 - 11) * growth ** (n // 12 + 1) for n in range(months)}


def forecast_publications(tables: ListingTables, kept: DataFrame | None = None, cutoff: date = date(2019, 1, 1),
                          months: int = 4) -> DataFrame:
    """One row per place name and month from ``cutoff`` on: how many clean listings to expect.

    Only listings published before ``cutoff`` are read. A place without any in the last twelve months gets zeros.
    """
    places = tables.city.where(F.col("city").isNotNull())
    ads = tables.advertisement.where(F.col("first_day_exposition") < F.lit(cutoff)).select("id", "first_day_exposition")
    rows = lookup_join(kept_flats(tables, kept).select("id", "city_id"), places, "city_id").join(ads, "id")
    monthly = rows.groupBy("city", C.month_start("first_day_exposition").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    counts = {r["month"]: r["n"] for r in monthly.groupBy("month").agg(F.sum("n").alias("n")).collect()}  # one row per month
    year = [_months_on(cutoff, n) for n in range(-12, 0)]
    total = sum(counts.get(m, 0) for m in year)
    share = F.sum(F.when(F.col("month") >= F.lit(year[0]), F.col("n")).otherwise(0)) / F.lit(max(total, 1))
    ahead = F.array(*[F.struct(F.lit(month).alias("month_start"), F.lit(expected).alias("expected"))
                      for month, expected in expected_totals(counts, cutoff, months).items()])
    return (monthly.groupBy("city").agg(share.alias("share")).select("city", "share", F.inline(ahead))
            .select("city", "month_start", (F.col("share") * F.col("expected")).alias("forecast")))

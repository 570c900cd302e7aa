"""Column expressions shared by the reports.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation and never calls Python per row.

Rounding: reports round means and shares to two decimals, half away from
zero, on exact values. Means are therefore computed in decimal arithmetic
(``sum / count``), never through a double average, and shares of two counts
are rounded with integer arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region labels: the main city, and every other place (unknown codes too).
METRO = "metro"
HINTERLAND = "hinterland"

# Time-on-market buckets: inclusive upper edge in days, then label. A
# duration above the last edge, or a missing one (an open ad), falls into
# OVER_HALF_YEAR.
ACTIVITY_EDGES = ((30, "up_to_month"), (90, "up_to_quarter"), (180, "up_to_half_year"))
OVER_HALF_YEAR = "over_half_year"
ACTIVITY_ORDER = tuple(label for _, label in ACTIVITY_EDGES) + (OVER_HALF_YEAR,)

# Exact decimal types used for means: prices, other measures, and the per-row
# ratio. Spark keeps 16 decimals of price / area, well beyond the two the
# reports print.
PRICE_DECIMAL = "decimal(22,6)"
MEASURE_DECIMAL = "decimal(16,6)"
COUNT_DECIMAL = "decimal(20,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region(city_id: str | Column, metro_id: str | Column) -> Column:
    """'metro' when the place code is the main city's, else 'hinterland'.

    A null or unknown code compares as not equal, so it is 'hinterland'.
    """
    metro = F.lit(metro_id) if isinstance(metro_id, str) else metro_id
    return F.when(col(city_id) == metro, F.lit(METRO)).otherwise(F.lit(HINTERLAND))


def activity_category(days: str | Column, edges=ACTIVITY_EDGES, over: str = OVER_HALF_YEAR) -> Column:
    """Right-closed time-on-market bucket of a duration in days."""
    d = col(days)
    expr = None
    for edge, label in edges:
        expr = (F.when(d <= edge, F.lit(label)) if expr is None
                else expr.when(d <= edge, F.lit(label)))
    return expr.otherwise(F.lit(over))


def activity_rank(label: str | Column, order=ACTIVITY_ORDER) -> Column:
    """Business order of a bucket label, 1 for the shortest; unknown labels give null."""
    c = col(label)
    expr = None
    for i, name in enumerate(order, start=1):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr


def removal_date(first_day: str | Column, days: str | Column) -> Column:
    """Publication date plus the whole days of a possibly fractional duration.

    Calendar arithmetic: 2016-01-31 plus 29 days is 2016-02-29. Null when
    either input is null.
    """
    return F.date_add(col(first_day), F.floor(col(days)).cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(d), "month")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO UTC instant, independent of the session zone."""
    from datetime import datetime, timezone
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def nonzero(divisor: str | Column, what: str) -> Column:
    """``divisor`` unchanged, but a zero value fails the job with a clear message."""
    d = col(divisor)
    return F.when(d == 0, F.raise_error(F.lit(f"{what} is zero; cannot divide by it"))).otherwise(d)


def unit_price(price: str | Column = "last_price", area: str | Column = "total_area") -> Column:
    """Price per square metre in exact decimal arithmetic; a zero area fails the job."""
    return (col(price).cast(PRICE_DECIMAL)
            / nonzero(area, "total_area").cast(MEASURE_DECIMAL))


def unit_price_double(price: str | Column = "last_price", area: str | Column = "total_area") -> Column:
    """Unrounded price per square metre as a double; a zero area fails the job."""
    return col(price) / nonzero(area, "total_area")


def as_measure(c: str | Column) -> Column:
    return col(c).cast(MEASURE_DECIMAL)


def exact_mean(c: str | Column) -> Column:
    """Aggregate: mean of the non-null values of an exact decimal column.

    ``sum / count`` in decimal, so no intermediate rounding to a few
    decimals happens before the final rounding. Null when no value exists.
    """
    v = col(c)
    n = F.count(v)
    return F.when(n > 0, F.sum(v) / n.cast(COUNT_DECIMAL))


def round2(c: str | Column) -> Column:
    """Round a decimal half away from zero to 2 places and return a double."""
    return F.round(col(c), 2).cast("double")


def mean2(c: str | Column) -> Column:
    """Aggregate: exact mean of a decimal column rounded to 2 places, as a double."""
    return round2(exact_mean(c))


def ratio2(part: str | Column, whole: str | Column) -> Column:
    """part / whole for non-negative decimals of up to 6 places, rounded half up to 2 places.

    Whole-number arithmetic on millionths, so the quotient is rounded only once.
    """
    millionths = lambda c: (col(c) * F.lit(1_000_000)).cast("decimal(34,0)")
    numerator = millionths(part) * F.lit(200) + millionths(whole)
    denominator = millionths(whole) * F.lit(2)
    return ((numerator - numerator % denominator) / denominator).cast("double") / 100


def percent2(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole for non-negative counts, rounded half up to 2 places.

    Integer arithmetic: floor((20000 * part + whole) / (2 * whole)) / 100,
    exact for any counts. Null when ``whole`` is zero or null.
    """
    p = col(part).cast("long")
    w = col(whole).cast("long")
    numerator = p * F.lit(20000) + w
    denominator = w * F.lit(2)
    # numerator - (numerator mod denominator) is an exact multiple, so the
    # decimal division below is an exact integer: the rounded hundredths.
    cents = ((numerator - F.pmod(numerator, denominator)).cast(COUNT_DECIMAL)
             / denominator.cast(COUNT_DECIMAL))
    return F.when(w > 0, (cents / F.lit(100)).cast("double"))


def exact_probability(p: float | str | Decimal) -> Column:
    """A probability as an exact decimal literal, so ceil(p * n) has no float error."""
    return F.lit(Decimal(str(p)))

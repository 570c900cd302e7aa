"""Percentile outlier trimming.

The bounds are discrete percentiles computed once over every flats row,
before any join or filter. A row stays when every rule holds; comparisons are
strict, so a row equal to a bound goes. Each rule says whether a null value
stays. A null bound (a column with no values) keeps only null values.

The bounds form a one-row DataFrame, computed once per trim by one small job
and read back as five constants. The row filter compares with constants, so
Spark pushes it into the Parquet scan, and the large side is never joined or
shuffled for the bounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.quantiles import COUNTS, Percentile, exact_percentiles


@dataclass(frozen=True)
class TrimRule:
    """Keep ``column`` strictly above its ``lower`` and below its ``upper`` bound.

    ``lower_p`` / ``upper_p`` are percentile probabilities (None: no bound on
    that side); ``lower_name`` / ``upper_name`` name the bound columns.
    """

    column: str
    upper_p: str | None
    upper_name: str | None
    keep_null: bool
    lower_p: str | None = None
    lower_name: str | None = None
    method: str = COUNTS


# The cleaning rules of the listing reports: 99th percentile caps on area,
# rooms and balconies, and a 1st-99th percentile band on ceiling height.
# Null rooms, balconies and ceilings stay; a null area does not.
LISTING_RULES = (
    TrimRule("total_area", "0.99", "total_area_limit", keep_null=False),
    TrimRule("rooms", "0.99", "rooms_limit", keep_null=True),
    TrimRule("balcony", "0.99", "balcony_limit", keep_null=True),
    TrimRule("ceiling_height", "0.99", "ceiling_height_limit_h", keep_null=True,
             lower_p="0.01", lower_name="ceiling_height_limit_l"),
)

BOUND_COLUMNS = ("total_area_limit", "rooms_limit", "balcony_limit",
                 "ceiling_height_limit_h", "ceiling_height_limit_l")


def bound_specs(rules=LISTING_RULES) -> list[Percentile]:
    specs = []
    for rule in rules:
        if rule.upper_p is not None:
            specs.append(Percentile(rule.upper_name, rule.column, rule.upper_p, rule.method))
        if rule.lower_p is not None:
            specs.append(Percentile(rule.lower_name, rule.column, rule.lower_p, rule.method))
    return specs


def outlier_bounds(flats: DataFrame, rules=LISTING_RULES) -> DataFrame:
    """Exactly one row holding every bound; nulls for a column with no values."""
    return exact_percentiles(flats, [], bound_specs(rules))


def bound_values(bounds: DataFrame, rules=LISTING_RULES) -> dict[str, Column]:
    """Each bound of the one-row ``bounds`` as a typed literal.

    The bounds are computed once, by one small job that returns a single
    row; as literals they are pushed into the Parquet scan of the table they
    trim, and no plan repeats their computation.
    """
    names = [s.name for s in bound_specs(rules)]
    row = bounds.select(*names).first()
    if row is None:
        raise ValueError("the bounds table has no row")
    types = {f.name: f.dataType for f in bounds.schema.fields}
    return {name: F.lit(row[name]).cast(types[name]) for name in names}


def rule_inside(rule: TrimRule, bounds: dict[str, Column]) -> Column:
    """True when the value is strictly inside the rule's bounds (null if unknown)."""
    c = F.col(rule.column)
    parts = []
    if rule.upper_name is not None:
        parts.append(c < bounds[rule.upper_name])
    if rule.lower_name is not None:
        parts.append(c > bounds[rule.lower_name])
    return reduce(lambda a, b: a & b, parts)


def keep_condition(bounds: dict[str, Column], rules=LISTING_RULES) -> Column:
    """The row filter of all rules together."""
    conds = []
    for rule in rules:
        inside = rule_inside(rule, bounds)
        conds.append((inside | F.col(rule.column).isNull()) if rule.keep_null else inside)
    return reduce(lambda a, b: a & b, conds)


def trim(flats: DataFrame, bounds: DataFrame | None = None, rules=LISTING_RULES) -> DataFrame:
    """Flats rows inside every bound, all columns unchanged.

    ``bounds`` defaults to :func:`outlier_bounds` of the same ``flats``;
    pass it explicitly to trim with bounds computed elsewhere.
    """
    if bounds is None:
        bounds = outlier_bounds(flats, rules)
    # A null condition drops the row, as false would; left bare, each rule
    # reaches the Parquet scan as a pushed filter.
    return flats.where(keep_condition(bound_values(bounds, rules), rules))


def keep_ids(df: DataFrame, kept: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` whose key is among the kept rows (a left semi join)."""
    return df.join(kept.select(key), key, "left_semi")

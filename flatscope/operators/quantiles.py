"""Exact discrete percentiles that stay distributed under skew.

The discrete percentile p of a column is the value at position ceil(p * n),
counting from 1, among its n non-null values sorted ascending; null when n is
0. It is always a value that occurs in the column.

Spark's built-in ``percentile_disc`` keeps every distinct value of a group in
one hash map and merges the map of a whole group in one task. Two paths here
avoid both limits:

``counts`` (for columns with a bounded set of values: rooms, floors,
balconies, durations in days, areas in centimetre steps)
    Count rows per (group, value) with map-side partial aggregation, then take
    a running sum over the distinct values of each group and pick the first
    value whose running count reaches ceil(p * n). Only distinct values
    travel, so a hot group costs as much as its number of distinct values.

``bracket`` (for continuous values such as prices per square metre)
    First a mergeable quantile sketch (``percentile_approx``) brackets the
    target rank of every group between two values lo <= hi, taken a few rank
    errors below and above p. A second pass counts rows below lo as one
    marker, keeps the distinct values inside [lo, hi], and counts rows above
    hi as another marker; the running sum then finds the exact value. A group
    holding a third of all rows sends only the few thousand values near its
    target rank to the final task. If the sketch's bracket ever misses the
    target, that group alone is recomputed with the ``counts`` path, so the
    answer is exact in every case.

Positions use exact decimal arithmetic, so ceil(0.07 * 100) is 7, not 8.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_M = "_pct_measure"
_V = "_pct_value"
_C = "_pct_count"
_CUM = "_pct_cum"
_N = "_pct_n"
_BAND = "_pct_band"

COUNTS = "counts"
BRACKET = "bracket"


@dataclass(frozen=True)
class Percentile:
    """One output column: the discrete ``p`` percentile of ``column``."""

    name: str
    column: str
    p: str | float
    method: str = COUNTS

    @property
    def prob(self) -> Decimal:
        value = Decimal(str(self.p))
        if not (Decimal(0) < value <= Decimal(1)):
            raise ValueError(f"percentile probability must be in (0, 1], got {self.p}")
        return value


def position_of(n: Column, p: Decimal) -> Column:
    """ceil(p * n) in exact decimal arithmetic."""
    return F.ceil(F.lit(p) * n.cast("decimal(20,0)"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null key is a group too)."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer"):
        joined = joined.select(
            *[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys],
            *[c for c in joined.columns if c not in keys and not c.startswith("_r_")])
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def _long_form(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per (keys, measure, value) for every non-null value of ``columns``.

    A single column keeps its type, so decimals stay exact; several columns
    share one double value column.
    """
    if len(columns) == 1:
        c = columns[0]
        return (df.where(F.col(c).isNotNull())
                .select(*keys, F.lit(c).alias(_M), F.col(c).alias(_V)))
    entries = F.array(*[F.struct(F.lit(c).alias(_M), F.col(c).cast("double").alias(_V))
                        for c in columns])
    return (df.select(*keys, F.inline(entries))
            .where(F.col(_V).isNotNull()))


def _pick(ranked: DataFrame, keys: list[str], specs: list[Percentile], dtypes: dict) -> DataFrame:
    """From rows with running counts, one row per group with every spec's value."""
    hits = []
    for s in specs:
        r = position_of(F.col(_N), s.prob)
        hits.append((s, (F.col(_M) == s.column) & (F.col(_CUM) >= r) & ((F.col(_CUM) - F.col(_C)) < r)))
    any_hit = reduce(lambda a, b: a | b, [h for _, h in hits])
    aggs = [F.max(F.when(h, F.col(_V))).cast(dtypes[s.column]).alias(s.name) for s, h in hits]
    picked = ranked.where(any_hit)
    return picked.groupBy(*keys).agg(*aggs) if keys else picked.agg(*aggs)


def _counts_path(df: DataFrame, keys: list[str], specs: list[Percentile], dtypes: dict) -> DataFrame:
    columns = sorted({s.column for s in specs})
    counted = (_long_form(df, keys, columns)
               .groupBy(*keys, _M, _V).agg(F.count(F.lit(1)).alias(_C)))
    group = Window.partitionBy(*keys, _M)
    running = group.orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counted
              .withColumn(_CUM, F.sum(_C).over(running))
              .withColumn(_N, F.sum(_C).over(group)))
    return _pick(ranked, keys, specs, dtypes)


def _bracket_one(df: DataFrame, keys: list[str], spec: Percentile, dtypes: dict,
                 accuracy: int) -> DataFrame:
    c = spec.column
    p = spec.prob
    margin = Decimal(3) / Decimal(accuracy)
    p_lo = float(max(Decimal(0), p - margin))
    p_hi = float(min(Decimal(1), p + margin))
    values = df.where(F.col(c).isNotNull()).select(*keys, F.col(c).alias(_V))
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_N),
        F.percentile_approx(_V, [p_lo, p_hi], accuracy).alias("_pct_br"))
    stats = stats.select(*keys, _N,
                         F.col("_pct_br")[0].alias("_pct_lo"),
                         F.col("_pct_br")[1].alias("_pct_hi"))
    tagged = null_safe_join(values, stats, keys)
    lo, hi = F.col("_pct_lo"), F.col("_pct_hi")
    band = (F.when(F.col(_V) < lo, F.lit(0))
            .when(F.col(_V) > hi, F.lit(2))
            .otherwise(F.lit(1)))
    counted = (tagged
               .select(*keys, band.alias(_BAND),
                       F.when(band == 1, F.col(_V)).alias(_V))
               .groupBy(*keys, _BAND, _V).agg(F.count(F.lit(1)).alias(_C)))
    group = Window.partitionBy(*keys)
    running = group.orderBy(_BAND, _V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = position_of(F.col(_N), p)
    ranked = (counted
              .withColumn(_CUM, F.sum(_C).over(running))
              .withColumn(_N, F.sum(_C).over(group)))
    hit = ranked.where((F.col(_CUM) >= r) & ((F.col(_CUM) - F.col(_C)) < r))
    good = hit.where(F.col(_BAND) == 1).select(*keys, F.col(_V).cast(dtypes[c]).alias(spec.name))
    # A group whose target fell outside the sketch's bracket is recomputed
    # exactly from all of its values; normally there is none.
    missed = hit.where(F.col(_BAND) != 1).select(*keys)
    retry_rows = null_safe_join(df, missed, keys, "left_semi")
    retry = _counts_path(retry_rows, keys, [Percentile(spec.name, c, spec.p)], dtypes)
    return good.unionByName(retry)


def exact_percentiles(df: DataFrame, keys: list[str], specs: list[Percentile],
                      accuracy: int = 10000) -> DataFrame:
    """Exact discrete percentiles of several columns per group.

    Returns one row per group that has at least one non-null value in a
    spec's column (groups without any value are absent; join back to the
    group list to get nulls). With no keys, returns exactly one row, with
    nulls when a column has no value. Each output keeps its input column's
    type. Null keys form a group of their own.
    """
    if not specs:
        raise ValueError("no percentiles requested")
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    for s in specs:
        if s.column not in dtypes:
            raise ValueError(f"unknown column {s.column}")
        if not isinstance(dtypes[s.column], T.NumericType):
            raise ValueError(f"column {s.column} is not numeric")
    group_keys = list(keys) if keys else ["_pct_all"]
    data = df if keys else df.withColumn("_pct_all", F.lit(0))
    counted = [s for s in specs if s.method == COUNTS]
    bracketed = [s for s in specs if s.method == BRACKET]
    parts = []
    if counted:
        parts.append(_counts_path(data, group_keys, counted, dtypes))
    for s in bracketed:
        parts.append(_bracket_one(data, group_keys, s, dtypes, accuracy))
    out = parts[0]
    for part in parts[1:]:
        out = null_safe_join(out, part, group_keys, "full")
    names = [s.name for s in specs]
    if not keys:
        # A global aggregate always yields one row, with nulls when empty.
        return out.agg(*[F.max(n).alias(n) for n in names])
    return out.select(*keys, *names)

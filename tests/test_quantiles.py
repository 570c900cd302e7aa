"""Exact discrete percentiles against a brute-force version on made-up rows."""

import math
import random
from decimal import Decimal

import pytest

from flatscope.operators.quantiles import BRACKET, COUNTS, Percentile, exact_percentiles

PROBS = ("0.01", "0.07", "0.5", "0.99", "1")


def brute(values, p):
    """Item ceil(p * n), counting from 1, of the sorted non-null values; None when empty."""
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[math.ceil(Decimal(p) * len(vals)) - 1]


def _rows(seed):
    rng = random.Random(seed)
    rows = []
    # One hot group with a third of the rows and many repeated values.
    rows += [("hot", float(rng.randint(1, 40))) for _ in range(600)]
    # Continuous values, so the bracket path has a real target to find.
    rows += [("wide", rng.uniform(-1e6, 1e6)) for _ in range(500)]
    rows += [("tiny", 3.0), ("tiny", 1.0), ("tiny", 2.0), ("tiny", 4.0)]
    rows += [("one", 7.5), ("nulls", None), ("nulls", None)]
    rows += [(None, 5.0), (None, 6.0), (None, None)]
    rows += [(f"g{i}", float(rng.randint(0, 5))) for i in range(300) for _ in range(rng.randint(1, 4))]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("method", [COUNTS, BRACKET])
def test_grouped_percentiles_match_brute_force(spark, method):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    specs = [Percentile(f"p{i}", "v", p, method) for i, p in enumerate(PROBS)]
    got = {r["g"]: tuple(r[f"p{i}"] for i in range(len(PROBS)))
           for r in exact_percentiles(df, ["g"], specs, accuracy=200).collect()}
    groups = {g for g, _ in rows}
    expected = {}
    for g in groups:
        vals = [v for k, v in rows if k == g]
        if any(v is not None for v in vals):
            expected[g] = tuple(brute(vals, p) for p in PROBS)
    assert got == expected


def test_global_percentiles_keep_types_and_give_one_row(spark):
    rows = [(i % 7, float(i) / 3, None) for i in range(1000)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a int, b double, c double")
    specs = [Percentile("a99", "a", "0.99"), Percentile("b01", "b", "0.01", BRACKET),
             Percentile("a50", "a", "0.5"), Percentile("c50", "c", "0.5")]
    out = exact_percentiles(df, [], specs)
    assert dict(out.dtypes) == {"a99": "int", "b01": "double", "a50": "int", "c50": "double"}
    (row,) = out.collect()
    assert row["a99"] == brute([r[0] for r in rows], "0.99")
    assert row["a50"] == brute([r[0] for r in rows], "0.5")
    assert row["b01"] == brute([r[1] for r in rows], "0.01")
    assert row["c50"] is None


def test_empty_input_gives_one_null_row(spark):
    df = spark.createDataFrame([], "v double")
    (row,) = exact_percentiles(df, [], [Percentile("m", "v", "0.5")]).collect()
    assert row["m"] is None


def test_rejects_bad_probability():
    with pytest.raises(ValueError):
        Percentile("x", "v", "0").prob
    with pytest.raises(ValueError):
        Percentile("x", "v", "1.5").prob

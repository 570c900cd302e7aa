"""Least squares within groups against numpy with one explicit column per group."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatscope import jobs
from flatscope.operators.fixed_effects import NotUnique, fit_within_groups
from flatscope.plans import price_drivers
from flatscope.sources.tables import load_listing_tables
from tests.conftest import tables_dir


def with_dummies(groups, x, y):
    """Coefficients and standard errors from the full design matrix."""
    names = sorted(set(groups))
    design = np.hstack([x, np.array([[g == n for n in names] for g in groups], dtype=float)])
    b, *_ = np.linalg.lstsq(design, y, rcond=None)
    left = y - design @ b
    variance = left @ left / (len(y) - design.shape[1]) * np.linalg.pinv(design.T @ design)
    return b[:x.shape[1]], np.sqrt(np.diag(variance))[:x.shape[1]]


def test_listings_match_explicit_dummies(spark):
    tables = load_listing_tables(spark, tables_dir("sf0.01"))
    rows = price_drivers.driver_rows(tables).toPandas()
    names = list(price_drivers.ATTRIBUTES)
    b, e = with_dummies(list(zip(rows.city_id, rows.year)), rows[names].to_numpy(), rows.ln_unit_price.to_numpy())
    got = {r.attribute: r for r in jobs.price_drivers(spark, tables_dir("sf0.01")).collect()}
    assert list(got) == names and {r.listings for r in got.values()} == {len(rows)}
    assert np.allclose([got[n].coefficient for n in names], b, rtol=1e-6)
    assert np.allclose([got[n].std_error for n in names], e, rtol=1e-6)


def test_one_factor_on_all_prices_changes_nothing(spark):
    tables = load_listing_tables(spark, tables_dir("sf0.01"))
    dearer = tables.replace(advertisement=tables.advertisement.withColumn("last_price", F.col("last_price") * 3))
    before, after = [price_drivers.price_drivers(t).toPandas() for t in (tables, dearer)]
    assert np.allclose(before.coefficient, after.coefficient) and np.allclose(before.std_error, after.std_error)


@pytest.mark.parametrize("columns", [lambda a, b, g: (a, 2 * a), lambda a, b, g: (a, g), lambda a, b, g: (a, 7 + 0 * a)])
def test_a_fit_that_is_not_unique_fails(spark, columns):
    rng = np.random.default_rng(1)
    group = np.repeat(np.arange(5.0), 20)
    x, y = columns(rng.normal(size=100), rng.normal(size=100), group)
    rows = spark.createDataFrame([(int(g), float(p), float(q), float(r)) for g, p, q, r in zip(group, x, y, rng.normal(size=100))],
                                 "g int, x double, y double, z double")
    with pytest.raises(NotUnique):
        fit_within_groups(rows, ["g"], "z", ["x", "y"])
    with pytest.raises(NotUnique):
        fit_within_groups(rows.limit(0), ["g"], "z", ["x"])
    assert fit_within_groups(rows, ["g"], "z", ["x"]).rows == 100

"""Least squares with a separate intercept for every group.

An intercept per group is the same as subtracting the group's mean from every
column. What the fit then needs are sums of products of the centred columns: one
small matrix, however many groups and rows there are. Spark computes the
covariances of each group in one pass, with partial aggregation and without
subtracting large numbers from each other, and adds them up over the groups.
The driver solves the small system.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Least eigenvalue of the attributes' correlations within groups. Below it, one attribute follows from others.
LEAST_EIGENVALUE = 1e-9


class NotUnique(ValueError):
    """No single set of coefficients fits best."""


@dataclass(frozen=True)
class Fit:
    """Coefficients and their classical standard errors, in the order of the attributes."""

    coefficients: list[float]
    std_errors: list[float]
    rows: int
    groups: int


def fit_within_groups(df: DataFrame, groups: list[str], outcome: str, attributes: list[str]) -> Fit:
    """Regress ``outcome`` on ``attributes`` with an intercept per group.

    Rows must hold no nulls in these columns. Fails with :class:`NotUnique` if an
    attribute doesn't vary within groups or follows from the others, or if rows are
    too few for standard errors.
    """
    columns = [*attributes, outcome]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), *[
        (F.covar_pop(columns[i], columns[j]) * F.count(F.lit(1))).alias(f"s{i}_{j}") for i, j in pairs])
    total = moments.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"),
                        *[F.sum(f"s{i}_{j}").alias(f"s{i}_{j}") for i, j in pairs]).first()
    rows, k = total["rows"] or 0, len(attributes)
    free = rows - total["groups"] - k
    if free <= 0:
        raise NotUnique(f"{rows} rows in {total['groups']} groups are too few for {k} attributes")
    products = np.zeros((k + 1, k + 1))
    for i, j in pairs:
        products[i, j] = products[j, i] = total[f"s{i}_{j}"]
    inner, scale = products[:k, :k], np.sqrt(np.diag(products)[:k])
    if not scale.all():
        raise NotUnique(f"{attributes[int(np.argmin(scale))]} does not vary within any group")
    correlations = inner / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < LEAST_EIGENVALUE:
        raise NotUnique("an attribute follows from the others within groups")
    inverse = np.linalg.inv(correlations) / np.outer(scale, scale)
    coefficients = inverse @ products[:k, k]
    left_over = max(0.0, float(products[k, k] - coefficients @ products[:k, k]))
    errors = np.sqrt(np.diag(inverse) * left_over / free)
    return Fit(coefficients.tolist(), errors.tolist(), rows, total["groups"])

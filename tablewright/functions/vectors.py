"""Column expressions for feature vectors stored as plain numeric arrays."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    expr,
    greatest,
    lit,
    raise_error,
    sqrt,
    when,
    zip_with,
)

from tablewright.functions.values import ColumnOrName, column, quoted

Metric = str | float

# Minkowski order p for each named metric.
NAMED_METRICS = {"manhattan": 1.0, "euclidean": 2.0, "chebyshev": math.inf}


def get_minkowski_order(metric: Metric) -> float:
    """Return the Minkowski order p for a metric given by name or as a number of at least 1."""
    order = (
        NAMED_METRICS.get(metric, math.nan)
        if isinstance(metric, str)
        else float(metric)
    )
    if not order >= 1:
        raise ValueError(
            f"metric must be one of {list(NAMED_METRICS)} or an order of at least 1, not {metric!r}"
        )
    return order


def vector(col_names: Iterable[str], element_type: str = "double") -> Column:
    """Assemble the named columns into an array of ``element_type``."""
    return expr(
        "array("
        + ", ".join(f"CAST({quoted(name)} AS {element_type})" for name in col_names)
        + ")"
    )


def all_finite(values: ColumnOrName) -> Column:
    """Check that the vector contains no null, NaN or infinity. The result is never null."""
    elements = column(values)
    # array_contains returns null rather than false if there is no match and the array contains a null.
    no_missing = ~array_contains(elements, math.nan)
    return coalesce(
        no_missing
        & (array_min(elements) > -math.inf)
        & (array_max(elements) < math.inf),
        lit(False),
    )


def norm(values: ColumnOrName, metric: Metric = "euclidean") -> Column:
    """Return the vector's norm, or null if any element is null or non-finite."""
    order = get_minkowski_order(metric)
    elements = column(values).cast("array<double>")
    if order == math.inf:
        magnitude = greatest(array_max(elements), -array_min(elements), lit(0.0))
    elif order == 1:
        magnitude = aggregate(elements, lit(0.0), lambda acc, x: acc + F.abs(x))
    elif order == 2:
        magnitude = sqrt(aggregate(elements, lit(0.0), lambda acc, x: acc + x * x))
    else:
        magnitude = aggregate(
            elements, lit(0.0), lambda acc, x: acc + F.abs(x) ** order
        ) ** (1 / order)
    return when(all_finite(values), magnitude)


def difference(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the element-wise difference in double precision. Mismatched lengths raise an error at execution time."""
    left, right = column(first), column(second)
    diffs = zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    length_mismatch = array_size(left) != array_size(right)
    return when(
        length_mismatch, raise_error(lit("vectors differ in length"))
    ).otherwise(diffs)


def distance(
    first: ColumnOrName, second: ColumnOrName, metric: Metric = "euclidean"
) -> Column:
    """Return the Manhattan, Euclidean, Chebyshev or general Minkowski distance between two vectors.

    The result is null if either vector has a null or non-finite element.
    """
    return norm(difference(first, second), metric)

"""Scalar expressions for missing values, non-finite numbers and integer conversion."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, exp, isnan, lit, md5, nullif, rint, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both support Parquet predicate pushdown.
    """
    col = column(value)
    return (col > -math.inf) & (col < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), column(value))


def missing_to_null(value: ColumnOrName, data_type: DataType) -> Column:
    """Replace NaN or empty strings with null, depending on ``data_type``."""
    if isinstance(data_type, DoubleType | FloatType):
        return when(~isnan(column(value)), column(value))
    if isinstance(data_type, StringType):
        return nullif(column(value), lit(""))
    return column(value)


def is_present(
    value: ColumnOrName, data_type: DataType, *, finite: bool = False
) -> Column:
    """Return a predicate that filters out null, NaN and empty strings, and also infinities if ``finite`` is set."""
    if isinstance(data_type, DoubleType | FloatType):
        return is_finite(value) if finite else column(value) <= math.inf
    if isinstance(data_type, StringType):
        return column(value) != ""
    return column(value).isNotNull()


def truncate(value: ColumnOrName) -> Column:
    """Truncate toward zero to a bigint. Non-finite and out-of-range values become null."""
    return column(value).try_cast("bigint")


def round_half_even(value: ColumnOrName) -> Column:
    """Round to the nearest int, with ties to even. Non-finite and out-of-range values become null."""
    return rint(column(value)).try_cast("int")


def threshold_label(
    value: ColumnOrName, threshold: float, low_label: str, high_label: str
) -> Column:
    """Return ``low_label`` below ``threshold``, ``high_label`` at or above it, and null for null or NaN."""
    col = column(value)
    return when(col < threshold, low_label).when(col <= math.inf, high_label)


def indicator(value: ColumnOrName, category: object) -> Column:
    """Return 1 if the value equals ``category`` and 0 otherwise, using null-safe equality."""
    return column(value).eqNullSafe(category).cast("int")


def normal_density(
    value: ColumnOrName, mean: Column | float = 0.0, stddev: Column | float = 1.0
) -> Column:
    """Evaluate the normal probability density function at the value."""
    z = (column(value) - mean) / stddev
    return exp(z * z * -0.5) / (stddev * math.sqrt(2 * math.pi))


def shuffle_key(key: ColumnOrName, seed: int) -> Column:
    """Return the hex MD5 of ``<seed>:<key>`` as a pseudorandom sort key, stable across partitionings and retries."""
    return md5(concat(lit(f"{seed}:"), column(key).cast("string")))

"""Feature scalers that are fitted on training data and applied to any DataFrame with a ``features`` array.

Each feature is fitted on its finite values only. Non-finite entries, and features with no finite training values,
scale to null. A zero divisor is replaced with 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from tablewright.functions.values import finite_or_null
from tablewright.functions.vectors import norm
from tablewright.operators.quantiles import ValueFrequencies

Scaler = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AffineScaler:
    """Scales feature ``i`` to ``(x - centre) / divisor``, where ``terms[i]`` is ``(centre, divisor)``."""

    terms: dict[int, tuple[float, float]]

    def __call__(self, rows: DataFrame) -> DataFrame:
        def build_term_sql(term_index: int) -> str:
            indices = range(max(self.terms, default=0) + 1)
            literals = (
                (
                    f"double('{self.terms[i][term_index]!r}')"
                    if i in self.terms
                    else "double(NULL)"
                )
                for i in indices
            )
            return f"get(array({', '.join(literals)}), i)"

        scaled_sql = f"transform(features, (x, i) -> if(abs(x) < double('inf'), (x - {build_term_sql(0)}) / {build_term_sql(1)}, NULL))"
        return rows.withColumn("features", expr(scaled_sql))


def _entries(rows: DataFrame) -> DataFrame:
    exploded_df = rows.select(posexplode("features").alias("feature", "x"))
    return exploded_df.withColumn("x", finite_or_null("x").cast("double"))


def _scaler_from_stats(stats_df: DataFrame) -> AffineScaler:
    stats = stats_df.select("feature", "centre", "divisor").dropna().collect()
    return AffineScaler(
        {feature: (centre, divisor or 1.0) for feature, centre, divisor in stats}
    )


def fit_standard(rows: DataFrame) -> AffineScaler:
    """Fit a scaler using the mean and population standard deviation. Constant features scale to exactly 0."""
    centre = expr("if(min(x) = max(x), min(x), avg(x)) AS centre")
    divisor = expr("if(min(x) = max(x), 0, stddev_pop(x)) AS divisor")
    return _scaler_from_stats(_entries(rows).groupBy("feature").agg(centre, divisor))


def fit_minmax(rows: DataFrame) -> AffineScaler:
    """Fit a scaler that maps the training range to [0, 1]. Out-of-range values are not clipped."""
    ranges_df = (
        _entries(rows)
        .groupBy("feature")
        .agg(expr("min(x) AS centre"), expr("max(x) - min(x) AS divisor"))
    )
    return _scaler_from_stats(ranges_df)


def fit_robust(rows: DataFrame) -> AffineScaler:
    """Fit a scaler that centres on the exact median and divides by the exact interquartile range."""
    quartiles_df = ValueFrequencies.of(_entries(rows), "x", ["feature"]).quartiles()
    return _scaler_from_stats(
        quartiles_df.selectExpr("feature", "median AS centre", "q3 - q1 AS divisor")
    )


def normalize_rows(rows: DataFrame) -> DataFrame:
    """Scale each vector to unit length and add its original length as ``norm``. Zero vectors are unchanged."""
    unit_vector = expr(
        "if(norm IS NULL, NULL, transform(features, x -> if(norm = 0, x, x / norm)))"
    )
    return rows.withColumn("norm", norm("features")).withColumn("features", unit_vector)


SCALERS: dict[str, Callable[[DataFrame], Scaler]] = {
    "none": lambda train_df: lambda rows: rows,
    "normalize": lambda train_df: lambda rows: normalize_rows(rows).drop("norm"),
    "standard": fit_standard,
    "minmax": fit_minmax,
    "robust": fit_robust,
}

"""Bootstrap confidence intervals for group means."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    xxhash64,
)

from tablewright.functions.values import column, is_finite
from tablewright.operators.aggregates import group_count
from tablewright.operators.joins import join_on_groups
from tablewright.runtime import materialize


def mean_with_interval(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    *,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``row_count``, exact ``mean`` and percentile confidence interval (``ci_low``, ``ci_high``).

    Uses the Poisson bootstrap: each resample gives each row a Poisson(1) weight, so rows are sampled independently.
    Duplicate values are aggregated first and given a single Poisson(copies) weight, which has the same distribution.
    Sampling is seeded by group and value, so the result does not depend on partitioning.
    """
    values = df.where(is_finite(value_col)).select(
        *keys, column(value_col).cast("double").alias("value")
    )
    value_counts = materialize(group_count(values, [*keys, "value"], "copies"))

    @pandas_udf("array<bigint>")
    def draw_weights(seeds: pd.Series, counts: pd.Series) -> pd.Series:
        unsigned_seeds = seeds.to_numpy().astype(np.uint64)
        return pd.Series(
            [
                np.random.default_rng(s).poisson(c, resamples)
                for s, c in zip(unsigned_seeds, counts)
            ]
        )

    weights = posexplode(
        draw_weights(xxhash64(lit(seed), *keys, "value"), "copies")
    ).alias("resample", "taken")
    means = value_counts.select(*keys, "value", weights).groupBy(*keys, "resample")
    means = means.agg(expr("try_divide(sum(value * taken), sum(taken)) AS mean"))
    tail_prob = (1 - level) / 2
    intervals = means.groupBy(*keys).agg(
        percentile("mean", [tail_prob, 1 - tail_prob]).alias("ends")
    )
    exact_stats = value_counts.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"),
        expr("sum(value * copies) / sum(copies) AS mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    # Clamp the bounds: floating-point error could push the mean of a constant resample just outside the value range.
    ci_bounds = [
        expr(f"least(greatest(ends[{i}], low), high) AS {name}")
        for i, name in enumerate(("ci_low", "ci_high"))
    ]
    return join_on_groups(exact_stats, intervals, keys).select(
        *keys, "row_count", "mean", *ci_bounds
    )

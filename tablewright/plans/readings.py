"""Per-series distribution statistics for the numeric values in ``readings``.

Each ``*_SQL`` constant is the DuckDB equivalent of the function above it; the tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, cos, sin, sqrt, tan, when

from tablewright.functions.values import finite_or_null, round_half_even
from tablewright.operators.distributions import histogram, with_normal_density
from tablewright.operators.quantiles import (
    ValueFrequencies,
    approx_quantiles,
    match_quantiles,
)
from tablewright.sources.parquet import load_table


def histogram_with_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 25-bin density histogram per series, flagging the modal bin and adding the standard normal density."""
    histogram_df = with_normal_density(
        histogram(load_table(spark, data_dir, "readings"), "value", ["series"], bins=25)
    )
    return histogram_df.select(
        "series",
        "bin",
        "lower_edge",
        "upper_edge",
        "row_count",
        "density",
        "normal_density",
        "is_mode",
    )


HISTOGRAM_WITH_NORMAL_SQL = """
WITH finite AS (SELECT series, value FROM readings WHERE isfinite(value)),
ranges AS (
    SELECT series, count(*) AS n, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM finite GROUP BY 1),
counts AS (
    SELECT f.series, least(24, floor(25 * (value - lo) / (hi - lo))) AS bin, count(*) AS c
    FROM finite f JOIN ranges r ON f.series IS NOT DISTINCT FROM r.series GROUP BY ALL),
grid AS (SELECT *, (hi - lo) / 25 AS width, unnest(range(25)) AS bin FROM ranges)
SELECT g.series, g.bin::INT AS bin, lo + g.bin * width AS lower_edge, lo + (g.bin + 1) * width AS upper_edge,
       coalesce(c, 0) AS row_count, coalesce(c, 0) / (n * width) AS density,
       exp(-0.5 * pow(lo + (g.bin + 0.5) * width, 2)) / sqrt(2 * pi()) AS normal_density,
       row_number() OVER (PARTITION BY g.series ORDER BY c DESC NULLS LAST, g.bin) = 1 AS is_mode
FROM grid g LEFT JOIN counts ON g.series IS NOT DISTINCT FROM counts.series AND g.bin = counts.bin
"""


def series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles per series in 5% steps."""
    return ValueFrequencies.of(
        load_table(spark, data_dir, "readings"), "value", ["series"]
    ).quantiles()


SERIES_QUANTILES_SQL = f"""
SELECT series, unnest(range(0, 101, 5))::INT AS "percent", unnest(quantiles) AS quantile_value
FROM (SELECT series, quantile_cont(value, {[percent / 100 for percent in range(0, 101, 5)]}) AS quantiles
      FROM readings WHERE isfinite(value) GROUP BY 1)
"""


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per series in 5% steps, within 0.1% rank error, in a single pass without sorting."""
    return approx_quantiles(
        load_table(spark, data_dir, "readings"), "value", ["series"]
    )


def qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the quantiles of the uniform and normal series for a Q-Q plot."""
    return match_quantiles(
        load_table(spark, data_dir, "readings"),
        "value",
        "series",
        ["uniform", "normal"],
    )


QQ_TABLE_SQL = f"""
SELECT step::INT AS "percent", max(quantile_value) FILTER (series = 'uniform') AS uniform_value,
       max(quantile_value) FILTER (series = 'normal') AS normal_value
FROM range(0, 101, 5) AS steps(step) LEFT JOIN ({SERIES_QUANTILES_SQL}) q ON q."percent" = step GROUP BY step
"""


def column_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quadratic, trigonometric, square root and half-to-even rounding functions to each finite reading."""
    x = col("x")
    return (
        load_table(spark, data_dir, "readings")
        .withColumn("x", finite_or_null("value"))
        .select(
            "row_id",
            (x * x - 3).alias("parabola"),
            (3 - x * x).alias("mirrored"),
            sin(x).alias("sine"),
            cos(x).alias("cosine"),
            tan(x).alias("tangent"),
            when(x >= 0, sqrt(x)).alias("root"),
            round_half_even(x).alias("rounded"),
        )
    )


COLUMN_MATH_SQL = """
SELECT row_id, x * x - 3 AS parabola, 3 - x * x AS mirrored, sin(x) AS sine, cos(x) AS cosine, tan(x) AS tangent,
       CASE WHEN x >= 0 THEN sqrt(x) END AS root, TRY_CAST(round_even(x, 0) AS INT) AS rounded
FROM (SELECT row_id, CASE WHEN isfinite(value) THEN value END AS x FROM readings)
"""

"""Statistics for passenger age and fare charts, computed over complete cases only.

Each ``*_SQL`` constant is the DuckDB equivalent of the function above it; the tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import cleaning, distributions
from tablewright.operators.aggregates import pivot_mean
from tablewright.operators.bootstrap import mean_with_interval
from tablewright.operators.ordering import number_rows
from tablewright.sources.parquet import load_table

PROFILE_COLUMNS = ("survived", "pclass", "sex", "age", "fare", "embarked")
PORT_COLUMNS = {"C": "port_c", "Q": "port_q", "S": "port_s"}


def complete_cases(passengers: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column, select the profile columns, and cast age and fare to integers."""
    return (
        passengers.transform(cleaning.drop_missing, finite=True)
        .transform(cleaning.project, PROFILE_COLUMNS, optional=["row_id"])
        .transform(cleaning.cast_columns, {"age": "bigint", "fare": "bigint"})
    )


_COMPLETE_CASES_CTE = """
complete AS (
    SELECT row_id, survived, pclass, sex, trunc(age)::BIGINT AS age, trunc(fare)::BIGINT AS fare, embarked
    FROM passengers
    WHERE passenger_id IS NOT NULL AND voyage_id IS NOT NULL AND survived IS NOT NULL AND pclass IS NOT NULL
      AND siblings IS NOT NULL AND isfinite(age) AND isfinite(fare)
      AND name <> '' AND sex <> '' AND ticket <> '' AND cabin <> '' AND embarked <> '')"""

_BINNING_CTE = """
{0}_bins AS (
    SELECT n, low, span, deviation, CASE WHEN span = 0 THEN 1 ELSE
        greatest(ceil(log2(n) + 1), CASE WHEN iqr > 0 THEN ceil(span * cbrt(n) / (2 * iqr)) END) END::INT AS bins
    FROM (SELECT count(*) AS n, min({0})::DOUBLE AS low, (max({0}) - min({0}))::DOUBLE AS span,
                 quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25) AS iqr, stddev_samp({0}) AS deviation
          FROM complete HAVING count(*) > 0)),
{0}_binned AS (
    SELECT row_id, CASE WHEN span = 0 THEN 0 ELSE least(bins - 1, floor(bins * ({0} - low) / span)) END::INT AS {0}_bin
    FROM complete, {0}_bins)"""


def _load_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_cases(load_table(spark, data_dir, "passengers"))


def passenger_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete cases with consecutive zero-based IDs."""
    return number_rows(_load_complete_cases(spark, data_dir), ["row_id"]).select(
        "id", *PROFILE_COLUMNS
    )


PASSENGER_COMPLETE_CASES_SQL = f"""
WITH {_COMPLETE_CASES_CTE}
SELECT row_number() OVER (ORDER BY row_id) - 1 AS id, * EXCLUDE (row_id) FROM complete
"""


def age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age quartiles, whiskers and outliers by survival status."""
    stats_df = distributions.box_stats(
        _load_complete_cases(spark, data_dir), "age", ["survived"]
    )
    return cleaning.rename_columns(stats_df, {"outliers": "outlier_ages"})


AGE_BOX_STATS_SQL = f"""
WITH {_COMPLETE_CASES_CTE},
boxes AS (
    SELECT survived, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3
    FROM complete GROUP BY 1),
fenced AS (
    SELECT *, age BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM complete JOIN boxes USING (survived))
SELECT survived, count(*) AS row_count, q1, median, q3,
       least(min(age) FILTER (inside), q1) AS whisker_low, greatest(max(age) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count,
       coalesce(list_sort(list(DISTINCT age) FILTER (NOT inside)), []) AS outlier_ages
FROM fenced GROUP BY survived, q1, median, q3
"""


def age_mean_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age by class and survival status, with a 95% confidence interval from 1,000 bootstrap resamples."""
    means_df = mean_with_interval(
        _load_complete_cases(spark, data_dir), "age", ["pclass", "survived"]
    )
    return cleaning.rename_columns(means_df, {"mean": "mean_age"})


def fare_auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fare histogram with the bin count derived from the data."""
    return distributions.auto_histogram(_load_complete_cases(spark, data_dir), "fare")


FARE_AUTO_HISTOGRAM_SQL = f"""
WITH {_COMPLETE_CASES_CTE}, {_BINNING_CTE.format("fare")}
SELECT bin::INT AS bin,
       low + bin * span / bins - if(span = 0, 0.5, 0) AS lower_edge,
       low + (bin + 1) * span / bins + if(span = 0, 0.5, 0) AS upper_edge,
       (SELECT count(*) FROM fare_binned WHERE fare_bin = bin) AS row_count
FROM (SELECT *, unnest(range(bins)) AS bin FROM fare_bins)
"""


def fare_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of fares at 200 points, along with values scaled to the histogram counts."""
    return distributions.density_curve(_load_complete_cases(spark, data_dir), "fare")


FARE_DENSITY_CURVE_SQL = f"""
WITH {_COMPLETE_CASES_CTE}, {_BINNING_CTE.format("fare")},
grid AS (
    SELECT point, low + point * span / 199 AS x, deviation * pow(n, -0.2) AS h, n * span / bins AS area
    FROM fare_bins, range(200) AS points(point) WHERE span > 0),
curve AS (
    SELECT point, x, area, avg(exp(-0.5 * pow((x - fare) / h, 2)) / (h * sqrt(2 * pi()))) AS raw
    FROM grid, complete GROUP BY ALL)
SELECT point::INT AS point, x AS fare, if(raw < 1e-300, 0, raw) AS density, density * area AS scaled_count FROM curve
"""


def age_fare_joint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint histogram of age and fare, with both marginal histograms."""
    return distributions.joint_counts(
        _load_complete_cases(spark, data_dir), "age", "fare"
    )


AGE_FARE_JOINT_COUNTS_SQL = f"""
WITH {_COMPLETE_CASES_CTE}, {_BINNING_CTE.format("age")}, {_BINNING_CTE.format("fare")},
cells AS (
    SELECT age_bin, fare_bin, count(*) AS row_count FROM age_binned JOIN fare_binned USING (row_id)
    GROUP BY GROUPING SETS ((age_bin, fare_bin), (age_bin), (fare_bin)))
SELECT age_bin, fare_bin, a.low + age_bin * a.span / a.bins AS age_from,
       f.low + fare_bin * f.span / f.bins AS fare_from, row_count
FROM cells, age_bins a, fare_bins f
"""


def class_port_age_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean age by ticket class and embarkation port for a heat map."""
    return pivot_mean(
        _load_complete_cases(spark, data_dir), "pclass", "embarked", "age", PORT_COLUMNS
    )


CLASS_PORT_AGE_PIVOT_SQL = f"""
WITH {_COMPLETE_CASES_CTE}
SELECT pclass, avg(age) FILTER (embarked = 'C') AS port_c, avg(age) FILTER (embarked = 'Q') AS port_q,
       avg(age) FILTER (embarked = 'S') AS port_s
FROM complete GROUP BY 1
"""

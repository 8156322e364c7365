"""Summary tables for histograms, density curves, box plots and joint plots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, when

from tablewright.functions.values import ColumnOrName, column, is_finite, normal_density
from tablewright.operators.aggregates import group_count
from tablewright.operators.joins import join_on_groups
from tablewright.operators.quantiles import ValueFrequencies
from tablewright.runtime import map_concurrently, materialize

MIN_DENSITY = 1e-300


def histogram(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), bins: int = 25
) -> DataFrame:
    """Compute an equal-width histogram of each group's finite values, including empty bins.

    Returns the keys, ``bin``, ``lower_edge``, ``upper_edge``, ``row_count``, ``density`` and ``is_mode``, which flags
    the bin with the highest count (the lowest such bin on a tie). The last bin includes its upper edge. The range of a
    constant group is padded by 0.5 on each side.
    """
    values = df.filter(is_finite(value_col)).select(
        *keys, column(value_col).cast("double").alias("value")
    )
    pad = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = values.groupBy(*keys).agg(
        expr(f"min(value) - {pad} AS low"), expr(f"max(value) + {pad} AS high")
    )
    bin_id = expr(
        f"int(least({bins - 1}, floor(coalesce(try_divide({bins} * (value - low), high - low), 0)))) AS bin"
    )
    counts = group_count(
        join_on_groups(values, ranges, keys), [*keys, "low", "high", bin_id], "rows"
    )
    groups = counts.groupBy(*keys, "low", expr(f"(high - low) / {bins} AS width")).agg(
        expr("map_from_entries(collect_list(struct(bin, rows))) AS filled"),
        expr("sum(rows) AS total"),
        expr("min_by(bin, struct(-rows, bin)) AS fullest"),
    )
    return (
        groups.withColumn("bin", expr(f"explode(sequence(0, {bins - 1}))"))
        .withColumn("row_count", expr("coalesce(filled[bin], 0)"))
        .select(
            *keys,
            "bin",
            expr("low + bin * width AS lower_edge"),
            expr("low + (bin + 1) * width AS upper_edge"),
            "row_count",
            expr("try_divide(row_count, total * width) AS density"),
            expr("bin = fullest AS is_mode"),
        )
    )


def with_normal_density(
    bins: DataFrame, mean: float = 0.0, stddev: float = 1.0
) -> DataFrame:
    """Add ``normal_density`` at each bin's centre, to compare a histogram with a normal distribution."""
    return bins.withColumn(
        "normal_density",
        normal_density(expr("(lower_edge + upper_edge) / 2"), mean, stddev),
    )


@dataclass(frozen=True)
class Binning:
    """Equal-width bins fitted to a sample, using the larger of the Sturges and Freedman-Diaconis bin counts."""

    rows: int
    low: float
    span: float
    bins: int

    @classmethod
    def fit(cls, sample: ValueFrequencies) -> Binning:
        """Fit bins to an ungrouped sample. A constant sample gets one bin and an empty sample gets none."""
        percentiles = {
            row.percent: row.quantile_value
            for row in sample.quantiles([0, 25, 75, 100]).collect()
        }
        if not percentiles:
            return cls(rows=0, low=0.0, span=0.0, bins=0)
        row_count = sample.rows
        span = percentiles[100] - percentiles[0]
        iqr = percentiles[75] - percentiles[25]
        sturges = math.ceil(math.log2(row_count) + 1)
        freedman_diaconis = (
            math.ceil(span * math.cbrt(row_count) / (2 * iqr)) if iqr > 0 else 0
        )
        return cls(
            row_count,
            percentiles[0],
            span,
            max(sturges, freedman_diaconis) if span > 0 else 1,
        )

    def bin_of(self, value_col: ColumnOrName) -> Column:
        """Return the bin index of a value."""
        if self.span == 0:
            return lit(0)
        return least(
            lit(self.bins - 1),
            floor((column(value_col) - self.low) * self.bins / self.span),
        ).cast("int")

    def lower_edge(self, bin_id: ColumnOrName) -> Column:
        """Return the lower edge of a bin."""
        return column(bin_id) * self.span / max(self.bins, 1) + self.low


def auto_histogram(df: DataFrame, value_col: ColumnOrName) -> DataFrame:
    """Fit a ``Binning`` and return ``bin``, ``lower_edge``, ``upper_edge`` and ``row_count``, including empty bins."""
    sample = ValueFrequencies.of(df, value_col)
    binning = Binning.fit(sample)
    pad = 0.5 if binning.span == 0 else 0.0
    all_bins = df.sparkSession.range(binning.bins).selectExpr(
        "int(id) AS bin", "0L AS copies"
    )
    counts = all_bins.union(sample.table.select(binning.bin_of("value"), "copies"))
    return counts.groupBy("bin").agg(
        (binning.lower_edge("bin") - pad).alias("lower_edge"),
        (binning.lower_edge(col("bin") + 1) + pad).alias("upper_edge"),
        F.sum("copies").alias("row_count"),
    )


def density_curve(df: DataFrame, value_col: str, num_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate (Scott's bandwidth) at evenly spaced points over the value range.

    Returns the ``point`` index, its coordinate in ``value_col``, ``density`` and ``scaled_count``, the density scaled
    to ``auto_histogram`` counts. Every value contributes to every point. The result is empty if there are fewer than
    two distinct values.
    """
    sample = ValueFrequencies.of(df, value_col)
    binning = Binning.fit(sample)
    bandwidth = (
        _sample_deviation(sample, binning.low) * binning.rows**-0.2
        if binning.span > 0
        else 1.0
    )
    grid_x = col("point") * binning.span / (num_points - 1) + binning.low
    terms = sample.table.filter(lit(binning.span > 0)).withColumn(
        "point", expr(f"explode(sequence(0, {num_points - 1}))")
    )
    mean_kernel = F.sum(
        col("copies") * normal_density(grid_x, col("value"), bandwidth)
    ) / F.sum("copies")
    curve = terms.groupBy("point").agg(
        when(mean_kernel < MIN_DENSITY, 0.0).otherwise(mean_kernel).alias("density")
    )
    area = binning.rows * binning.span / max(binning.bins, 1)
    return curve.select(
        "point",
        grid_x.alias(value_col),
        "density",
        (col("density") * area).alias("scaled_count"),
    )


def _sample_deviation(sample: ValueFrequencies, origin: float) -> float:
    """Compute the sample standard deviation, shifting by an observed value to avoid catastrophic cancellation."""
    offset = col("value") - origin
    frequency = col("copies")
    total, sum_squares = sample.table.agg(
        F.sum(frequency * offset), F.sum(frequency * offset * offset)
    ).first()
    return math.sqrt((sum_squares - total**2 / sample.rows) / (sample.rows - 1))


def joint_counts(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Compute a 2D histogram with marginal counts. In marginal rows, the other axis is null.

    Each axis has its own ``Binning`` and the columns ``<name>_bin`` and ``<name>_from``. Empty cells are omitted.
    """
    names = (x_col, y_col)
    pair_counts = materialize(
        group_count(df.filter(is_finite(x_col) & is_finite(y_col)), names, "_rows")
    )
    fitted = map_concurrently(
        df.sparkSession,
        lambda name: Binning.fit(
            ValueFrequencies.of(pair_counts, name, weight="_rows")
        ),
        names,
    )
    binnings = dict(zip(names, fitted))
    bin_cols = [f"{name}_bin" for name in names]
    binned = pair_counts.withColumns(
        {f"{name}_bin": binning.bin_of(name) for name, binning in binnings.items()}
    )
    counts = binned.groupingSets([bin_cols, bin_cols[:1], bin_cols[1:]], *bin_cols).agg(
        F.sum("_rows").alias("row_count")
    )
    edges = [
        binning.lower_edge(f"{name}_bin").alias(f"{name}_from")
        for name, binning in binnings.items()
    ]
    return counts.select(*bin_cols, *edges, "row_count")


def box_stats(
    df: DataFrame, value_col: ColumnOrName, keys: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Return each group's ``row_count``, quartiles, whiskers, ``outlier_count`` and distinct ``outliers``.

    A whisker ends at the furthest value within ``iqr_factor`` interquartile ranges of the box, never inside the box.
    """
    sample = ValueFrequencies.of(df, value_col, keys)
    is_inlier = expr(
        f"value BETWEEN q1 - {iqr_factor}D * (q3 - q1) AND q3 + {iqr_factor}D * (q3 - q1)"
    )
    flagged = join_on_groups(sample.table, sample.quartiles(), keys).withColumn(
        "inside", is_inlier
    )
    return flagged.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"),
        *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
        expr("least(min(if(inside, value, NULL)), max(q1)) AS whisker_low"),
        expr("greatest(max(if(inside, value, NULL)), max(q3)) AS whisker_high"),
        expr("sum(if(inside, 0, copies)) AS outlier_count"),
        expr("sort_array(collect_list(if(inside, NULL, value))) AS outliers"),
    )

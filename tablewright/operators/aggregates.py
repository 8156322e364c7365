"""Grouped aggregations. Each uses partial aggregation before the shuffle, so a skewed group is not a bottleneck."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnan,
    posexplode,
    row_number,
    when,
)

from tablewright.functions.text import words
from tablewright.functions.values import ColumnOrName, column, finite_or_null
from tablewright.runtime import collect_bounded, materialize

MAX_PIVOT_COLUMNS = 10_000


def group_mean(
    df: DataFrame, keys: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Return the mean of each group's finite values, or null if it has none. Null keys form their own group."""
    return df.groupBy(*keys).agg(avg(finite_or_null(value_col)).alias(output_col))


def group_count(
    df: DataFrame, keys: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def group_max(
    df: DataFrame, keys: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Return the maximum of each group, ignoring NaN, which Spark would rank above every number."""
    return df.groupBy(*keys).agg(
        F.max(when(~isnan(value_col), column(value_col))).alias(output_col)
    )


def mean_vectors(df: DataFrame, key: str) -> DataFrame:
    """Return the element-wise ``mean`` of each group's ``features``."""
    element_means = (
        df.select(key, posexplode("features"))
        .groupBy(key, "pos")
        .agg(avg("col").alias("mean"))
    )
    return element_means.groupBy(key).agg(
        expr("sort_array(collect_list(struct(pos, mean))).mean AS mean")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows of each group in the given order.

    For limits up to 1,000, Spark applies the group limit within each partition before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= limit).drop("_rank")


def rows_at_maximum(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows tied for the maximum value of a column."""
    return df.filter(col(value_col) == df.agg(F.max(value_col)).scalar())


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Return each ``word`` in a text column with its number of ``occurrences``."""
    return group_count(
        df.select(explode(words(text_col)).alias("word")), ["word"], "occurrences"
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of several columns of the same type, each with its column's exact distinct count.

    Null counts as one value. The counts are broadcast because there is only one row per column.
    """
    values = materialize(
        df.unpivot([], list(columns), "column_name", "distinct_value").distinct()
    )
    return values.join(
        broadcast(group_count(values, ["column_name"], "distinct_count")), "column_name"
    )


def pivot_mean(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    columns: Mapping[object, str] | None = None,
) -> DataFrame:
    """Build a pivot table of means, with null in empty cells.

    ``columns`` maps the values of ``pivot_col`` to column names. If omitted, every non-null value gets a column.
    """
    if columns is None:
        values = collect_bounded(
            df.select(pivot_col).dropna().distinct(),
            MAX_PIVOT_COLUMNS,
            f"values of {pivot_col}",
        )
        columns = {key: str(key) for (key,) in sorted(values)}

    def build_mean_expr(key: object) -> Column:
        return avg(when(column(pivot_col) == key, finite_or_null(value_col)))

    return df.groupBy(index_col).agg(
        *(build_mean_expr(key).alias(name) for key, name in columns.items())
    )

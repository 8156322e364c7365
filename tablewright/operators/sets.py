"""Set operations on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_by_position(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates and using the first DataFrame's column names."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def union_tagged(
    dfs_by_tag: Mapping[object, DataFrame], tag_column: str = "source"
) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(tag).alias(tag_column), "*") for tag, df in dfs_by_tag.items()
    )


def except_distinct(
    df: DataFrame, columns: Sequence[str], include: Column, exclude: Column
) -> DataFrame:
    """Return the distinct values of ``columns`` found in a row matching ``include`` and in none matching ``exclude``.

    Equivalent to SQL EXCEPT between two filters of the same table, with null-safe equality. Uses one scan and one
    shuffle of pre-aggregated values, so frequent values do not cause skew.
    """
    flagged_df = (
        df.filter(include | exclude)
        .groupBy(*columns)
        .agg(bool_or(exclude.eqNullSafe(True)).alias("_unwanted"))
    )
    return flagged_df.filter(~col("_unwanted")).drop("_unwanted")

"""Operators that use a global row order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tablewright.functions.values import ColumnOrName
from tablewright.operators.joins import salted_join
from tablewright.runtime import materialize_with_count, run_concurrently

PARTITION_ID = "_run"
_PARTITION_ROW_INDEX = "_place_in_run"
# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows into range partitions of similar size and add the ``PARTITION_ID`` column.

    Partition boundaries are sampled, so the result must be materialized before it is reused.
    """
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(PARTITION_ID, spark_partition_id())
    )


def number_and_count(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add row numbers as in ``number_rows`` and also return the total row count."""
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df, total, max_partition_id = materialize_with_count(
        range_partition_and_sort(df, order_by).withColumn(
            _PARTITION_ROW_INDEX, row_index
        ),
        F.max(PARTITION_ID),
    )
    partition_sizes = (
        dict(sorted_df.groupBy(PARTITION_ID).count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max_partition_id or 0)
        ),
        initial=0,
    )
    row_number = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{PARTITION_ID}] + {_PARTITION_ROW_INDEX}"
    )
    return (
        sorted_df.withColumn(output_col, row_number).drop(
            PARTITION_ID, _PARTITION_ROW_INDEX
        ),
        total,
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "id"
) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order, which must have no ties.

    One range shuffle sorts the rows; only one count per partition is collected.
    """
    return number_and_count(df, order_by, output_col)[0]


def relabel_first_seen(
    df: DataFrame, value_col: str, order_by: str = "row_id", output_col: str = "label"
) -> DataFrame:
    """Label-encode a column, numbering its distinct values from 0 in order of first appearance.

    Null gets its own label. Supports both high-cardinality and heavily skewed columns.
    """
    first_seen = df.groupBy(col(value_col).alias("_value")).agg(
        F.min(order_by).alias("_first"), count("*").alias("_rows")
    )
    labels = number_rows(first_seen, ["_first"], output_col)
    sizes = labels.selectExpr("_value AS key", "_rows AS left_rows", "1 AS right_rows")
    joined = salted_join(
        df,
        labels.select("_value", output_col),
        value_col,
        "_value",
        null_safe=True,
        key_sizes=sizes,
    )
    return joined.drop("_value")


def align_by_position(
    left: DataFrame, right: DataFrame, left_order_by: str, right_order_by: str
) -> DataFrame:
    """Inner join two DataFrames on row number (``id``), numbering each side by its own sort column."""
    numbered_left, numbered_right = run_concurrently(
        left.sparkSession,
        lambda: number_rows(left, [left_order_by]),
        lambda: number_rows(right, [right_order_by]),
    )
    return numbered_left.join(numbered_right, "id")

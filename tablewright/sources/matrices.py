"""Read numeric CSV files as float32 feature matrices. The first column is never a feature."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit

from tablewright.functions.vectors import all_finite
from tablewright.operators.ordering import number_and_count, number_rows
from tablewright.operators.sets import union_by_position
from tablewright.runtime import map_concurrently
from tablewright.sources.delimited import CSV_OPTIONS, file_order_key, read_header
from tablewright.sources.fields import parse_or_null
from tablewright.sources.schemas import to_ddl


@dataclass(frozen=True)
class Matrix:
    """All input rows with their ``position`` and ``features``. Rejected rows are also assigned a position."""

    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Rows with the expected field count and only finite feature values."""
        return self.lines.filter(all_finite("features"))

    @property
    def rejected(self) -> DataFrame:
        """Rows that are malformed or have a missing or non-finite feature value."""
        return self.lines.filter(~all_finite("features"))


def _read_lines(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read columns by position into ``place`` (sort key), ``row_id`` (first field, if an integer) and ``features``."""
    id_col, *feature_cols = (f"column{index}" for index in range(num_columns))
    reader = spark.read.options(**CSV_OPTIONS, columnNameOfCorruptRecord="malformed")
    raw_df = reader.csv(
        path, to_ddl(dict.fromkeys([id_col, *feature_cols, "malformed"], "string"))
    )
    features = f"if(malformed IS NULL, try_cast(array({', '.join(feature_cols)}) AS array<float>), NULL) AS features"
    row_id = parse_or_null(id_col, "bigint").alias("row_id")
    return raw_df.select(file_order_key().alias("place"), row_id, expr(features))


def read_matrix(spark: SparkSession, path: str) -> Matrix:
    """Read a CSV as a matrix with ``row_id``, ``position`` and ``features`` columns.

    If the first column contains unique integers, it becomes ``row_id`` and determines the order of ``position``.
    Otherwise it is dropped, and the input row number is used for both ``row_id`` and ``position``.
    """
    df = _read_lines(spark, path, len(read_header(spark, path)))
    df, row_count = number_and_count(df, ["row_id", "place"], "position")
    if df.agg(count_distinct("row_id")).first()[0] < row_count:
        df = number_rows(df.drop("position"), ["place"], "position").withColumn(
            "row_id", col("position")
        )
    return Matrix(df.select("row_id", "position", "features"))


def stack_matrices(spark: SparkSession, paths: Sequence[str]) -> Matrix:
    """Union the inputs in order, ignoring header names, into a matrix of ``position``, ``file_no`` and ``features``."""
    column_counts = map_concurrently(
        spark, lambda path: len(read_header(spark, path)), paths
    )
    if len(set(column_counts)) != 1:
        raise ValueError(
            f"the files must have the same number of columns, not {dict(zip(paths, column_counts))}"
        )
    dfs = (
        _read_lines(spark, path, column_counts[0]).withColumn("file_no", lit(i))
        for i, path in enumerate(paths)
    )
    stacked_df = number_rows(union_by_position(dfs), ["file_no", "place"], "position")
    return Matrix(stacked_df.select("position", "file_no", "features"))

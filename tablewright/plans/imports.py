"""Ingestion jobs for CSV files that lack a known schema or a usable key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.sources import catalog, files
from tablewright.sources.matrices import stack_matrices


def load_unknown_csv(
    spark: SparkSession, input_path: str, table: str, location: str | None = None
) -> DataFrame:
    """Load a CSV into a new table using schema inference, and return its rows with a ``column_types`` column."""
    table_df = catalog.csv_to_table(spark, input_path, table, location=location)
    return table_df.select(
        "*", lit(",".join(dtype for _, dtype in table_df.dtypes)).alias("column_types")
    )


def stack_matrix_files(
    spark: SparkSession, input_paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Union numeric CSV files by column position into ``id``, ``file_no`` and ``features``.

    The first column of each file is dropped. ``id`` is a line's position among all data lines. Lines with a missing or
    non-finite feature are written to ``<output_dir>/rejected``.
    """
    files.require_absent(spark, f"{output_dir}/rejected")
    matrix = stack_matrices(spark, input_paths)
    matrix.rejected.withColumnRenamed("position", "id").write.parquet(
        f"{output_dir}/rejected"
    )
    return matrix.accepted.withColumnRenamed("position", "id")

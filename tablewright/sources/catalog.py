"""Parquet-backed tables in the session catalog. Creating a table that already exists fails without modifying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.delimited import read_csv, write_csv
from tablewright.sources.schemas import Schema, to_ddl


def save_table(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Save ``df`` as a new table at ``location`` (the warehouse by default) and return the saved table."""
    writer = df.write.format("parquet").mode("errorifexists")
    (writer.option("path", location) if location else writer).saveAsTable(table)
    return df.sparkSession.table(table)


def create_table(
    spark: SparkSession, table: str, schema: Schema, location: str | None = None
) -> None:
    """Create an empty table with the given schema."""
    empty_df = spark.range(0).select().to(StructType.fromDDL(to_ddl(schema)))
    save_table(empty_df, table, location)


def insert_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to a table in one batch, matching columns by position."""
    df.write.insertInto(table, overwrite=False)


def table_to_csv(spark: SparkSession, table: str, output_path: str) -> DataFrame:
    """Export a catalog table as CSV with a header and return the written rows."""
    return write_csv(spark.table(table), output_path)


def csv_to_table(
    spark: SparkSession,
    input_path: str,
    table: str,
    schema: Schema | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load a CSV into a new table and return the saved table."""
    return save_table(read_csv(spark, input_path, schema), table, location)

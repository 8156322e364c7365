"""Load Parquet tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources import schemas


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, using its declared schema, if any, to avoid a schema inference job."""
    reader = spark.read
    if name in schemas.BY_TABLE:
        reader = reader.schema(schemas.to_ddl(schemas.BY_TABLE[name]))
    return reader.parquet(f"{data_dir}/{name}.parquet")

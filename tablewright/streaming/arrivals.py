"""Streaming file sources and idempotent sinks. Each query tracks progress in a caller-supplied checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.sources import files
from tablewright.sources.delimited import CSV_OPTIONS
from tablewright.sources.fields import parse_fields
from tablewright.sources.schemas import Schema, to_ddl

_BATCH_PREFIX = "batch="


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet or CSV files from the directory ``path`` using the given schema.

    CSV fields are parsed as in batch jobs, but each CSV file is read by a single task.
    """
    reader = spark.readStream.format(file_format)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format != "csv":
        return reader.schema(to_ddl(schema)).load(path)
    reader = reader.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return parse_fields(
        reader.schema(to_ddl(dict.fromkeys(schema, "string"))).load(path), schema
    )


def run_stream(
    writer: DataStreamWriter, checkpoint_path: str, poll_seconds: int | None = None
) -> None:
    """Process all new data since the last checkpoint and stop, or keep triggering every ``poll_seconds`` if set."""
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    ).start().awaitTermination()


def commit_batch(batch_df: DataFrame, table_path: str, batch_id: int) -> None:
    """Atomically add the partition ``batch=<batch_id>`` to a Parquet table. Replaying a batch is idempotent."""
    spark = batch_df.sparkSession
    partition = f"{_BATCH_PREFIX}{batch_id}"
    if files.exists(spark, f"{table_path}/{partition}"):
        # A stateful query commits its state only when the batch is consumed.
        batch_df.write.format("noop").mode("append").save()
    else:
        files.write_atomically(spark, table_path, partition, batch_df.write.parquet)


def _list_batch_ids(spark: SparkSession, table_path: str) -> list[int]:
    return [
        int(name.removeprefix(_BATCH_PREFIX))
        for name in files.list_names(spark, table_path)
    ]


def read_all_batches(spark: SparkSession, table_path: str, schema: Schema) -> DataFrame:
    """Read all committed batches."""
    if not _list_batch_ids(spark, table_path):
        return spark.createDataFrame([], to_ddl(schema))
    return spark.read.schema(to_ddl(schema)).parquet(table_path).select(*schema)


def read_latest_batch(
    spark: SparkSession, table_path: str, schema: Schema
) -> DataFrame:
    """Read the latest committed batch of a table in which each batch is a full snapshot."""
    batch_ids = _list_batch_ids(spark, table_path)
    if not batch_ids:
        return spark.createDataFrame([], to_ddl(schema))
    return spark.read.schema(to_ddl(schema)).parquet(
        f"{table_path}/{_BATCH_PREFIX}{max(batch_ids)}"
    )

"""Streaming jobs for passenger files. Rerun a job with the same paths to resume from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tablewright.functions.values import finite_or_null
from tablewright.plans.passengers import clean_survivors
from tablewright.sources import schemas
from tablewright.streaming.arrivals import (
    commit_batch,
    read_file_stream,
    read_latest_batch,
    run_stream,
)

CLASS_SUMMARY_SCHEMA = {
    "pclass": "bigint",
    "passenger_count": "bigint",
    "average_age": "double",
}


def clean_arriving_passengers(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    checkpoint_path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append cleaned survivor records from each new file to a Parquet table exactly once, and return that table."""
    survivors = clean_survivors(
        read_file_stream(
            spark, input_dir, schemas.PASSENGERS_SCHEMA, file_format, files_per_batch
        )
    )
    run_stream(
        survivors.writeStream.format("parquet").option("path", output_path),
        checkpoint_path,
        poll_seconds,
    )
    return spark.read.schema(survivors.schema).parquet(output_path)


def summarize_arriving_passengers(
    spark: SparkSession,
    input_dir: str,
    summary_path: str,
    checkpoint_path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a running passenger count and mean age per ticket class, and return the latest summary.

    State is limited to one aggregate per class, so no watermark is needed and late records are always counted.
    """
    passengers = read_file_stream(
        spark, input_dir, schemas.PASSENGERS_SCHEMA, file_format, files_per_batch
    )
    summary = passengers.groupBy(col("pclass").cast("bigint").alias("pclass")).agg(
        count("*").alias("passenger_count"),
        avg(finite_or_null("age")).alias("average_age"),
    )
    writer = summary.writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: commit_batch(batch_df, summary_path, batch_id)
    )
    run_stream(writer, checkpoint_path, poll_seconds)
    return read_latest_class_summary(spark, summary_path)


def read_latest_class_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """Read the latest snapshot committed by ``summarize_arriving_passengers``, with one row per ticket class."""
    return read_latest_batch(spark, summary_path, CLASS_SUMMARY_SCHEMA)

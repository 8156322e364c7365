"""Streaming age prediction for new specimens. Rerun the job with the same paths to resume from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.values import round_half_even
from tablewright.operators.encoding import filter_valid_rows
from tablewright.plans.age_features import specimen_features
from tablewright.plans.age_prediction import KNN_REGRESSOR
from tablewright.sources import schemas
from tablewright.sources.delimited import read_csv
from tablewright.streaming.arrivals import (
    commit_batch,
    read_all_batches,
    read_file_stream,
    run_stream,
)

AGE_PREDICTIONS_SCHEMA = {
    "row_id": "bigint",
    "estimate": "double",
    "predicted_age": "int",
}


def score_arriving_specimens(
    spark: SparkSession,
    train_path: str,
    input_dir: str,
    output_path: str,
    checkpoint_path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Predict each new specimen's age from its 17 nearest neighbours, append it to a table, and return that table.

    The training data must use the same ``file_format`` and is indexed once per run. The index stays distributed: each
    micro-batch is joined with the index blocks it needs.
    """
    train_df = (
        read_csv(spark, train_path, schemas.AGE_TRAIN_SCHEMA)
        if file_format == "csv"
        else spark.read.parquet(train_path)
    )
    model = KNN_REGRESSOR.fit(filter_valid_rows(specimen_features(train_df)))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        age = round_half_even("prediction").alias("predicted_age")
        commit_batch(
            model.transform(batch_df).select(
                "row_id", col("prediction").alias("estimate"), age
            ),
            output_path,
            batch_id,
        )

    stream_df = specimen_features(
        read_file_stream(
            spark, input_dir, schemas.AGE_TEST_SCHEMA, file_format, files_per_batch
        )
    )
    run_stream(
        stream_df.writeStream.foreachBatch(score_batch), checkpoint_path, poll_seconds
    )
    return read_all_batches(spark, output_path, AGE_PREDICTIONS_SCHEMA)

"""Pipeline that cleans raw documents and builds a training batch plan.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, including any extra ones. Empty input
produces empty output. Text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, nullif

from tablewright.llm.decontamination import Decontamination
from tablewright.llm.near_duplicates import NearDuplicates
from tablewright.llm.packing import LengthBuckets
from tablewright.llm.queries import TOXIC_THRESHOLD, word_vocabulary
from tablewright.llm.secret_scan import redact_secrets
from tablewright.llm.tokenizing import count_tokens
from tablewright.llm.toxicity import Toxicity
from tablewright.runtime import Workspace, store, unique_name, repartition_small_scan
from tablewright.sources.parquet import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels and drop toxic documents. Null and empty texts contain no toxic words."""
    return (
        Toxicity()
        .fit(docs, load_table(spark, sf_dir, "labels"))
        .drop_toxic(docs, TOXIC_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Texts without words never count as duplicates."""
    return NearDuplicates(shingle_words=5, percent=80).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return Decontamination().clean(docs, load_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text length changed. No documents are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_length_col = unique_name("length")
    masked_df = redact_secrets(docs.withColumn(original_length_col, length("text")))
    n_chars = coalesce(nullif(length("text"), original_length_col), "n_chars")
    return masked_df.withColumn("n_chars", n_chars).drop(original_length_col)


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a bucket, batch and slot. A text without tokens produces one empty chunk."""
    return LengthBuckets().plan(count_tokens(docs, word_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.store(
                stage(spark, repartition_small_scan(docs), sf_dir)
            )
            workspace.release(previous_docs)
        return store(final_stage(spark, repartition_small_scan(docs), sf_dir))

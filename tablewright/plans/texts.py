"""Word frequency queries. Text is tokenized on whitespace, preserving case and punctuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.aggregates import count_words, rows_at_maximum
from tablewright.runtime import materialize, repartition_small_scan
from tablewright.sources.parquet import load_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return count_words(
        repartition_small_scan(load_table(spark, data_dir, "documents").select("text")),
        "text",
    )


WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^\pZ\x09-\x0d\x1c-\x1f\x85]+')) AS word FROM documents) GROUP BY 1
"""


def most_frequent_words(spark: SparkSession, input_path: str) -> DataFrame:
    """Return the most frequent word in a set of plain text files with its count, including ties."""
    return rows_at_maximum(
        materialize(count_words(spark.read.text(input_path), "value")), "occurrences"
    )

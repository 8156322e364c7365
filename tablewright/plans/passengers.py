"""Passenger data cleaning, storage, and queries on ticket class, age and survival.

Each ``*_SQL`` constant is the DuckDB equivalent of the function above it; the tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.values import is_finite, threshold_label, truncate
from tablewright.operators import aggregates, cleaning, ordering
from tablewright.operators.encoding import one_hot
from tablewright.operators.joins import ordered_pairs
from tablewright.operators.sets import except_distinct
from tablewright.sources import catalog, schemas
from tablewright.sources.delimited import read_csv, write_csv
from tablewright.sources.parquet import load_table

TICKET_CLASSES = (1, 2, 3)
OLD_AGE = 65
ADULT_AGE = 20
YOUNG_CLASS_AGE = 35
STORED_COLUMNS = {
    "pclass": "bigint",
    "name": "string",
    "survived": "bigint",
    "age": "double",
}


def clean_survivors(passengers: DataFrame) -> DataFrame:
    """Return complete survivor records with ticket class one-hot encoded and age bucketed as 'young' or 'old'.

    Cabin and port are dropped first, so missing values there do not exclude a row. Supports batch and streaming input.
    """
    cleaning.require_columns(passengers, ["survived", "age"])
    return (
        passengers.transform(cleaning.drop_columns, ["cabin", "embarked"])
        .transform(cleaning.drop_missing)
        .transform(cleaning.drop_where, col("survived") == 0)
        .transform(one_hot, "pclass", TICKET_CLASSES)
        .withColumn("age", threshold_label("age", OLD_AGE, "young", "old"))
    )


def clean_passenger_file(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Clean a raw passenger CSV, write the survivors as CSV, and return the written rows."""
    raw_df = read_csv(
        spark,
        input_path,
        schemas.PASSENGERS_SCHEMA,
        required=["survived", "pclass", "age", "cabin", "embarked"],
    )
    return write_csv(clean_survivors(raw_df), output_path)


def select_summary_columns(passengers: DataFrame) -> DataFrame:
    """Select class, name, survival status and age, cast to the stored passenger table's schema."""
    return cleaning.cast_columns(
        cleaning.project(passengers, list(STORED_COLUMNS)), STORED_COLUMNS
    )


def store_passenger_table(
    passengers: DataFrame, table: str, location: str | None = None
) -> None:
    """Save the passenger summary columns as a new catalog table."""
    catalog.save_table(select_summary_columns(passengers), table, location)


def scan_passenger_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a stored passenger table, truncating age to whole years."""
    return cleaning.cast_columns(
        select_summary_columns(spark.table(table)), {"age": "bigint"}
    )


def _load_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_summary_columns(load_table(spark, data_dir, "passengers"))


def young_survivors_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survivors under 65 in ascending age order. Ages are truncated to whole years after sorting."""
    young_survivors = _load_summaries(spark, data_dir).filter(
        (col("survived") == 1) & is_finite("age") & (col("age") < OLD_AGE)
    )
    # The secondary sort key reduces skew by spreading a common age across range partitions.
    return young_survivors.orderBy("age", "name").withColumn("age", truncate("age"))


YOUNG_SURVIVORS_BY_AGE_SQL = """
SELECT pclass::BIGINT AS pclass, name, survived::BIGINT AS survived, trunc(age)::BIGINT AS age
FROM passengers WHERE survived = 1 AND isfinite(age) AND age < 65 ORDER BY passengers.age
"""


def class_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age per ticket class."""
    return aggregates.group_mean(
        _load_summaries(spark, data_dir), ["pclass"], "age", "average_age"
    )


CLASS_AVERAGE_AGE_SQL = """
SELECT pclass::BIGINT AS pclass, avg(age) FILTER (isfinite(age)) AS average_age FROM passengers GROUP BY 1
"""


def class_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per ticket class."""
    return aggregates.group_count(
        _load_summaries(spark, data_dir), ["pclass"], "passenger_count"
    )


CLASS_PASSENGER_COUNTS_SQL = """
SELECT pclass::BIGINT AS pclass, count(*) AS passenger_count FROM passengers GROUP BY 1
"""


def young_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket classes with a mean age under 35, truncating the mean to whole years."""
    young_classes_df = class_average_age(spark, data_dir).filter(
        col("average_age") < YOUNG_CLASS_AGE
    )
    return young_classes_df.withColumn("average_age", truncate("average_age"))


YOUNG_CLASSES_SQL = """
SELECT pclass::BIGINT AS pclass, trunc(avg(age))::BIGINT AS average_age
FROM passengers WHERE isfinite(age) GROUP BY 1 HAVING avg(age) < 35
"""


def second_class_except_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct second-class (name, survived) pairs, except those that occur in any class at age 20 or over."""
    is_adult = is_finite("age") & (col("age") >= ADULT_AGE)
    return except_distinct(
        _load_summaries(spark, data_dir),
        ["name", "survived"],
        col("pclass") == 2,
        is_adult,
    )


SECOND_CLASS_EXCEPT_ADULTS_SQL = """
SELECT name, survived::BIGINT AS survived FROM passengers WHERE pclass = 2
EXCEPT SELECT name, survived::BIGINT FROM passengers WHERE isfinite(age) AND age >= 20
"""


def survivor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of survivors with different names on the same voyage."""
    survivors = load_table(spark, data_dir, "passengers").filter(col("survived") == 1)
    return ordered_pairs(
        survivors.select("row_id", "voyage_id", "name"), "voyage_id", "name"
    )


SURVIVOR_PAIRS_SQL = """
SELECT a.voyage_id, a.name AS name1, b.name AS name2
FROM passengers a JOIN passengers b ON a.voyage_id = b.voyage_id AND a.name < b.name
WHERE a.survived = 1 AND b.survived = 1
"""


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values and cardinality of each categorical passenger column."""
    passengers = load_table(spark, data_dir, "passengers")
    return aggregates.distinct_values(
        passengers, ["sex", "embarked", "cabin", "ticket"]
    )


DISTINCT_VALUE_COUNTS_SQL = """
SELECT *, count(*) OVER (PARTITION BY column_name) AS distinct_count FROM (
    SELECT 'sex' AS column_name, sex AS distinct_value FROM passengers
    UNION SELECT 'embarked', embarked FROM passengers
    UNION SELECT 'cabin', cabin FROM passengers
    UNION SELECT 'ticket', ticket FROM passengers)
"""


def name_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode passenger names as zero-based integers in order of first appearance."""
    names = load_table(spark, data_dir, "passengers").select("row_id", "name")
    return ordering.relabel_first_seen(names, "name").select("row_id", "label")


NAME_LABELS_SQL = """
SELECT row_id, dense_rank() OVER (ORDER BY first_row) - 1 AS label
FROM (SELECT row_id, min(row_id) OVER (PARTITION BY name) AS first_row FROM passengers)
"""

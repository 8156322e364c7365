"""Jobs that load a shipping company's staff table and join it to the passenger lists.

Each ``*_SQL`` constant is the DuckDB reference query for the function above it; the tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.values import truncate
from tablewright.operators.joins import cross_join_values, salted_join
from tablewright.plans.passengers import select_summary_columns
from tablewright.runtime import output_path, unique_name
from tablewright.sources import catalog, schemas
from tablewright.sources.parquet import load_table


def create_staff_table(
    staff_df: DataFrame, table: str, location: str | None = None
) -> DataFrame:
    """Create the typed staff table, insert ``staff_df`` by column position, and return the stored table."""
    catalog.create_table(staff_df.sparkSession, table, schemas.COMPANY_SCHEMA, location)
    catalog.insert_rows(staff_df, table)
    return staff_df.sparkSession.table(table)


def company_create_insert(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Copy the company rows into a new staff table, or into a scratch table if ``table`` is None."""
    staff_df = load_table(spark, data_dir, "company")
    if table is None:
        return create_staff_table(
            staff_df, unique_name("staff"), output_path(spark, None, "staff")
        )
    return create_staff_table(staff_df, table)


STORED_STAFF_SQL = "SELECT employee, department, salary, gender FROM company"


def _load_staff_and_passengers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load staff and passengers to join on name. Placeholder names skew the join key, so the joins are salted."""
    passengers_df = select_summary_columns(
        load_table(spark, data_dir, "passengers")
    ).withColumn("age", truncate("age"))
    return load_table(spark, data_dir, "company"), passengers_df


def company_passenger_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join staff to passengers on name. Unmatched staff have null passenger columns."""
    return salted_join(
        *_load_staff_and_passengers(spark, data_dir), "employee", "name", "left"
    )


COMPANY_PASSENGER_LEFT_JOIN_SQL = """
SELECT employee, department, salary, gender, pclass::BIGINT AS pclass, name, survived::BIGINT AS survived,
       TRY_CAST(trunc(age) AS BIGINT) AS age
FROM company LEFT JOIN passengers ON employee = name
"""


def company_passenger_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary and age of staff who appear on a passenger list."""
    staff_df, passengers_df = _load_staff_and_passengers(spark, data_dir)
    matched_df = salted_join(
        staff_df.select("employee", "salary"),
        passengers_df.select("name", "age"),
        "employee",
        "name",
    )
    return matched_df.drop("name")


COMPANY_PASSENGER_INNER_JOIN_SQL = """
SELECT employee, salary, TRY_CAST(trunc(age) AS BIGINT) AS age FROM company JOIN passengers ON employee = name
"""


def staff_by_ticket_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join staff with the ticket classes. If there are none, each staff row appears once with a null class."""
    classes_df = (
        select_summary_columns(load_table(spark, data_dir, "passengers"))
        .select("pclass")
        .dropna()
        .distinct()
    )
    return cross_join_values(load_table(spark, data_dir, "company"), classes_df)


STAFF_BY_TICKET_CLASS_SQL = """
SELECT employee, department, salary, gender, pclass
FROM company LEFT JOIN (SELECT DISTINCT pclass::BIGINT AS pclass FROM passengers WHERE pclass IS NOT NULL) ON true
"""

"""Jobs that union two employee files and join them to a department file.

Column order may differ between files. ``row_id`` is a record's position in its file and is generated on read if the
file lacks that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tablewright.operators.aggregates import group_max, top_per_group
from tablewright.operators.cleaning import nullify_missing
from tablewright.operators.joins import lookup_join
from tablewright.operators.sets import union_tagged
from tablewright.runtime import map_concurrently
from tablewright.sources import schemas
from tablewright.sources.delimited import read_csv


def _read(
    spark: SparkSession, departments_path: str, *employee_paths: str
) -> tuple[DataFrame, DataFrame]:
    inputs = [
        (departments_path, schemas.DEPARTMENTS_SCHEMA),
        *((path, schemas.EMPLOYEES_SCHEMA) for path in employee_paths),
    ]
    departments_df, *employee_dfs = map_concurrently(
        spark, lambda source: read_csv(spark, *source, position_column="row_id"), inputs
    )
    return nullify_missing(departments_df), nullify_missing(
        union_tagged(dict(enumerate(employee_dfs)), "file")
    )


def _with_department_name(
    employees_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    return lookup_join(employees_df, departments_df, "department_id", "department_name")


def employee_table(
    spark: SparkSession, departments_path: str, first_path: str, second_path: str
) -> DataFrame:
    """Return the name, salary and department name for every record in both employee files."""
    departments_df, employees_df = _read(
        spark, departments_path, first_path, second_path
    )
    return _with_department_name(employees_df, departments_df).select(
        "name", "salary", "department_name"
    )


def top_earners(
    spark: SparkSession, departments_path: str, first_path: str, second_path: str
) -> DataFrame:
    """Return each department's highest-paid employee and their salary. Ties go to the earliest record.

    Departments with the same name form one group, as do all employees without a known department.
    """
    departments_df, employees_df = _read(
        spark, departments_path, first_path, second_path
    )
    order_by = [desc_nulls_last("salary"), "file", "row_id"]
    candidates_df = _with_department_name(
        top_per_group(employees_df, ["department_id"], order_by), departments_df
    )
    return top_per_group(candidates_df, ["department_name"], order_by).select(
        "department_name", "name", "salary"
    )


def highest_salaries(
    spark: SparkSession, departments_path: str, first_path: str, second_path: str
) -> DataFrame:
    """Return the maximum salary per department, without employee names."""
    departments_df, employees_df = _read(
        spark, departments_path, first_path, second_path
    )
    max_by_id_df = _with_department_name(
        group_max(employees_df, ["department_id"], "salary", "salary"), departments_df
    )
    return group_max(max_by_id_df, ["department_name"], "salary", "salary")

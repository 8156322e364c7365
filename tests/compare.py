"""Assertions for comparing Spark results with equivalent DuckDB queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "FLOAT": "float",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def _spark_type(duckdb_type: str) -> str:
    return (
        f"array<{_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else SPARK_TYPES[duckdb_type]
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(same_value, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert same_value(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        expected = connection.sql(sql)
        assert df.dtypes == [
            (name, _spark_type(str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(df.collect(), expected.fetchall())

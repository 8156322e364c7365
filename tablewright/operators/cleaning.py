"""Row-level cleaning. These operators require no shuffle and support streaming DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tablewright.functions.values import column, is_present, missing_to_null


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if a column is missing. Spark's ``drop`` and rename calls would ignore a misspelt name."""
    missing_cols = [name for name in names if name not in rows.columns]
    if missing_cols:
        raise ValueError(f"columns {missing_cols} are not among {rows.columns}")


def project(
    rows: DataFrame, names: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select the required columns in the given order, followed by any ``optional`` columns that exist."""
    require_columns(rows, names)
    return rows.select(
        [column(name) for name in (*names, *optional) if name in rows.columns]
    )


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, all of which must exist."""
    require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, all of which must exist. Renames apply simultaneously, so two names can be swapped."""
    require_columns(rows, new_names)
    return rows.toDF(*(new_names.get(name, name) for name in rows.columns))


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns. Integer casts truncate toward zero, and values that cannot be cast become null."""
    require_columns(rows, types)
    return rows.withColumns(
        {name: column(name).try_cast(dtype) for name, dtype in types.items()}
    )


def drop_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true; rows where it evaluates to null are kept."""
    return rows.filter(~condition.eqNullSafe(True))


def drop_missing(rows: DataFrame, *, finite: bool = False) -> DataFrame:
    """Drop rows with a null, NaN or empty string in any column. With ``finite``, also drop rows with an infinity."""
    checks = (
        is_present(field.name, field.dataType, finite=finite) for field in rows.schema
    )
    return rows.filter(reduce(operator.and_, checks, lit(True)))


def nullify_missing(rows: DataFrame) -> DataFrame:
    """Replace NaN values and empty strings with null."""
    return rows.select(
        [
            missing_to_null(field.name, field.dataType).alias(field.name)
            for field in rows.schema
        ]
    )

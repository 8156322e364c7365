"""Lossless parsing and type inference for CSV string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.values import quoted
from tablewright.sources.schemas import Schema

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Lowercase markers that other tools write for missing values in non-string columns.
NULL_MARKERS = ("", "na", "n/a", "nan", "none", "null")
_INTEGER_PATTERN = r"\A[+-]?[0-9]+(\.0*)?\z"
_SCIENTIFIC_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]{1,2}\z"
_NUMBER_PATTERN = (
    r"(?i)\A[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]+)?|inf|infinity)\z"
)


def _build_parse_sql(expr: str, dtype: str) -> str:
    """Build SQL that casts ``expr`` or returns null. Integers accept 1.0 or 1e3 and are never converted via double."""
    if dtype not in INTEGER_TYPES:
        return f"try_cast({expr} AS {dtype})"
    decimal_expr = f"try_cast({expr} AS decimal(38, 19))"
    return f"""CASE WHEN {expr} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast(substring_index({expr}, '.', 1) AS {dtype})
                    WHEN {expr} RLIKE r'{_SCIENTIFIC_PATTERN}' AND {decimal_expr} % 1 = 0 AND try_cast({expr} AS double) % 1 = 0
                    THEN try_cast({decimal_expr} AS {dtype}) END"""


def parse_or_null(name: str, dtype: str) -> Column:
    """Cast the string column ``name`` to ``dtype``, returning null for invalid values."""
    return F.expr(_build_parse_sql(f"trim({quoted(name)})", dtype)).alias(name)


def parse_fields(df: DataFrame, types: Schema) -> DataFrame:
    """Cast string columns to ``types``. An invalid value that is not a null marker fails the job that reads it."""

    def build_cast_expr(name: str) -> str:
        dtype = types.get(name, "string")
        field = quoted(name)
        if dtype == "string":
            return field
        safe_name = name.replace("\\", "").replace("'", "")
        # Including input_file_name() also stops Spark from inlining this expression into every downstream filter.
        message = f"concat('column {safe_name} holds <', {field}, '>, which is no {dtype}, near ', input_file_name())"
        fallback = f"CASE WHEN lower(trim({field})) NOT IN {NULL_MARKERS} THEN raise_error({message}) END"
        return f"coalesce({_build_parse_sql(f'trim({field})', dtype)}, {fallback}) AS {field}"

    return df.selectExpr(*map(build_cast_expr, df.columns))


def infer_types(df: DataFrame) -> Schema:
    """Infer the narrowest of bigint, double and string for each string column. All-null columns default to double."""
    rank_exprs = (
        f"""max(CASE WHEN {field} NOT RLIKE r'{_NUMBER_PATTERN}' THEN 2 WHEN ({_build_parse_sql(field, "bigint")}) IS NOT NULL THEN 0
                     WHEN {field} IS NOT NULL THEN 1 END)"""
        for field in map(quoted, df.columns)
    )
    type_by_rank = {0: "bigint", 1: "double", 2: "string", None: "double"}
    return {
        name: type_by_rank[rank]
        for name, rank in zip(df.columns, df.selectExpr(*rank_exprs).first())
    }

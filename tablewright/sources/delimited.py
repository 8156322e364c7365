"""Read and write CSV with a header and RFC 4180 quoting. A path is a file or a directory of files sharing a header."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    concat_ws,
    expr,
    from_csv,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
)

from tablewright.functions.values import column, missing_to_null
from tablewright.operators.ordering import number_rows
from tablewright.sources.fields import infer_types, parse_fields
from tablewright.sources.records import has_quoted_line_breaks, read_records
from tablewright.sources.schemas import Schema, to_ddl

# By default, Spark escapes quotes with a backslash and trims values on write; both would alter the data.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SORT_KEY = "_place"


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    required: Iterable[str] | None = None,
    position_column: str | None = None,
) -> DataFrame:
    """Read a CSV, matching ``schema`` to the header by name; without a schema, types are inferred from all values.

    Matching ignores case and column order. The header must contain the ``required`` columns (default: all in the
    schema), except ``position_column``, which is generated from the input row order if missing. Columns not in the
    schema are read as strings. Integers may be formatted as 1.0, and a value that cannot be cast raises an error.
    Files are split across tasks even if they contain multiline fields.
    """
    schema_names = {name.lower(): name for name in schema or ()}
    names = [schema_names.get(name.lower(), name) for name in read_header(spark, path)]
    if missing := [
        name
        for name in required or schema or ()
        if name not in names and name != position_column
    ]:
        raise ValueError(f"{path} lacks the columns {missing}")
    types = {name: (schema or {}).get(name, "string") for name in names}
    add_position = position_column is not None and position_column not in names
    raw_df = _read_fields(spark, path, types, with_place=add_position)
    parsed_df = parse_fields(
        raw_df, infer_types(raw_df.drop(_SORT_KEY)) if schema is None else types
    )
    if not add_position:
        return parsed_df
    return number_rows(parsed_df, [_SORT_KEY], position_column).select(
        position_column, *map(column, names)
    )


def file_order_key() -> Column:
    """Return a sort key that orders rows by file path, then position in the file. Only valid directly after a scan."""
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )


def _read_fields(
    spark: SparkSession, path: str, types: Schema, *, with_place: bool = False
) -> DataFrame:
    """Read all columns as strings, with empty fields as null."""
    string_ddl = to_ddl(dict.fromkeys(types, "string"))
    if "string" in types.values() and has_quoted_line_breaks(spark, path):
        options = {
            name: str(value) for name, value in CSV_OPTIONS.items() if name != "header"
        } | {"mode": "FAILFAST"}
        fields = from_csv("record", string_ddl, options)
        sort_key = struct("file", "split", "number")
        is_data = (
            expr("split > 0 OR number > 0")
            | _check_header(fields, list(types)).isNotNull()
        )
        # A generator expression parses each record once, regardless of how many filters reference its fields.
        df = read_records(spark, path).filter(is_data)
        columns = [inline(array(fields))]
    else:
        df = spark.read.options(**CSV_OPTIONS).csv(
            path, string_ddl, mode="FAILFAST", enforceSchema=_is_unnamed(types)
        )
        columns, sort_key = ["*"], file_order_key()
    return (
        df.select(*columns, sort_key.alias(_SORT_KEY))
        if with_place
        else df.select(columns)
    )


def _check_header(fields: Column, names: Sequence[str]) -> Column:
    actual_header = lower(concat_ws(",", *(fields[name] for name in names)))
    matches = (
        lit(True)
        if _is_unnamed(names)
        else actual_header == lower(lit(",".join(names)))
    )
    return assert_true(
        matches,
        concat(lit("the header differs from that of the first file in "), "file"),
    )


def _is_unnamed(names: Iterable[str]) -> bool:
    """Check for names Spark generates for empty header fields, such as ``_c0``, which cannot be validated per file."""
    return any(name == f"_c{index}" for index, name in enumerate(names))


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new CSV directory and return a DataFrame that reads the output back.

    Nulls, NaNs and empty strings are written as empty fields. No index column is added. Fails if the path exists.
    """
    columns = [
        missing_to_null(column(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    # Quote single-column output; otherwise an empty value becomes a blank line, which readers skip.
    df.select(columns).write.options(**CSV_OPTIONS).csv(
        path, quoteAll=len(columns) == 1
    )
    types = dict(df.dtypes)
    return parse_fields(_read_fields(df.sparkSession, path, types), types)


def write_predictions(
    df: DataFrame, path: str, *, value: str, header: str, position: str | None = None
) -> None:
    """Write predictions as a two-column CSV: ``ID`` and the ``value`` column renamed to ``header``.

    ``ID`` comes from the ``position`` column if given; otherwise it is a zero-based row number ordered by ``row_id``.
    """
    if position is None:
        position = "position"
        df = number_rows(df.select("row_id", value), ["row_id"], position)
    write_csv(
        df.select(
            col(position).alias("ID"), col(value).alias(header)
        ).sortWithinPartitions("ID"),
        path,
    )

"""Jobs that validate, load and query raw lines from ticket CSV files.

Each ``*_SQL`` constant is the DuckDB reference query for the function above it; the tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    left,
    length,
    lit,
    nullif,
    replace,
    substring_index,
    when,
)

from tablewright.functions.values import truncate
from tablewright.runtime import output_path, unique_name
from tablewright.sources import catalog
from tablewright.sources.parquet import load_table

HEADER = "Ticket,Fare"
HIGH_FARE = 30

# Spark's CSV parser accepts stray and unclosed quotes, so validate each line against the RFC 4180 grammar instead.
# Possessive quantifiers prevent a regex stack overflow on long fields.
_TICKET_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_NUMBER_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?)?"
RECORD_PATTERN = rf'\A(?:{_TICKET_PATTERN}),(?:{_NUMBER_PATTERN}|"{_NUMBER_PATTERN}")\z'


def parse_fare_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines parsed into ``line_no``, ``ticket`` and ``fare``, and the malformed lines unchanged.

    Blank lines and headers are excluded from both.
    """
    line = col("line")
    records_df = lines_df.filter(~line.isin("", HEADER))
    # A valid fare contains no comma, so the last comma is the field delimiter.
    raw_fare = substring_index(line, ",", -1)
    raw_ticket = left(line, length(line) - length(raw_fare) - 1)
    unquoted_ticket = replace(
        raw_ticket.substr(lit(2), length(raw_ticket) - 2), lit('""'), lit('"')
    )
    valid_df = records_df.filter(line.rlike(RECORD_PATTERN)).select(
        "line_no",
        nullif(
            when(raw_ticket.startswith('"'), unquoted_ticket).otherwise(raw_ticket),
            lit(""),
        ).alias("ticket"),
        btrim(raw_fare, lit('"')).try_cast("double").alias("fare"),
    )
    return valid_df, records_df.filter(~line.rlike(RECORD_PATTERN))


def load_fare_table(
    lines_df: DataFrame, table: str, rejects_path: str, location: str | None = None
) -> DataFrame:
    """Save valid lines as a new table, write malformed lines to ``rejects_path``, and return the table."""
    valid_df, malformed_df = parse_fare_lines(lines_df)
    table_df = catalog.save_table(valid_df, table, location)
    malformed_df.write.parquet(rejects_path)
    return table_df


def fare_csv_to_table(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the raw ticket lines into a new typed ``table`` and quarantine malformed lines.

    Table data is written to ``<output_dir>/table`` and malformed lines to ``<output_dir>/malformed``.
    """
    lines_df = load_table(spark, data_dir, "fare_lines")
    base_dir = output_path(spark, output_dir, "fares")
    return load_fare_table(
        lines_df,
        table or unique_name("fares"),
        f"{base_dir}/malformed",
        f"{base_dir}/table",
    )


LOADED_FARES_SQL = r"""
SELECT line_no,
       nullif(CASE WHEN parts.ticket LIKE '"%' THEN replace(parts.ticket[2:-2], '""', '"') ELSE parts.ticket END, '')
           AS ticket,
       nullif(trim(parts.fare, '"'), '')::DOUBLE AS fare
FROM (SELECT line_no, regexp_extract(line,
          '^("(?:[^"]|"")*"|[^",\r\n]*)(,)((?:-?[0-9]+(?:\.[0-9]+)?)?|"(?:-?[0-9]+(?:\.[0-9]+)?)?")$',
          ['ticket', 'comma', 'fare']) AS parts
      FROM fare_lines)
WHERE parts.comma = ','
"""


def high_fare_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a fare above 30. Fares are truncated to integers after filtering."""
    valid_df, _ = parse_fare_lines(load_table(spark, data_dir, "fare_lines"))
    return valid_df.filter(col("fare") > HIGH_FARE).select(
        "ticket", truncate("fare").alias("fare")
    )


HIGH_FARE_TICKETS_SQL = f"""
SELECT ticket, TRY_CAST(trunc(fare) AS BIGINT) AS fare FROM ({LOADED_FARES_SQL}) loaded WHERE loaded.fare > 30
"""

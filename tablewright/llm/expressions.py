"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    isnull,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"[^{WHITE_SPACE}]+"), 0)


def document_key() -> Column:
    """Build a join key that distinguishes documents with duplicate or null ids. It sorts by ``doc_id``, nulls last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative operation. Stride doubling avoids quadratic appends."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return let(values, scan)

"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, split

from tablewright.functions.values import ColumnOrName, column

# Unicode whitespace and the four ASCII separator control characters.
WORD_BREAK = r"[\p{IsWhite_Space}\x1c-\x1f]"


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into non-empty tokens, preserving order, case and punctuation."""
    return array_remove(split(column(text), WORD_BREAK), "")

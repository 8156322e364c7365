"""Categorical encoding and feature assembly for model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, concat, explode, lit, transform, when

from tablewright.functions.values import column, indicator
from tablewright.functions.vectors import all_finite, vector
from tablewright.operators.cleaning import require_columns
from tablewright.runtime import collect_bounded

# Every row gets one entry per category, so higher cardinality suggests a key column was passed by mistake.
MAX_CATEGORIES = 100_000


def one_hot(
    rows: DataFrame, name: str, categories: Sequence[object], separator: str = ""
) -> DataFrame:
    """Replace a column with one 0/1 column per category, at the same position. Other values encode as all zeros."""
    require_columns(rows, [name])
    indicators = [
        indicator(name, category).alias(f"{name}{separator}{category}")
        for category in categories
    ]
    col_idx = rows.columns.index(name)
    return rows.select(
        *map(column, rows.columns[:col_idx]),
        *indicators,
        *map(column, rows.columns[col_idx + 1 :]),
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encoder that stores a string column's sorted training categories to encode new data consistently."""

    name: str
    values: tuple[str, ...]

    @classmethod
    def fit(cls, rows: DataFrame, name: str) -> CategoryEncoder:
        """Fit the encoder on the distinct non-null values of a column."""
        values = collect_bounded(
            rows.select(column(name)).dropna().distinct(),
            MAX_CATEGORIES,
            f"categories in {name}",
        )
        return cls(name, tuple(sorted(row[0] for row in values)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryEncoder:
        """Load an encoder written by ``save``."""
        categories_df = spark.read.parquet(path)
        return cls.fit(categories_df, categories_df.columns[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the categories as a single-column Parquet table."""
        categories = lit(list(self.values)).cast("array<string>")
        spark.range(1, numPartitions=1).select(
            explode(categories).alias(self.name)
        ).write.parquet(path)

    def to_columns(self, rows: DataFrame) -> DataFrame:
        """Replace the column with one 0/1 column ``<name>_<value>`` per category."""
        return one_hot(rows, self.name, self.values, separator="_")

    def to_array(self, rows: DataFrame) -> DataFrame:
        """Add ``indicators``, with one 0/1 entry per category, and ``hot_column``, the name of the entry that is 1."""
        categories = lit(list(self.values)).cast("array<string>")
        value = column(self.name)
        return rows.withColumns(
            {
                "indicators": transform(
                    categories, lambda category: indicator(value, category)
                ),
                "hot_column": when(
                    array_contains(categories, value),
                    concat(lit(f"{self.name}_"), value),
                ),
            }
        )


def assemble_features(
    rows: DataFrame,
    features: Sequence[str],
    label: str | None = None,
    *,
    key: str = "row_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the model input: ``row_id``, ``features`` as an array of doubles and, if specified, ``label``."""
    label_cols = [column(label).alias("label")] if label else []
    return rows.select(
        column(key).alias("row_id"),
        vector(features).alias("features"),
        *label_cols,
        *keep,
    )


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Keep assembled rows that are valid for training: finite features and, if the column exists, a label."""
    finite_df = rows.filter(all_finite("features"))
    return finite_df.dropna(subset="label") if "label" in rows.columns else finite_df

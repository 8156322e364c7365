"""Deduplication of rows with identical feature vectors.

Duplicates all fall in the same cell and are all each other's neighbours, so a large group of them would make any
distance join quadratic. Jobs therefore work on distinct vectors with a ``weight`` and join results back to every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.operators.joins import skew_safe_lookup_join, broadcast_if_small
from tablewright.runtime import materialize_with_count


@dataclass(frozen=True)
class DistinctPoints:
    """``rows`` deduplicated into ``points``, with each vector's lowest ``row_id`` and its row count as ``weight``."""

    rows: DataFrame
    points: DataFrame
    count: int
    total_weight: int

    @classmethod
    def of(cls, df: DataFrame) -> DistinctPoints:
        df = df.select("row_id", col("features").cast("array<double>"))
        points = df.groupBy("features").agg(
            F.min("row_id").alias("row_id"), F.count("*").alias("weight")
        )
        points, count, total_weight = materialize_with_count(points, F.sum("weight"))
        return cls(df, points, count, total_weight or 0)

    def owners(self) -> DataFrame:
        """Map each ``row_id`` to the id of its deduplicated ``point``."""
        if self.count == self.total_weight:
            return self.points.selectExpr("row_id", "row_id AS point")
        duplicates = self.points.filter("weight > 1").selectExpr(
            "features", "row_id AS point"
        )
        joined = self.rows.join(broadcast_if_small(duplicates), "features", "left")
        return joined.selectExpr("row_id", "coalesce(point, row_id) AS point")

    def expand(self, results: DataFrame) -> DataFrame:
        """Join ``results`` back to all duplicates. Expects one or a few rows per point, keyed by its ``row_id``."""
        if self.count == self.total_weight:
            return results
        key_counts = self.points.selectExpr("row_id AS point", "weight AS count")
        lookup = results.withColumnRenamed("row_id", "point")
        max_weight = self.total_weight - self.count + 1
        return skew_safe_lookup_join(
            self.owners(), lookup, "point", key_counts, at_most=max_weight
        ).drop("point")

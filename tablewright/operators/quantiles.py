"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tablewright.functions.values import ColumnOrName, column, is_finite
from tablewright.operators.joins import join_on_groups
from tablewright.operators.ordering import PARTITION_ID, range_partition_and_sort
from tablewright.runtime import materialize, materialize_with_count

EVERY_FIFTH_PERCENT = range(0, 101, 5)
# Spark's exact percentile buffers all distinct values of a group in one task, so cap its input size.
MAX_AGGREGATED_VALUES = 250_000


@dataclass(frozen=True)
class ValueFrequencies:
    """Frequency table of each finite ``value`` per group, with counts in the ``copies`` column.

    Values are pre-aggregated before the shuffle, so frequent values do not cause skew.
    """

    table: DataFrame
    keys: tuple[str, ...]
    distinct: int
    rows: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        value: ColumnOrName,
        keys: Sequence[str] = (),
        weight: str | None = None,
    ) -> ValueFrequencies:
        """Count values in a single scan of ``rows``. ``weight`` names an optional column of pre-aggregated counts."""
        count_expr = F.sum(weight) if weight else count("*")
        counts_df = (
            rows.filter(is_finite(value))
            .groupBy(*keys, column(value).alias("value"))
            .agg(count_expr.alias("copies"))
        )
        table, distinct_count, total_count = materialize_with_count(
            counts_df, F.sum("copies")
        )
        return cls(table, tuple(keys), distinct_count, total_count or 0)

    def quantiles(self, percents: Iterable[int] = EVERY_FIFTH_PERCENT) -> DataFrame:
        """Return the group keys, ``percent`` and the exact, linearly interpolated ``quantile_value``."""
        percents = list(percents)
        percents_sql = f"array({', '.join(map(str, percents))})"
        if self.distinct > MAX_AGGREGATED_VALUES:
            return self._quantiles_from_runs(percents_sql)
        percentile_expr = expr(
            f"percentile(value, array({', '.join(f'{pct / 100}D' for pct in percents)}), copies) AS found"
        )
        exploded_df = (
            self.table.groupBy(*self.keys)
            .agg(percentile_expr)
            .select(*self.keys, posexplode("found"))
        )
        return exploded_df.select(
            *self.keys,
            expr(f"{percents_sql}[pos] AS percent"),
            expr("col AS quantile_value"),
        )

    def _quantiles_from_runs(self, percents_sql: str) -> DataFrame:
        """Compute quantiles from sorted range partitions, using partition totals to locate the target ranks."""
        sorted_df = materialize(
            range_partition_and_sort(self.table, [*self.keys, "value"])
        )
        group_window = Window.partitionBy(*self.keys)
        filter_template = (
            "filter({}, wanted -> wanted.position > {} - 1 AND wanted.position < {})"
        )
        positions_sql = f"transform({percents_sql}, percent -> struct(percent, (total - 1) * percent / 100 AS position))"
        target_partitions_df = (
            sorted_df.groupBy(*self.keys, PARTITION_ID)
            .agg(F.sum("copies").alias("size"))
            .withColumns(
                {
                    "run_end": F.sum("size").over(group_window.orderBy(PARTITION_ID)),
                    "total": F.sum("size").over(group_window),
                }
            )
            .withColumn(
                "in_run",
                expr(
                    filter_template.format(positions_sql, "run_end - size", "run_end")
                ),
            )
            .filter("size(in_run) > 0")
        )
        cumulative_window = (
            Window.partitionBy(*self.keys, PARTITION_ID)
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            join_on_groups(sorted_df, target_partitions_df, [*self.keys, PARTITION_ID])
            .withColumn(
                "value_end",
                expr("run_end - size") + F.sum("copies").over(cumulative_window),
            )
            .select(
                *self.keys,
                "value",
                inline(
                    expr(
                        filter_template.format(
                            "in_run", "value_end - copies", "value_end"
                        )
                    )
                ),
            )
            .groupBy(*self.keys, "percent", "position")
            .agg(expr("double(min(value)) AS low"), expr("double(max(value)) AS high"))
            .select(
                *self.keys,
                "percent",
                expr("low + (high - low) * (position % 1) AS quantile_value"),
            )
        )

    def quartiles(self) -> DataFrame:
        """Return one row per group with the group keys, ``q1``, ``median`` and ``q3``."""
        names = {25: "q1", 50: "median", 75: "q3"}
        pivot_exprs = [
            expr(f"max(if(percent = {pct}, quantile_value, NULL)) AS {name}")
            for pct, name in names.items()
        ]
        return self.quantiles(names).groupBy(*self.keys).agg(*pivot_exprs)


def approx_quantiles(
    rows: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    percents: Iterable[int] = EVERY_FIFTH_PERCENT,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the group keys, ``percent``, ``row_count`` and an approximate ``quantile_value``.

    Uses a single scan and no sort. Each estimate is a finite value from its group, with a rank error of at most
    ``rank_error`` times the group size. Percentiles 0 and 100 are the exact minimum and maximum.
    """
    percents = list(percents)
    # Merging sketches can double their nominal error.
    sketch = percentile_approx(
        value, [percent / 100 for percent in percents], int(4 / rank_error)
    )
    summaries = rows.filter(is_finite(value)).groupBy(*keys)
    summaries = summaries.agg(
        count("*").alias("row_count"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        sketch.alias("sketch"),
    )
    return (
        summaries.select("*", posexplode("sketch").alias("place", "estimate"))
        .withColumn("percent", lit(percents)[col("place")])
        .withColumn(
            "quantile_value",
            expr("CASE percent WHEN 0 THEN low WHEN 100 THEN high ELSE estimate END"),
        )
        .select(*keys, "percent", "row_count", "quantile_value")
    )


def match_quantiles(
    rows: DataFrame,
    value: str,
    sample_column: str,
    names: Sequence[str],
    percents: Iterable[int] = EVERY_FIFTH_PERCENT,
) -> DataFrame:
    """Return one row per ``percent`` with a ``<name>_value`` column per named sample. Empty samples yield nulls."""
    percents = list(percents)
    quantiles_df = ValueFrequencies.of(
        rows.filter(column(sample_column).isin(*names)), value, [sample_column]
    ).quantiles(percents)
    percents_df = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(percents)).alias("percent")
    )
    pivot_exprs = [
        F.max(when(column(sample_column) == name, col("quantile_value"))).alias(
            f"{name}_value"
        )
        for name in names
    ]
    return (
        quantiles_df.unionByName(percents_df, allowMissingColumns=True)
        .groupBy("percent")
        .agg(*pivot_exprs)
    )

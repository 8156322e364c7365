"""Joins that handle data skew, where a few hot keys account for most rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode_outer,
    expr,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablewright.runtime import materialize_with_count, parallelism

# A join key that produces more row pairs than this is split into tiles of about this size.
TILE_PAIRS = 100_000
MAX_TILES_PER_KEY = 1 << 16
# Maximum key hashes in the broadcast salting plan. Any key beyond this limit accounts for under 0.01% of the work.
MAX_HOT_KEYS = 10_000
MAX_INLINE_VALUES = 1_000
MAX_BROADCAST_BYTES = 8 << 20


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join and mark it for broadcast if its measured size is at most ``max_bytes``.

    Without the hint, Spark would shuffle the large side before detecting that it can broadcast. A DataFrame over the
    limit uses a sort-merge join, where Spark splits skewed partitions.
    """
    materialized, _, size_bytes = materialize_with_count(
        df, F.sum(octet_length(struct("*").cast("string")))
    )
    return (
        broadcast(materialized)
        if (size_bytes or 0) <= max_bytes
        else materialized.hint("merge")
    )


def join_on_groups(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to a table with one row per group, using null-safe key equality.

    Without keys, ``per_group`` is a single-row global aggregate and is read as a scalar subquery.
    """
    if not keys:
        global_agg = per_group.select(struct("*")).scalar()
        return (
            rows.withColumn("_whole", global_agg).select("*", "_whole.*").drop("_whole")
        )
    aliases = {key: f"_group_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(
        broadcast_if_small(per_group.withColumnsRenamed(aliases)), condition
    ).drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    value_col: str,
    order_by: str = "row_id",
) -> DataFrame:
    """Left join ``value_col`` from ``lookup``, preserving the row count.

    Duplicate lookup keys resolve to the latest record by ``order_by``, even if its value is null. Null and unmatched
    keys return null.
    """
    latest = (
        lookup.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(max_by(value_col, order_by).alias(value_col))
    )
    return rows.join(broadcast_if_small(latest), key, "left")


def skew_safe_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame,
    how: str = "inner",
    slice_rows: int = TILE_PAIRS,
    *,
    at_most: float = math.inf,
) -> DataFrame:
    """Inner or left join potentially skewed ``rows`` to a lookup table of any size with one row per key.

    ``key_counts`` holds each ``key`` and its row ``count``, at least for the hot keys. These are salted into buckets of
    about ``slice_rows`` rows. Spark can still choose the join strategy and split any remaining skewed partitions.
    ``at_most`` is an upper bound on the rows per key; if it fits in one bucket, ``key_counts`` is not evaluated.
    """
    if at_most <= slice_rows:
        return rows.join(lookup, key, how)
    hot_keys = (
        key_counts.filter(col("count") > slice_rows)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = least(ceil(col("count") / slice_rows), lit(MAX_TILES_PER_KEY)).cast(
        "int"
    )
    salt_plan = broadcast(hot_keys.select(key, num_buckets.alias("_slices")))
    left, right = (
        side.join(salt_plan, key, "left").fillna(1, ["_slices"])
        for side in (rows, lookup)
    )
    left = left.withColumn("_slice", spark_partition_id() % col("_slices")).drop(
        "_slices"
    )
    right = right.withColumn("_slice", expr("explode(sequence(0, _slices - 1))")).drop(
        "_slices"
    )
    return left.join(right, [key, "_slice"], how).drop("_slice")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    *,
    null_safe: bool = False,
    key_sizes: DataFrame | None = None,
    tile_pairs: int = TILE_PAIRS,
) -> DataFrame:
    """Run an inner or left equi-join, salting keys that are skewed on either or both sides.

    Each hot key is split into a grid of tiles. A left row is assigned to one grid row and replicated across it, and a
    right row likewise to one grid column. Each pair matches in exactly one tile, and tiles are spread across tasks.
    The two sides must not share column names. Passing ``key_sizes`` (``key``, ``left_rows``, ``right_rows``) skips the
    counting pass. The salt hashes all columns, so select only the required ones first.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if left.schema[left_key].dataType != right.schema[right_key].dataType:
        raise TypeError(f"{left_key} and {right_key} must have the same type")
    if not null_safe:
        right = right.filter(col(right_key).isNotNull())
        left = left.filter(col(left_key).isNotNull()) if how == "inner" else left
    if key_sizes is None:
        key_hashes = left.select(
            xxhash64(left_key).alias("_hash"), lit(1).alias("_left")
        )
        key_hashes = key_hashes.union(right.select(xxhash64(right_key), lit(0)))
        key_counts = key_hashes.groupBy("_hash").agg(
            F.sum("_left").alias("l"), expr("sum(1 - _left) AS r")
        )
    else:
        key_counts = key_sizes.filter(
            col("left_rows").cast("double") * col("right_rows") > tile_pairs
        )
        key_counts = key_counts.groupBy(xxhash64("key").alias("_hash"))
        key_counts = key_counts.agg(
            F.sum("left_rows").alias("l"), F.sum("right_rows").alias("r")
        )
    grids = broadcast(_plan_salt_grids(key_counts, tile_pairs))

    left_tile_expr = "_slice * _columns + _copy"
    right_tile_expr = "_copy * _columns + _slice"
    salted_left = _salt_and_replicate(
        left, left_key, grids, "_rows", "_columns", left_tile_expr
    )
    salted_right = _salt_and_replicate(
        right, right_key, grids, "_columns", "_rows", right_tile_expr
    )
    salted_right = salted_right.drop("_columns").withColumnRenamed(
        "_tile", "_right_tile"
    )

    joined = salted_left.join(salted_right, expr("_tile = _right_tile"), how)
    if how == "left":
        # A key with multiple grid columns always has matches, so a replica in an empty column is not an unmatched row.
        joined = joined.filter("_right_tile IS NOT NULL OR _columns = 1")
    return joined.drop("_tile", "_right_tile", "_columns")


def _plan_salt_grids(key_counts: DataFrame, tile_pairs: int) -> DataFrame:
    """Compute grid dimensions for the hottest keys, balancing left and right rows per tile to minimize replication."""
    hot_keys = key_counts.withColumn(
        "pairs", expr("double(l) * greatest(r, 1)")
    ).filter(col("pairs") > tile_pairs)
    return (
        hot_keys.withColumn(
            "tiles", ceil(least(col("pairs") / tile_pairs, lit(MAX_TILES_PER_KEY)))
        )
        .withColumn(
            "_rows", expr("int(least(tiles, ceil(sqrt(tiles * (l / greatest(r, 1))))))")
        )
        .selectExpr(
            "_hash", "_rows", "int(if(r = 0, 1, ceil(tiles / _rows))) AS _columns"
        )
        .orderBy(expr("_rows * _columns").desc(), "_hash")
        .limit(MAX_HOT_KEYS)
    )


def _salt_and_replicate(
    rows: DataFrame,
    key: str,
    grids: DataFrame,
    buckets_col: str,
    replicas_col: str,
    tile_expr: str,
) -> DataFrame:
    """Salt rows into ``buckets_col`` buckets, replicate them ``replicas_col`` times and repartition by key and tile."""
    # The salt must not depend on row order, which can change when a task is retried.
    salt = xxhash64(*(rows[name] for name in rows.columns), spark_partition_id())
    return (
        rows.join(grids, xxhash64(key) == col("_hash"), "left")
        .fillna(1, ["_rows", "_columns"])
        .withColumn(
            "_slice",
            when(col(buckets_col) > 1, pmod(salt, col(buckets_col))).otherwise(0),
        )
        .withColumn("_copy", expr(f"explode(sequence(0, {replicas_col} - 1))"))
        .withColumn(
            "_tile", struct(col(key).alias("key"), expr(tile_expr).alias("number"))
        )
        .drop("_hash", "_rows", "_slice", "_copy")
        .transform(_repartition_by_tile)
    )


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    """Repartition by tile with a fixed count so AQE does not coalesce partitions with small input but large output."""
    spark = rows.sparkSession
    return rows.repartition(
        max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))),
        "_tile",
    )


def ordered_pairs(
    rows: DataFrame, group_col: str, value_col: str, *, tile_pairs: int = TILE_PAIRS
) -> DataFrame:
    """Return every pair of rows in the same group whose values differ, lower value first.

    The output has ``group_col``, ``<value_col>1`` and ``<value_col>2``, and is inherently quadratic in the group size.
    Large groups are salted into buckets, and each pair of buckets is joined once, in its own tile. Additional columns
    in ``rows``, such as a row ID, only help distribute duplicate values. Null groups and values are excluded.
    """
    members = rows.filter(
        col(group_col).isNotNull() & col(value_col).isNotNull()
    ).select(group_col, value_col, xxhash64("*"))
    members = members.toDF("key", "value", "salt")
    num_buckets = least(
        ceil(count("*") / math.sqrt(tile_pairs)), lit(math.isqrt(2 * MAX_TILES_PER_KEY))
    )
    hot_keys = (
        members.groupBy("key").agg(num_buckets.alias("slices")).filter("slices > 1")
    )
    salt_plan = broadcast(hot_keys.orderBy(desc("slices"), "key").limit(MAX_HOT_KEYS))
    salted = (
        members.join(salt_plan, "key", "left")
        .fillna(1, ["slices"])
        .withColumn("own", pmod("salt", "slices"))
    )

    def build_join_side(buckets_expr: str, value_alias: str) -> DataFrame:
        replicated = salted.withColumn("other", expr(f"explode({buckets_expr})"))
        tile_expr = "struct(key, least(own, other) AS low, greatest(own, other) AS high) AS _tile"
        return _repartition_by_tile(
            replicated.selectExpr(tile_expr, f"value AS {value_alias}")
        )

    left = build_join_side("sequence(own, slices - 1)", "a")
    right = build_join_side("sequence(0, own)", "b")
    pairs = left.join(right.hint("merge"), "_tile").filter(
        "a < b OR a > b AND _tile.low < _tile.high"
    )
    return pairs.selectExpr("_tile.key", "least(a, b)", "greatest(a, b)").toDF(
        group_col, f"{value_col}1", f"{value_col}2"
    )


def cross_join_values(
    rows: DataFrame, values: DataFrame, *, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Cross join ``rows`` with the single-column table ``values``. If it is empty, keep each row with a null value.

    Up to ``max_inline`` values are inlined as an array literal to avoid a join. Larger tables use a salted join.
    """
    (field,) = values.schema
    collected_values = [row[0] for row in values.limit(max_inline + 1).collect()]
    if len(collected_values) <= max_inline:
        literals: list[Column] = [lit(value) for value in collected_values]
        return rows.withColumn(
            field.name,
            explode_outer(array(literals).cast(f"array<{values.dtypes[0][1]}>")),
        )
    left = rows.withColumn("_all", lit(0))
    right = values.withColumn("_every", lit(0))
    return salted_join(left, right, "_all", "_every").drop("_all", "_every")

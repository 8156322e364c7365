"""Deterministic random splits and samples. Membership depends only on the seed and ``row_id``."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when, xxhash64

from tablewright.functions.values import shuffle_key
from tablewright.operators.aggregates import group_count, top_per_group
from tablewright.operators.joins import join_on_groups
from tablewright.operators.ordering import number_and_count, number_rows

SEED = 20220923
HOLDOUT_FRACTION = 0.2
FOLDS = 3
TRAIN = "train"
HOLDOUT = "holdout"
SCORED = "scored"


def holdout_size(rows: int, share: float) -> int:
    """Return ``rows * share``, rounded up. ``share`` is treated as an exact decimal, so 0.2 of 15 is exactly 3."""
    if not 0 <= share < 1:
        raise ValueError(
            f"the hold-out share must be at least 0 and below 1, not {share}"
        )
    return math.ceil(rows * Fraction(str(share)))


def _with_roles(rows: DataFrame, train_index: Column, folds: int) -> DataFrame:
    is_train = train_index >= 0
    return rows.withColumns(
        {
            "role": when(is_train, TRAIN).otherwise(HOLDOUT),
            "fold": when(is_train, train_index % folds).cast("int"),
        }
    )


def filter_by_role(rows: DataFrame, role: str) -> DataFrame:
    """Return the rows of a split DataFrame that have the given role."""
    return rows.filter(col("role") == role)


def holdout_split(
    rows: DataFrame,
    share: float = HOLDOUT_FRACTION,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``role`` and ``fold``: shuffle, hold out exactly ``share`` and assign the rest to folds round-robin."""
    shuffled_df, total = number_and_count(
        rows.withColumn("_key", shuffle_key("row_id", seed)), ["_key"], "_rank"
    )
    return _with_roles(
        shuffled_df, col("_rank") - holdout_size(total, share), folds
    ).drop("_key", "_rank")


def stratified_split(
    rows: DataFrame,
    label: str = "label",
    share: float = HOLDOUT_FRACTION,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Split like ``holdout_split``, stratified by class.

    Holdout rows are allocated by the largest remainder method, with ties going to the lower class label.
    """
    shuffled_df, total = number_and_count(
        rows.withColumn("_key", shuffle_key("row_id", seed)), [label, "_key"], "_rank"
    )
    holdout_count = holdout_size(total, share)
    quota_numerator_sql = f"CAST(count(*) AS decimal(19, 0)) * {holdout_count}"
    quotas_df = shuffled_df.groupBy(label).agg(
        F.min("_rank").alias("_start"),
        expr(f"({quota_numerator_sql}) div {max(total, 1)} AS _whole"),
        expr(f"({quota_numerator_sql}) % {max(total, 1)} AS _remainder"),
    )
    quotas_df = number_rows(quotas_df, [desc("_remainder"), label], "_priority")
    unallocated_count = holdout_count - quotas_df.agg(F.sum("_whole")).scalar()
    first_train_rank = expr("_start + _whole") + (
        col("_priority") < unallocated_count
    ).cast("int")
    with_cutoff_df = join_on_groups(
        shuffled_df, quotas_df.select(label, first_train_rank.alias("_cut")), [label]
    )
    return _with_roles(with_cutoff_df, expr("_rank - _cut"), folds).drop(
        "_key", "_rank", "_cut"
    )


def sample_per_group(
    rows: DataFrame, group_key: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per group and add ``group_rows``, the group's row count before sampling."""
    sample_df = top_per_group(rows, [group_key], [shuffle_key("row_id", seed)], size)
    return join_on_groups(
        sample_df, group_count(rows, [group_key], "group_rows"), [group_key]
    )


def _sample_key() -> Column:
    return xxhash64(lit("sample"), "row_id")


def sample_fraction(rows: DataFrame, share: float) -> DataFrame:
    """Sample each row with probability ``share``. Unlike ``DataFrame.sample``, this is stable across task retries."""
    return (
        rows.filter(_sample_key() < int((share - 0.5) * 2**64)) if share < 1 else rows
    )


def sample_rows(rows: DataFrame, size: int, total: int) -> DataFrame:
    """Sample at most ``size`` of the ``total`` rows. Downsamples first, so few rows reach the sort and limit."""
    return (
        sample_fraction(rows, (size + 6 * math.sqrt(size) + 20) / max(total, 1))
        .orderBy(_sample_key())
        .limit(size)
    )

"""Tests for job execution: physical plans, tree aggregation, and recovery of lost cached blocks."""

from types import SimpleNamespace

import numpy as np
import pytest

from tablewright import blocks as blocks_module
from tablewright.blocks import BlockTable
from tablewright.plans import company, passengers
from tablewright.runtime import (
    SHUFFLE_CLEANUP_SETTING,
    Workspace,
    collect_bounded,
    get_shared_dir,
    store,
)
from tablewright.sources import files
from tests.points import to_frame


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_query_plan(passengers.young_survivors_by_age(spark, small_dir), capsys)
    assert "EqualTo(survived,1)" in plan and "LessThan(age,65.0)" in plan
    assert "struct<pclass:int,age:double>" in get_query_plan(
        passengers.class_average_age(spark, small_dir), capsys
    )


def test_salted_join_prunes_unused_columns(spark, small_dir, capsys):
    plan = get_query_plan(
        company.company_passenger_inner_join(spark, small_dir), capsys
    )
    assert not [
        name for name in ("department", "gender", "pclass", "survived") if name in plan
    ]


def test_survivors_are_sorted_by_age(spark, small_dir, many_partitions):
    ages = [
        row.age for row in passengers.young_survivors_by_age(spark, small_dir).collect()
    ]
    assert ages == sorted(ages)


def test_tree_aggregation_recovers_from_cache_loss(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "SHARD_ROWS", 10)
    monkeypatch.setattr(blocks_module, "FAN_IN", 2)
    points = np.arange(600.0).reshape(300, 2)
    with BlockTable.at_random(to_frame(spark, points)).cached() as blocks:
        for _ in range(2):
            assert (
                blocks.aggregate(lambda block: block["features"].sum(axis=0)).tolist()
                == points.sum(axis=0).tolist()
            )
            spark.catalog.clearCache()


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_deletes_only_its_own_tables(spark):
    external_df = store(spark.range(3))
    with Workspace(spark) as workspace:
        released_df, (retained_df, row_count) = workspace.store(
            external_df
        ), workspace.store_counted(external_df)
        paths = [df.inputFiles()[0] for df in (external_df, released_df, retained_df)]
        workspace.release(released_df, external_df)
        assert row_count == 3 and [files.exists(spark, path) for path in paths] == [
            True,
            False,
            True,
        ]
    assert [files.exists(spark, path) for path in paths] == [True, False, False]
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None

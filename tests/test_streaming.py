"""Crash recovery tests: each stream restarts from a checkpoint missing its last commit, then processes new files."""

import shutil

import pytest

from tablewright.operators.encoding import filter_valid_rows
from tablewright.plans import passengers
from tablewright.plans.age_features import specimen_features
from tablewright.plans.age_prediction import KNN_REGRESSOR
from tablewright.sources.delimited import CSV_OPTIONS
from tablewright.sources.parquet import load_table
from tablewright.streaming.ages import score_arriving_specimens
from tablewright.streaming.passengers import (
    clean_arriving_passengers,
    summarize_arriving_passengers,
)
from tests.compare import assert_same_rows


def run_with_crash_recovery(job, df, base_dir, file_format="parquet"):
    def append_input(condition):
        df.filter(condition).coalesce(1).write.options(**CSV_OPTIONS).save(
            str(base_dir / "in"), file_format, "append"
        )

    append_input("row_id % 2 = 0")
    job(
        str(base_dir / "in"),
        str(base_dir / "out"),
        str(base_dir / "first"),
        file_format,
    )
    shutil.copytree(
        base_dir / "first",
        base_dir / "second",
        ignore=shutil.ignore_patterns("commits"),
    )
    append_input("row_id % 2 != 0")
    return job(
        str(base_dir / "in"),
        str(base_dir / "out"),
        str(base_dir / "second"),
        file_format,
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_cleaning_appends_each_survivor_exactly_once(
    spark, odd_dir, tmp_path, file_format
):
    df = load_table(spark, odd_dir, "passengers")
    result = run_with_crash_recovery(
        lambda *args: clean_arriving_passengers(spark, *args), df, tmp_path, file_format
    )
    assert_same_rows(result.collect(), passengers.clean_survivors(df).collect())


def test_class_summary_counts_each_passenger_exactly_once(spark, odd_dir, tmp_path):
    df = load_table(spark, odd_dir, "passengers")
    result = run_with_crash_recovery(
        lambda *args: summarize_arriving_passengers(spark, *args), df, tmp_path
    )
    assert_same_rows(
        result.drop("average_age").collect(),
        passengers.class_passenger_counts(spark, odd_dir).collect(),
    )
    assert_same_rows(
        result.drop("passenger_count").collect(),
        passengers.class_average_age(spark, odd_dir).collect(),
    )


def test_streaming_age_predictions_match_batch(spark, odd_dir, tmp_path):
    df = load_table(spark, odd_dir, "age_test")
    train_path = f"{odd_dir}/age_train.parquet"
    result = run_with_crash_recovery(
        lambda *args: score_arriving_specimens(spark, train_path, *args), df, tmp_path
    )
    model = KNN_REGRESSOR.fit(
        filter_valid_rows(specimen_features(spark.read.parquet(train_path)))
    )
    assert_same_rows(
        result.drop("predicted_age").collect(),
        model.transform(specimen_features(df)).drop("features").collect(),
    )

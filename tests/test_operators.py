import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tablewright.operators import cleaning, quantiles
from tablewright.operators.aggregates import group_max, pivot_mean, rows_at_maximum
from tablewright.operators.bootstrap import mean_with_interval
from tablewright.operators.distributions import auto_histogram, density_curve
from tablewright.operators.encoding import CategoryEncoder, one_hot
from tablewright.operators.ordering import number_rows, relabel_first_seen
from tablewright.operators.quantiles import ValueFrequencies, approx_quantiles
from tablewright.operators.scaling import SCALERS
from tablewright.operators.sets import union_by_name, union_by_position
from tablewright.operators.splits import holdout_size, holdout_split, stratified_split
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(0)
    skewed_values = np.where(rng.random(5000) < 0.4, 1.0, rng.exponential(size=5000))
    return {
        "smooth": rng.normal(size=30_001),
        "lumpy": skewed_values,
        "pair": np.array([3.0, -1.0]),
        None: np.ones(1),
    }


@pytest.fixture(scope="module")
def readings(spark, samples):
    names = [name for name, values in samples.items() for _ in values] + ["smooth"] * 3
    values = [*np.concatenate(list(samples.values())), None, math.nan, -math.inf]
    return spark.createDataFrame(
        pa.table({"series": names, "value": values})
    ).repartition(5)


@pytest.mark.parametrize("aggregated", [0, 100_000], ids=["sorted-runs", "aggregate"])
def test_exact_quantiles(readings, samples, many_partitions, monkeypatch, aggregated):
    monkeypatch.setattr(quantiles, "MAX_AGGREGATED_VALUES", aggregated)
    expected = [
        (name, pct, float(np.percentile(values, pct)))
        for name, values in samples.items()
        for pct in range(0, 101, 5)
    ]
    assert_same_rows(
        ValueFrequencies.of(readings, "value", ["series"]).quantiles().collect(),
        expected,
    )


def test_approx_quantiles_are_within_rank_tolerance(readings, samples):
    estimates = approx_quantiles(readings, "value", ["series"]).collect()
    assert len(estimates) == 21 * len(samples)
    for name, pct, count, value in estimates:
        ranks = np.flatnonzero(np.sort(samples[name]) == value) + 1
        assert count == len(samples[name])
        assert np.abs(ranks - count * pct / 100).min() <= 0.001 * count + 1


def test_bootstrap_interval_matches_standard_error_regardless_of_partitioning(spark):
    ages = np.random.default_rng(1).integers(0, 80, 3000).astype(float)
    df = spark.createDataFrame(
        pa.table({"group": [1] * 3000 + [None], "age": [*ages, 0.1]})
    )
    intervals = mean_with_interval(df, "age", ["group"]).orderBy("group").collect()
    sem = ages.std() / math.sqrt(len(ages))
    assert intervals[0] == (None, 1, 0.1, 0.1, 0.1)
    assert intervals[1].mean == pytest.approx(ages.mean())
    assert intervals[1][-2:] == pytest.approx(
        (ages.mean() - 1.96 * sem, ages.mean() + 1.96 * sem), abs=0.3 * sem
    )
    assert_same_rows(
        mean_with_interval(df.repartition(7), "age", ["group"]).collect(), intervals
    )


def test_constant_sample_has_one_bin_and_no_density_curve(spark):
    df = spark.range(5).selectExpr("7 AS x")
    assert auto_histogram(df, "x").collect() == [(0, 6.5, 7.5, 5)]
    assert density_curve(df, "x").collect() == []


def test_row_numbers_and_first_seen_labels_span_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "(id * 7919) % 3001 - 50 AS row_id", "if(id % 3 = 0, NULL, id % 701) AS value"
    )
    sorted_rows, labels = sorted(df.collect()), {}
    assert sorted(number_rows(df, ["row_id"]).collect()) == [
        (*row, index) for index, row in enumerate(sorted_rows)
    ]
    expected = [
        (*row, labels.setdefault(row.value, len(labels))) for row in sorted_rows
    ]
    assert sorted(relabel_first_seen(df, "value").collect()) == expected


def test_splits_are_exact_and_independent_of_partitioning(spark, many_partitions):
    df = spark.range(1003).selectExpr("id AS row_id", "int(log2(id + 1)) AS label")
    for split in (holdout_split, stratified_split):
        result = sorted(split(df).collect())
        assert sum(row.role == "holdout" for row in result) == 201
        assert result == sorted(split(df.repartition(3)).collect())
    for label in range(10):
        roles = [row.role for row in result if row.label == label]
        assert abs(roles.count("holdout") - len(roles) * 201 / 1003) < 1


def test_holdout_size_treats_fraction_as_decimal():
    assert [
        holdout_size(n, fraction)
        for n, fraction in [(15, 0.2), (16, 0.2), (100, 0.07), (0, 0.2)]
    ] == [3, 4, 7, 0]
    with pytest.raises(ValueError, match="share"):
        holdout_size(10, 1.0)


@pytest.mark.parametrize("name", ["standard", "minmax", "robust"])
def test_scalers_map_constant_features_to_zero_and_unobserved_features_to_null(
    spark, name
):
    train_df = spark.createDataFrame(
        [([0.1, None],)] * 7 + [([math.nan, math.inf],)], "features array<double>"
    )
    test_df = spark.createDataFrame(
        [([0.1, 1.0],), ([2.1, None],)], "features array<double>"
    )
    assert SCALERS[name](train_df)(test_df).collect() == [
        ([0.0, None],),
        ([2.0, None],),
    ]


def test_cleaning_steps(spark):
    df = spark.createDataFrame(
        [(1, 2.9, "a"), (None, math.inf, "b"), (0, math.nan, "")],
        "k int, x double, `s.t` string",
    )
    assert [row.k for row in cleaning.drop_where(df, col("k") == 0).collect()] == [
        1,
        None,
    ]
    assert cleaning.drop_missing(df.drop("k")).count() == 2
    assert cleaning.drop_missing(df.drop("k"), finite=True).count() == 1
    assert [row.x for row in cleaning.cast_columns(df, {"x": "int"}).collect()] == [
        2,
        None,
        None,
    ]
    assert cleaning.rename_columns(df, {"k": "x", "x": "k"}).columns == [
        "x",
        "k",
        "s.t",
    ]
    assert cleaning.project(df, ["s.t"], optional=["label", "k"]).columns == [
        "s.t",
        "k",
    ]
    assert one_hot(df, "k", [1, 2]).select("k1", "k2").collect() == [
        (1, 0),
        (0, 0),
        (0, 0),
    ]
    for transform in (cleaning.drop_columns, cleaning.project):
        with pytest.raises(ValueError, match="are not among"):
            transform(df, ["y"])


def test_saved_encoder_reuses_categories_for_new_rows(spark, tmp_path):
    CategoryEncoder.fit(
        spark.createDataFrame([("b",), ("a.1",), (None,), ("b",)], "g string"), "g"
    ).save(spark, str(tmp_path / "g"))
    encoded_df = CategoryEncoder.load(spark, str(tmp_path / "g")).to_columns(
        spark.createDataFrame([("b",), ("new",)], "g string")
    )
    assert (encoded_df.columns, encoded_df.collect()) == (
        ["g_a.1", "g_b"],
        [(0, 1), (0, 0)],
    )


def test_unions(spark):
    left = spark.createDataFrame([(1, 2)], "a int, b int")
    right = spark.createDataFrame([(3, 4)], "b int, c int")
    assert union_by_name([left, right]).collect() == [(1, 2, None), (None, 3, 4)]
    assert union_by_position([left, right, left]).collect() == [(1, 2), (3, 4), (1, 2)]


def test_aggregates_with_ties_and_nan(spark):
    df = spark.createDataFrame(
        [(1, "p", 2.0), (1, "q", math.nan), (2, "q", 2.0), (2, None, 1.0)],
        "k int, c string, x double",
    )
    assert_same_rows(group_max(df, ["k"], "x", "x").collect(), [(1, 2.0), (2, 2.0)])
    assert rows_at_maximum(df.dropna(subset="x"), "x").count() == 2
    pivot_df = pivot_mean(df, "k", "c", "x")
    assert (pivot_df.columns, sorted(pivot_df.collect())) == (
        ["k", "p", "q"],
        [(1, 2.0, None), (2, None, 2.0)],
    )

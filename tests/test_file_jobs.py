"""End-to-end tests for the file-to-file jobs, using small synthetic files without a ``row_id`` column."""

import json

import numpy as np
import pandas as pd
import pytest

from tablewright.cli import JOBS, build_parser, main
from tablewright.models.knn import KnnRegressor
from tablewright.plans import (
    age_prediction,
    age_tuning,
    employees,
    passengers,
    scan_labelling,
    texts,
)
from tablewright.sources.parquet import load_table
from tablewright.sources.schemas import MEASUREMENT_COLUMNS
from tests.compare import assert_same_rows
from tests.points import make_blobs, relabel_by_first_occurrence, silhouettes


def write(path, content):
    path.write_text(
        content if isinstance(content, str) else content.to_csv(index=False)
    )
    return str(path)


def read_output(output_dir):
    return pd.concat(map(pd.read_csv, output_dir.glob("*.csv"))).sort_values(
        "ID", ignore_index=True
    )


def test_most_frequent_words_across_files(spark, tmp_path):
    write(tmp_path / "a.txt", "to be\nor not To")
    write(tmp_path / "b.txt", "to\tbe,  be")
    assert_same_rows(
        texts.most_frequent_words(spark, str(tmp_path)).collect(),
        [("to", 2), ("be", 2)],
    )


def test_clean_passenger_file_keeps_extra_columns_and_validates_required_columns(
    spark, tmp_path
):
    raw_csv = "Survived,Pclass,Age,Note,Cabin,Embarked\n1,2,65,a,,\n0,1,30,b,C1,S\n1,4,64.9,c,C2,Q\n1,1,,d,C3,S\n"
    cleaned_df = passengers.clean_passenger_file(
        spark, write(tmp_path / "raw.csv", raw_csv), str(tmp_path / "clean")
    )
    assert cleaned_df.columns == [
        "survived",
        "pclass1",
        "pclass2",
        "pclass3",
        "age",
        "Note",
    ]
    assert_same_rows(
        cleaned_df.collect(), [(1, 0, 1, 0, "old", "a"), (1, 0, 0, 0, "young", "c")]
    )
    with pytest.raises(ValueError, match="cabin"):
        passengers.clean_passenger_file(
            spark,
            write(tmp_path / "bad.csv", raw_csv.replace("Cabin", "Room")),
            str(tmp_path / "no"),
        )


def test_cleaned_pandas_csv_matches_cleaned_source_table(spark, small_dir, tmp_path):
    source_df = (
        load_table(spark, small_dir, "passengers")
        .drop("passenger_id")
        .where("NOT contains(name, '\r')")
    )
    path = write(tmp_path / "raw.csv", source_df.toPandas())
    assert ",1.0," in (tmp_path / "raw.csv").read_text()
    cleaned_rows = passengers.clean_passenger_file(
        spark, path, str(tmp_path / "clean")
    ).collect()
    assert len(cleaned_rows) > 100
    assert_same_rows(cleaned_rows, passengers.clean_survivors(source_df).collect())


def test_top_earners_breaks_ties_by_earliest_record(spark, tmp_path):
    # The employee records are synthetic.
    paths = [
        write(
            tmp_path / "d.csv", "department_id,department_name\n1,Old\n2,Deck\n1,Deck\n"
        ),
        write(
            tmp_path / "a.csv",
            "employee_id,name,salary,department_id\n1,Ann,5,1\n2,Bo,9,2\n3,Cy,9,1\n4,Di,NaN,7\n",
        ),
        write(tmp_path / "b.csv", "department_id,salary,name,employee_id\n1,9,Ed,5\n"),
    ]
    assert_same_rows(
        employees.top_earners(spark, *paths).collect(),
        [("Deck", "Bo", 9.0), (None, "Di", None)],
    )
    assert_same_rows(
        employees.highest_salaries(spark, *paths).collect(),
        [("Deck", 9.0), (None, None)],
    )
    assert employees.employee_table(spark, *paths).count() == 5


@pytest.fixture
def specimens(tmp_path):
    rng = np.random.default_rng(0)
    size = rng.uniform(0.2, 1, 330)
    pdf = pd.DataFrame(
        {"gender": rng.choice(list("FIM"), 330)}
        | {name: size.round(3) for name in MEASUREMENT_COLUMNS}
    )
    pdf["age"] = (3 + 12 * size**2).round().astype(int)
    pdf.loc[[5, 304], "height"] = np.nan
    paths = write(tmp_path / "train.csv", pdf[:300]), write(
        tmp_path / "score.csv", pdf[300:].drop(columns="age")
    )
    return (*paths, str(tmp_path / "out")), pdf.age[300:].to_numpy()


@pytest.mark.parametrize(
    "job, options",
    [
        (age_prediction.predict_age_by_neighbors, {}),
        (age_prediction.predict_age_by_svr, {"holdout_share": 0.1}),
        (
            age_prediction.search_age_svr,
            {"grid": {"kernel": ["poly", "sigmoid"], "degree": [2], "tol": [0.01]}},
        ),
        (
            age_prediction.search_age_network,
            {
                "grid": {
                    "hidden_layers": [(8,), (9, 9)],
                    "learning_rate": [0.05],
                    "max_epochs": [400],
                }
            },
        ),
    ],
    ids=["neighbors", "svr", "svr-search", "network-search"],
)
def test_age_jobs_write_one_prediction_per_row_in_file_order(
    spark, specimens, tmp_path, job, options
):
    paths, ages = specimens
    assert job(spark, *paths, **options).agg({"holdout_rmse": "max"}).first()[0] < 1
    output_pdf = read_output(tmp_path / "out" / "predictions")
    assert list(output_pdf.columns) == ["ID", "Age"] and output_pdf.ID.tolist() == list(
        range(30)
    )
    assert output_pdf.ID[output_pdf.Age.isna()].tolist() == [4]
    assert (output_pdf.Age - ages).abs().mean() < 0.8


def test_completed_sweep_skips_refitting_and_best_params_reproduce_rmse(
    spark, specimens, monkeypatch
):
    (train_path, scoring_path, output_dir), _ = specimens
    trials = age_tuning.sweep_age_neighbors(
        spark, train_path, output_dir, trials=4
    ).collect()
    with monkeypatch.context() as patcher:
        patcher.delattr(KnnRegressor, "fit")
        assert (
            age_tuning.sweep_age_neighbors(
                spark, train_path, output_dir, trials=4
            ).collect()
            == trials
        )
    (best_trial,) = (trial for trial in trials if trial.is_best)
    params = {name: best_trial[name] for name in ("k", "weights", "p")}
    predictions_df = age_prediction.predict_age_by_neighbors(
        spark, train_path, scoring_path, output_dir, params=params
    )
    assert predictions_df.first().holdout_rmse == pytest.approx(best_trial.rmse)


def check_model_selection(spark, result, output_dir, metric, y_true, target_col):
    trials = spark.read.parquet(f"{output_dir}/trials").toPandas()
    models = result[["model", "params", metric, "is_best"]].drop_duplicates()
    assert dict(models[["model", "params"]].values) == dict(
        trials[trials.is_best][["model", "params"]].values
    )
    assert (
        not result.duplicated(["model", "role", "row_id"]).any()
        and models.is_best.sum() == 1
    )
    y_pred = result[result.is_best & (result.role == "scored")].sort_values("row_id")[
        f"predicted_{target_col.lower()}"
    ]
    np.testing.assert_array_equal(
        read_output(output_dir / "predictions")[target_col], y_pred
    )
    assert (y_pred == y_true).mean() > 0.6
    return trials, models


@pytest.fixture
def plots(tmp_path):
    points, classes = make_blobs([500, 400, 300], width=3)
    pdf = pd.DataFrame(points, columns=["red", "green", "near infrared"]).assign(
        Class=classes * 1.0
    )
    pdf.loc[1102, "red"] = np.inf
    paths = write(tmp_path / "train.csv", pdf[:1100]), write(
        tmp_path / "score.csv", pdf[1100:].drop(columns="Class")
    )
    return (*paths, str(tmp_path / "out")), classes[1100:]


@pytest.fixture
def scans(tmp_path):
    points, true_labels = make_blobs([130, 100, 70], width=5)
    pdf = pd.DataFrame(points.astype(np.float32)).add_prefix("reading")
    pdf.loc[1, "reading2"] = np.nan
    pdf.insert(0, "key", np.arange(300) * 10)
    return (
        (write(tmp_path / "scans.csv", pdf[::-1]), str(tmp_path / "out")),
        np.delete(points, 1, 0),
        np.delete(true_labels, 1),
    )


@pytest.mark.parametrize(
    "job, options",
    [
        (scan_labelling.label_scans_by_density, {}),
        (
            scan_labelling.label_embedded_scans,
            {"method": "kmeans", "params": {"n_clusters": 3, "n_neighbors": 20}},
        ),
        (scan_labelling.compare_scan_clusterers, {}),
    ],
    ids=["density", "embedded", "comparison"],
)
def test_scan_jobs_write_labels_and_quarantine_invalid_scans(
    spark, scans, tmp_path, job, options
):
    paths, points, true_labels = scans
    result_df = job(spark, *paths, **options)
    output_pdf = read_output(tmp_path / "out" / "labels")
    assert output_pdf.ID.tolist() == [
        0,
        *range(2, 300),
    ] and output_pdf.Label.tolist() == relabel_by_first_occurrence(true_labels)
    assert [
        row.scan_id for row in spark.read.parquet(f"{paths[1]}/rejected").collect()
    ] == [10]
    if "silhouette" in result_df.columns:
        assert result_df.first().silhouette == pytest.approx(
            silhouettes(points, true_labels).mean(), abs=1e-5
        )


def test_scan_sweep_resumes_and_saves_chart_per_trial(spark, scans):
    paths, points, _ = scans
    scan_labelling.sweep_scan_clusters(spark, *paths, "kmeans", trials=1)
    result_pdf = (
        scan_labelling.sweep_scan_clusters(spark, *paths, "kmeans", trials=2)
        .toPandas()
        .sort_values("scan_id")
    )
    charts_df = spark.read.parquet(f"{paths[1]}/charts")
    assert (
        charts_df.count() == len(result_pdf) == 2 * len(points)
        and len(charts_df.first().chart) == 3
    )
    for params, trial_pdf in result_pdf.groupby("params"):
        assert trial_pdf.label.nunique() == json.loads(params)["n_clusters"]
        assert trial_pdf.silhouette.iloc[0] == pytest.approx(
            silhouettes(points, trial_pdf.label.values).mean(), abs=1e-5
        )
        assert trial_pdf.is_best.all() == (
            trial_pdf.silhouette.iloc[0] == result_pdf.silhouette.max()
        )


def test_reusing_output_dir_with_rejects_from_another_input_raises(
    spark, scans, tmp_path
):
    (first_path, output_dir), *_ = scans
    second_path = write(tmp_path / "second.csv", "key,a\n1,NaN\n2,1\n")
    scan_labelling.load_scan_matrix(spark, first_path, output_dir)
    with pytest.raises(FileExistsError):
        scan_labelling.load_scan_matrix(spark, second_path, output_dir)
    with pytest.raises(FileExistsError):
        scan_labelling.sweep_scan_clusters(
            spark, second_path, output_dir, "kmeans", trials=1
        )


def test_cli_runs_job_and_parses_json_options(spark, tmp_path):
    main(
        [
            "most-frequent-words",
            "--input-path",
            write(tmp_path / "a.txt", "a b a"),
            "--result",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).collect() == [("a", 2)]
    path_args = ["--train-path", "1", "--scoring-path", "2", "--output-dir", "3"]
    options = build_parser().parse_args(
        [
            "search-age-svr",
            *path_args,
            "--holdout-share",
            "0.3",
            "--grid",
            '{"c": [1, 2]}',
        ]
    )
    assert (options.train_path, options.holdout_share, options.grid) == (
        "1",
        0.3,
        {"c": [1, 2]},
    )
    assert all(name in build_parser().format_help() for name in JOBS)

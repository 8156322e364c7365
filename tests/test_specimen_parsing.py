from tablewright.plans import age_prediction
from tablewright.sources import schemas


def test_parsed_specimens_are_materialized_before_holdout_split(
    spark, tmp_path, monkeypatch
):
    # Synthetic specimens; the second is missing a measurement.
    lines = [
        ",".join(schemas.AGE_TRAIN_SCHEMA),
        "1,F,1,2,3,4,5,6,7,9.0",
        "2,M,,2,3,4,5,6,7,8",
    ]
    (tmp_path / "train.csv").write_text("\n".join(lines))
    monkeypatch.setattr(age_prediction, "holdout_split", lambda df, _: df)
    df = age_prediction.read_labelled(spark, str(tmp_path / "train.csv"), 0.2)
    assert df.inputFiles() == []
    assert df.collect() == [(1, [1, 0, 0, 1, 2, 3, 4, 5, 6, 7], 9)]

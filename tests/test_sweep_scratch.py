"""A sweep's disk usage should scale with the number of running trials, not the total number of trials."""

from tablewright.plans import scan_labelling
from tablewright.sources import files
from tests.test_scan_jobs import OTHER_GROUPS, write_clustered_scans
from tests.traffic import get_scratch_file_sizes


def test_completed_trial_deletes_intermediate_scan_files(spark, tmp_path, monkeypatch):
    intermediate_files = []
    cluster_and_score = scan_labelling.cluster_and_score

    def cluster_and_score_spy(embedded_df, *args):
        scored = cluster_and_score(embedded_df, *args)
        intermediate_files.extend([embedded_df.inputFiles(), scored.rows.inputFiles()])
        return scored

    monkeypatch.setattr(scan_labelling, "cluster_and_score", cluster_and_score_spy)
    paths, scans, _ = write_clustered_scans(tmp_path, OTHER_GROUPS)
    result = scan_labelling.sweep_scan_clusters(
        spark, *paths, "bisecting_kmeans", trials=1
    )
    assert sorted(row.scan_id for row in result.collect()) == list(scans.index)
    assert len(intermediate_files) == 2 and all(intermediate_files)
    assert not [
        path
        for file_list in intermediate_files
        for path in file_list
        if files.exists(spark, path)
    ]


def test_completed_trial_returns_embedding_without_leaving_scratch_parquet(
    spark, tmp_path
):
    (paths, scans, _), baseline = write_clustered_scans(
        tmp_path, OTHER_GROUPS
    ), get_scratch_file_sizes(spark)
    result = scan_labelling.sweep_scan_clusters(
        spark, *paths, "gaussian_mixture", trials=1
    )
    assert result.filter("size(embedding) > 1").count() == len(scans)
    assert not [
        path
        for path in get_scratch_file_sizes(spark)
        if path not in baseline and path.suffix == ".parquet"
    ]

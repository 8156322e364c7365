"""End-to-end tests for each clustering job, from a CSV of synthetic clusters to scored labels."""

import json

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.scan_labelling import label_embedded_scans, sweep_scan_clusters
from tablewright.plans.scan_methods import METHODS
from tests import points as brute
from tests.cluster_promises import check_clusters, check_labels, check_tuned_quality

# The tuned density-based methods only detect clusters of about 800 rows or more.
DENSITY_GROUPS = [850, 850]
OTHER_GROUPS = [70, 60, 50, 40, 30]


def write_clustered_scans(base_dir, sizes):
    points, true_labels = brute.make_blobs(sizes, width=6)
    scans = pd.DataFrame(
        points.astype(np.float32),
        pd.Index(brute.make_row_ids(len(points)), name="scan_id"),
    )
    scans.to_csv(base_dir / "scans.csv")
    return (
        [str(base_dir / "scans.csv"), str(base_dir / "out")],
        scans.astype(float),
        true_labels,
    )


@pytest.mark.parametrize("method", METHODS)
def test_labels_separate_ground_truth_clusters(spark, tmp_path, method):
    is_density_based = method in ("hdbscan", "optics")
    paths, scans, true_labels = write_clustered_scans(
        tmp_path, DENSITY_GROUPS if is_density_based else OTHER_GROUPS
    )
    result_pdf = (
        label_embedded_scans(spark, *paths, method).toPandas().sort_values("scan_id")
    )
    is_clustered = (
        ~result_pdf.is_noise.values
        if is_density_based
        else np.ones(len(result_pdf), bool)
    )
    labels = result_pdf.label.values[is_clustered]
    true_clusters = true_labels[is_clustered]
    assert is_clustered.mean() > 0.9 and len(set(zip(labels, true_clusters))) == len(
        set(labels)
    )
    check_labels(result_pdf, scans)
    check_clusters(method, METHODS[method].clusterer, result_pdf)
    check_tuned_quality(method, METHODS[method].clusterer, result_pdf)


@pytest.mark.parametrize("method", ["agglomerative", "affinity_propagation"])
def test_each_sweep_trial_uses_its_own_params(spark, tmp_path, method):
    paths, scans, _ = write_clustered_scans(tmp_path, OTHER_GROUPS)
    result_pdf = (
        sweep_scan_clusters(spark, *paths, method, trials=2)
        .toPandas()
        .sort_values("scan_id")
    )
    assert result_pdf.params.nunique() == 2
    for params, trial_pdf in result_pdf.groupby("params"):
        embedder, clusterer = METHODS[method].configured(json.loads(params))
        assert (
            np.stack(trial_pdf.embedding).shape[1] == embedder.n_components
            and trial_pdf.label.nunique() > 1
        )
        check_labels(trial_pdf, scans)
        check_clusters(method, clusterer, trial_pdf)

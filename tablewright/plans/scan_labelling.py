"""Clustering jobs for a numeric CSV of scans, with the scan ID in the first column and readings in the rest.

Scans with a missing or non-finite reading are quarantined in ``<output_dir>/rejected``. Labels are zero-based, ordered
by their lowest scan ID, and written to ``<output_dir>/labels`` as CSV with the header ``ID,Label``, where ``ID`` is the
scan's position among all scans. Silhouette scores are always computed on the raw readings.
"""

from __future__ import annotations

import hashlib
import json
import threading
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tablewright.clustering.density import Dbscan, Optics
from tablewright.clustering.hdbscan import Hdbscan
from tablewright.clustering.labels import (
    ScoredLabels,
    cluster_and_score,
    assign_cluster_labels,
)
from tablewright.embedding.patches import LayoutInput
from tablewright.embedding.umap import Umap
from tablewright.operators.cleaning import project
from tablewright.operators.splits import SEED
from tablewright.plans.scan_methods import UMAP_SEARCH_SPACE, METHODS, get_method
from tablewright.plans.scan_structure import DENSITY
from tablewright.runtime import (
    Workspace,
    map_concurrently,
    materialize,
    memoize,
    create_small_dataframe,
    unique_name,
)
from tablewright.sources import files
from tablewright.sources.delimited import write_predictions
from tablewright.sources.matrices import read_matrix
from tablewright.tuning.spaces import Params
from tablewright.tuning.sweep import Sweep

# All methods are compared on one embedding. The density-based methods' radii were tuned on other embeddings.
COMPARISON_UMAP = Umap(n_neighbors=131, min_dist=0.035, n_components=8)
COMPARISON_CLUSTERERS = {name: method.clusterer for name, method in METHODS.items()} | {
    "dbscan": Dbscan(eps=1.0, min_samples=10),
    "hdbscan": Hdbscan(min_cluster_size=42, min_samples=16),
    "optics": Optics(min_samples=42, max_eps=1.986, p=5),
}


def _read_scans(
    spark: SparkSession, input_path: str, output_dir: str, *, resume: bool = False
) -> DataFrame:
    """Return valid scans and quarantine the rest. Fail if rejected output exists, unless resuming on the same input."""
    source_marker = f"_from_{hashlib.sha256(files.qualify_path(spark, input_path).encode()).hexdigest()}"
    if resume and files.exists(spark, f"{output_dir}/rejected/{source_marker}"):
        return read_matrix(spark, input_path).accepted
    files.require_absent(spark, f"{output_dir}/rejected")
    matrix = read_matrix(spark, input_path)

    def write_rejects(path: str) -> None:
        matrix.rejected.toDF("scan_id", "id", "features").write.parquet(path)
        files.write_bytes(spark, f"{path}/{source_marker}", input_path.encode())

    files.write_atomically(spark, output_dir, "rejected", write_rejects)
    return matrix.accepted


def _write_labels(labelled_df: DataFrame, output_dir: str) -> None:
    write_predictions(
        labelled_df,
        f"{output_dir}/labels",
        value="label",
        header="Label",
        position="position",
    )


def _embed(scans: DataFrame, umap: Umap) -> DataFrame:
    return materialize(scans.join(umap.fit_transform(scans), "row_id"))


def load_scan_matrix(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Load the valid scans as ``scan_id``, ``id`` (position among all scans) and 32-bit ``features``."""
    return _read_scans(spark, input_path, output_dir).toDF("scan_id", "id", "features")


def label_scans_by_density(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    eps: float = DENSITY.eps,
    min_samples: int = DENSITY.min_samples,
) -> DataFrame:
    """Assign each scan a kind and label using DBSCAN (Chebyshev distance) on raw readings; noise shares one label."""
    files.require_absent(spark, f"{output_dir}/labels")
    scans = _read_scans(spark, input_path, output_dir)
    clusters = replace(DENSITY, eps=eps, min_samples=min_samples).fit_predict(scans)
    labelled_df, _ = assign_cluster_labels(
        materialize(scans.drop("features").join(clusters, "row_id"))
    )
    _write_labels(labelled_df, output_dir)
    return labelled_df.selectExpr("row_id AS scan_id", "kind", "label")


def label_embedded_scans(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    method: str,
    params: Params | None = None,
) -> DataFrame:
    """Embed the scans with UMAP, cluster the embedding with the given method, and score and write the labels.

    ``params`` (e.g. from a sweep's best trial) override the method's tuned hyperparameters.
    """
    files.require_absent(spark, f"{output_dir}/labels")
    umap, clusterer = get_method(method).configured(params or {})
    scored = cluster_and_score(
        _embed(_read_scans(spark, input_path, output_dir), umap), clusterer
    )
    _write_labels(scored.rows, output_dir)
    extra_cols = [
        col(name)
        for name in ("exemplar_id", "subcluster")
        if name in scored.rows.columns
    ]
    if isinstance(clusterer, Hdbscan | Optics):
        extra_cols.append(col("cluster").isNull().alias("is_noise"))
    silhouette = lit(scored.silhouette).cast("double").alias("silhouette")
    return scored.rows.select(
        col("row_id").alias("scan_id"), "embedding", *extra_cols, "label", silhouette
    )


def sweep_scan_clusters(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    method: str,
    trials: int = 100,
    parallel: int = 3,
) -> DataFrame:
    """Jointly tune UMAP and the given method with Bayesian search, maximizing the silhouette score.

    Returns every trial's embedding and labels. Trials are recorded in ``<output_dir>/trials``; rerun the job to resume
    or to increase the trial budget. A trial's ``details`` identify its table in ``<output_dir>/charts``, which also
    holds a 3D ``chart`` embedding for plotting the labels. Failed trials produce no rows and are reported in a warning.
    """
    method_config = get_method(method)
    scans = _read_scans(spark, input_path, output_dir, resume=True)
    # All trials share one index. Neighbour graphs are much larger than the input, so keep only one on disk at a time.
    get_layout_input = memoize(
        lambda: LayoutInput.of(scans, max(UMAP_SEARCH_SPACE["n_neighbors"].values))
    )
    graph_lock = threading.Lock()

    def evaluate_trial(params: Params) -> tuple[float | None, dict]:
        umap, clusterer = method_config.configured(params)
        with Workspace(spark) as workspace:
            with graph_lock:
                embeddings = umap.layouts(
                    get_layout_input(),
                    {"embedding": umap.n_components, "chart": 3},
                    workspace.store,
                )
            embedded_df = workspace.store(
                scans.drop("position").join(embeddings, "row_id")
            )
            scored = cluster_and_score(embedded_df, clusterer, workspace.store)
            table_name = unique_name("labels")
            output_df = project(
                scored.rows.withColumnRenamed("row_id", "scan_id"),
                ["scan_id", "embedding"],
                ["exemplar_id", "label", "chart"],
            )
            output_df.write.parquet(f"{output_dir}/charts/table={table_name}")
        return scored.silhouette, {
            "label_count": scored.label_count,
            "table": table_name,
        }

    subject = f"{method} on {input_path}"
    sweep = Sweep(
        {**UMAP_SEARCH_SPACE, **method_config.space},
        f"{output_dir}/trials",
        subject,
        maximize=True,
        parallel=parallel,
        seed=SEED,
    )
    successful_trials = [
        trial
        for trial in sweep.ranked(sweep.run(spark, evaluate_trial, trials))
        if not trial.failure
    ]
    rows = [
        (
            t.details["table"],
            t.trial,
            json.dumps(t.params),
            t.score,
            t is successful_trials[0],
        )
        for t in successful_trials
    ]
    trials_df = create_small_dataframe(
        spark,
        rows,
        "table string, trial int, params string, silhouette double, is_best boolean",
    )
    labels = spark.read.parquet(f"{output_dir}/charts").join(
        broadcast(trials_df), "table"
    )
    return project(
        labels,
        ["trial", "scan_id", "params", "embedding"],
        ["exemplar_id", "label", "silhouette", "is_best"],
    )


def compare_scan_clusterers(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Run all ten methods on a shared embedding, rank them by silhouette score, and write the best method's labels."""
    files.require_absent(spark, f"{output_dir}/labels")
    embedded_df = _embed(_read_scans(spark, input_path, output_dir), COMPARISON_UMAP)
    results = map_concurrently(
        spark,
        lambda clusterer: cluster_and_score(embedded_df, clusterer),
        COMPARISON_CLUSTERERS.values(),
    )
    ranking: list[tuple[str, ScoredLabels]] = sorted(
        zip(COMPARISON_CLUSTERERS, results),
        key=lambda entry: -(entry[1].silhouette or 0),
    )
    _write_labels(ranking[0][1].rows, output_dir)
    rows = [
        (
            name,
            json.dumps(asdict(COMPARISON_CLUSTERERS[name])),
            scored.label_count,
            scored.silhouette,
            rank,
            rank == 1,
        )
        for rank, (name, scored) in enumerate(ranking, 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "method string, params string, label_count int, silhouette double, rank int, is_best boolean",
    )

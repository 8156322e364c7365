"""Convert a clusterer's arbitrary cluster IDs to consecutive labels and score them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from tablewright.neighbors.label_bounds import MAX_BOUNDED_LABELS
from tablewright.neighbors.silhouette import mean_silhouettes
from tablewright.operators.ordering import relabel_first_seen
from tablewright.runtime import (
    Materializer,
    Workspace,
    materialize,
    create_small_dataframe,
)

SILHOUETTE_TOLERANCE = 0.02
MAX_INLINE_CLUSTERS = 256


class Clusterer(Protocol):
    def fit_predict(self, rows: DataFrame) -> DataFrame: ...


def assign_cluster_labels(
    clustered_df: DataFrame, *, keep_noise: bool = False
) -> tuple[DataFrame, int]:
    """Add a zero-based int ``label``, ordering clusters by lowest ``row_id``, and return the result and label count.

    Noise is labelled as one more cluster, or as -1 if ``keep_noise`` is set. The input is scanned more than once.
    """
    eligible_df = clustered_df.dropna(subset="cluster") if keep_noise else clustered_df
    first_ids_df = eligible_df.groupBy("cluster").agg(F.min("row_id").alias("first"))
    first_clusters = (
        first_ids_df.orderBy("first").limit(MAX_INLINE_CLUSTERS + 1).collect()
    )
    if len(first_clusters) <= MAX_INLINE_CLUSTERS:
        when_clauses = [
            f"WHEN cluster <=> {'NULL' if row.cluster is None else row.cluster} THEN {label}"
            for label, row in enumerate(first_clusters)
        ]
        return clustered_df.withColumn(
            "label", expr(f"CASE {' '.join(when_clauses)} WHEN true THEN -1 END")
        ), len(first_clusters)
    labelled_df = relabel_first_seen(eligible_df, "cluster").withColumn(
        "label", col("label").cast("int")
    )
    if keep_noise:
        labelled_df = labelled_df.unionByName(
            clustered_df.filter("cluster IS NULL").withColumn("label", lit(-1))
        )
    return labelled_df, first_ids_df.count()


@dataclass(frozen=True)
class ScoredLabels:
    """Labelled rows and their silhouette score.

    ``rows`` has the input columns, the clusterer's output columns and ``label``. ``silhouette`` is None for empty input.
    """

    rows: DataFrame
    label_count: int
    silhouette: float | None


def cluster_and_score(
    embedded: DataFrame, method: Clusterer, keep: Materializer = materialize
) -> ScoredLabels:
    """Cluster rows by their ``embedding`` and compute the silhouette score on their original ``features``."""
    assignments_df = method.fit_predict(
        embedded.selectExpr("row_id", "embedding AS features")
    )
    labelled_df, label_count = assign_cluster_labels(
        keep(embedded.join(assignments_df, "row_id"))
    )
    if label_count < 2:
        return ScoredLabels(labelled_df, label_count, -1.0 if label_count else None)
    return ScoredLabels(
        labelled_df, label_count, mean_silhouettes(labelled_df, SILHOUETTE_TOLERANCE)[0]
    )


class LayerQuality(NamedTuple):
    clusters: int
    noise_rows: int
    silhouette: float


def score_layers(rows: DataFrame, layers_df: DataFrame) -> dict[int, LayerQuality]:
    """Score a small number of clusterings of the same rows, given as ``layer``, ``row_id`` and ``cluster``.

    Each cluster ID must be the ``row_id`` of one of its members. Noise is scored as one more cluster.
    """
    stats_df = layers_df.groupBy("layer").agg(
        count_distinct("cluster").alias("clusters"),
        expr("count_if(cluster IS NULL) AS noise_rows"),
        expr("min(if(cluster IS NULL, row_id, NULL)) AS noise_name"),
    )
    layer_stats = stats_df.collect()
    # Single-label layers score -1, so skip computing distances for them.
    multi_label_stats = [
        stats for stats in layer_stats if stats.clusters + (stats.noise_rows > 0) > 1
    ]
    scores = {}
    for batch in _batch_layers(multi_label_stats):
        scores |= _compute_silhouettes(rows, layers_df, batch)
    return {
        layer: LayerQuality(n_clusters, n_noise, scores.get(layer, -1.0))
        for layer, n_clusters, n_noise, _ in layer_stats
    }


def _batch_layers(layer_stats: Sequence[Row]) -> Iterator[list[Row]]:
    """Batch layers up to ``MAX_BOUNDED_LABELS`` labels so silhouette scoring can still prune distant clusters."""
    batch: list[Row] = []
    for stats in layer_stats:
        if (
            batch
            and sum(row.clusters + 1 for row in (*batch, stats)) > MAX_BOUNDED_LABELS
        ):
            yield batch
            batch = []
        batch.append(stats)
    if batch:
        yield batch


def _compute_silhouettes(
    rows: DataFrame, layers_df: DataFrame, layer_stats: Sequence[Row]
) -> dict[int, float]:
    """Compute silhouette scores for a batch of layers. Each row's features are stored once, with all its labels."""
    layer_lookup = [
        (stats.layer, i, stats.noise_name) for i, stats in enumerate(layer_stats)
    ]
    lookup_df = create_small_dataframe(
        rows.sparkSession, layer_lookup, "layer int, labelling int, noise_name bigint"
    )
    labels_df = layers_df.join(broadcast(lookup_df), "layer").withColumn(
        "label", coalesce("cluster", "noise_name")
    )
    row_labels_df = labels_df.groupBy("row_id").agg(
        collect_list(struct("labelling", "label")).alias("labels")
    )
    with Workspace(rows.sparkSession) as work:
        labelled_df = work.store(
            row_labels_df.join(rows.select("row_id", "features"), "row_id")
        )
        scores = mean_silhouettes(
            labelled_df.select("row_id", "features", inline("labels")),
            SILHOUETTE_TOLERANCE,
        )
    return {stats.layer: scores[i] for i, stats in enumerate(layer_stats)}

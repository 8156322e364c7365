"""Small point datasets and brute-force reference implementations for validating the distributed jobs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def make_row_ids(count: int) -> np.ndarray:
    """Return ascending, non-contiguous IDs that exceed the 32-bit range."""
    return np.arange(count, dtype=np.int64) * 7 + 2**33


def to_frame(
    spark: SparkSession, points: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    features = pa.array(list(np.asarray(points, np.float64)), pa.list_(pa.float64()))
    table = pa.table(
        {"row_id": make_row_ids(len(points)), "features": features, **columns}
    )
    return spark.createDataFrame(
        table.take(np.random.default_rng(0).permutation(len(points)))
    ).repartition(3)


def collect_ordered_column(df: DataFrame, column: str) -> np.ndarray:
    return np.array([row[1] for row in sorted(df.select("row_id", column).collect())])


def make_blobs(
    sizes: list[int], width: int = 4, spread: float = 1.0, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    true_labels = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    centers = rng.uniform(-60, 60, (len(sizes), width))
    return (
        centers[true_labels] + rng.normal(0, spread, (len(true_labels), width)),
        true_labels,
    )


def make_edge_case_points(
    count: int = 450, width: int = 4, seed: int = 1
) -> np.ndarray:
    """Generate clusters on a coarse grid to force distance ties, with outliers and one point in a third of the rows."""
    rng = np.random.default_rng(seed)
    points = (
        make_blobs(
            [count // 2, count // 3, count - count // 2 - count // 3], width, seed=seed
        )[0]
        * 2
    ).round() / 2
    points[rng.choice(count, count // 3, replace=False)] = points[0]
    points[rng.choice(count, 12, replace=False)] = rng.uniform(-400, 400, (12, width))
    return points


def distances(left: np.ndarray, right: np.ndarray, order: float = 2) -> np.ndarray:
    return np.array([np.linalg.norm(right - point, order, axis=1) for point in left])


def nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int, order: float = 2
) -> tuple[np.ndarray, np.ndarray]:
    distance_matrix = distances(queries, candidates, order)
    neighbor_indices = np.argsort(distance_matrix.round(9), axis=1, kind="stable")[
        :, :k
    ]
    return neighbor_indices, np.take_along_axis(
        distance_matrix, neighbor_indices, axis=1
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unique_labels, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(unique_labels) == 1:
        return np.full(len(points), -1.0)
    scores = np.zeros(len(points))
    for i, point in enumerate(points):
        distance_sums = np.bincount(
            cluster_indices, np.linalg.norm(points - point, axis=1)
        )
        if sizes[cluster_indices[i]] > 1:
            a = distance_sums[cluster_indices[i]] / (sizes[cluster_indices[i]] - 1)
            b = np.delete(distance_sums / sizes, cluster_indices[i]).min()
            scores[i] = (b - a) / max(a, b) if a != b else 0
    return scores


def kruskal(weights: np.ndarray, rounded: bool = False) -> list[tuple[int, int, float]]:
    """Return the minimum spanning forest of a weight matrix in merge order. An infinite weight means no edge."""
    sources, targets = np.triu_indices(len(weights), 1)
    component, merges = np.arange(len(weights)), []
    for edge in np.argsort(
        (weights.round(9) if rounded else weights)[sources, targets], kind="stable"
    ):
        a, b = sources[edge], targets[edge]
        if component[a] != component[b] and weights[a, b] < np.inf:
            component[component == component[b]] = component[a]
            merges.append((int(a), int(b), float(weights[a, b])))
    return merges


def relabel_by_first_occurrence(labels: np.ndarray) -> list[int]:
    label_mapping: dict = {}
    return [
        label_mapping.setdefault(label, len(label_mapping)) for label in labels.tolist()
    ]


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    def count_pairs(*labels: np.ndarray) -> float:
        sizes = np.unique(np.stack(labels), axis=1, return_counts=True)[1]
        return (sizes * (sizes - 1) / 2).sum()

    expected_index = (
        count_pairs(labels_a)
        * count_pairs(labels_b)
        / (len(labels_a) * (len(labels_a) - 1) / 2)
    )
    max_index = (count_pairs(labels_a) + count_pairs(labels_b)) / 2
    return (
        1.0
        if max_index == expected_index
        else (count_pairs(labels_a, labels_b) - expected_index)
        / (max_index - expected_index)
    )


def sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def trustworthiness(
    points: np.ndarray, embedding: np.ndarray, k: int = 15, stride: int = 1
) -> float:
    """Return 1 minus the rank penalty for false neighbors in the embedding, sampling every ``stride``-th row."""
    count, penalties = len(points), []
    for i in range(0, count, stride):
        original_distances = np.linalg.norm(points - points[i], axis=1)
        embedded_distances = np.linalg.norm(embedding - embedding[i], axis=1)
        original_distances[i] = embedded_distances[i] = np.inf
        ranks = (
            original_distances
            < original_distances[np.argpartition(embedded_distances, k)[:k], None]
        ).sum(axis=1) + 1
        penalties.append(np.maximum(ranks - k, 0).sum())
    return 1 - 2 * np.mean(penalties) / (k * (2 * count - 3 * k - 1))

import tracemalloc

import numpy as np

from tablewright.blocks import Block
from tablewright.neighbors.probing import _nearest_boxes


def test_outlier_query_does_not_allocate_full_box_distance_matrix():
    rng = np.random.default_rng(0)
    low = rng.uniform(0, 100, (8_000, 3))
    points = rng.uniform(45, 55, (1_000, 3))
    radius = np.full(1_000, 6.0)
    radius[0], queries = 1e3, Block(
        {"features": points, "radius": radius, "query": np.arange(1_000)}
    )
    tracemalloc.start()
    try:
        probes = list(_nearest_boxes(queries, low, low + 0.1, np.full(1_000, 8)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    actual = {
        (query, rank, box)
        for box, batch in probes
        for query, rank in zip(batch["query"], batch["rank"])
    }
    expected = set()
    for query, point in enumerate(points):
        dist = np.linalg.norm(point.clip(low, low + 0.1) - point, axis=1)
        expected |= {
            (query, rank, box)
            for rank, box in enumerate(np.argsort(dist)[:8])
            if dist[box] <= radius[query]
        }
    assert actual == expected
    assert peak_bytes < len(points) * len(low)

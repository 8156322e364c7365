"""Principal component analysis (PCA), used to initialise embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.blocks import Block, BlockTable


@dataclass(frozen=True)
class PrincipalAxes:
    """The mean and principal axes of a table's ``features``.

    Axes are sorted by decreasing variance and scaled so that the first component has unit standard deviation.
    """

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, blocks: BlockTable) -> PrincipalAxes:
        """Fit the axes in a single pass, collecting only the row count, mean and scatter matrix."""

        def compute_stats(block: Block) -> tuple:
            mean = block["features"].mean(axis=0)
            return (
                block.size,
                mean,
                (block["features"] - mean).T @ (block["features"] - mean),
            )

        def merge_stats(left: tuple, right: tuple) -> tuple:
            n_rows = left[0] + right[0]
            mean_diff = right[1] - left[1]
            between_scatter = np.outer(mean_diff, mean_diff) * (
                left[0] * right[0] / n_rows
            )
            return (
                n_rows,
                left[1] + mean_diff * (right[0] / n_rows),
                left[2] + right[2] + between_scatter,
            )

        n_rows, mean, scatter = blocks.aggregate(compute_stats, merge_stats) or (
            1,
            np.zeros(1),
            np.zeros((1, 1)),
        )
        variances, axes = np.linalg.eigh(scatter / n_rows)
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
        return cls(mean, axes[:, ::-1] / (np.sqrt(variances[-1]) or 1.0))

    def project(self, points: np.ndarray, n_components: int) -> np.ndarray:
        """Project points onto the first ``n_components`` axes, padding with zeros if there are fewer features."""
        projected = (points - self.mean) @ self.axes[:, :n_components]
        return np.pad(projected, [(0, 0), (0, n_components - projected.shape[1])])

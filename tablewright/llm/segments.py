"""Maximal scoring segments of a sequence (Ruzzo and Tompa, 1999), and their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_CENSORED_EXCESS = 10.0


class Segment(NamedTuple):
    """The half-open range ``[start, end)``, with the cumulative scores before and after it."""

    start: int
    end: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], drift: float
) -> list[Segment]:
    """Return all maximal scoring segments of a sequence, in order.

    ``positive_scores`` holds (position, score) pairs in ascending position order; every other position scores
    ``drift``, which is negative. A segment is merged with its predecessors back to the nearest one that starts at a
    lower cumulative score, provided it also ends higher than that one. Links to those predecessors keep the scan
    linear.
    """
    segments: list[Segment] = []
    predecessors: list[int] = []
    total, prev_end = 0.0, 0
    for position, score in positive_scores:
        total += drift * (position - prev_end)
        segment = Segment(position, position + 1, total, total + score)
        total, prev_end = segment.after, segment.end
        prev_index = len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index].before >= segment.before:
                prev_index = predecessors[prev_index]
            if prev_index < 0 or segments[prev_index].after >= segment.after:
                break
            merge_index = prev_index
            prev_index = predecessors[prev_index]
            segment = segments[merge_index]._replace(
                end=segment.end, after=segment.after
            )
            del segments[merge_index:], predecessors[merge_index:]
        segments.append(segment)
        predecessors.append(prev_index)
    return segments


@dataclass(frozen=True)
class ExtremeValueModel:
    """A null model for segment scores (Karlin and Altschul, 1990).

    In ``n`` background positions, ``K n exp(-decay s)`` segments are expected to score at least ``s``. The maximum
    score therefore follows a Gumbel distribution, and a longer sequence needs a higher score to be significant.
    """

    log_k: float
    decay: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, min_score: float, n_positions: int
    ) -> ExtremeValueModel:
        """Fit to the segment ``scores``, all at least ``min_score``, found in ``n_positions`` background positions.

        A pseudocount of one segment shrinks the decay towards 1, its value for exact log-odds, and keeps the rate above
        zero. Very high scores are censored so that a few outliers in the background data cannot flatten the tail.
        """
        excess = np.minimum(scores - min_score, _CENSORED_EXCESS)
        decay = float((np.sum(excess < _CENSORED_EXCESS) + 1) / (excess.sum() + 1))
        return cls(
            math.log((len(scores) + 1) / (n_positions + 1)) + decay * min_score, decay
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score in a background sequence of the given length."""
        log_expected = self.log_k + np.log(lengths) - self.decay * scores
        exact = -np.log(-np.expm1(-np.exp(np.clip(log_expected, -30, 30))))
        return np.where(log_expected < -30, -log_expected, exact)

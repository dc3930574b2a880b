"""Maximal-scoring segments of a sequence and their statistical significance."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """An inclusive span ``first`` to ``last`` over which the cumulative sum rises from ``low`` to ``high``."""

    first: int
    last: int
    low: float
    high: float


def maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``positive_steps`` gives each positive element's position and the cumulative sum before and after it.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a smaller ``low``. Used as skip pointers.
    prev_lower: list[int] = []
    for position, low, high in positive_steps:
        first, prev_idx = position, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].low >= low:
                prev_idx = prev_lower[prev_idx]
            if prev_idx < 0 or segments[prev_idx].high >= high:
                break
            first = segments[prev_idx].first
            low = segments[prev_idx].low
            merge_idx = prev_idx
            prev_idx = prev_lower[prev_idx]
            del segments[merge_idx:], prev_lower[merge_idx:]
        segments.append(Segment(first, position, low, high))
        prev_lower.append(prev_idx)
    return segments


class Gumbel(NamedTuple):
    """Null model in which n elements average ``n * rate * exp(-decay * s)`` segments scoring at least s.

    See Karlin and Altschul (1990). The maximum score then follows an extreme-value distribution.
    """

    rate: float = 1.0
    decay: float = 1.0

    @classmethod
    def fit(cls, max_scores: np.ndarray, lengths: np.ndarray) -> "Gumbel":
        """Fit by maximum likelihood from each sequence's maximum score (0 if it has no segment).

        Weak priors around 1, the theoretical decay for log-odds scores, stabilize the fit on tiny samples.
        """
        n_events = np.count_nonzero(max_scores) + 1
        decays = np.geomspace(0.05, 20, 400)
        exposure = np.array(
            [lengths @ np.exp(-decay * max_scores) + 1 for decay in decays]
        )
        best_idx = np.argmax(
            n_events * np.log(decays / exposure) - decays * (max_scores.sum() + 1)
        )
        return cls(float(n_events / exposure[best_idx]), float(decays[best_idx]))


def fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the logistic intercept and slope for label 1, with Platt's smoothing to limit overconfidence."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    design = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    # Unlike Newton steps, steps that use the 1/4 upper bound on the curvature always improve the fit.
    inv_hessian_bound = np.linalg.pinv(design.T @ design / 4)
    for _ in range(1000):
        step = inv_hessian_bound @ (
            design.T @ (targets - (1 + np.tanh(design @ weights / 2)) / 2)
        )
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return float(weights[0]), float(weights[1])

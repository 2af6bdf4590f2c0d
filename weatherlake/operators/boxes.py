"""Bounding box utilities for point arrays of shape (points, dimensions)."""

import numpy as np


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between ``points`` and ``others``."""
    return np.sqrt(
        sum(
            (axis[:, None] - other_axis) ** 2
            for axis, other_axis in zip(points.T, others.T)
        )
    )


def distances_to_bounding_box(
    points: np.ndarray, box_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum distance from each of ``points`` to the bounding box of ``box_points``."""
    below = box_points.min(axis=0) - points
    above = points - box_points.max(axis=0)
    nearest = np.maximum(below, above).clip(0)
    farthest = np.minimum(below, above)
    return np.sqrt((nearest**2).sum(axis=1)), np.sqrt((farthest**2).sum(axis=1))


def split_at_median(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Split the row ``indices`` of ``points`` in two at the median of the axis with the widest range."""
    subset = points[indices]
    return np.array_split(
        indices[np.argsort(subset[:, np.ptp(subset, axis=0).argmax()])], 2
    )

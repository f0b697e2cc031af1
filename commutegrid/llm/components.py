"""Groups of linked entries within one task."""

from __future__ import annotations

import numpy as np


def joined(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Adds links to a forest whose entries point to the smallest index of their group."""
    while len(left):
        a, b = parent[left], parent[right]
        apart = a != b
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (parent != (above := parent[parent])).any():
            parent[:] = above

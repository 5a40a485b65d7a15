"""Components of links between the rows of one task, kept in an array."""

from __future__ import annotations

import numpy as np


def join_rows(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join components: ``root`` maps every row to the smallest row of its component."""
    while len(x):
        x, y = root[x], root[y]
        open_ = x != y
        x, y = x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]

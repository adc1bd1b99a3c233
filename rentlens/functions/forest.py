"""In-memory union-find for computing connected components within a single task."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def union_components(
    parent: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the edges `src[i]`-`dst[i]` and return each node's root.

    The root is the lowest node in a component. Nodes are indices into `parent`, which starts as
    `arange(n)` and may be modified in place.
    """
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent

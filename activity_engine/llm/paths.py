"""Links found inside one task, reduced to the fewest that connect the same nodes."""

from __future__ import annotations

import numpy as np


def spanning_paths(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edges that connect the same nodes, laid out as one path per component.

    For links found inside one task: a dense group of n nodes leaves the task
    as n - 1 edges, and no node gets more than two.
    """
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            break
        label = new
    order = np.argsort(label, kind="stable")
    same = label[order[1:]] == label[order[:-1]]
    return nodes[order[:-1][same]], nodes[order[1:][same]]

"""Vectorised bitmask traversal of a tree's upper levels for all rows in a block.

Trees trained on binned features share a few hundred distinct splits. Each is evaluated once for all trees, as a
bitmask with one bit per row. Node membership is also a bitmask, so each level needs only bitwise operations.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The cost doubles with every level, so per-row traversal is cheaper beyond this depth.
BITMASK_LEVELS = 8
# Evaluating this many splits for a row costs less than traversing one level of one tree for that row.
_SPLITS_PER_STEP = 4


def compute_split_bitmasks(
    values: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return one bitmask per split, marking the rows that exceed its threshold. `values` is feature-major."""
    num_rows = values.shape[1]
    split_masks = np.zeros((len(features), (num_rows + 63) // 64), np.uint64)
    for mask, feature, threshold in zip(
        split_masks.view(np.uint8), features.tolist(), thresholds
    ):
        mask[: (num_rows + 7) // 8] = np.packbits(values[feature] > threshold)
    return split_masks


def traverse_with_bitmasks(
    split_masks: np.ndarray,
    num_rows: int,
    node_to_split: np.ndarray,
    children: np.ndarray,
    root: int,
    levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end node of each path of length `levels` from `root`, and the index of the path each row takes.

    `node_to_split` maps a node to its index in `split_masks`. A leaf's `children` both point to itself. `levels` must
    not exceed `BITMASK_LEVELS`, so that a path index fits in a byte.
    """
    end_nodes = np.array([root])
    paths = np.zeros(num_rows, np.uint8)
    node_masks = np.empty((2**levels, split_masks.shape[1]), np.uint64)
    node_masks[0] = ~np.uint64(0)
    for _ in range(levels):
        left = node_masks[: len(end_nodes)]
        right = node_masks[len(end_nodes) : 2 * len(end_nodes)]
        split_masks.take(node_to_split.take(end_nodes), axis=0, out=right, mode="clip")
        right &= left
        left ^= right
        paths += np.unpackbits(
            np.bitwise_or.reduce(right).view(np.uint8), count=num_rows
        ) * np.uint8(len(end_nodes))
        end_nodes = children.take(end_nodes, axis=0).T.ravel()
    return end_nodes, paths


def find_shared_splits(
    roots: np.ndarray,
    depth: int,
    feature: np.ndarray,
    threshold: np.ndarray,
    children: np.ndarray,
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the bitmask traversal depth, one node per distinct split within it, and each node's split index.

    The returned depth is 0 if the trees share too few splits to benefit from bitmask traversal.
    """
    levels = min(depth, BITMASK_LEVELS)
    upper_nodes = roots
    node_to_split = np.zeros(len(feature), np.int32)
    for _ in range(levels - 1):
        upper_nodes = np.union1d(upper_nodes, children[upper_nodes])
    threshold_ranks = np.unique(threshold[upper_nodes], return_inverse=True)[1]
    split_keys = (
        threshold_ranks * (int(feature[upper_nodes].max(initial=0)) + 1)
        + feature[upper_nodes]
    )
    _, unique_indices, node_to_split[upper_nodes] = np.unique(
        split_keys, return_index=True, return_inverse=True
    )
    if len(unique_indices) > _SPLITS_PER_STEP * levels * len(roots):
        return 0, upper_nodes[:0], node_to_split
    return levels, upper_nodes[unique_indices], node_to_split

"""Executor-side NumPy routines for gradient boosting.

A block of aggregated rows holds `bins` indexed by (feature, row), `label_counts` indexed by
(booster, positive/negative, row), and the current ensemble's `margins` indexed by (booster, row).
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# A tree's splits as (node, feature, threshold), parents first. The root is node 0. Split n creates the left child
# 2n + 1 and the right child 2n + 2, which receives the bins above the threshold.
Splits = Sequence[tuple[int, int, int]]


def leaves(splits: Splits, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf id. For shallow trees, column-wise comparisons are faster than per-row traversal."""
    node_ids = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for split_index, (node_id, feature, threshold) in enumerate(splits):
        child_offsets = (bins[feature] > threshold).view(
            np.uint8
        ) + node_ids.dtype.type(2 * split_index + 1 - node_id)
        node_ids += (node_ids == node_id).view(np.uint8) * child_offsets
    return node_ids


def advanced(block: Block, trees: Sequence[tuple[Splits, np.ndarray]]) -> Block:
    """Return the block with margins updated by one new tree per booster, given as (splits, per-node outputs)."""
    bins, label_counts, margins = block
    return (
        bins,
        label_counts,
        margins + [outputs.take(leaves(splits, bins)) for splits, outputs in trees],
    )


def histograms(
    block: Block,
    requests: Sequence[tuple[Splits, Sequence[int]]],
    n_bins: int,
    unit: float,
) -> np.ndarray:
    """Compute example counts and residual sums, indexed by (node, statistic, feature, bin).

    `requests` holds each booster's current splits and the nodes to compute histograms for. Residuals are the
    negative gradient of the deviance, rounded to multiples of `unit`.
    """
    bins, label_counts, margins = block
    results = []
    for booster_index, (splits, nodes) in enumerate(requests):
        if not nodes:
            continue
        leaf_ids = leaves(splits, bins)
        rows_by_node = [np.flatnonzero(leaf_ids == node_id) for node_id in nodes]
        node_offsets = np.repeat(
            np.arange(len(nodes)) * n_bins, [len(rows) for rows in rows_by_node]
        )
        rows = np.concatenate(rows_by_node) if splits else slice(None)
        positives, negatives = (
            counts[rows].astype(float) for counts in label_counts[booster_index]
        )
        # A negative example's residual equals a positive example's residual minus 4.
        positive_residuals = (
            np.rint((2 - 2 * np.tanh(margins[booster_index][rows])) / unit) * unit
        )
        stats = positives + negatives, positives * positive_residuals + negatives * (
            positive_residuals - 4
        )
        totals = np.empty((len(nodes), len(stats), len(bins), n_bins))
        for feature, column in enumerate(bins):
            flat_indices = node_offsets + (column.take(rows) if splits else column)
            for stat_index, weights in enumerate(stats):
                totals[:, stat_index, feature] = np.bincount(
                    flat_indices, weights, len(nodes) * n_bins
                ).reshape(-1, n_bins)
        results.append(totals)
    return np.concatenate(results)

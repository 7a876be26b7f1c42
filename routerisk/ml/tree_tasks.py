"""NumPy routines that run on executors to train and score a random forest."""

import sys
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors only need NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The children of node n are 2n and 2n + 1.
ROOT_NODE_ID = 1

MAX_BINS = 256


@dataclass(frozen=True)
class SplitRule:
    """Split criterion that maximises weighted Gini gain over `n_tried` features sampled per node."""

    n_features: int
    n_tried: int
    n_bins: int
    max_depth: int
    class_weights: tuple[float, ...]
    seed: int

    @property
    def record(self) -> np.dtype:
        """Structured dtype of a split. Bins above `cut` go right; `sides` holds the left and right class counts."""
        sides_field = ("sides", "f8", (2, len(self.class_weights)))
        return np.dtype(
            [
                ("node", "i8"),
                ("feature", "u2"),
                ("cut", "u1"),
                ("gain", "f8"),
                sides_field,
            ]
        )

    def bootstrap(
        self, tree_id: int, block_id: int, bins: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bootstrap a block for one tree. Each example gets a Poisson(1) weight, so n duplicates get Poisson(n)."""
        sampled_counts = np.random.default_rng(
            [self.seed % 2**64, tree_id, block_id]
        ).poisson(counts)
        sampled_indices = np.flatnonzero(sampled_counts.any(axis=0))
        return bins.take(sampled_indices, axis=0), sampled_counts.take(
            sampled_indices, axis=1
        )

    def tried(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample candidate features per node, using a SplitMix64 hash so the result is the same in every task."""
        tree_seed = np.random.SeedSequence(
            [self.seed % 2**64, tree_id]
        ).generate_state(1, np.uint64)
        counters = (
            node_ids[:, None] * self.n_features + np.arange(self.n_features)
        ).astype(np.uint64)
        hashes = tree_seed + counters * np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
        return hashes.argsort(axis=1)[:, : self.n_tried]

    def histograms(
        self,
        bins: np.ndarray,
        counts: np.ndarray,
        node_indices: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Sum counts by class, node, candidate feature and bin. `node_indices` maps each row to its node."""
        totals = np.empty((len(counts), len(candidates), self.n_tried, self.n_bins))
        row_offsets = np.arange(len(bins)) * self.n_features
        node_offsets = node_indices * self.n_bins
        counts = np.asarray(counts, float)
        for slot, features in enumerate(candidates.T):
            flat_indices = node_offsets + bins.take(
                row_offsets + features.take(node_indices)
            )
            for label, weights in enumerate(counts):
                totals[label, :, slot] = np.bincount(
                    flat_indices, weights, len(candidates) * self.n_bins
                ).reshape(len(candidates), -1)
        return totals

    def best_splits(
        self, node_ids: np.ndarray, candidates: np.ndarray, histograms: np.ndarray
    ) -> np.ndarray:
        """Return the best split for each node, omitting nodes with no positive gain."""
        left_counts = histograms.cumsum(axis=3)
        parent_counts = left_counts[..., -1:]
        right_counts = parent_counts - left_counts
        parent_purity = self._purity(parent_counts)
        gains = (
            self._purity(left_counts) + self._purity(right_counts) - parent_purity
        ).reshape(len(node_ids), -1)
        node_indices = np.arange(len(node_ids))
        best_indices = gains.argmax(axis=1)
        slots, thresholds = np.divmod(best_indices, self.n_bins)
        splits = np.empty(len(node_ids), self.record)
        splits["node"], splits["feature"], splits["cut"] = (
            node_ids,
            candidates[node_indices, slots],
            thresholds,
        )
        splits["gain"] = gains[node_indices, best_indices]
        splits["sides"] = np.stack(
            [
                side[:, node_indices, slots, thresholds].T
                for side in (left_counts, right_counts)
            ],
            axis=1,
        )
        # Gains below this tolerance are floating-point rounding errors.
        return splits[splits["gain"] > 1e-14 * parent_purity[:, 0, 0]]

    def grow_branch(
        self, tree_id: int, node_id: int, bins: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Grow the subtree rooted at `node_id` from the rows that reach it, and return its splits."""
        splits_by_level = []
        node_ids = np.array([node_id])
        node_indices = np.zeros(len(bins), np.intp)
        counts = counts.astype(float)
        while len(node_ids) and node_ids[0] < 2**self.max_depth:
            candidates = self.tried(tree_id, node_ids)
            splits = self.best_splits(
                node_ids,
                candidates,
                self.histograms(bins, counts, node_indices, candidates),
            )
            splits_by_level.append(splits)
            if len(splits) < len(node_ids):
                is_split = np.isin(node_ids, splits["node"])
                active_rows = np.flatnonzero(is_split.take(node_indices))
                bins = bins.take(active_rows, axis=0)
                counts = counts.take(active_rows, axis=1)
                node_indices = (is_split.cumsum() - 1).take(
                    node_indices.take(active_rows)
                )
            values = bins.take(
                np.arange(len(bins)) * self.n_features
                + splits["feature"].take(node_indices)
            )
            node_ids = children(splits)
            node_indices = 2 * node_indices + (
                values > splits["cut"].take(node_indices)
            )
        return np.concatenate(splits_by_level)

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        """Return total weight * (1 - Gini impurity)."""
        weighted_counts = [
            weight * count for weight, count in zip(self.class_weights, counts)
        ]
        return sum(count * count for count in weighted_counts) / np.maximum(
            sum(weighted_counts), sys.float_info.min
        )


@dataclass(frozen=True)
class Tree:
    """Decision tree stored as one record per node, sorted by node ID. Leaves point to themselves."""

    nodes: np.ndarray
    depth: int

    @staticmethod
    def record(n_classes: int) -> np.dtype:
        """Return the node dtype: `left` child index (the right child is `left + 1`), split and class probabilities."""
        return np.dtype(
            [
                ("left", "i4"),
                ("feature", "u2"),
                ("cut", "u1"),
                ("shares", "f4", (n_classes,)),
            ]
        )

    @classmethod
    def of(
        cls,
        splits: np.ndarray,
        class_weights: tuple[float, ...],
        class_counts: tuple[int, ...],
    ) -> Self:
        """Build a tree from `splits`. With no splits, it predicts the weighted distribution of `class_counts`."""
        splits = splits[splits["node"].argsort()]
        node_ids = np.append(ROOT_NODE_ID, children(splits))
        nodes = np.zeros(len(node_ids), cls.record(len(class_counts)))
        internal_indices = np.searchsorted(node_ids, splits["node"])
        nodes["left"], nodes["cut"] = np.arange(len(nodes)), MAX_BINS - 1
        nodes["left"][internal_indices] = 1 + 2 * np.arange(len(splits))
        nodes["feature"][internal_indices], nodes["cut"][internal_indices] = (
            splits["feature"],
            splits["cut"],
        )
        weights = (
            np.vstack([class_counts, splits["sides"].reshape(-1, len(class_counts))])
            * class_weights
        )
        nodes["shares"] = weights / weights.sum(axis=1, keepdims=True)
        return cls(nodes, int(node_ids[-1]).bit_length() - 1)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        left, feature, threshold = (
            np.ascontiguousarray(self.nodes[name])
            for name in ("left", "feature", "cut")
        )
        left = left.astype(np.intp)
        row_offsets = np.arange(len(bins)) * bins.shape[1]
        node_indices = np.zeros(len(bins), np.intp)
        for _ in range(self.depth):
            node_indices = left.take(node_indices) + (
                bins.take(row_offsets + feature.take(node_indices))
                > threshold.take(node_indices)
            )
        return node_indices


def children(splits: np.ndarray) -> np.ndarray:
    """Return the left and right child IDs of each split, interleaved in a flat array."""
    return (2 * splits["node"][:, None] + [0, 1]).ravel()


def bin_matrix(columns: list[pa.Array]) -> np.ndarray:
    """Stack Arrow columns of bin indices into a uint8 matrix with one row per example."""
    return np.column_stack([column.to_numpy().astype(np.uint8) for column in columns])


def get_bootstrap_rows(bins: np.ndarray, sample: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins and counts of the rows in a block's stored bootstrap `sample`."""
    return bins.take(
        unpack_array(sample["steps"]).cumsum(dtype=np.intp), axis=0
    ), unpack_array(sample["counts"])


def pack_array(values: np.ndarray) -> dict:
    """Compress an array of non-negative integers into a `PACKED_ARRAY_TYPE` struct."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    content = pa.compress(values.tobytes(), "zstd", asbytes=True)
    return {"shape": list(values.shape), "width": values.itemsize, "content": content}


def unpack_array(packed: dict) -> np.ndarray:
    """Restore an array compressed by `pack_array`."""
    content = pa.decompress(
        packed["content"], int(np.prod(packed["shape"])) * packed["width"], "zstd"
    )
    return np.frombuffer(content, f"u{packed['width']}").reshape(packed["shape"])


PACKED_ARRAY_TYPE = pa.struct(
    {"shape": pa.list_(pa.int64()), "width": pa.int32(), "content": pa.binary()}
)

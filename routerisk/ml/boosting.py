"""Gradient boosting on binned class counts for several binary problems at once, following MLlib's algorithm.

MLlib runs a shuffle over all rows for every level of every tree of every booster. Here one pass over cached blocks
handles a level of all boosters. It aggregates histograms for the smaller child of each split only, and the larger
child's are derived by subtraction from the parent's. Only histograms reach the driver, and their size does not
depend on the row count.

All sums are exact, so the trees do not depend on how the rows are partitioned, and ties between splits always go
to the lowest feature index.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql.pandas.types import from_arrow_schema

from routerisk.ml import boost_tasks
from routerisk.ml.binning import Tallies
from routerisk.ml.boosters import Booster
from routerisk.ml.tree_tasks import (
    PACKED_ARRAY_TYPE,
    bin_matrix,
    pack_array,
    unpack_array,
)
from routerisk.session import get_checkpoint_dir

# All histograms of a level are held in memory at once, which limits the tree depth.
MAX_DEPTH = 10

# With fewer rows per task, starting the task takes longer than the pass itself.
_ROWS_PER_TASK = 50_000
_BATCHES_PER_BLOCK = 16
_ROUNDS_PER_CHECKPOINT = 10

# With more tasks than this, histograms are first merged on the executors.
_MERGE_FAN_IN = 64

_BLOCK_SCHEMA = pa.schema({"bins": PACKED_ARRAY_TYPE, "answers": PACKED_ARRAY_TYPE})


def fit_boosters(
    bin_counts: Tallies,
    answers: np.ndarray,
    n_examples: int,
    rounds: int,
    max_depth: int,
    step_size: float,
    cores: int | None = None,
) -> list[Booster]:
    """Fit one booster per binary problem.

    `answers` is a class mask indexed by problem, outcome (positive, negative) and label.
    Each pass uses at most `cores` of the cluster's cores, or all of them by default.
    """
    n_bins = max(len(edges) for edges in bin_counts.bins.edges.values()) + 1
    # Residuals lie in [-4, 4], so once quantised to this unit, any sum of them is exact in double precision.
    unit = 2.0 ** (n_examples.bit_length() - 51)
    weights = [step_size if round_index else 1.0 for round_index in range(rounds)]
    trees_by_round: list[list[_TreeBuilder]] = []
    blocks = previous_blocks = _blocks(bin_counts, answers, cores).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    reduce_depth = 1 if blocks.getNumPartitions() <= _MERGE_FAN_IN else 2
    try:
        for round_index, weight in enumerate(weights):
            # The first tree is fitted to labels of 1 and -1, which are half the residuals of an empty model.
            trees = [_TreeBuilder(1.0 if round_index else 0.5) for _ in answers]
            for depth in range(max(max_depth, 1)):
                if not any(tree.wanted for tree in trees):
                    break
                requests = [(tuple(tree.splits), tree.wanted) for tree in trees]
                compute_histograms = partial(
                    boost_tasks.histograms, requests=requests, n_bins=n_bins, unit=unit
                )
                histograms = iter(
                    blocks.map(compute_histograms).treeReduce(
                        operator.add, reduce_depth
                    )
                )
                for tree in trees:
                    tree.grow(
                        list(islice(histograms, len(tree.wanted))),
                        may_split=depth < max_depth,
                    )
            trees_by_round.append(trees)
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
            margin_updates = [
                (tree.splits, weight * tree.predictions()) for tree in trees
            ]
            previous_blocks, blocks = blocks, blocks.map(
                partial(boost_tasks.advanced, trees=margin_updates)
            )
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if len(trees_by_round) % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return [
        Booster.of_trees([tree.nodes for tree in trees], weights)
        for trees in zip(*trees_by_round)
    ]


class _TreeBuilder:
    """Builds a regression tree level by level. Each `grow` call takes the histograms of the nodes in `wanted`."""

    def __init__(self, scale: float):
        self.nodes: list[dict] = []
        self.splits: list[tuple[int, int, int]] = []
        self.wanted = [0]
        self._scale = scale
        self._siblings: list[tuple[int, np.ndarray]] = []
        self._occupied: np.ndarray | None = None

    def predictions(self) -> np.ndarray:
        return np.array([node["prediction"] for node in self.nodes])

    def grow(self, histograms: Sequence[np.ndarray], may_split: bool) -> None:
        node_histograms = dict(zip(self.wanted, histograms))
        node_histograms |= {
            node: parent - child
            for (node, parent), child in zip(self._siblings, histograms)
        }
        if not self.nodes:
            self._occupied = node_histograms[0][0] > 0
            self._add_leaf(*node_histograms[0][:, 0].sum(axis=1))
        self.wanted, self._siblings = [], []
        if may_split:
            for node in sorted(node_histograms):
                self._split(node, node_histograms[node])

    def _split(self, node: int, histogram: np.ndarray) -> None:
        """Apply the split that most reduces the node's squared error, if any split has a positive gain."""
        left = histogram.cumsum(axis=2)
        right = left[..., -1:] - left
        mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        gains = (
            left[0]
            * right[0]
            * np.square(self._scale * mean_diff / self.nodes[node]["size"])
        )
        feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
        if gains[feature, split_bin] <= 0:
            return
        left_id = len(self.nodes)
        child_stats = (left[:, feature, split_bin], right[:, feature, split_bin])
        gain = float(gains[feature, split_bin])
        # Assign bins that are empty for this binary problem to the nearer side of the split.
        split_bin += (1 + int(self._occupied[feature, split_bin + 1 :].argmax())) // 2
        self.nodes[node].update(
            left=left_id, right=left_id + 1, feature=feature, cut=split_bin, gain=gain
        )
        self.splits.append((node, feature, split_bin))
        for stats in child_stats:
            self._add_leaf(*stats)
        smaller_child = int(child_stats[1][0] < child_stats[0][0])
        self.wanted.append(left_id + smaller_child)
        self._siblings.append((left_id + 1 - smaller_child, histogram))

    def _add_leaf(self, size: float, total: float) -> None:
        leaf = {
            "id": len(self.nodes),
            "left": -1,
            "right": -1,
            "feature": -1,
            "cut": None,
            "gain": -1.0,
        }
        self.nodes.append(
            {
                **leaf,
                "size": float(size),
                "prediction": float(self._scale * total / size),
            }
        )


def _blocks(bin_counts: Tallies, answers: np.ndarray, cores: int | None) -> RDD:
    """Pack the bin counts into bounded-size blocks with zero margins. An RDD avoids query planning on every pass."""
    spark = bin_counts.table.sparkSession
    columns = bin_counts.bins.columns
    get_checkpoint_dir(spark)
    n_partitions = min(
        max(math.ceil(bin_counts.n_rows / _ROWS_PER_TASK), 2),
        cores or spark.sparkContext.defaultParallelism,
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
            counts = (
                table["counts"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
            )
            bins = bin_matrix([table[name] for name in columns])
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "bins": pack_array(bins.T),
                        "answers": pack_array(answers @ counts.T),
                    }
                ],
                _BLOCK_SCHEMA,
            )

    def init_block(row: tuple) -> boost_tasks.Block:
        bins, counts = (unpack_array(packed).copy() for packed in row)
        return bins, counts, np.zeros((len(counts), bins.shape[1]))

    return (
        bin_counts.table.repartition(n_partitions, *columns)
        .mapInArrow(pack_batches, from_arrow_schema(_BLOCK_SCHEMA))
        .rdd.map(init_block)
    )

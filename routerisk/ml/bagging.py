"""Training and scoring for random forests of deep trees, using examples pre-aggregated by bin (tallies).

MLlib cannot bootstrap the individual examples in an aggregated row, and it shuffles one histogram per node and
partition, which for deep trees far exceeds the training data. Here, only large nodes are split using histograms
aggregated across partitions, one level of all trees per pass. The rows of each smaller node are then shuffled to a
single task, which builds the entire subtree. Both strategies produce the same splits.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from routerisk.ml.binning import Bins, Tallies
from routerisk.ml.tree_tasks import (
    MAX_BINS,
    PACKED_ARRAY_TYPE,
    ROOT_NODE_ID,
    SplitRule,
    Tree,
    bin_matrix,
    children,
    pack_array,
    get_bootstrap_rows,
    unpack_array,
)
from routerisk.operators.staging import checkpoint, stage

# Maximum number of aggregated rows in a subtree built by a single task. Also capped at half the total row count.
BRANCH_ROWS = 500_000

# Block assignment depends only on the data, so bootstrap samples are reproducible on any cluster.
_BLOCK_ROWS = 50_000
_MIN_BLOCKS = 8

# Scoring reads every node of every tree, so amortise that cost over this many Arrow batches.
_BATCHES_PER_PREDICTION = 25

_BLOCK_SCHEMA = pa.schema(
    {
        "bins": PACKED_ARRAY_TYPE,
        "samples": pa.list_(
            pa.struct({"steps": PACKED_ARRAY_TYPE, "counts": PACKED_ARRAY_TYPE})
        ),
    }
)
_HISTOGRAM_SCHEMA = pa.schema({"tree": pa.int32(), "totals": PACKED_ARRAY_TYPE})
_NODE_CHUNK_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "bins": PACKED_ARRAY_TYPE,
        "counts": PACKED_ARRAY_TYPE,
    }
)
_SPLIT_SCHEMA = pa.schema(
    {"tree": pa.int32(), "splits": pa.binary(), "child_rows": pa.list_(pa.int64())}
)
_TREE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "depth": pa.int32(),
        "nodes": pa.binary(),
        "gains": pa.list_(pa.float64()),
    }
)


def build_split_rule(
    settings: Mapping[str, Any],
    n_features: int,
    class_weights: tuple[float, ...],
    seed: int,
) -> SplitRule:
    """Build a `SplitRule` from MLlib random forest `settings`."""
    n_candidates = _features_per_node(
        settings["featureSubsetStrategy"], n_features, settings["numTrees"]
    )
    return SplitRule(
        n_features,
        n_candidates,
        settings["maxBins"],
        settings["maxDepth"],
        class_weights,
        seed,
    )


def grow_forest(
    tallies: Tallies,
    class_sizes: tuple[int, ...],
    n_trees: int,
    rule: SplitRule,
    max_subtree_rows: int = BRANCH_ROWS,
    cores: int | None = None,
) -> DataFrame:
    """Train a forest and return one row per `tree` with its `depth`, `nodes` and per-feature split `gains`.

    Passes over the training data use at most `cores` cluster cores, or all of them by default.
    """
    if rule.n_bins > MAX_BINS:
        raise ValueError(f"A forest takes at most {MAX_BINS} bins per feature.")
    max_subtree_rows = min(max_subtree_rows, tallies.n_rows // 2)
    top_splits = {tree_id: np.empty(0, rule.record) for tree_id in range(n_trees)}
    subtree_roots = {tree_id: [] for tree_id in top_splits}
    large_nodes = {
        tree_id: np.array([ROOT_NODE_ID]) for tree_id in top_splits if rule.max_depth
    }
    n_tasks = cores or 4 * tallies.table.sparkSession.sparkContext.defaultParallelism
    blocks_df = checkpoint(_blocks(tallies, n_trees, rule, n_tasks))
    while large_nodes:
        level_splits = _split_large_nodes(
            blocks_df, rule, class_sizes, top_splits, large_nodes
        ).collect()
        large_nodes = {}
        for tree_id, split_bytes, child_rows in level_splits:
            splits = np.frombuffer(split_bytes, rule.record)
            top_splits[tree_id] = np.concatenate([top_splits[tree_id], splits])
            nodes = children(splits)
            is_large = np.array(child_rows) > max_subtree_rows
            if len(nodes) and nodes[0] < 2**rule.max_depth:
                subtree_roots[tree_id] += nodes[~is_large].tolist()
                if is_large.any():
                    large_nodes[tree_id] = nodes[is_large]
    return stage(
        _assemble_trees(
            _grow_branches(
                blocks_df, rule, class_sizes, top_splits, subtree_roots, n_tasks
            ),
            rule,
            class_sizes,
            top_splits,
        )
    )


def broadcast_trees(trees: DataFrame) -> Broadcast:
    """Broadcast the output of `grow_forest`. Its size is bounded by the number and depth of the trees."""
    rows = trees.select("tree", "depth", "nodes").toArrow().to_pylist()
    return trees.sparkSession.sparkContext.broadcast(
        sorted(rows, key=lambda row: row["tree"])
    )


def class_probabilities(trees: Broadcast, bins: Bins, n_classes: int) -> Column:
    """Return an array column of class probabilities averaged over all trees. Input rows must have `bins.columns`."""

    def predict_proba(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for matrices in batched(map(bin_matrix, batches), _BATCHES_PER_PREDICTION):
            rows = np.vstack(matrices)
            # Rows with identical bins reach the same leaves, so deduplicate before scoring.
            _, first_indices, inverse = np.unique(
                rows.view(f"V{rows.shape[1]}").ravel(),
                return_index=True,
                return_inverse=True,
            )
            rows = rows[first_indices]
            votes = np.zeros((len(first_indices), n_classes))
            for tree_row in trees.value:
                tree = Tree(
                    np.frombuffer(tree_row["nodes"], Tree.record(n_classes)),
                    tree_row["depth"],
                )
                votes += tree.nodes.take(tree.leaves(rows))["shares"]
            offsets = np.arange(len(inverse) + 1, dtype=np.int32) * n_classes
            yield pa.ListArray.from_arrays(
                offsets, (votes / votes.sum(axis=1, keepdims=True))[inverse].ravel()
            )

    return F.arrow_udf(predict_proba, "array<double>")(*bins.columns)


def _features_per_node(strategy: str, n_features: int, n_trees: int) -> int:
    """Resolve MLlib's `featureSubsetStrategy` to the number of candidate features per node."""
    subset_sizes = {
        "all": n_features,
        "sqrt": n_features**0.5,
        "log2": math.log2(n_features),
        "onethird": n_features / 3,
    }
    subset_sizes["auto"] = subset_sizes["sqrt" if n_trees > 1 else "all"]
    if strategy in subset_sizes:
        return max(math.ceil(subset_sizes[strategy]), 1)
    return (
        min(int(strategy), n_features)
        if strategy.isdigit()
        else math.ceil(float(strategy) * n_features)
    )


def _blocks(tallies: Tallies, n_trees: int, rule: SplitRule, n_tasks: int) -> DataFrame:
    """Pack the tallies into bounded-size matrices, each sorted by bin and stored with a bootstrap sample per tree.

    Sampling would dominate each pass, so it is done once. A sample's row indices are delta-encoded in `steps`.
    """
    bin_columns = tallies.bins.columns
    n_blocks = max(math.ceil(tallies.n_rows / _BLOCK_ROWS), _MIN_BLOCKS)

    def pack_block(group: pa.Table) -> pa.Table:
        bins = bin_matrix([group[name] for name in bin_columns])
        counts = (
            group["counts"].combine_chunks().flatten().to_numpy().reshape(len(bins), -1)
        )
        order = np.lexsort(bins.T)
        block_id = group["block"][0].as_py()
        counts = np.ascontiguousarray(counts[order].T, float)
        samples = []
        for tree_id in range(n_trees):
            sample_indices, sample_counts = rule.bootstrap(
                tree_id, block_id, np.arange(len(bins)), counts
            )
            samples.append(
                {
                    "steps": pack_array(np.diff(sample_indices, prepend=0)),
                    "counts": pack_array(sample_counts),
                }
            )
        return pa.Table.from_pylist(
            [{"bins": pack_array(bins[order]), "samples": samples}], _BLOCK_SCHEMA
        )

    bucketed_df = tallies.table.withColumn(
        "block", F.pmod(F.xxhash64(*bin_columns), F.lit(n_blocks)).cast("int")
    )
    bucketed_df = bucketed_df.repartitionById(min(n_blocks, n_tasks), "block")
    return bucketed_df.groupBy("block").applyInArrow(
        pack_block, from_arrow_schema(_BLOCK_SCHEMA)
    )


def _split_large_nodes(
    blocks_df: DataFrame,
    rule: SplitRule,
    class_sizes: tuple[int, ...],
    top_splits: Mapping[int, np.ndarray],
    large_nodes: Mapping[int, np.ndarray],
) -> DataFrame:
    """Return the best splits for each tree's `large_nodes` and the number of aggregated rows in each child."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            block_bins = unpack_array(block["bins"])
            records = []
            for tree_id, nodes in large_nodes.items():
                bins, counts = get_bootstrap_rows(block_bins, block["samples"][tree_id])
                leaves = Tree.of(
                    top_splits[tree_id], rule.class_weights, class_sizes
                ).leaves(bins)
                node_ids = np.append(ROOT_NODE_ID, children(top_splits[tree_id]))
                active_rows = np.flatnonzero(np.isin(node_ids, nodes).take(leaves))
                node_indices = np.searchsorted(nodes, node_ids).take(
                    leaves.take(active_rows)
                )
                # Append a dummy class of ones to count the aggregated rows.
                counts = np.vstack(
                    [counts.take(active_rows, axis=1), np.ones(len(active_rows))]
                )
                totals = rule.histograms(
                    bins.take(active_rows, axis=0),
                    counts,
                    node_indices,
                    rule.tried(tree_id, nodes),
                )
                records.append({"tree": tree_id, "totals": pack_array(totals)})
            yield pa.RecordBatch.from_pylist(records, _HISTOGRAM_SCHEMA)

    def select_splits(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        nodes = large_nodes[tree_id]
        candidate_features = rule.tried(tree_id, large_nodes[tree_id])
        totals = sum(
            unpack_array(packed).astype(float) for packed in group["totals"].to_pylist()
        )
        splits = rule.best_splits(nodes, candidate_features, totals[:-1])
        child_rows = []
        for split, node_index in zip(splits, np.searchsorted(nodes, splits["node"])):
            rows_per_bin = totals[
                -1, node_index, candidate_features[node_index] == split["feature"]
            ][0]
            child_rows += [
                int(side.sum())
                for side in np.split(rows_per_bin, [int(split["cut"]) + 1])
            ]
        return pa.Table.from_pylist(
            [{"tree": tree_id, "splits": splits.tobytes(), "child_rows": child_rows}],
            _SPLIT_SCHEMA,
        )

    histograms_df = blocks_df.mapInArrow(
        compute_histograms, from_arrow_schema(_HISTOGRAM_SCHEMA)
    )
    return histograms_df.groupBy("tree").applyInArrow(
        select_splits, from_arrow_schema(_SPLIT_SCHEMA)
    )


def _grow_branches(
    blocks_df: DataFrame,
    rule: SplitRule,
    class_sizes: tuple[int, ...],
    top_splits: Mapping[int, np.ndarray],
    subtree_roots: Mapping[int, Sequence[int]],
    n_tasks: int,
) -> DataFrame:
    """Build the subtree under each node in `subtree_roots` and return one row of splits per subtree."""

    def partition_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            block_bins = unpack_array(block["bins"])
            for tree_id, nodes in subtree_roots.items():
                bins, counts = get_bootstrap_rows(block_bins, block["samples"][tree_id])
                leaves = Tree.of(
                    top_splits[tree_id], rule.class_weights, class_sizes
                ).leaves(bins)
                leaf_ids = np.append(ROOT_NODE_ID, children(top_splits[tree_id])).take(
                    leaves
                )
                chunks = []
                for node_id in nodes:
                    if len(rows := np.flatnonzero(leaf_ids == node_id)):
                        chunk = {
                            "bins": pack_array(bins.take(rows, axis=0)),
                            "counts": pack_array(counts.take(rows, axis=1)),
                        }
                        chunks.append({"tree": tree_id, "node": node_id, **chunk})
                yield pa.RecordBatch.from_pylist(chunks, _NODE_CHUNK_SCHEMA)

    def build_subtree(chunks: pa.Table) -> pa.Table:
        tree_id = chunks["tree"][0].as_py()
        node_id = chunks["node"][0].as_py()
        bins = np.vstack([unpack_array(chunk) for chunk in chunks["bins"].to_pylist()])
        counts = np.hstack(
            [unpack_array(chunk) for chunk in chunks["counts"].to_pylist()]
        )
        splits = rule.grow_branch(tree_id, node_id, bins, counts)
        return pa.Table.from_pylist(
            [{"tree": tree_id, "splits": splits.tobytes()}], _SPLIT_SCHEMA
        )

    # The chunks are small but expensive to process, so Spark must not coalesce their partitions by size.
    chunks_df = blocks_df.mapInArrow(
        partition_by_node, from_arrow_schema(_NODE_CHUNK_SCHEMA)
    ).repartition(n_tasks, "tree", "node")
    return chunks_df.groupBy("tree", "node").applyInArrow(
        build_subtree, from_arrow_schema(_SPLIT_SCHEMA)
    )


def _assemble_trees(
    subtrees_df: DataFrame,
    rule: SplitRule,
    class_sizes: tuple[int, ...],
    top_splits: Mapping[int, np.ndarray],
) -> DataFrame:
    def assemble_tree(group: pa.Table) -> pa.Table:
        splits = np.frombuffer(b"".join(group["splits"].to_pylist()), rule.record)
        splits = splits[splits["node"].argsort()]
        tree = Tree.of(splits, rule.class_weights, class_sizes)
        gains = np.bincount(splits["feature"], splits["gain"], rule.n_features).tolist()
        row = {
            "tree": group["tree"][0].as_py(),
            "depth": tree.depth,
            "nodes": tree.nodes.tobytes(),
            "gains": gains,
        }
        return pa.Table.from_pylist([row], _TREE_SCHEMA)

    top_splits_table = pa.Table.from_pylist(
        [
            {"tree": tree_id, "splits": splits.tobytes()}
            for tree_id, splits in top_splits.items()
        ],
        _SPLIT_SCHEMA,
    )
    splits_df = subtrees_df.union(
        subtrees_df.sparkSession.createDataFrame(top_splits_table)
    )
    return splits_df.groupBy("tree").applyInArrow(
        assemble_tree, from_arrow_schema(_TREE_SCHEMA)
    )

"""Gradient-boosted trees for binary classification, with MLlib-compatible persistence and batch scoring."""

import json
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.ml.tree_tasks import Tree
from routerisk.sources.folders import Folder
from routerisk.sources.tables import create_local_dataframe

_NODE_DTYPE = np.dtype(
    [("left", "i4"), ("feature", "u2"), ("cut", "i2"), ("margin", "f8")]
)
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("tree", "id", "left", "right", "feature", "cut"), pa.int32())
    | dict.fromkeys(("prediction", "gain", "size"), pa.float64())
)

# Impurities are not needed for predictions or feature importances, so they are stored as NaN.
_MLLIB_NODE_EXPR = """struct(
    id, prediction, double('NaN') AS impurity, array(size, size * prediction, double('NaN')) AS impurityStats,
    bigint(size) AS rawCount, gain, `left` AS leftChild, `right` AS rightChild,
    struct(feature AS featureIndex, array_compact(array(cut + 0.5D)) AS leftCategoriesOrThreshold,
           -1 AS numCategories) AS split)"""

# MLlib's column names for the tree id, metadata and weight.
_MLLIB_TREE_METADATA_TYPES = {"_1": "int", "_2": "string", "_3": "double"}


@dataclass(frozen=True)
class Booster:
    """Regression trees over bin indices whose weighted predictions sum to half the log odds of the positive class.

    Each row of `nodes` includes its example count (`size`) and per-example `gain`. Bins above the `cut` threshold
    go to the `right` child. Leaves have child ids of -1.
    """

    nodes: pa.Table
    weights: tuple[float, ...]

    @classmethod
    def of_trees(
        cls, trees: Sequence[Sequence[dict]], weights: Sequence[float]
    ) -> Self:
        """Create a booster from trees, each given as a list of nodes."""
        nodes = [
            {"tree": tree_id, **node}
            for tree_id, tree in enumerate(trees)
            for node in tree
        ]
        return cls(pa.Table.from_pylist(nodes, _NODE_SCHEMA), tuple(weights))

    @classmethod
    def of_mllib(cls, model: GBTClassificationModel) -> Self:
        """Convert an MLlib model fitted on bin indices. MLlib only exposes its tree nodes in a saved model."""
        with Folder.temporary(SparkSession.active()) as folder:
            model.save(folder.path_of("booster"))
            return cls.load(folder / "booster")

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a booster written by `save` or by MLlib."""
        mllib_nodes_df = folder.read_table("data").select("treeID", "nodeData.*")
        nodes_df = mllib_nodes_df.selectExpr(
            "treeID AS tree",
            "id",
            "leftChild AS left",
            "rightChild AS right",
            "split.featureIndex AS feature",
            "floor(get(split.leftCategoriesOrThreshold, 0)) AS cut",
            "prediction",
            "gain",
            "impurityStats[0] AS size",
        )
        weights = (
            weight
            for _, _, weight in sorted(folder.read_table("treesMetadata").collect())
        )
        return cls(nodes_df.toArrow().cast(_NODE_SCHEMA), tuple(weights))

    def save(self, folder: Folder, n_features: int, **params: Any) -> None:
        """Save the booster in MLlib's model format with the given `params`."""
        spark = folder.spark

        def build_metadata_json(class_name: str, **extra_fields: Any) -> str:
            base_fields = {
                "timestamp": time.time_ns() // 10**6,
                "sparkVersion": spark.version,
                "uid": class_name.split(".")[-1],
            }
            return json.dumps(
                {
                    "class": f"org.apache.spark.ml.{class_name}",
                    **base_fields,
                    "defaultParamMap": {},
                    **extra_fields,
                }
            )

        nodes_df = spark.createDataFrame(self.nodes).selectExpr(
            "tree AS treeID", f"{_MLLIB_NODE_EXPR} AS nodeData"
        )
        folder.write_table("data", nodes_df.coalesce(1))
        tree_metadata = build_metadata_json(
            "regression.DecisionTreeRegressionModel", paramMap={"impurity": "variance"}
        )
        tree_rows = [
            (tree_id, tree_metadata, weight)
            for tree_id, weight in enumerate(self.weights)
        ]
        folder.write_table(
            "treesMetadata",
            create_local_dataframe(
                spark, tree_rows, _MLLIB_TREE_METADATA_TYPES
            ).coalesce(1),
        )
        dimensions = {"numFeatures": n_features, "numTrees": len(tree_rows)}
        model_metadata = build_metadata_json(
            "classification.GBTClassificationModel",
            paramMap={"impurity": "variance", **params},
            **dimensions,
        )
        create_local_dataframe(
            spark, [(model_metadata,)], {"value": "string"}
        ).write.mode("overwrite").text(folder.path_of("metadata"))

    def as_mllib(self, n_features: int, **params: Any) -> GBTClassificationModel:
        """Convert to an MLlib model with the given `params`. The model expects vectors of bin indices."""
        with Folder.temporary(SparkSession.active()) as folder:
            self.save(folder, n_features, **params)
            return GBTClassificationModel.load(folder.path)

    def split_gains(self, n_features: int) -> np.ndarray:
        """Return the total gain per feature, weighting each split by its example count."""
        splits = self.nodes.filter(self.nodes["left"].to_numpy() >= 0)
        gains = splits["gain"].to_numpy() * splits["size"].to_numpy()
        order = gains.argsort()
        return np.bincount(
            splits["feature"].to_numpy()[order], gains[order], n_features
        )

    def chance_of_yes(self, bin_columns: Sequence[str]) -> Column:
        """Return the positive-class probability predicted from the given bin index columns."""
        trees = self._trees

        def predict_proba(*columns: pa.Array) -> pa.Array:
            rows = np.column_stack([column.to_numpy() for column in columns])
            margins = sum(
                tree.nodes["margin"].take(tree.leaves(rows)) for tree in trees
            )
            return pa.array(1 / (1 + np.exp(-2 * margins)))

        return F.arrow_udf(predict_proba, "double")(*bin_columns)

    def total_losses(
        self, counts_df: DataFrame, bin_columns: Sequence[str]
    ) -> np.ndarray:
        """Return the total log loss after each boosting round, given binned rows with `yes` and `no` label counts."""
        trees = self._trees

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            losses = np.zeros(len(trees))
            for batch in batches:
                rows = np.column_stack([batch[name].to_numpy() for name in bin_columns])
                positives = batch["yes"].to_numpy()
                negatives = batch["no"].to_numpy()
                log_odds = np.zeros(len(batch))
                for tree_id, tree in enumerate(trees):
                    log_odds += 2 * tree.nodes["margin"].take(tree.leaves(rows))
                    misclassified = np.where(log_odds > 0, negatives, positives)
                    abs_log_odds = np.abs(log_odds)
                    losses[tree_id] += (
                        (positives + negatives) * np.log1p(np.exp(-abs_log_odds))
                        + misclassified * abs_log_odds
                    ).sum()
            yield pa.record_batch({"tree": np.arange(len(trees)), "loss": losses})

        loss_by_tree = dict(
            counts_df.mapInArrow(sum_partition_losses, "tree bigint, loss double")
            .groupBy("tree")
            .sum("loss")
            .collect()
        )
        return np.array(
            [loss_by_tree.get(tree_id, 0.0) for tree_id in range(len(trees))]
        )

    @cached_property
    def _trees(self) -> list[Tree]:
        nodes_by_id = {
            (node["tree"], node["id"]): node for node in self.nodes.to_pylist()
        }
        return [
            _build_tree(nodes_by_id, tree_id, weight)
            for tree_id, weight in enumerate(self.weights)
        ]


def _build_tree(
    nodes_by_id: dict[tuple[int, int], dict], tree_id: int, weight: float
) -> Tree:
    queue, records = [(0, 0)], []
    for position, (node_id, depth) in enumerate(queue):
        node = nodes_by_id[tree_id, node_id]
        if node["left"] < 0:
            records.append(
                (
                    position,
                    0,
                    np.iinfo(_NODE_DTYPE["cut"]).max,
                    weight * node["prediction"],
                )
            )
        else:
            records.append((len(queue), node["feature"], node["cut"], 0))
            queue += [(node["left"], depth + 1), (node["right"], depth + 1)]
    return Tree(np.array(records, _NODE_DTYPE), queue[-1][1])

"""Tests that class balancing and training avoid redundant work and unnecessary distance computations."""

import numpy as np
import pyarrow as pa
import pytest

from routerisk.ml import bagging, block_search, boosting
from routerisk.ml.classifiers import TrainingRows
from routerisk.ml.neighbours import NeighbourIndex
from routerisk.ml.split import stratified_split
from routerisk.ml.training import Experiment, TrainingSettings
from routerisk.ml.tree_tasks import SplitRule
from tests.test_models import create_examples_df


def test_block_search_is_exact_without_comparing_all_pairs(monkeypatch):
    rng, n_points = np.random.default_rng(3), 1024
    points = np.column_stack(
        [
            rng.integers(4000, size=n_points),
            rng.choice([0, 9, 900], n_points, p=[0.6, 0.39, 0.01]),
        ]
    )
    points[:70] = points[0]
    points = points[points[:, 0].argsort()].astype(float)
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        np.full(n_points, np.inf)
    )
    block = pa.table(
        {
            "place": np.arange(n_points),
            "id": np.arange(n_points),
            "vector": points.tolist(),
        }
    )
    diff_sizes, square = [], np.square
    monkeypatch.setattr(
        np,
        "square",
        lambda diffs, **kwargs: diff_sizes.append(diffs.size)
        or square(diffs, **kwargs),
    )
    result = block_search.search_block(block.select(["place"]), block, k=5, axis=0)
    assert (
        result["neighbours"].to_pylist()
        == distances.argsort(kind="stable")[:, :5].tolist()
    )
    assert result["distances"].to_pylist() == np.sort(distances)[:, :5].tolist()
    assert sum(diff_sizes) < points.size * n_points / 5


@pytest.mark.parametrize("near_line", ["1.4999D", "0.5001D"])
def test_only_block_boundary_points_are_searched_again(spark, monkeypatch, near_line):
    query_counts = []
    original_next_ring = NeighbourIndex._next_ring

    def spy_next_ring(index, searched, **kwargs):
        query_counts.append(kwargs["queries"])
        return original_next_ring(index, searched, **kwargs)

    monkeypatch.setattr(NeighbourIndex, "_next_ring", spy_next_ring)
    points = spark.range(320).selectExpr(
        "0 AS label", "id", f"array({near_line}, id / 1024) AS vector"
    )
    neighbours = NeighbourIndex(points, {0: 320}, (0, 1), 32).search(
        points.selectExpr("label", "id AS place"), k=2
    )
    assert {
        row.neighbour_id - row.id for row in neighbours.collect() if 0 < row.id < 319
    } == {-1, 1}
    assert query_counts == [4 * 10]


def test_finds_neighbours_across_grid_cell_boundary(spark):
    vector_expr = "array(IF(id < 160, 1.4999D, 1.5001D), id % 160 / 1024) AS vector"
    points = spark.range(320).selectExpr("0 AS label", "id", vector_expr)
    neighbours = NeighbourIndex(points, {0: 320}, (0, 1), 32).search(
        points.selectExpr("label", "id AS place"), k=1
    )
    assert {row.id: row.neighbour_id for row in neighbours.collect()} == {
        n: (n + 160) % 320 for n in range(320)
    }


def test_stratified_split_does_not_persist_sampling_columns(spark):
    split = stratified_split(
        spark.range(50).selectExpr("id AS txn_id", "int(id % 2) AS label")
    )
    assert spark.read.parquet(*split.rows.inputFiles()).columns == ["txn_id", "label"]
    assert split.test.count() == 10


def test_bootstrap_is_sampled_once_per_tree(spark):
    n_sampled = spark.sparkContext.accumulator(0)

    class CountingRule(SplitRule):
        def bootstrap(self, tree, block, bins, counts):
            n_sampled.add(len(bins))
            return super().bootstrap(tree, block, bins, counts)

    examples = TrainingRows.of(
        create_examples_df(spark, 600, "id % 30 DIV 10", log_amount="id % 30")
    )
    rule = CountingRule(13, 13, 32, 3, (1, 1, 1), 42)
    trees = bagging.grow_forest(examples.tallies(32), examples.class_sizes, 4, rule)
    assert [tree.depth for tree in trees.collect()] == [2] * 4
    assert n_sampled.value == 4 * 30


def test_concurrent_training_shares_cores_and_matches_sequential_training(
    spark, monkeypatch
):
    settings = TrainingSettings(
        forest={"numTrees": 4, "maxDepth": 4}, boosting={"maxIter": 3, "maxDepth": 2}
    )
    examples = create_examples_df(
        spark, 900, "id DIV 300", log_amount="id DIV 40", vol_norm="id % 7"
    )
    experiment = Experiment.prepare(examples, settings=settings)
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 1)
    forest = experiment.fit_forest()
    boosted = experiment.fit_boosted_trees()
    partition_counts = []

    for module in (bagging, boosting):

        def spy_blocks(*args, original_blocks=module._blocks):
            blocks = original_blocks(*args)
            partition_counts.append(getattr(blocks, "rdd", blocks).getNumPartitions())
            return blocks

        monkeypatch.setattr(module, "_blocks", spy_blocks)
    concurrent_models = experiment.fit_both()
    assert len(partition_counts) == 2 and sum(partition_counts) <= max(
        spark.sparkContext.defaultParallelism, 2
    )
    assert sorted(concurrent_models["random_forest"].trees.collect()) == sorted(
        forest.trees.collect()
    )
    assert concurrent_models["boosted_trees"].parts == boosted.parts

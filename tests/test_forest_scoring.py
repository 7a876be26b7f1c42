"""Test that a saved forest scores every payment but traverses each tree once per distinct binned feature vector."""

from routerisk.ml import bagging
from routerisk.ml.classifiers import DeepForest, TrainingRows
from routerisk.ml.tree_tasks import Tree
from tests.test_models import create_examples_df


def test_each_tree_is_traversed_once_per_distinct_bin_vector(
    spark, folder, monkeypatch
):
    examples_df = create_examples_df(
        spark, 24_000, "id % 3", log_amount="id % 3", vol_norm="id % 2"
    ).coalesce(1)
    DeepForest.fit(
        TrainingRows.of(examples_df), {"numTrees": 2, "featureSubsetStrategy": "all"}
    ).save(folder)
    traversal_count = spark.sparkContext.accumulator(0)

    class CountingTree(Tree):
        def leaves(self, bins):
            traversal_count.add(len(bins))
            return super().leaves(bins)

    monkeypatch.setattr(bagging, "Tree", CountingTree)
    predictions = (
        DeepForest.load(folder)
        .predict(examples_df)
        .select("label", "p_high", "p_low", "p_medium")
        .collect()
    )
    assert len(predictions) == 24_000 and all(
        probabilities[label] == 1 for label, *probabilities in predictions
    )
    assert traversal_count.value == 2 * 6

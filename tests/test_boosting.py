"""Test that boosting with shared data passes matches MLlib's trees in fewer jobs, regardless of partitioning."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel

from routerisk.ml import boosting
from routerisk.ml.binning import Bins
from routerisk.ml.classifiers import BoostedTrees, TrainingRows
from tests.test_models import create_examples_df

SETTINGS = {"maxIter": 12, "maxDepth": 3, "stepSize": 0.3}


@pytest.fixture(scope="module")
def examples(spark):
    """Build noisy training examples in which every mid-range amount is labelled High."""
    cardinalities = {"route_fragility": 7, "vol_norm": 5, "log_amount": 9}
    features = {
        name: f"pmod(xxhash64('{name}', id), {n})" for name, n in cardinalities.items()
    }
    noise_expr = f"pmod(xxhash64(id), 2 + {features['route_fragility']} + {features['vol_norm']})"
    label_expr = f"IF({features['log_amount']} BETWEEN 3 AND 5, 0, least({noise_expr}, 1 + int({features['log_amount']} < 3)))"
    return TrainingRows.of(
        create_examples_df(
            spark,
            9000,
            f"IF(id % 5 = 0 AND {label_expr} > 0, 2, {label_expr})",
            **features,
        )
    )


def test_both_boosters_share_one_job_per_level(spark, examples):
    examples.tallies(32)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        BoostedTrees.fit(examples, {"maxIter": 4, "maxDepth": 3})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("boosting")) <= 4 * 3 + 2


def test_boosters_match_mllib_including_unseen_bins(examples):
    custom_model, mllib_model = (
        BoostedTrees.fit(examples, settings)
        for settings in (SETTINGS, {**SETTINGS, "minInfoGain": 0.0})
    )
    actual, expected = (
        np.array(
            sorted(
                model.predict(examples.table)
                .select("txn_id", "p_high", "p_medium")
                .collect()
            )
        )
        for model in (custom_model, mllib_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-8)
    assert custom_model.importances() == pytest.approx(mllib_model.importances())


def test_trees_are_independent_of_task_count_and_load_in_mllib(
    examples, folder, monkeypatch
):
    baseline_model = BoostedTrees.fit(examples, SETTINGS)
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 70)
    assert BoostedTrees.fit(examples, SETTINGS).parts == baseline_model.parts
    baseline_model.save(folder)
    assert GBTClassificationModel.load(folder.path_of("high")).totalNumNodes == len(
        baseline_model.parts[0].nodes
    )


def test_training_loss_reuses_bin_counts_from_fit(examples, monkeypatch):
    model = BoostedTrees.fit(examples, {"maxIter": 3, "maxDepth": 2})
    monkeypatch.setattr(
        Bins, "tally", lambda *_: pytest.fail("The examples were counted again.")
    )
    loss = (
        model.predict(examples.table)
        .selectExpr("avg(-ln(array(p_high, p_low, p_medium)[label]))")
        .first()[0]
    )
    assert model.log_losses(examples)[-1] == pytest.approx(loss, rel=1e-10)

"""Test that the balanced training set reuses the persisted split instead of copying it."""

from routerisk.ml import smote
from routerisk.ml.training import Experiment
from tests.support import assert_same_rows
from tests.test_models import create_examples_df


def test_balancing_writes_only_synthetic_examples(spark):
    experiment = Experiment.prepare(
        create_examples_df(spark, 500, "IF(id < 100, 0, 2)", log_amount="id")
    )
    split = experiment.split
    balanced = experiment.balanced
    new_files = set(balanced.table.inputFiles()) - set(split.rows.inputFiles())
    assert spark.read.parquet(*new_files).count() == 320 - 80
    assert balanced.class_sizes == (320, 0, 320)
    assert_same_rows(
        balanced.table, smote.oversample(split.train, split.train_sizes), tolerance=0
    )

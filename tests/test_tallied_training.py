"""Test that training on aggregated counts and batch scoring cover every example without extra work for duplicates."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from routerisk.config import MODEL_FEATURES
from routerisk.ml import bagging, explain
from routerisk.ml.binning import Bins
from routerisk.ml.classifiers import BoostedTrees, DeepForest, TrainingRows
from routerisk.ml.training import Experiment, TrainingSettings
from routerisk.ml.tree_tasks import ROOT_NODE_ID, SplitRule
from routerisk.plans import training
from tests.support import assert_same_rows, make_payment, write_tables
from tests.test_models import create_examples_df

SMALL_BOOSTING = {"maxIter": 3, "maxDepth": 3}
SMALL_FOREST = {
    "numTrees": 4,
    "maxDepth": 6,
    "maxBins": 32,
    "featureSubsetStrategy": "0.7",
}


@pytest.fixture(scope="module")
def examples(spark):
    """Return 6,000 examples with 120 distinct feature vectors and noisy labels."""
    cardinalities = {"route_fragility": 6, "vol_norm": 5, "log_amount": 4}
    feature_exprs = {
        name: f"pmod(xxhash64('{name}', id), {n}) / 10"
        for name, n in cardinalities.items()
    }
    label_expr = f"IF({feature_exprs['route_fragility']} > 0.35, 0, 1 + int({feature_exprs['vol_norm']} > 0.1))"
    return TrainingRows.of(
        create_examples_df(
            spark, 6000, f"IF(id % 4 = 0, id % 3, {label_expr})", **feature_exprs
        )
    )


@pytest.fixture(scope="module")
def boosted(examples):
    return BoostedTrees.fit(examples, SMALL_BOOSTING)


def test_boosting_on_aggregated_counts_matches_row_level_boosting(examples, boosted):
    assert examples.tallies(32).n_rows == 120
    row_level_df = boosted.predict(examples.table).select(
        array_to_vector(F.array(*MODEL_FEATURES)).alias("features"),
        F.expr("double(label = 0) AS label"),
        "p_high",
    )
    rows = (
        GBTClassifier(**SMALL_BOOSTING)
        .fit(row_level_df)
        .transform(row_level_df)
        .collect()
    )
    assert [row.p_high for row in rows] == pytest.approx(
        [row.probability[1] for row in rows]
    )


def test_training_loss_is_weighted_by_example_counts(examples, boosted):
    expected_loss = (
        boosted.predict(examples.table)
        .selectExpr("avg(-ln(array(p_high, p_low, p_medium)[label]))")
        .first()[0]
    )
    assert boosted.log_losses(examples)[-1] == pytest.approx(expected_loss)
    assert TrainingSettings().max_training_rows is None


def test_batch_scoring_matches_mllib_row_level_scoring(examples, boosted):
    binned_df = boosted.bins.apply(boosted.predict(examples.table))
    high_booster, medium_booster = boosted.boosters
    vectors_df = binned_df.withColumn(
        "features", array_to_vector(F.array(*boosted.bins.columns))
    )
    for row in medium_booster.transform(high_booster.transform(vectors_df)).collect():
        expected = row["_high"][1], row["_high"][0] * row["_medium"][1]
        assert (row.p_high, row.p_medium) == pytest.approx(expected, rel=1e-12)


def test_split_maximizes_weighted_gini_gain():
    rng = np.random.default_rng(1)
    weights = (3.0, 1.0, 0.5)
    bins = rng.integers(8, size=(200, 3), dtype=np.uint8)
    counts = rng.integers(5, size=(3, 200))

    def compute_impurity(mask):
        weighted = counts[:, mask].sum(axis=1) * weights
        return weighted.sum() * (1 - np.square(weighted / weighted.sum()).sum())

    left_masks = {
        (feature, threshold): bins[:, feature] <= threshold
        for feature in range(3)
        for threshold in range(7)
    }
    gains = {
        split: compute_impurity(mask | ~mask)
        - compute_impurity(mask)
        - compute_impurity(~mask)
        for split, mask in left_masks.items()
    }
    (root_node,) = SplitRule(3, 3, 8, 1, weights, 42).grow_branch(
        0, ROOT_NODE_ID, bins, counts
    )
    assert (root_node["feature"], root_node["cut"]) == max(gains, key=gains.get)
    assert root_node["gain"] == pytest.approx(max(gains.values()))


def test_bootstrap_samples_aggregated_examples_independently():
    _, sampled_counts = SplitRule(1, 1, 2, 1, (1,), 42).bootstrap(
        0, 0, np.zeros((5000, 1), np.uint8), np.full((1, 5000), 100)
    )
    assert (sampled_counts.mean(), sampled_counts.var()) == pytest.approx(
        (100, 100), rel=0.1
    )


def test_level_wise_and_branch_wise_growth_produce_identical_trees(examples):
    rule = bagging.build_split_rule(
        {**SMALL_FOREST, "maxDepth": 4}, len(MODEL_FEATURES), (1, 2, 1), 42
    )
    level_wise_trees, branch_wise_trees = (
        sorted(
            bagging.grow_forest(
                examples.tallies(32), examples.class_sizes, 4, rule, branch_rows
            ).collect()
        )
        for branch_rows in (0, 1000)
    )
    assert (
        level_wise_trees == branch_wise_trees
        and max(tree.depth for tree in level_wise_trees) == 4
    )


def test_deep_forest_learns_rare_separable_class(spark):
    feature_exprs = {
        name: f"IF(id < 30, 2, pmod(xxhash64('{name}', id), 10) / 10)"
        for name in MODEL_FEATURES
    }
    examples_df = create_examples_df(
        spark, 100_000, "IF(id < 30, 0, 1 + id % 2)", **feature_exprs
    )
    forests = [
        DeepForest.fit(
            TrainingRows.of(examples_df.repartition(n_partitions)), SMALL_FOREST
        )
        for n_partitions in (2, 13)
    ]
    assert sorted(forests[0].trees.collect()) == sorted(forests[1].trees.collect())
    assert {
        row.predicted_risk
        for row in forests[0].predict(examples_df.filter("label = 0")).collect()
    } == {"High"}


def test_save_load_round_trip_preserves_predictions(examples, boosted, folder):
    for model in (DeepForest.fit(examples, SMALL_FOREST), boosted):
        model.save(folder)
        assert_same_rows(
            type(model).load(folder).predict(examples.table),
            model.predict(examples.table),
            tolerance=0,
        )


def test_load_rejects_model_without_bins(folder):
    folder.report("boosted_trees", sizes=[0, 0], rounds=1)
    with pytest.raises(ValueError, match="without its bins"):
        BoostedTrees.load(folder)


def test_importances_concentrate_on_predictive_features(examples, boosted):
    for model in (DeepForest.fit(examples, SMALL_FOREST), boosted):
        importances = model.importances()
        assert (
            importances["route_fragility"] + importances["vol_norm"] > 0.9
            and importances["hour_of_day"] == 0
        )
        assert sum(importances.values()) == pytest.approx(1)


def test_both_models_share_one_aggregation_of_all_balanced_rows(examples, monkeypatch):
    aggregations, original_tally = [], Bins.tally
    monkeypatch.setattr(
        Bins,
        "tally",
        lambda *args: aggregations.append(original_tally(*args)) or aggregations[-1],
    )
    settings = TrainingSettings(forest=SMALL_FOREST, boosting=SMALL_BOOSTING)
    experiment = Experiment.prepare(examples.table, settings=settings)
    experiment.fit_both()
    (aggregation,) = aggregations
    class_counts = np.sum([row.counts for row in aggregation.table.collect()], axis=0)
    assert class_counts.tolist() == [max(experiment.split.train_sizes.values())] * 3


def test_explanations_deduplicate_scoring_but_count_all_payments(
    examples, boosted, monkeypatch
):
    group_exprs = (
        "string(route_fragility) AS route_id",
        "'DEBIT' AS type",
        "0 AS time_window",
        "'P' AS provider_id",
    )
    jittered_df = examples.table.withColumn(
        "log_amount", F.expr("log_amount + txn_id / 1e6")
    )
    scored_df = explain.score_features(
        jittered_df.selectExpr("*", *group_exprs, "1D AS timeout_rate"), boosted
    )
    predict_inputs = []
    original_predict = BoostedTrees.predict
    monkeypatch.setattr(
        BoostedTrees,
        "predict",
        lambda model, df: predict_inputs.append(df) or original_predict(model, df),
    )
    actual_df = explain.high_risk_contributions(scored_df, boosted).filter(
        "feature = 'log_amount'"
    )
    high_risk_groups = scored_df.filter("route_fragility > 0.35").groupBy("route_id")
    expected_df = high_risk_groups.agg(
        F.count("*"), F.avg("p_high"), F.avg("log_amount")
    )
    assert_same_rows(
        actual_df.select("route", "transaction_count", "p_high", "feature_value"),
        expected_df,
    )
    assert [df.count() for df in predict_inputs] == [40 * 2 * len(MODEL_FEATURES)]


def test_timeout_probabilities_use_aggregated_counts_of_all_known_outcomes(
    spark, tmp_path, monkeypatch
):
    aggregations, original_tally = [], Bins.tally
    monkeypatch.setattr(
        Bins,
        "tally",
        lambda *args: aggregations.append(original_tally(*args)) or aggregations[-1],
    )
    payments = [
        make_payment(txn_id, step=5, timed_out=txn_id % 4 == 0) for txn_id in range(400)
    ] + [make_payment(400, step=600)]
    (row,) = training.predict_payment_timeouts(
        spark, write_tables(tmp_path, routed_payments=payments)
    ).collect()
    assert row.p_timeout == pytest.approx(0.25)
    assert [row.counts for row in aggregations[0].table.collect()] == [[300, 100]]


def test_duplicate_examples_increase_counts_without_adding_aggregated_rows(examples):
    original = examples.tallies(32)
    duplicated = TrainingRows.of(examples.table.union(examples.table)).tallies(32)
    expected = Counter(
        (*row[:-1], *(2 * n for n in row.counts)) for row in original.table.collect()
    )
    assert (
        Counter((*row[:-1], *row.counts) for row in duplicated.table.collect())
        == expected
    )


def test_duplicate_payments_all_receive_identical_scores(examples, boosted):
    duplicates_df = examples.table.filter("txn_id < 3").withColumn(
        "copy", F.expr("explode(sequence(1, 12000))")
    )
    score_counts_df = (
        boosted.with_signature(boosted.predict(duplicates_df))
        .groupBy("txn_id", "signature", "p_high", "p_low")
        .count()
    )
    assert_same_rows(
        score_counts_df.select("txn_id", "count"),
        [(txn_id, 12000) for txn_id in range(3)],
    )

"""Tests for the classifiers and their jobs, evaluated on held-out payments."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import SparkContext

from routerisk.config import (
    HISTORY_CUTOFF_STEP,
    MODEL_FEATURES,
    RISK_CLASSES,
    RISK_LEVELS,
)
from routerisk.functions.risk import PROBABILITY_COLUMNS, PROBABILITY_COLUMN_BY_LEVEL
from routerisk.ml import explain
from routerisk.ml.classifiers import (
    BOOSTING_PARAMS,
    FOREST_PARAMS,
    QUICK_FOREST_PARAMS,
    BoostedTrees,
    Forest,
    TrainingRows,
)
from routerisk.ml.training import Experiment, TrainingSettings
from routerisk.plans import (
    evaluation_sql,
    features_sql,
    forecasting,
    training,
    training_sql,
)
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import FORECAST_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_payment,
    read_rows,
    run_sql,
    write_tables,
)

# Small models for testing the surrounding pipeline. The model comparison test covers the default settings.
SMALL_MODEL_SETTINGS = TrainingSettings(
    forest={**FOREST_PARAMS, "numTrees": 3}, boosting={**BOOSTING_PARAMS, "maxIter": 4}
)


@pytest.fixture(scope="module")
def band_accuracy(month_dir) -> float:
    return {
        row[0]: row[-1]
        for row in run_sql(month_dir, training_sql.STRESS_BAND_BASELINE)[1]
    }["all"]


@pytest.fixture(scope="module")
def trained(spark, month_dir, tmp_path_factory):
    """Train once with the default settings and return the model comparison and output folder."""
    folder = Folder(spark, str(tmp_path_factory.mktemp("training")))
    return training.train_and_compare_models(spark, month_dir, folder.path), folder


@pytest.fixture(scope="module")
def fragile_is_high(spark):
    """Return examples with pseudo-random features, labelled High exactly when route fragility exceeds 0.65."""
    noise_exprs = (
        f"pmod(xxhash64('{name}', id), 10) / 10 AS {name}" for name in MODEL_FEATURES
    )
    label_expr = "CASE WHEN route_fragility > 0.65 THEN 0 WHEN vol_norm < 0.45 OR id % 9 = 0 THEN 1 ELSE 2 END AS label"
    return spark.range(1500).selectExpr("id", *noise_exprs).selectExpr("*", label_expr)


def create_examples_df(spark, n_rows, label, **features):
    """Build examples from label and feature SQL expressions over `id`. Unspecified features default to 0."""
    columns = (f"double({features.get(name, 0)}) AS {name}" for name in MODEL_FEATURES)
    return spark.range(n_rows).selectExpr(
        "id AS txn_id", *columns, f"int({label}) AS label"
    )


def assert_valid_importances(importances_df):
    by_model = (
        importances_df.orderBy("importance_rank").toPandas().groupby("model_name")
    )
    assert len(by_model) == 2
    for _, ranked in by_model:
        assert sorted(ranked.feature) == sorted(MODEL_FEATURES)
        assert (
            ranked.importance.sum() == pytest.approx(1)
            and ranked.importance.is_monotonic_decreasing
        )


def assert_valid_predictions(rows):
    for row in rows:
        probabilities = [row[name] for name in PROBABILITY_COLUMNS]
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
        assert row.predicted_risk == RISK_CLASSES[np.argmax(probabilities)]


def test_default_models_match_stress_band_baseline_on_test_set(
    spark, month_dir, band_accuracy, trained, tmp_path
):
    comparison_df, folder = trained
    n_examples = len(run_sql(month_dir, features_sql.MODEL_INPUT)[1])
    n_test = math.ceil(n_examples / 5)
    majority_size = max(
        entry["n"]
        for entry in folder.read_json("class_balance.json")["before"].values()
    )
    for row in comparison_df.collect():
        assert (row.n_train, row.n_test, row.n_balanced) == (
            n_examples - n_test,
            n_test,
            3 * majority_size,
        )
        assert band_accuracy - 0.03 <= row.accuracy <= 0.85
        assert row.roc_auc >= 0.87

    predictions = folder.read_table("test_predictions").collect()
    assert_valid_predictions(predictions)
    test_set = (
        training.stratified_split(spark, month_dir)
        .where("split_name = 'test'")
        .collect()
    )
    assert Counter(row.txn_id for row in predictions) == {
        row.txn_id: 2 for row in test_set
    }
    audit_dir = write_tables(
        tmp_path / "audit", model_scores=[row.asDict() for row in predictions]
    )
    assert_same_rows(
        comparison_df.drop("n_train", "n_balanced"),
        run_sql(audit_dir, evaluation_sql.MODEL_COMPARISON)[1],
    )
    assert_matches_sql(
        folder.read_table("confusion_matrix"),
        audit_dir,
        evaluation_sql.CONFUSION_MATRIX,
    )
    assert_matches_sql(
        folder.read_table("classification_report"),
        audit_dir,
        evaluation_sql.CLASSIFICATION_REPORT,
    )

    assert_valid_importances(
        training.feature_importance(spark, month_dir, training_dir=folder.path)
    )


def test_log_loss_decreases_over_100_boosting_rounds(spark, month_dir, trained):
    _, folder = trained
    curve = training.boosting_loss_curve(
        spark, month_dir, training_dir=folder.path
    ).collect()
    assert [row.round_no for row in curve] == list(range(1, 101))
    assert (
        curve[-1].train_log_loss < curve[0].train_log_loss
        and curve[-1].test_log_loss < 0.9
    )
    predictions = training.boosted_trees_predictions(
        spark, month_dir, training_dir=folder.path
    ).collect()
    losses = [
        -math.log(row[PROBABILITY_COLUMN_BY_LEVEL[row.actual_risk]])
        for row in predictions
    ]
    assert curve[-1].test_log_loss == pytest.approx(np.mean(losses))


def test_forest_learns_rare_separable_class(spark):
    feature_exprs = {
        name: f"IF(id < 30, 2, pmod(xxhash64('{name}', id), 10) / 10)"
        for name in MODEL_FEATURES
    }
    examples_df = create_examples_df(
        spark, 100_000, "IF(id < 30, 0, 1 + id % 2)", **feature_exprs
    )
    forest = Forest.fit(
        TrainingRows.of(examples_df), QUICK_FOREST_PARAMS, balanced=False
    )
    assert {
        row.predicted_risk
        for row in forest.predict(examples_df.where("label = 0")).collect()
    } == {"High"}


def test_models_distinguish_similar_amounts(spark):
    examples_df = create_examples_df(
        spark, 400, "id % 2", log_amount="ln(1 + IF(id % 2 = 0, 20000, 24000))"
    )
    training_rows = TrainingRows.of(examples_df)
    for model in (
        Forest.fit(training_rows, QUICK_FOREST_PARAMS),
        BoostedTrees.fit(training_rows, SMALL_MODEL_SETTINGS.boosting),
    ):
        assert all(
            row.predicted_risk == RISK_CLASSES[row.label]
            for row in model.predict(examples_df).collect()
        )


def test_forest_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    noise_exprs = {
        name: f"pmod(xxhash64('{name}', id), 1000)" for name in MODEL_FEATURES
    }
    examples_df = create_examples_df(
        spark, 21_000, "pmod(xxhash64(id), 3)", **noise_exprs
    )
    predictions = []
    for cores in (2, 13):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        forest = Forest.fit(
            TrainingRows.of(examples_df.repartition(cores)),
            {"numTrees": 3, "maxDepth": 4},
        )
        predictions.append(forest.predict(examples_df.where("txn_id < 200")).collect())
    assert_same_rows(*predictions)


def test_boosted_importances_equal_normalized_gain_across_boosters(spark):
    """Only route fragility separates High from the other classes; no feature separates Medium from Low."""
    noise_exprs = {
        name: f"pmod(xxhash64('{name}', id), 10) / 10" for name in MODEL_FEATURES
    }
    label_expr = (
        f"IF({noise_exprs['route_fragility']} > 0.65, 0, 1 + pmod(xxhash64(id), 2))"
    )
    model = BoostedTrees.fit(
        TrainingRows.of(create_examples_df(spark, 2000, label_expr, **noise_exprs)),
        {"maxIter": 3, "maxDepth": 2},
    )
    gains = Counter()
    nodes = [
        tree._java_obj.rootNode()
        for booster in model.boosters
        for tree in booster.trees
    ]
    while nodes:
        if (node := nodes.pop()).numDescendants():
            gains[MODEL_FEATURES[node.split().featureIndex()]] += (
                node.gain() * node.impurityStats().count()
            )
            nodes += [node.leftChild(), node.rightChild()]
    assert model.importances() == pytest.approx(
        {name: gains[name] / gains.total() for name in MODEL_FEATURES}
    )
    assert model.importances()["route_fragility"] > 0.9


def test_max_training_rows_preserves_rare_classes_and_test_set(spark):
    examples_df = create_examples_df(
        spark, 5000, "IF(id < 50, 0, 1 + id % 2)", log_amount="id"
    )
    experiment = Experiment.prepare(
        examples_df, settings=TrainingSettings(max_training_rows=900)
    )
    assert sum(experiment.balanced.class_sizes) == pytest.approx(900, rel=0.2)
    training_amounts = {row.features[0] for row in experiment.balanced.rows.collect()}
    assert {
        row.log_amount for row in experiment.split.train.where("label = 0").collect()
    } <= training_amounts
    assert experiment.test_predictions(Forest(None)).count() == 1000


def test_loss_curve_matches_models_trained_for_fewer_rounds(fragile_is_high):
    training_rows = TrainingRows.of(
        fragile_is_high.union(fragile_is_high.where("id < 300"))
    )
    curve = BoostedTrees.fit(training_rows, {"maxIter": 3, "maxDepth": 2}).log_losses(
        training_rows
    )
    for n_rounds in (1, 3):
        model = BoostedTrees.fit(training_rows, {"maxIter": n_rounds, "maxDepth": 2})
        rows = model.predict(
            fragile_is_high.union(fragile_is_high.where("id < 300"))
        ).collect()
        losses = [
            -math.log(row[PROBABILITY_COLUMN_BY_LEVEL[RISK_CLASSES[row.label]]])
            for row in rows
        ]
        assert curve[n_rounds - 1] == pytest.approx(np.mean(losses))
    assert curve == sorted(curve, reverse=True)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_models_always_predict_that_class(fragile_is_high, label):
    training_rows = TrainingRows.of(fragile_is_high.where(f"label = {label}"))
    for model in (
        Forest.fit(training_rows, SMALL_MODEL_SETTINGS.forest),
        BoostedTrees.fit(training_rows, {"maxIter": 2, "maxDepth": 2}),
    ):
        rows = model.predict(fragile_is_high).collect()
        assert_valid_predictions(rows)
        assert {row.predicted_risk for row in rows} == {RISK_CLASSES[label]}


def test_contributions_are_additive_and_rank_predictive_feature_first(fragile_is_high):
    model = BoostedTrees.fit(
        TrainingRows.of(fragile_is_high), {"maxIter": 2, "maxDepth": 3}
    )
    features_df = fragile_is_high.selectExpr(
        "*",
        "string(route_fragility) AS route_id",
        "'DEBIT' AS type",
        "0 AS time_window",
        "'P' AS provider_id",
        "1D AS timeout_rate",
    )
    contributions_df = explain.high_risk_contributions(
        explain.score_features(features_df, model), model
    ).cache()
    for _, rows in contributions_df.toPandas().groupby("route"):
        assert rows.contribution.sum() == pytest.approx(
            rows.p_high.iloc[0] - rows.typical_p_high.iloc[0]
        )
    top_reasons = (
        explain.rank_top_reasons(contributions_df).where("feature_rank = 1").collect()
    )
    assert {row.route: row.feature for row in top_reasons} == dict.fromkeys(
        ["0.7", "0.8", "0.9"], "route_fragility"
    )
    assert all(row.reason.startswith("Higher route fragility") for row in top_reasons)


def test_published_forecast_matches_majority_labels_and_explains_high_risk(
    spark, month_dir, trained
):
    _, folder = trained
    forecast_df = forecasting.publish_route_forecast(
        spark, month_dir, training_dir=folder.path
    )
    assert forecast_df.dtypes == list(FORECAST_SCHEMA.items())
    sql = f"""{features_sql.build_feature_ctes()}
        SELECT route_id, type, time_window_label, provider_id, count(*), max(volume_spike_ratio),
               100 * avg(timeout_rate), 100 * avg(success_rate), list(failure_risk)
        FROM features WHERE type IS NOT NULL AND provider_id IS NOT NULL GROUP BY ALL"""
    groups = run_sql(month_dir, sql)[1]
    assert_same_rows(
        forecast_df.drop("failure_risk", "reason", "recommended_action"),
        [row[:-1] for row in groups],
    )

    forecast_by_key = {row[:4]: row for row in forecast_df.collect()}
    label_counts = {
        row[:4]: Counter(label for label in row[-1] if label in RISK_LEVELS)
        for row in groups
    }
    large_groups = {
        key: counts for key, counts in label_counts.items() if counts.total() >= 30
    }
    assert (
        np.mean(
            [
                counts[forecast_by_key[key].failure_risk] == max(counts.values())
                for key, counts in large_groups.items()
            ]
        )
        >= 0.75
    )
    assert all(
        (row.failure_risk == "Low") == (row.reason == "Normal conditions")
        for row in forecast_by_key.values()
    )

    ranks_by_key = defaultdict(list)
    explanations_df = forecasting.explain_predicted_risk(
        spark, month_dir, training_dir=folder.path
    )
    for row in explanations_df.orderBy("feature_rank").collect():
        assert row.typical_p_high < 0.2 and row.contribution > 0
        ranks_by_key[row[:4]].append(row.feature_rank)
    assert set(ranks_by_key) == {
        key for key, row in forecast_by_key.items() if row.failure_risk == "High"
    }
    assert all(ranks in ([1], [1, 2], [1, 2, 3]) for ranks in ranks_by_key.values())


def test_leakage_check_detects_labels_derived_from_stress_score(spark, month_dir):
    rows = {
        row.label_source: row
        for row in training.label_leakage_check(spark, month_dir).collect()
    }
    assert rows["hard_band"].accuracy >= 0.97
    assert 0.70 <= rows["observed"].accuracy <= 0.85
    assert {row.n_test for row in rows.values()} == {
        math.ceil(rows["observed"].n_rows / 5)
    }


def test_backtest_matches_baseline_accuracy_on_later_days(
    spark, month_dir, band_accuracy, folder
):
    days = training.backtest_later_days(spark, month_dir, folder.path).collect()
    sql = """SELECT step // 24, count(DISTINCT txn_id), count(DISTINCT txn_id) FILTER (failure_risk = 'High')
             FROM routed_payments
             WHERE step >= 576 AND route_id IS NOT NULL AND failure_risk IN ('High', 'Medium', 'Low') GROUP BY 1"""
    assert_same_rows([day[:3] for day in days], run_sql(month_dir, sql)[1])
    assert (
        np.average(
            [day.accuracy for day in days], weights=[day.n_scored for day in days]
        )
        >= band_accuracy - 0.03
    )
    assert_valid_predictions(folder.read_table("scored_payments").collect())


def test_next_window_forecast_beats_mean_baseline_without_lookahead(
    spark, month_dir, tmp_path
):
    payments = read_rows(month_dir, "routed_payments")
    history = [
        row
        for row in payments
        if row["route_id"]
        and row["step"] is not None
        and row["step"] < HISTORY_CUTOFF_STEP
    ]
    base_rate = np.mean(
        [
            row["failure_risk"] == "High"
            for row in history
            if row["failure_risk"] in RISK_LEVELS
        ]
    )
    forecast_df = forecasting.forecast_next_window(spark, month_dir)
    forecast_pdf = forecast_df.toPandas()
    model_mae, baseline_mae = (
        np.average(
            abs(forecast_pdf.actual_high_share - prediction),
            weights=forecast_pdf.n_labelled,
        )
        for prediction in (forecast_pdf.predicted_high_share, base_rate)
    )
    assert forecast_pdf.predicted_high_share.between(0, 1).all()
    assert model_mae <= 0.7 * baseline_mae

    outlier_values = {"failure_risk": "High", "timed_out": True, "amount": 1e9}
    future_outliers = [
        {**row, **outlier_values}
        for row in payments
        if (row["step"] or 0) >= 618 and row["failure_risk"] in RISK_LEVELS
    ]
    perturbed_dir = write_tables(
        tmp_path,
        routed_payments=future_outliers + payments,
        routes=read_rows(month_dir, "routes"),
    )
    before_df, after_df = (
        df.where("window_start <= 618").select(
            "route_id", "window_start", "predicted_high_share"
        )
        for df in (forecast_df, forecasting.forecast_next_window(spark, perturbed_dir))
    )
    assert_same_rows(after_df, before_df)


def test_forecasts_new_route_with_or_without_history(spark, tmp_path):
    new_route_payment = make_payment(2, step=600, route_id="new")
    for name, payments in {
        "with": [make_payment(1, failure_risk="High"), new_route_payment],
        "without": [new_route_payment],
    }.items():
        (row,) = forecasting.forecast_next_window(
            spark, write_tables(tmp_path / name, routed_payments=payments)
        ).collect()
        assert 0 <= row.predicted_high_share <= 1


def test_model_jobs_handle_dirty_data(spark, unruly_dir):
    for job in (training.random_forest_predictions, training.boosted_trees_predictions):
        assert_valid_predictions(job(spark, unruly_dir, SMALL_MODEL_SETTINGS).collect())
    assert_valid_importances(
        training.feature_importance(spark, unruly_dir, SMALL_MODEL_SETTINGS)
    )
    curve = training.boosting_loss_curve(
        spark, unruly_dir, SMALL_MODEL_SETTINGS
    ).collect()
    assert [row.round_no for row in curve] == [1, 2, 3, 4]
    assert curve[-1].train_log_loss < curve[0].train_log_loss


def test_model_jobs_handle_empty_tables(spark, empty_dir):
    assert {
        row.importance
        for row in training.feature_importance(spark, empty_dir).collect()
    } == {0}
    assert {
        row[1:] for row in training.boosting_loss_curve(spark, empty_dir).collect()
    } == {(None, None)}
    assert {
        row[1:] for row in training.label_leakage_check(spark, empty_dir).collect()
    } == {(0, 0, None)}
    comparison_rows = training.train_and_compare_models(spark, empty_dir).collect()
    assert [row[1:] for row in comparison_rows] == [
        (0, 0, 0, None, None, None, None, False)
    ] * 2
    for job in (
        training.backtest_later_days,
        forecasting.publish_route_forecast,
        forecasting.explain_predicted_risk,
    ):
        assert job(spark, empty_dir).collect() == []

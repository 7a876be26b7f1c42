"""Test models trained on historical payments and applied to payments after the history cutoff."""

from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from routerisk.config import HISTORY_CUTOFF_STEP, RISK_LEVELS, StressSettings
from routerisk.ml import timeouts
from routerisk.ml.training import TrainingArtifacts, TrainingSettings
from routerisk.operators.features import FEATURE_SOURCES, NetworkStatistics
from routerisk.plans import features_sql, forecasting, training, training_sql
from routerisk.sources.csv_files import read_forecast_csv
from routerisk.sources.folders import Folder
from routerisk.sources.tables import read_payments_and_routes
from tests.support import assert_same_rows, create_df, make_payment, read_rows, run_sql
from tests.test_models import assert_valid_predictions

SMALL_MODEL_SETTINGS = TrainingSettings(
    forest={"numTrees": 10, "maxDepth": 8}, boosting={"maxIter": 4, "maxDepth": 6}
)


@pytest.fixture(scope="module")
def scored(spark, month_dir, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("saved")))
    return (
        forecasting.score_with_saved_models(
            spark, month_dir, folder.path, settings=SMALL_MODEL_SETTINGS
        ),
        folder,
    )


def test_saved_models_score_new_payments_using_training_statistics(
    spark, month_dir, scored
):
    scores_df, folder = scored
    input_columns = [
        "txn_id",
        "volume_in_window",
        "provider_load_norm",
        "amount_channel_deviation",
    ]
    frozen_features = run_sql(
        month_dir,
        f"SELECT {', '.join(input_columns)} FROM ({features_sql.FROZEN_MODEL_INPUT})",
    )[1]
    assert_same_rows(scores_df.select(*input_columns), frozen_features * 2)
    model_selection_df = folder.read_table("training/model_comparison").select(
        "model_name", "selected"
    )
    assert_same_rows(
        scores_df.select("model_name", "selected").distinct(), model_selection_df
    )

    predictions = scores_df.collect()
    payments = read_rows(month_dir, "routed_payments")
    assert_valid_predictions(predictions)
    labels = {
        row["txn_id"]: row["failure_risk"]
        for row in payments
        if row["failure_risk"] in RISK_LEVELS
    }
    baseline_accuracy = {
        row[0]: row[-1]
        for row in run_sql(month_dir, training_sql.STRESS_BAND_BASELINE)[1]
    }["all"]
    is_correct = [
        row.predicted_risk == labels[row.txn_id]
        for row in predictions
        if row.txn_id in labels
    ]
    assert np.mean(is_correct) >= baseline_accuracy - 0.05

    sql = "SELECT count(route_id || type || provider_id) FROM routed_payments WHERE step >= 576"
    forecast_df = read_forecast_csv(spark, folder.path_of("forecast"))
    assert_same_rows(
        forecast_df.selectExpr("sum(transaction_count)"), run_sql(month_dir, sql)[1]
    )


def test_single_payment_without_label_or_outcome_matches_batch_scores(
    spark, month_dir, scored, tmp_path
):
    scores_df, folder = scored
    txn_id = scores_df.first().txn_id
    single_payment = pq.read_table(
        f"{month_dir}/routed_payments.parquet", filters=[("txn_id", "=", txn_id)]
    )
    pq.write_table(
        single_payment.select(FEATURE_SOURCES), tmp_path / "routed_payments.parquet"
    )
    rescored_df = forecasting.score_new_payments(
        spark, str(tmp_path), folder.path_of("training")
    )
    assert_same_rows(rescored_df, scores_df.filter(f"txn_id = {txn_id}"), tolerance=0)


def test_loading_artifacts_without_statistics_raises(scored, folder):
    with pytest.raises(FileNotFoundError, match="no finished training run"):
        TrainingArtifacts.load(folder)
    folder.report("training", **scored[1].read_json("training/training.json"))
    with pytest.raises(FileNotFoundError, match="statistics"):
        TrainingArtifacts.load(folder)


def test_saved_statistics_preserve_stress_settings(spark, tiny_dir, folder):
    payments_df, routes_df = read_payments_and_routes(spark, tiny_dir)
    NetworkStatistics.fit(
        payments_df, routes_df, StressSettings(0.1, 0.2, 0.3, 0.4, 4, 7, 0.3, 0.6)
    ).save(folder)
    columns = [
        "txn_id",
        "is_peak_hour",
        "hour_risk_weight",
        "stress_score",
        "rolling_failure_rate",
    ]
    ctes = features_sql.build_feature_ctes(
        weights=(0.1, 0.2, 0.3, 0.4), peak=(4, 7), quantiles=(0.3, 0.6)
    )
    expected = run_sql(tiny_dir, f"{ctes} SELECT {', '.join(columns)} FROM features")[1]
    assert_same_rows(
        NetworkStatistics.load(folder).apply(payments_df).select(*columns), expected
    )


def test_recent_timeout_rates_use_only_previously_received_outcomes(spark):
    def make_outcome(txn_id, step, timed_out, received_time, **overrides):
        return make_payment(
            txn_id,
            step=step,
            timed_out=timed_out,
            received_at=datetime(2025, 3, 1, *received_time),
            **overrides,
        )

    payments = [
        make_outcome(1, 6, True, (6, 30)),
        make_outcome(2, 7, True, (9, 59, 59, 999_999)),
        make_outcome(3, 9, True, (10,)),
        make_outcome(4, 9, False, (9, 30), provider_id=None),
        make_outcome(5, 9, None, (9, 30)),
        make_outcome(6, 8, False, (8, 30), route_id="B"),
        make_outcome(7, 8, False, (8, 30), route_id="B"),
        make_outcome(8, 10, True, (9,)),
        make_outcome(9, 10, True, (10, 30), provider_id=None),
    ]
    features_df = timeouts.with_recent_outcomes(
        create_df(spark, "routed_payments", payments)
    ).filter("step = 10")
    rates_df = features_df.select("txn_id", "route_recent_rate", "provider_recent_rate")
    assert_same_rows(rates_df, [(8, 1 / 2, 1 / 3), (9, 1 / 2, None)])


def test_timeout_probabilities_meet_auc_and_calibration_thresholds(
    spark, month_dir, folder
):
    predictions = training.predict_payment_timeouts(
        spark, month_dir, folder.path
    ).collect()
    payments = read_rows(month_dir, "routed_payments")
    holdout_ids = {
        row["txn_id"]
        for row in payments
        if row["route_id"] is not None and (row["step"] or 0) >= HISTORY_CUTOFF_STEP
    }
    assert Counter(row.txn_id for row in predictions) == dict.fromkeys(holdout_ids, 1)
    positive_scores, negative_scores = (
        np.array([row.p_timeout for row in predictions if row.timed_out is outcome])
        for outcome in (True, False)
    )
    metrics = folder.read_json("quality.json")
    assert metrics["roc_auc"] == pytest.approx(
        (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    )
    assert (
        metrics["roc_auc"] > 0.62
        and abs(metrics["predicted_share"] - metrics["actual_share"]) < 0.02
    )


def test_empty_input_produces_no_predictions(spark, empty_dir):
    assert forecasting.score_with_saved_models(spark, empty_dir).collect() == []
    assert training.predict_payment_timeouts(spark, empty_dir).collect() == []

"""Test that forecasts count every payment while scoring only one row per group of equivalent feature vectors."""

from routerisk.ml import explain
from routerisk.ml.classifiers import BoostedTrees, TrainingRows
from tests.support import assert_same_rows
from tests.test_models import create_examples_df


def test_forecast_with_deduplicated_scoring_matches_per_payment_scoring(
    spark, monkeypatch
):
    examples_df = create_examples_df(spark, 900, "id % 5 % 3", log_amount="id % 5")
    model = BoostedTrees.fit(
        TrainingRows.of(examples_df), {"maxIter": 2, "maxDepth": 3}
    )
    features_df = examples_df.selectExpr(
        "* EXCEPT (log_amount, route_fragility)",
        "log_amount + txn_id / 1e5 AS log_amount",
        "double(NULL) AS route_fragility",
        "string(txn_id % 2) AS route_id",
        "'DEBIT' AS type",
        "0 AS time_window",
        "'P' AS provider_id",
        "IF(txn_id % (2 + txn_id % 5) = 1, NULL, txn_id / 1000) AS timeout_rate",
    )
    expected_df = explain.aggregate_predictions(
        explain.score_features(features_df, model)
    )
    predict_inputs = []
    original_predict = BoostedTrees.predict
    monkeypatch.setattr(
        BoostedTrees,
        "predict",
        lambda self, df: predict_inputs.append(df) or original_predict(self, df),
    )
    assert_same_rows(explain.forecast_from_features(features_df, model), expected_df)
    assert sum(df.count() for df in predict_inputs) <= 5 * 2 * 2

from collections import defaultdict

import numpy as np
import pytest

from routerisk.config import RISK_CLASSES
from routerisk.operators import evaluation
from routerisk.plans.evaluation import approx_daily_roc_auc
from routerisk.plans.evaluation_sql import PREDICTION_CTES
from tests.support import assert_same_rows, create_df, run_sql

# Each row holds the actual risk class and the predicted probabilities of High, Low and Medium.
SCORES = [
    ("High", 0.8, 0.1, 0.1),
    ("High", 0.6, 0.1, 0.3),
    ("High", 0.3, 0.1, 0.6),
    ("Medium", 0.6, 0.1, 0.3),
    ("Medium", 0.2, 0.2, 0.6),
    ("Medium", 0.1, 0.2, 0.7),
    ("Low", 0.1, 0.3, 0.6),
    ("Low", 0.1, 0.7, 0.2),
    ("Low", 0.1, 0.8, 0.1),
    ("Low", 0.0, 0.8, 0.2),
]


def create_scores_df(spark, **scores_by_model):
    columns = ("model_name", "actual_risk", "p_high", "p_low", "p_medium")
    scores = [
        dict(zip(columns, (name, *row)))
        for name, rows in scores_by_model.items()
        for row in rows
    ]
    return create_df(spark, "model_scores", scores)


def test_metrics_match_hand_computed_values(spark):
    scores_df = create_scores_df(spark, m=SCORES)
    assert_same_rows(
        evaluation.model_comparison(scores_df),
        [("m", 10, 13 / 14, 0.7, 1 / 7, 1 / 3, True)],
    )
    auc_df = evaluation.roc_auc(scores_df).select("risk_class", "auc")
    assert_same_rows(auc_df, [("High", 13 / 14), ("Low", 1.0), ("Medium", 5 / 6)])
    assert_same_rows(
        evaluation.classification_report(scores_df)
        .filter("support < 10")
        .drop("model_name", "accuracy"),
        [
            ("High", 2 / 3, 2 / 3, 2 / 3, 3),
            ("Low", 1.0, 0.75, 6 / 7, 4),
            ("Medium", 0.5, 2 / 3, 4 / 7, 3),
        ],
    )


def test_model_selection_breaks_auc_ties_by_false_positive_rate(spark):
    conservative_scores = [
        (actual, high / 10, low, medium) for actual, high, low, medium in SCORES
    ]
    constant_scores = [(actual, 0.0, 1.0, 0.0) for actual, *_ in SCORES]
    scores_df = create_scores_df(
        spark,
        a_blind=constant_scores,
        b_eager=SCORES,
        c_cautious=conservative_scores,
        d_cautious=conservative_scores,
    )
    assert [
        row.model_name
        for row in evaluation.model_comparison(scores_df).collect()
        if row.selected
    ] == ["c_cautious"]


def brute_force_weighted_auc(rows, margin):
    actual = np.array([row[0] for row in rows])
    probabilities = np.array([row[1:] for row in rows])
    total = 0
    for index, risk_class in enumerate(RISK_CLASSES):
        diffs = np.subtract.outer(
            probabilities[actual == risk_class, index],
            probabilities[actual != risk_class, index],
        )
        total += (diffs > margin).mean() * len(diffs) if diffs.size else 0
    return total / len(rows)


@pytest.mark.parametrize("data", ["month_dir", "unruly_dir", "empty_dir"])
def test_approx_daily_auc_error_is_limited_to_near_ties(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""{PREDICTION_CTES}
        SELECT model_name, step, actual_risk, p_high, p_low, p_medium FROM audited WHERE step IS NOT NULL"""
    daily_scores = defaultdict(list)
    for model, step, *score in run_sql(data_dir, sql)[1]:
        daily_scores[model, step // 24].append(score)
    result = approx_daily_roc_auc(spark, data_dir).collect()
    assert {row[:2]: row.n for row in result} == {
        key: len(rows) for key, rows in daily_scores.items()
    }
    for row in result:
        rows = daily_scores[row[:2]]
        if len({actual for actual, *_ in rows}) == 1:
            assert row.roc_auc is None
        else:
            lower_bound, upper_bound = (
                brute_force_weighted_auc(rows, margin) for margin in (0.001, -0.001)
            )
            assert lower_bound - 1e-12 <= row.roc_auc <= upper_bound + 1e-12

import numpy as np
import pytest

from routerisk import config
from routerisk.operators.features import feature_checks, feature_table
from routerisk.operators.routing import DEFAULT_NETWORK
from routerisk.plans import features
from tests.support import (
    assert_same_rows,
    create_df,
    make_payment,
    read_rows,
    write_tables,
)

# Expected values are hand-computed. Payments 4 to 7 span three days but share a cell whose stress equals the High
# threshold; route A has gaps between windows; 8 and 9 share a cell but not an hour weight; 10 is the only DEBIT payment.
PAYMENTS = [
    (1, 2, "PAYMENT", 9, "A", 1),
    (2, 9, "PAYMENT", 99, "A", 1),
    (3, 34, "TRANSFER", 9999, "A", 2),
    (4, 18, "TRANSFER", 99999, "A", 1),
    (5, 19, "TRANSFER", 999999, "A", 1),
    (6, 44, "CASH_OUT", 9999, "A", 2),
    (7, 68, "CASH_OUT", 99999, "A", 2),
    (8, 21, "PAYMENT", 999, "A", 1),
    (9, 22, "CASH_OUT", 999, "A", 1),
    (10, 24, "DEBIT", 0, "E", 3),
    (11, 18, "CASH_IN", 99, "D", 2),
    (12, 20, "CASH_IN", 9999, "D", 3),
]
COLUMNS = (
    "txn_id",
    "volume_in_window",
    "vol_norm",
    "amt_norm",
    "stress_score",
    "volume_spike_ratio",
    "amount_channel_deviation",
    "rolling_failure_rate",
    "provider_load",
)
EXPECTED = [
    (1, 1, 0.0, 0.2, 0.163333, 4 / 9, -1.0, 0.0, 1),
    (2, 2, 1 / 3, 0.6, 0.446667, 8 / 9, 0.0, 0.0, 1),
    (3, 2, 1 / 3, 0.6, 0.446667, 8 / 9, -1.0, 0.0, 1),
    (4, 4, 1.0, 1.0, 0.82, 16 / 9, 0.0, 1 / 3, 2),
    (5, 4, 1.0, 1.0, 0.82, 16 / 9, 1.0, 1 / 3, 2),
    (6, 4, 1.0, 1.0, 0.82, 16 / 9, 0.0, 1 / 3, 3),
    (7, 4, 1.0, 1.0, 0.82, 16 / 9, 1.0, 1 / 3, 3),
    (8, 2, 1 / 3, 0.6, 0.486667, 8 / 9, 1.0, 1 / 3, 2),
    (9, 2, 1 / 3, 0.6, 0.38, 8 / 9, -1.0, 1 / 3, 2),
    (10, 1, 0.0, 0.0, 0.253333, 1.0, None, 0.0, 1),
    (11, 2, 1 / 3, 0.6, 0.566667, 1.0, -0.707107, 0.0, 3),
    (12, 2, 1 / 3, 0.6, 0.566667, 1.0, 0.707107, 0.0, 1),
]


def test_features_match_hand_computed_values(spark):
    rows = [
        make_payment(
            txn_id,
            step=step,
            type=channel,
            amount=amount,
            route_id=f"Route_{route}",
            provider_id=f"Provider_{provider}",
        )
        for txn_id, step, channel, amount, route, provider in PAYMENTS
    ]
    features_df = feature_table(
        create_df(spark, "routed_payments", rows), DEFAULT_NETWORK.routes(spark)
    )
    assert_same_rows(features_df.select(*COLUMNS), EXPECTED, tolerance=1e-6)


def test_deviations_are_numerically_stable_when_amounts_differ_by_cents(spark):
    amounts = [1e5 + cents / 100 for cents in (0, 1, 1, 2, 7, 9)]
    rows = [
        make_payment(txn_id, step=txn_id % 4, amount=amount)
        for txn_id, amount in enumerate(amounts)
    ]
    features_df = feature_table(
        create_df(spark, "routed_payments", rows), DEFAULT_NETWORK.routes(spark)
    )
    log_amounts = np.log1p(amounts)
    expected = enumerate(
        ((log_amounts - log_amounts.mean()) / log_amounts.std(ddof=1)).tolist()
    )
    assert_same_rows(
        features_df.select("txn_id", "amount_channel_deviation"),
        expected,
        tolerance=1e-6,
    )


def test_single_cell_network_has_null_stress_and_correlations(spark):
    rows = [make_payment(txn_id, route_id="Route_A") for txn_id in range(3)]
    features_df = feature_table(
        create_df(spark, "routed_payments", rows), DEFAULT_NETWORK.routes(spark)
    )
    assert set(
        features_df.select("vol_norm", "stress_score", "volume_spike_ratio").collect()
    ) == {(None, None, 1.0)}
    assert {row.correlation for row in feature_checks(features_df).collect()} == {None}


def test_feature_report_includes_shape_and_checks(spark, unruly_dir, folder):
    features_df = features.build_feature_table(spark, unruly_dir, folder.path)
    report = folder.read_json("features.json")
    assert (report["n_rows"], report["n_columns"]) == (
        features_df.count(),
        len(features_df.columns),
    )
    assert report["n_rows"] + report["n_left_out"] == len(
        read_rows(unruly_dir, "routed_payments")
    )
    checks = [(feature, *check.values()) for feature, check in report["checks"].items()]
    assert_same_rows(checks, features.feature_checks(spark, unruly_dir))


@pytest.mark.parametrize("broadcast", [True, False])
@pytest.mark.parametrize(
    ("rows", "kept_ids"),
    [
        ([], []),
        ([make_payment(1, step=None), make_payment(2, route_id=None)], []),
        (
            [make_payment(1), make_payment(2, step=None)] * 2
            + [make_payment(3, type=None, amount=None, provider_id=None)],
            [1, 1, 3],
        ),
    ],
)
def test_report_counts_every_row_as_retained_or_dropped(
    spark, request, tmp_path, folder, rows, kept_ids, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    data_dir = write_tables(
        tmp_path / "data",
        routed_payments=rows,
        routes=[{"route_id": "A", "fragility": 0.5}],
    )
    features_df = features.build_feature_table(spark, data_dir, folder.path)
    report = folder.read_json("features.json")
    assert sorted(row.txn_id for row in features_df.collect()) == kept_ids
    assert (report["n_rows"], report["n_left_out"]) == (
        len(kept_ids),
        len(rows) - len(kept_ids),
    )


def test_model_features_are_independent_of_outcomes_and_row_order(
    spark, tiny_dir, tmp_path
):
    label_mapping = {"High": "Low", "Low": "Medium", "Medium": "High"}
    modified_rows = [
        {
            **row,
            "timed_out": not row["timed_out"],
            "failure_risk": label_mapping.get(row["failure_risk"]),
        }
        for row in reversed(read_rows(tiny_dir, "routed_payments"))
    ]
    modified_dir = write_tables(
        tmp_path, routed_payments=modified_rows, routes=read_rows(tiny_dir, "routes")
    )
    original_df, modified_df = (
        features.model_input(spark, data_dir).drop("label")
        for data_dir in (tiny_dir, modified_dir)
    )
    assert_same_rows(modified_df, original_df, tolerance=0)


def test_frozen_features_are_independent_of_other_new_payments(
    spark, tiny_dir, tmp_path
):
    payments = read_rows(tiny_dir, "routed_payments")
    spike_payments = [
        make_payment(
            -n,
            step=config.HISTORY_CUTOFF_STEP,
            amount=1e9,
            route_id=payments[0]["route_id"],
        )
        for n in range(500)
    ]
    spike_dir = write_tables(
        tmp_path,
        routed_payments=payments + spike_payments,
        routes=read_rows(tiny_dir, "routes"),
    )
    actual_df = features.frozen_model_input(spark, spike_dir).filter("txn_id > 0")
    assert_same_rows(
        actual_df, features.frozen_model_input(spark, tiny_dir), tolerance=0
    )

"""Boundary tests for the monitoring and forecasting rules, with hand-computed expected results."""

import itertools

import pytest

from routerisk.plans import forecasting, monitoring
from tests.support import assert_same_rows, make_payment, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_payment_log(*groups: tuple[int, dict]) -> list[dict]:
    """Build payments with sequential IDs from (row count, column overrides) pairs."""
    txn_ids = itertools.count()
    return [
        make_payment(next(txn_ids), **overrides)
        for n_rows, overrides in groups
        for _ in range(n_rows)
    ]


def make_forecast_row(row_no, issued_step, failure_risk):
    key = {
        "route": "A",
        "channel": "PAYMENT",
        "time_window_label": "09-11",
        "provider": "P1",
    }
    return {
        "row_no": row_no,
        "issued_step": issued_step,
        "failure_risk": failure_risk,
        **key,
    }


def test_spike_requires_more_than_double_the_trailing_week_baseline(run):
    volumes = {
        "double": {0: 2, 24: 4},
        "more": {0: 2, 26: 5},
        "week": {0: 1, 168: 3},
        "older": {0: 1, 192: 9},
    }
    payments = make_payment_log(
        *(
            (n, {"route_id": route, "step": step})
            for route in volumes
            for step, n in volumes[route].items()
        )
    )
    spikes_df = run(monitoring.dated_volume_spikes, routed_payments=payments)
    assert_same_rows(
        spikes_df, [("more", 24, 5, 1, 2.0, 2.5), ("week", 168, 3, 1, 1.0, 3.0)]
    )


def test_risk_episode_spans_midnight_and_ends_at_tied_or_unlabelled_window(run):
    labels = {
        18: ["High"],
        21: ["High", None],
        24: ["High", "High", "Low"],
        27: ["High", "Low"],
    }
    labels |= {30: ["High"], 33: ["High"], 36: ["high"], 39: ["High"]}
    payments = make_payment_log(
        *(
            (1, {"step": step, "failure_risk": label})
            for step in labels
            for label in labels[step]
        )
    )
    assert_same_rows(
        run(monitoring.sustained_risk_episodes, routed_payments=payments),
        [("A", 18, 26, 3, 6, 4)],
    )


def test_rising_timeouts_requires_more_timeouts_and_lower_success_rate_in_consecutive_windows(
    run,
):
    outcomes = {18: (1, 1), 21: (2, 2), 24: (3, 1), 27: (3, 0), 33: (9, 0)}
    groups = (
        zip(counts, (True, False), (step, step)) for step, counts in outcomes.items()
    )
    payments = make_payment_log(
        *(
            (n, {"step": step, "timed_out": timed_out})
            for group in groups
            for n, timed_out, step in group
        )
    )
    assert_same_rows(
        run(monitoring.rising_timeouts, routed_payments=payments),
        [("A", 24, 3, 2, 0.25, 0.5)],
    )


def test_anomaly_ranking_deduplicates_preserves_sign_and_breaks_ties_by_id(run):
    payments = make_payment_log(
        (20, {"amount": 100.0}), (1, {"amount": 0.0}), (1, {"amount": 1000.0})
    )
    ranked = (
        run(monitoring.top_amount_anomalies, routed_payments=[*payments, payments[20]])
        .orderBy("anomaly_rank")
        .collect()
    )
    assert [row.txn_id for row in ranked] == [20, 21, *range(8)]
    assert ranked[0].amount_channel_deviation < 0 < ranked[1].amount_channel_deviation


def test_forecast_takes_effect_only_after_issued_step(run):
    forecasts = [
        make_forecast_row(1, 10, "Low"),
        make_forecast_row(2, 10, "High"),
        make_forecast_row(3, 33, "Unrated"),
        make_forecast_row(4, 34, "Medium"),
    ]
    payments = make_payment_log(
        (1, {"step": 10}),
        (2, {"step": 11, "timed_out": True}),
        (4, {"step": 34}),
        (8, {"step": 35}),
    )
    outcomes_df = run(
        forecasting.forecast_vs_outcomes,
        routed_payments=payments,
        forecast_rows=forecasts,
    )
    expected = [
        ("A", "None", 1, 0, 0, 1, 0),
        ("A", "High", 6, 0, 0, 6, 2),
        ("A", "Medium", 8, 0, 0, 8, 0),
    ]
    assert_same_rows(outcomes_df, expected)


def test_risk_changes_are_ordered_by_issued_step_and_skip_unrated_rows(run):
    forecasts = [
        make_forecast_row(9, 1, "Medium"),
        make_forecast_row(2, 2, "high"),
        make_forecast_row(3, 3, "Medium"),
        make_forecast_row(4, 5, "High"),
    ]
    changes_df = run(
        forecasting.forecast_risk_changes,
        forecast_rows=[*forecasts, make_forecast_row(5, 5, "Low")],
    )
    assert_same_rows(
        changes_df.select("row_no", "previous_risk", "direction"),
        [(4, "Medium", "up"), (5, "High", "down")],
    )


def test_ties_resolve_to_low_for_payments_and_medium_for_groups(run):
    tied_scores = {"p_low": 0.4, "p_medium": 0.4}
    medium_scores = {"p_low": 0.1, "p_medium": 0.7}
    payments = make_payment_log(
        (1, {**tied_scores, "timed_out": True}),
        (1, {**medium_scores, "timed_out": None}),
        (1, {**medium_scores, "provider_id": None}),
        (1, {**tied_scores, "step": 0, "timed_out": None}),
    )
    forecast_df = run(
        forecasting.route_forecast,
        model_scores=[{**row, "model_name": "m", "p_high": 0.2} for row in payments],
    )
    assert_same_rows(
        forecast_df.drop("model_name", "route", "channel", "provider"),
        [("09-11", "Medium", 2, 1.5, 100.0, 0.0), ("00-02", "Low", 1, 0.5, None, None)],
    )


def test_spare_capacity_is_shared_among_overloaded_links_of_a_route(run):
    shares = {"P1": 0.25, "P2": 0.25, "idle": 0.125}
    capacities = [
        {"route_id": "A", "provider_id": provider, "capacity_share": share}
        for provider, share in shares.items()
    ]
    payments = make_payment_log(
        (7, {}),
        (5, {"provider_id": "P2"}),
        (3, {"provider_id": "unlisted"}),
        (1, {"provider_id": None}),
    )
    links_df = run(
        monitoring.link_utilisation, routed_payments=payments, link_capacity=capacities
    )
    expected = [
        ("P1", 1.75, 3.0, 1.5),
        ("P2", 1.25, 1.0, 0.5),
        ("idle", 0.0, 0.0, 0.0),
        ("unlisted", None, 0.0, 0.0),
    ]
    assert_same_rows(
        links_df.select("provider_id", "utilisation", "excess", "movable"), expected
    )

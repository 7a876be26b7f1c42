import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from routerisk import config
from routerisk.plans import enrichment, features_sql
from routerisk.sources.schemas import ENRICHED_SCHEMA
from tests.support import (
    assert_matches_distribution,
    assert_same_rows,
    make_payment,
    read_rows,
    run_sql,
    write_tables,
)


def normalize_weights(weights):
    valid_weights = {
        name: weight
        for name, weight in weights.items()
        if weight is not None and 0 < weight < math.inf
    }
    return {
        name: weight / sum(valid_weights.values())
        for name, weight in valid_weights.items()
    } or {None: 1}


def filter_unique_txn_ids(rows):
    txn_id_counts = Counter(row.txn_id for row in rows)
    return [row for row in rows if txn_id_counts[row.txn_id] == 1]


def assert_routing_matches_weights(rows, route_weights, provider_weights):
    for channel in {row.type for row in rows}:
        probabilities = {
            (route, provider): route_share * provider_share
            for route, route_share in normalize_weights(
                route_weights.get(channel, {})
            ).items()
            for provider, provider_share in normalize_weights(
                provider_weights.get(route, {})
            ).items()
        }
        assert_matches_distribution(
            Counter(
                (row.route_id, row.provider_id) for row in rows if row.type == channel
            ),
            probabilities,
        )


def assert_labelled_by_band(band_label_pairs):
    for band in {band for band, _ in band_label_pairs}:
        label_counts = Counter(
            label for row_band, label in band_label_pairs if row_band == band
        )
        assert_matches_distribution(
            label_counts, normalize_weights(config.LABEL_PERCENTAGES.get(band, {}))
        )


def test_default_routing_matches_configured_percentages_and_reports_unknown_channels(
    spark, month_dir, folder
):
    rows = enrichment.assign_routes_and_providers(
        spark, month_dir, folder.path
    ).collect()
    payments = read_rows(month_dir, "payments")
    assert Counter(row[:2] for row in rows) == Counter(
        (row["txn_id"], row["type"]) for row in payments
    )
    assert_routing_matches_weights(
        filter_unique_txn_ids(rows),
        config.ROUTE_PERCENTAGES,
        config.PROVIDER_PERCENTAGES,
    )
    unknown_channel_counts = Counter(
        row["type"] for row in payments if row["type"] not in config.CHANNELS
    )
    assert_same_rows(
        folder.read_table("unassigned"),
        [("type", *item) for item in unknown_channel_counts.items()],
    )


@pytest.mark.parametrize("data", ["month_dir", "unruly_dir"])
def test_routing_by_share_tables_matches_valid_weights(
    spark, request, tmp_path, folder, data
):
    share_tables = {
        name: read_rows(request.getfixturevalue(data), name)
        for name in ("route_shares", "provider_shares")
    }
    channels = [*config.CHANNELS, None]
    payments = [
        make_payment(n, type=channels[n % len(channels)]) for n in range(30_000)
    ]
    data_dir = write_tables(tmp_path, payments=payments, **share_tables)
    rows = enrichment.split_traffic_by_shares(spark, data_dir, folder.path).collect()
    weights = {name: defaultdict(dict) for name in share_tables}
    for name, shares in share_tables.items():
        for source, target, weight in (share.values() for share in shares):
            weights[name][source][target] = weight
    assert sorted(row.txn_id for row in rows) == list(range(len(payments)))
    assert_routing_matches_weights(
        rows, weights["route_shares"], weights["provider_shares"]
    )
    n_unassigned = sum(
        row.n_payments for row in folder.read_table("unassigned").collect()
    )
    assert n_unassigned == sum(row.provider_id is None for row in rows)


def test_reports_routing_gaps_even_if_no_payments_are_affected(spark, tmp_path, folder):
    route_shares = [
        {"type": "DEBIT", "route_id": "A", "weight": 1.0},
        {"type": "CASH_IN", "route_id": "B"},
    ]
    provider_shares = [
        {"route_id": route, "provider_id": "P", "weight": float(route == "A")}
        for route in "AC"
    ]
    data_dir = write_tables(
        tmp_path, route_shares=route_shares, provider_shares=provider_shares
    )
    enrichment.split_traffic_by_shares(spark, data_dir, folder.path)
    assert_same_rows(
        folder.read_table("dead_ends"),
        [("type", "CASH_IN"), ("route", "B"), ("route", "C")],
    )


def test_routing_by_share_tables_is_unchanged_without_broadcast(
    spark, request, unruly_dir
):
    expected = enrichment.split_traffic_by_shares(spark, unruly_dir).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(enrichment.split_traffic_by_shares(spark, unruly_dir), expected)


def test_timeout_rates_are_scaled_stress_plus_gaussian_noise(spark, month_dir):
    rows = enrichment.draw_timeout_rates(spark, month_dir).collect()
    assert {row[2:] for row in rows if row.stress_score is None} == {(None, None)}
    scored_rows = [
        row for row in filter_unique_txn_ids(rows) if row.stress_score is not None
    ]
    assert all(
        0 <= row.timeout_rate <= 1 and row.success_rate == 1 - row.timeout_rate
        for row in scored_rows
    )
    noise = np.array(
        [
            row.timeout_rate - row.stress_score / 4
            for row in scored_rows
            if row.stress_score >= 0.4
        ]
    )
    error_scale = 1 / math.sqrt(len(noise))
    assert abs(noise.mean()) < 0.1 * error_scale
    assert abs(noise.std() - 0.02) < 0.1 * error_scale
    assert abs((abs(noise) < 0.02).mean() - 0.683) < 2.5 * error_scale


def test_labels_are_sampled_by_stress_band_and_reported(spark, month_dir, folder):
    rows = enrichment.draw_risk_labels(spark, month_dir, folder.path).collect()
    _, expected = run_sql(
        month_dir,
        f"{features_sql.build_feature_ctes()} SELECT txn_id, stress_score, band FROM banded",
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert_labelled_by_band([row[2:] for row in filter_unique_txn_ids(rows)])
    report = folder.read_json("labels.json")
    assert report["n_high"] == sum(row.drawn_risk == "High" for row in rows)
    [(_, q50, q85, *_)] = run_sql(month_dir, features_sql.STRESS_THRESHOLDS)[1]
    assert (report["q50"], report["q85"]) == pytest.approx((q50, q85))


def test_enriched_payments_are_scored_on_assigned_routes(
    spark, month_dir, tmp_path, folder
):
    enriched_df = enrichment.enrich_payments(spark, month_dir, folder.path)
    rows = enriched_df.collect()
    assert enriched_df.dtypes == list(ENRICHED_SCHEMA.items())
    assert len(rows) + folder.read_table("quarantine").count() == len(
        read_rows(month_dir, "payments")
    )
    assert folder.read_json("enriched.json")["n_rows"] == len(rows)
    assert_routing_matches_weights(
        filter_unique_txn_ids(rows),
        config.ROUTE_PERCENTAGES,
        config.PROVIDER_PERCENTAGES,
    )

    routes = [
        {"route_id": route, "fragility": value}
        for route, value in config.ROUTE_FRAGILITY.items()
    ]
    routed_dir = write_tables(
        tmp_path / "log", routed_payments=[row.asDict() for row in rows], routes=routes
    )
    compared_columns = [name for name in ENRICHED_SCHEMA if not name.endswith("_rate")]
    _, expected = run_sql(
        routed_dir,
        f"{features_sql.build_feature_ctes()} SELECT {', '.join(compared_columns)}, band FROM banded",
    )
    assert_same_rows(
        enriched_df.select(*compared_columns), [row[:-1] for row in expected]
    )
    assert_labelled_by_band([(row[-1], row[-2]) for row in expected])


def test_enrichment_depends_on_seed_but_not_row_order(spark, unruly_dir, tmp_path):
    baseline_rows = enrichment.enrich_payments(spark, unruly_dir).collect()
    reversed_dir = write_tables(
        tmp_path, payments=read_rows(unruly_dir, "payments")[::-1]
    )
    assert_same_rows(
        enrichment.enrich_payments(spark, reversed_dir), baseline_rows, tolerance=0
    )
    reseeded_rows = enrichment.enrich_payments(spark, unruly_dir, seed=1).collect()
    assert {(row.txn_id, row.route_id) for row in reseeded_rows} != {
        (row.txn_id, row.route_id) for row in baseline_rows
    }


@pytest.mark.parametrize(
    "job",
    [
        enrichment.enrich_payments,
        enrichment.assign_routes_and_providers,
        enrichment.split_traffic_by_shares,
        enrichment.draw_timeout_rates,
        enrichment.draw_risk_labels,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

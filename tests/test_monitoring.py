import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from routerisk.operators import monitoring as operators
from routerisk.plans import features_sql, monitoring, monitoring_sql
from routerisk.sources.stored import PartitionedTable
from tests.support import (
    assert_matches_sql,
    make_payment,
    read_rows,
    run_sql,
    write_tables,
)


def list_files_by_day(folder) -> dict[int, set[str]]:
    partition_dirs = Path(folder.path, "daily_stress").glob("day_no=*")
    return {
        int(path.name.split("=")[1]): {file.name for file in path.glob("*.parquet")}
        for path in partition_dirs
    }


def test_backfill_resumes_after_interruption_and_reprocesses_individual_days(
    spark, unruly_dir, tmp_path, folder, monkeypatch
):
    original_replace = PartitionedTable.replace

    def interrupt_after_first_pass(table, df):
        original_replace(table, df)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartitionedTable, "replace", interrupt_after_first_pass)
        monitoring.backfill_daily_stress(
            spark, unruly_dir, folder.path, days_per_pass=3
        )
    first_pass_files = list_files_by_day(folder)
    assert sorted(first_pass_files) == [-2, -1, 0]

    resumed_df = monitoring.backfill_daily_stress(spark, unruly_dir, folder.path)
    assert_matches_sql(resumed_df, unruly_dir, monitoring_sql.DAILY_STRESS)
    completed_files = list_files_by_day(folder)
    assert first_pass_files.items() <= completed_files.items()

    # Drop half of day 1's hours (detected automatically by the job) and all of day 2. Day 0 is unchanged.
    payments = [
        row
        for row in read_rows(unruly_dir, "routed_payments")
        if row["step"] not in range(36, 72)
    ]
    restated_dir = write_tables(
        tmp_path / "restated",
        routed_payments=payments,
        routes=read_rows(unruly_dir, "routes"),
    )
    reprocessed_df = monitoring.backfill_daily_stress(
        spark, restated_dir, folder.path, redo_days=[0, 2]
    )
    assert_matches_sql(reprocessed_df, restated_dir, monitoring_sql.DAILY_STRESS)
    assert {
        day
        for day, files in list_files_by_day(folder).items()
        if files != completed_files[day]
    } == {0, 1, 2}


def test_backfill_reprocesses_restated_day_with_unchanged_row_count(
    spark, tiny_dir, tmp_path, folder
):
    monitoring.backfill_daily_stress(spark, tiny_dir, folder.path)
    completed_files = list_files_by_day(folder)
    payments = read_rows(tiny_dir, "routed_payments")
    payments = [
        {**row, "amount": float(row["step"])} if row["step"] in range(72, 96) else row
        for row in payments
    ]
    restated_dir = write_tables(
        tmp_path, routed_payments=payments[::-1], routes=read_rows(tiny_dir, "routes")
    )
    reprocessed_df = monitoring.backfill_daily_stress(spark, restated_dir, folder.path)
    assert_matches_sql(reprocessed_df, restated_dir, monitoring_sql.DAILY_STRESS)
    assert {
        day
        for day, files in list_files_by_day(folder).items()
        if files != completed_files[day]
    } == {3}


def test_sender_estimates_approximate_daily_and_weekly_distinct_counts(spark):
    payments_df = spark.range(150_000).selectExpr(
        "IF(id < 3, 'rare', 'busy') AS provider_id",
        "element_at(array(-5L, 3L, 30L, 150L, 170L, 400L), int(id % 6) + 1) AS step",
        "IF(id < 3, '', string(pmod(xxhash64(id), 60000))) AS name_orig",
        "id % 11 < 10 AS timed_out",
    )
    senders = defaultdict(list)
    for provider, step, sender, _ in payments_df.filter("timed_out").collect():
        senders[provider, step // 24].append(sender)
    rows = operators.approx_affected_senders(payments_df).collect()
    assert {row[:2]: row.n_timeouts for row in rows} == {
        key: len(names) for key, names in senders.items()
    }
    for row in rows:
        for estimate, window_days in ((row.senders_day, 1), (row.senders_week, 7)):
            exact_count = len(
                {
                    name
                    for offset in range(window_days)
                    for name in senders[row.provider_id, row.day_no - offset]
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.03)


@pytest.mark.parametrize("data", ["month_dir", "unruly_dir"])
def test_traffic_shifts_reduce_source_stress_and_keep_targets_below_limit(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    shifts = monitoring.recommend_traffic_shift(spark, data_dir).collect()
    sql = f"""{features_sql.build_feature_ctes()}
        SELECT route_id, time_window_label, type, max(route_fragility),
               count(*), count(log_amount), coalesce(sum(log_amount), 0), sum(hour_risk_weight)
        FROM scored GROUP BY ALL"""
    channel_totals = {}
    cell_totals = defaultdict(Counter)
    fragility = {}
    for route, window, channel, fragility[route], *measures in run_sql(data_dir, sql)[
        1
    ]:
        channel_totals[route, window, channel] = dict(
            zip(("n", "amounts", "logs", "weights"), measures)
        )
        cell_totals[route, window].update(channel_totals[route, window, channel])
    volumes = [cell["n"] for cell in cell_totals.values()]
    amounts = [
        cell["logs"] / cell["amounts"]
        for cell in cell_totals.values()
        if cell["amounts"]
    ]

    def compute_expected_stress(route, window):
        cell = cell_totals[route, window]
        volume_norm = (cell["n"] - min(volumes)) / (max(volumes) - min(volumes))
        amount_norm = (cell["logs"] / cell["amounts"] - min(amounts)) / (
            max(amounts) - min(amounts)
        )
        hour_norm = cell["weights"] / cell["n"] / 1.5
        return pytest.approx(
            0.35 * volume_norm
            + 0.25 * amount_norm
            + 0.2 * hour_norm
            + 0.2 * fragility[route]
        )

    route_shares = read_rows(data_dir, "route_shares")
    eligible_routes = {
        (row["type"], row["route_id"])
        for row in route_shares
        if 0 < (row["weight"] or 0) < math.inf
    }
    assert shifts
    for shift in shifts:
        assert (shift.channel, shift.to_route) in eligible_routes
        assert shift.from_stress_before == compute_expected_stress(
            shift.from_route, shift.time_window_label
        )
    shifted_shares = Counter()
    for shift in shifts:
        source_key = (shift.from_route, shift.time_window_label, shift.channel)
        share = shift.payments_moved / channel_totals[source_key]["n"]
        shifted_shares[source_key] += share
        cell_totals[source_key[:2]].subtract(
            {name: share * value for name, value in channel_totals[source_key].items()}
        )
        cell_totals[shift.to_route, source_key[1]].update(
            {name: share * value for name, value in channel_totals[source_key].items()}
        )
    assert max(shifted_shares.values()) <= 0.5 + 1e-9
    for shift in shifts:
        assert shift.from_stress_after == compute_expected_stress(
            shift.from_route, shift.time_window_label
        )
        assert shift.to_stress_after == compute_expected_stress(
            shift.to_route, shift.time_window_label
        )
        assert (
            shift.to_stress_after
            < shift.stress_limit
            <= shift.from_stress_before + 1e-9
        )
        assert shift.from_stress_after < shift.from_stress_before


def test_no_shift_is_recommended_without_eligible_target_route(
    spark, tmp_path, empty_dir
):
    payments = [
        make_payment(n, route_id="AB"[n == 0], amount=10.0 * n) for n in range(20)
    ]
    routes = [{"route_id": route, "fragility": 0.2} for route in "AB"]
    for data_dir in (
        write_tables(tmp_path, routed_payments=payments, routes=routes),
        empty_dir,
    ):
        assert monitoring.recommend_traffic_shift(spark, data_dir).collect() == []

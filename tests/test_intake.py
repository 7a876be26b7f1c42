import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from routerisk.operators import profile, trimming
from routerisk.plans import intake
from tests.support import assert_same_rows, create_df, make_payment, read_rows


def create_payments_df(spark, amounts):
    return create_df(
        spark,
        "payments",
        [
            make_payment(txn_id, amount=float(amount))
            for txn_id, amount in enumerate(amounts)
        ],
    )


def test_ingest_writes_valid_rows_and_quarantines_invalid_rows(
    spark, unruly_dir, folder
):
    intake.ingest_payment_files(spark, unruly_dir, folder.path)
    valid_rows_by_id = {
        row.txn_id: row for row in folder.read_table("payments").collect()
    }
    assert set(valid_rows_by_id) == {1, 2, 7, 8, 2**63 - 1}
    assert valid_rows_by_id[2][-3:] == (None, '"', " padded ")
    assert valid_rows_by_id[8][-5:] == (30, "CASH_OUT", 10.0, "C2", "M2")
    raw_lines_by_id = {
        line["line_id"]: line["line_text"]
        for line in read_rows(unruly_dir, "payment_lines")
    }
    rejected_rows = folder.read_table("quarantine").collect()
    assert all(row.line_text == raw_lines_by_id[row.line_id] for row in rejected_rows)
    assert Counter(row.status for row in rejected_rows) == {
        "bad_number": 15,
        "bad_shape": 9,
        "bad_type": 2,
    }


def test_profile_writes_one_table_per_chart(spark, tiny_dir, folder):
    intake.profile_payments(spark, tiny_dir, folder.path)
    assert folder.names() == [
        "amount_box_stats",
        "amount_histogram",
        "hourly_volume",
        "type_counts",
    ]
    assert_same_rows(
        folder.read_table("amount_box_stats"), intake.amount_box_stats(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    ("values", "bins"),
    [([0, 1, 2, 5, 7.5, 10], 4), ([3, 3], 4), ([n / 10 for n in range(-30, 51)], 80)],
)
def test_histogram_matches_numpy_on_bin_edges(spark, values, bins):
    rows = (
        profile.amount_histogram(create_payments_df(spark, values), bins)
        .filter("amount_scale = 'raw'")
        .orderBy("bin")
        .collect()
    )
    counts, edges = np.histogram(values, bins)
    assert [row.n for row in rows] == counts.tolist()
    assert [row.bin_lo for row in rows] + [rows[-1].bin_hi] == edges.tolist()


def test_histogram_has_no_log_scale_without_amounts_above_minus_one(spark):
    assert {
        row.amount_scale
        for row in profile.amount_histogram(
            create_payments_df(spark, [-1, -9])
        ).collect()
    } == {"raw"}


def test_box_stats_match_hand_computed_values(spark):
    assert profile.amount_box_stats(
        create_payments_df(spark, [*range(1, 9), 100])
    ).collect() == [("PAYMENT", 9, 3, 5, 7, 1, 8, 1)]


def test_approx_quantiles_are_within_rank_error_bounds(spark):
    payments_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id < 50, string(id % 20), 'hot') AS route_id",
        "'DEBIT' AS type",
        "exp(pmod(xxhash64(id), 9000) / 500) AS amount",
    )
    amounts_by_route = defaultdict(list)
    for route, _, amount in payments_df.collect():
        amounts_by_route[route].append(amount)
    estimates = profile.approx_amount_quantiles(payments_df).collect()
    assert {row.route_id: row.n for row in estimates} == {
        route: len(amounts) for route, amounts in amounts_by_route.items()
    }
    for row in estimates:
        amounts = np.array(amounts_by_route[row.route_id])
        for p, estimate in zip((0.25, 0.5, 0.75, 0.99), row[3:]):
            assert (amounts < estimate).sum() <= (p + 0.001) * row.n + 1
            assert (amounts <= estimate).sum() >= (p - 0.001) * row.n - 1


def trim_outliers_in_memory(rows):
    log_amounts_by_channel = defaultdict(list)
    for row in rows:
        if (
            row["type"] is not None
            and row["amount"] is not None
            and -1 < row["amount"] < math.inf
        ):
            log_amounts_by_channel[row["type"]].append(math.log1p(row["amount"]))
    for channel, values in log_amounts_by_channel.items():
        inliers, n_rounds = np.array(values), 0
        while (
            len(set(inliers)) > 1
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        stddev = float(inliers.std(ddof=1)) if len(set(inliers)) > 1 else None
        yield channel, len(values), len(inliers), n_rounds, float(
            inliers.mean()
        ), stddev


@pytest.mark.parametrize("data", ["month_dir", "unruly_dir", "empty_dir"])
def test_trimming_matches_in_memory_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = trim_outliers_in_memory(read_rows(data_dir, "payments"))
    assert_same_rows(intake.trimmed_channel_baseline(spark, data_dir), expected)


def test_trimming_continues_when_outlier_bounds_shrink_into_initial_core_range(spark):
    rng = random.Random(2)
    log_amounts_by_channel = {
        "shrinking": [5 + rng.gauss(0, 0.01) for _ in range(200)]
        + [5 + 0.1 * 5**n for n in range(6)],
        "becomes constant": [2.0] * 30 + [9.0],
    }
    rows = [
        make_payment(0, type=channel, amount=math.expm1(value))
        for channel, values in log_amounts_by_channel.items()
        for value in values
    ]
    expected = list(trim_outliers_in_memory(rows))
    assert expected[0][3] >= 5
    assert_same_rows(
        trimming.trimmed_baselines(create_df(spark, "payments", rows)), expected
    )

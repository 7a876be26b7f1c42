import math
import random
from datetime import datetime
from fractions import Fraction

import pytest

from routerisk.functions import clock, draws, numeric
from routerisk.functions.expressions import quote
from routerisk.operators.stress import with_time_features
from routerisk.sources.tables import create_local_dataframe
from tests.support import session_settings


def create_single_column_df(spark, values, data_type):
    return create_local_dataframe(
        spark, [(value,) for value in values], {"x": data_type}
    )


def test_time_features_at_boundary_hours(spark):
    steps = [8, 9, 17, 18, 21, 22, -1, 48, None]
    features_df = with_time_features(
        create_single_column_df(spark, steps, "bigint").selectExpr(
            "x AS step", "0D AS amount"
        )
    )
    assert features_df.select(
        "time_window_label", "hour_risk_weight", "is_peak_hour"
    ).collect() == [
        ("06-08", 0.7, 0),
        ("09-11", 1.2, 0),
        ("15-17", 1.2, 0),
        ("18-20", 1.5, 1),
        ("21-23", 1.5, 1),
        ("21-23", 0.7, 0),
        ("21-23", 0.7, 0),
        ("00-02", 0.7, 0),
        (None, None, None),
    ]


def test_day_no_uses_exact_floor_division(spark):
    steps = [0, 23, 24, -1, -24, -25, 2**63 - 1, -(2**63)]
    days = (
        create_single_column_df(spark, steps, "bigint")
        .select(clock.day_no("x"))
        .collect()
    )
    assert [day for (day,) in days] == [step // 24 for step in steps]


def test_timestamp_to_step_ignores_session_daylight_saving_time(spark):
    timestamps = [
        datetime(2025, 2, 28, 23, 59, 59),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 3),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        steps = (
            create_single_column_df(spark, timestamps, "timestamp_ntz")
            .select(clock.timestamp_to_step("x"))
            .collect()
        )
    assert steps == [(-1,), (194,), (195,)]


def test_log_amount_is_null_outside_its_domain(spark):
    amounts = [0.0, -0.5, -1.0, -3.0, math.nan, math.inf, -math.inf, None]
    log_amounts = [
        value
        for (value,) in create_single_column_df(spark, amounts, "double")
        .select(numeric.log_amount("x"))
        .collect()
    ]
    assert log_amounts == [0.0, pytest.approx(math.log(0.5)), *[None] * 6]


def test_rounded_quotient_rounds_half_to_even(spark):
    pairs = [(a, b) for a in range(40) for b in range(9)] + [(10**17 + 1, 2 * 10**17)]
    df = create_local_dataframe(spark, pairs, {"a": "bigint", "b": "bigint"})
    rounded = [
        value for (value,) in df.select(numeric.rounded_quotient("a", "b")).collect()
    ]
    assert rounded == [round(Fraction(a, b)) if b else None for a, b in pairs]


def test_stable_sum_is_identical_across_row_orders_and_partitionings(spark):
    rng = random.Random(1)
    values = [rng.uniform(-5, 25) for _ in range(5000)]
    shuffled_dfs = (
        create_single_column_df(
            spark, rng.sample(values, len(values)), "double"
        ).repartition(n)
        for n in (1, 3, 7)
    )
    sums = {df.agg(numeric.stable_sum("x")).first()[0] for df in shuffled_dfs}
    assert list(sums) == [pytest.approx(math.fsum(values), rel=1e-14)]


def test_magnitude_buckets_are_monotonic(spark):
    values = [-1.7e308, -5.0, -1e-9, -0.0, 0.0, 5e-324, 0.3, 1.0, 1e6, 1.7e308]
    rows = (
        create_single_column_df(spark, values, "double")
        .select(numeric.magnitude_bucket("x", 256))
        .collect()
    )
    buckets = [bucket for (bucket,) in rows]
    assert buckets == sorted(buckets)
    assert buckets[-1] - buckets[0] < 1420 * 256


def test_uniform_draws_are_independent_across_purposes_seeds_and_keys(spark):
    samples_df = spark.range(7 * 10**12, 7 * 10**12 + 100_000).select(
        draws.uniform("route", 42, "id").alias("base"),
        draws.uniform("label", 42, "id").alias("purpose"),
        draws.uniform("route", 43, "id").alias("seed"),
        draws.uniform("route", 42, "id + 1").alias("key"),
    )
    for column in ("purpose", "seed", "key"):
        joint_counts = (
            samples_df.selectExpr("int(base * 10) AS a", f"int({column} * 10) AS b")
            .groupBy("a", "b")
            .count()
            .collect()
        )
        assert len(joint_counts) == 100
        assert sum((n - 1000) ** 2 / 1000 for _, _, n in joint_counts) < 160


def test_quoted_string_round_trips_through_sql_parser(spark):
    text = 'it\'s a \\ "test" \\n é'
    assert spark.range(1).selectExpr(quote(text)).first()[0] == text

"""Operational reports on risk, traffic and timeout anomalies in the switch log.

Payments are always pre-aggregated per route and time window. Subsequent ordered window functions process
at most eight rows per route and day, regardless of the route's volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.config import TOLERANCE, WINDOW_HOURS
from routerisk.functions import clock, numeric, risk
from routerisk.functions.expressions import aliased_exprs, present
from routerisk.operators import stress
from routerisk.operators.features import channel_z_score
from routerisk.operators.lookup import attach, checkpoint_and_check_size
from routerisk.operators.moments import channel_baselines, log_amount_moments
from routerisk.operators.ordering import with_position

_N_HIGH = "count_if(failure_risk = 'High')"
_N_TIMEOUTS = "count_if(timed_out)"


def risk_hotspots(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Rank cells by High-risk payment count and report their mean stress. Ties share a rank."""
    count_cols = ("n_high", "n_medium", "n_low")
    cells, _ = stress.fit_cells(
        stress.to_traffic_measures(payments), routes, extra=risk.level_counts()
    )
    cells = stress.with_mean_stress(cells).select(
        *stress.CELL_KEY, *count_cols, "window_avg_stress"
    )
    ordered = with_position(cells, [F.desc("n_high"), *stress.CELL_KEY])
    ranks = ordered.groupBy("n_high").agg(
        *aliased_exprs(hotspot_rank="int(min(position) + 1)")
    )
    return ordered.join(ranks, "n_high").selectExpr(
        *stress.CELL_KEY,
        *count_cols,
        "try_divide(n_high, n_high + n_medium + n_low) AS high_share",
        "window_avg_stress",
        "hotspot_rank",
    )


def risk_subtotals(payments: DataFrame) -> DataFrame:
    """Compute payment count, High-risk count and timeout rate over a cube of route, channel, provider and window.

    `totalled` is the grouping id, with one bit per rolled-up column, from 8 for the route to 1 for the window.
    Payments are pre-aggregated so the cube's 16x row expansion applies to groups rather than raw payments.
    """
    dimensions = ("route_id", "type", "provider_id", "time_window")
    return (
        payments.filter(present("route_id", "type", "provider_id", "step"))
        .withColumn("time_window", clock.time_window())
        .groupBy(*dimensions)
        .agg(
            *aliased_exprs(
                n="count(*)",
                n_high=_N_HIGH,
                n_timeouts=_N_TIMEOUTS,
                n_outcomes="count(timed_out)",
            )
        )
        .cube(*dimensions)
        .agg(
            *aliased_exprs(
                totalled="int(grouping_id())",
                n_payments="sum(n)",
                n_high="sum(n_high)",
                timeout_rate="try_divide(sum(n_timeouts), sum(n_outcomes))",
            )
        )
        .select("totalled", *dimensions, "n_payments", "n_high", "timeout_rate")
    )


def daily_stress(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute cell stress and rolling failure rate, scoring each day independently."""
    scope = ["day_no"]
    cells, _ = stress.fit_cells(
        stress.to_traffic_measures(payments).withColumn("day_no", clock.day_no()),
        routes,
        scope,
    )
    return stress.with_window_stress(cells, scope).select(
        *scope,
        *stress.CELL_KEY,
        "volume_in_window",
        "q85",
        "window_avg_stress",
        "window_stressed",
        "rolling_failure_rate",
    )


def dated_volume_spikes(
    payments: DataFrame, factor: int = 2, lookback_days: int = 7
) -> DataFrame:
    """Return dated windows whose volume exceeds `factor` times the route's trailing average for that time of day."""
    lookback_window = (
        f"PARTITION BY route_id, pmod(window_start, {clock.HOURS_PER_DAY}) ORDER BY window_start "
        f"RANGE BETWEEN {lookback_days * clock.HOURS_PER_DAY} PRECEDING AND {clock.HOURS_PER_DAY} PRECEDING"
    )
    return (
        _aggregate_by_dated_window(payments, volume="count(*)")
        .withColumn("n_earlier", F.expr(f"int(count(*) OVER ({lookback_window}))"))
        .withColumn("usual_volume", F.expr(f"avg(volume) OVER ({lookback_window})"))
        .filter(f"volume > {factor} * usual_volume")
        .withColumn("spike_ratio", F.expr("volume / usual_volume"))
    )


def sustained_risk_episodes(payments: DataFrame, min_windows: int = 3) -> DataFrame:
    """Find runs of consecutive dated windows in which most of a route's labelled payments were High risk."""
    # Gaps and islands: the window start minus the scaled row number is constant across consecutive High-risk windows.
    episode_id = f"window_start - {WINDOW_HOURS}L * row_number() OVER (PARTITION BY route_id ORDER BY window_start)"
    return (
        _aggregate_by_dated_window(
            payments,
            n_payments="count(*)",
            n_high=_N_HIGH,
            n_labelled=F.count_if(risk.is_risk_level()),
        )
        .filter("2 * n_high > n_labelled")
        .withColumn("run", F.expr(episode_id))
        .groupBy("route_id", "run")
        .agg(
            *aliased_exprs(
                first_step="min(window_start)",
                last_step=f"max(window_start) + {WINDOW_HOURS - 1}",
                n_windows="int(count(*))",
                n_payments="sum(n_payments)",
                n_high="sum(n_high)",
            )
        )
        .filter(f"n_windows >= {min_windows}")
        .drop("run")
    )


def rising_timeouts(payments: DataFrame) -> DataFrame:
    """Return dated windows with more timeouts and a lower success rate than the route's immediately preceding one."""
    window_stats = _aggregate_by_dated_window(
        payments.filter("timed_out IS NOT NULL"),
        n_timeouts=_N_TIMEOUTS,
        success_rate="count_if(NOT timed_out) / count(*)",
    )
    lag_window = "PARTITION BY route_id ORDER BY window_start"
    return (
        window_stats.selectExpr(
            "*",
            f"lag(window_start) OVER ({lag_window}) AS previous_start",
            f"lag(n_timeouts) OVER ({lag_window}) AS previous_timeouts",
            f"lag(success_rate) OVER ({lag_window}) AS previous_success_rate",
        )
        .filter(f"previous_start = window_start - {WINDOW_HOURS}")
        .filter(
            "n_timeouts > previous_timeouts AND success_rate < previous_success_rate"
        )
        .select(
            "route_id",
            "window_start",
            "n_timeouts",
            "previous_timeouts",
            "success_rate",
            "previous_success_rate",
        )
    )


def provider_bottlenecks(payments: DataFrame) -> DataFrame:
    """Return the peak-load window per provider and day, with the route that contributed the most payments."""
    rank_window = (
        "PARTITION BY provider_id, day_no ORDER BY provider_load DESC, window_start"
    )
    return (
        _aggregate_by_dated_window(
            payments.filter("provider_id IS NOT NULL"), "provider_id", n="count(*)"
        )
        .groupBy(
            "provider_id",
            *aliased_exprs(day_no=clock.day_no("window_start")),
            "window_start",
        )
        .agg(
            *aliased_exprs(
                provider_load="sum(n)",
                n_routes="count(*)",
                top_route="min_by(route_id, struct(-n, route_id))",
                top_route_share="max(n) / sum(n)",
            )
        )
        .withColumn("place", F.expr(f"row_number() OVER ({rank_window})"))
        .filter("place = 1")
        .drop("place")
    )


def top_amount_anomalies(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` payments per channel and day whose amounts deviate most from the channel baseline.

    The pass that computes the baseline also records the min and max of narrow amount buckets. Buckets are
    disjoint, so the `top_n`-th most extreme bucket gives a lower bound on the deviation of every result row.
    Only payments that meet this threshold are deduplicated and ranked; the rest are never shuffled or sorted.
    """
    group_cols = ["type", "day_no"]
    valid_payments = (
        payments.filter(present("route_id", "step", "type"))
        .filter(numeric.has_log_amount())
        .withColumns({"log_amount": numeric.log_amount(), "day_no": clock.day_no()})
    )
    buckets, can_broadcast = checkpoint_and_check_size(
        valid_payments.groupBy(
            *group_cols, *aliased_exprs(amount_range="floor(log_amount * 8)")
        ).agg(*log_amount_moments())
    )
    max_abs_z_score = F.greatest(
        F.abs(channel_z_score("log_amount_min")),
        F.abs(channel_z_score("log_amount_max")),
    )
    thresholds = (
        buckets.join(channel_baselines(buckets).filter("sd_log_amount > 0"), "type")
        .withColumn("extreme", max_abs_z_score)
        .withColumn(
            "place",
            F.expr(
                "row_number() OVER (PARTITION BY type, day_no ORDER BY extreme DESC)"
            ),
        )
        .groupBy(*group_cols, "mean_log_amount", "sd_log_amount")
        .agg(*aliased_exprs(bar=f"max(IF(place = {top_n}, extreme, 0))"))
    )
    # Round so that floating-point error does not break ties between amounts equally far above and below the mean.
    rank_window = "PARTITION BY type, day_no ORDER BY round(abs(amount_channel_deviation), 12) DESC, txn_id"
    return (
        attach(
            valid_payments, thresholds, group_cols, "inner", known_small=can_broadcast
        )
        .withColumn("amount_channel_deviation", channel_z_score())
        .filter(f"abs(amount_channel_deviation) >= bar - {TOLERANCE}D")
        .select(*group_cols, "txn_id", "route_id", "amount", "amount_channel_deviation")
        .distinct()
        .selectExpr(
            *group_cols,
            f"row_number() OVER ({rank_window}) AS anomaly_rank",
            "* EXCEPT (type, day_no)",
        )
        .filter(f"anomaly_rank <= {top_n}")
    )


def recipient_exposure(payments: DataFrame) -> DataFrame:
    """Return each recipient's payment count and High-risk exposure: count, amount, distinct senders and top route.

    Every step uses partial aggregation, so a merchant that receives a large share of all payments is
    reduced to a single row before the joins.
    """
    received = payments.filter("name_dest IS NOT NULL")
    high_risk = received.filter("failure_risk = 'High'")
    payment_counts = received.groupBy("name_dest").agg(
        *aliased_exprs(n_payments="count(DISTINCT txn_id)")
    )
    sender_counts = high_risk.groupBy("name_dest").agg(
        *aliased_exprs(senders_at_risk="count(DISTINCT name_orig)")
    )
    exposure = (
        high_risk.select(
            "txn_id",
            "name_dest",
            "route_id",
            numeric.finite_or_null("amount").alias("amount"),
        )
        .distinct()
        .groupBy("name_dest", "route_id")
        .agg(*aliased_exprs(n="count(*)", amount="sum(greatest(amount, 0))"))
        .groupBy("name_dest")
        .agg(
            *aliased_exprs(
                n_high="sum(n)",
                amount_at_risk="sum(amount)",
                riskiest_route="min_by(route_id, struct(-n, route_id)) FILTER (WHERE route_id IS NOT NULL)",
            )
        )
    )
    return (
        payment_counts.join(
            exposure.join(sender_counts, "name_dest"), "name_dest", "left"
        )
        .select(
            "name_dest",
            "n_payments",
            "n_high",
            "amount_at_risk",
            "senders_at_risk",
            "riskiest_route",
        )
        .fillna(0)
    )


def approx_affected_senders(payments: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the distinct senders with a timeout at each provider, per day and over the trailing week.

    One HyperLogLog sketch is built per provider and day, and the weekly estimate is the union of seven
    days. The default `lg_config_k` gives a standard error of 0.8%.
    """
    trailing_week_window = f"PARTITION BY provider_id ORDER BY day_no RANGE {clock.DAYS_PER_WEEK - 1} PRECEDING"
    # Hash sender names first because the sketch ignores empty strings.
    return (
        payments.filter("timed_out")
        .filter(present("provider_id", "step", "name_orig"))
        .groupBy("provider_id", *aliased_exprs(day_no=clock.day_no()))
        .agg(
            *aliased_exprs(
                n_timeouts="count(*)",
                senders=f"hll_sketch_agg(xxhash64(name_orig), {lg_config_k})",
            )
        )
        .selectExpr(
            "provider_id",
            "day_no",
            "n_timeouts",
            "hll_sketch_estimate(senders) AS senders_day",
            f"hll_sketch_estimate(hll_union_agg(senders) OVER ({trailing_week_window})) AS senders_week",
        )
    )


def _aggregate_by_dated_window(
    payments: DataFrame, *extra_keys: str, **aggregates: str | Column
) -> DataFrame:
    grouped = stress.filter_routed_payments(payments).groupBy(
        "route_id", *extra_keys, *aliased_exprs(window_start=clock.window_start())
    )
    return grouped.agg(*aliased_exprs(**aggregates))

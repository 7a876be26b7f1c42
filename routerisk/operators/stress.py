"""Route load and stress.

A *cell* is a route in one time window, aggregated across all days. Every metric here derives from a few sums
per cell, so payments are aggregated once and everything else runs on that small table.

Functions with `scope_cols` treat each group of those columns, such as a day, as an independent network.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from routerisk import config
from routerisk.config import DEFAULT_STRESS, StressSettings
from routerisk.functions import clock, numeric, risk
from routerisk.functions.expressions import aliased_exprs, present
from routerisk.operators.lookup import (
    attach,
    checkpoint_and_check_size,
    with_global_aggregates,
)

CELL_KEY = ("route_id", "time_window")
CELL_LOAD_COLUMNS = (
    "volume_in_window",
    "avg_log_amount_in_window",
    "vol_norm",
    "amt_norm",
)
LOAD_BOUNDS = {
    "min_volume": "min(volume_in_window)",
    "max_volume": "max(volume_in_window)",
    "min_amount": "min(avg_log_amount_in_window)",
    "max_amount": "max(avg_log_amount_in_window)",
}


def filter_routed_payments(payments: DataFrame) -> DataFrame:
    """Return the payments that belong to a cell: those with a route and a step."""
    return payments.filter(present("route_id", "step"))


def with_time_features(
    payments: DataFrame, setting: StressSettings = DEFAULT_STRESS
) -> DataFrame:
    """Add row-level features: log amount, hour, time window, hour weight and peak flag."""
    weight = clock.hour_risk_weight(setting=setting)
    is_peak = clock.is_peak_hour(setting=setting)
    return payments.withColumns(
        {
            "log_amount": numeric.log_amount(),
            "hour_of_day": clock.hour_of_day(),
            "time_window": clock.time_window(),
            "time_window_label": clock.time_window_label(),
        }
    ).withColumns({"hour_risk_weight": weight, "is_peak_hour": is_peak})


def to_traffic_measures(payments: DataFrame, weight: str = "1") -> DataFrame:
    """Return the routed payments with the additive measures that `aggregate_cells` expects.

    A `weight` of -1 retracts a payment from sums that already include it.
    """
    return (
        filter_routed_payments(payments)
        .withColumns(
            {"hour_of_day": clock.hour_of_day(), "log_amount": numeric.log_amount()}
        )
        .selectExpr(
            "*",
            f"bigint({weight}) AS n_payments",
            f"bigint(IF(log_amount IS NULL, 0, {weight})) AS n_amounts",
            f"log_amount * {weight} AS log_amount_sum",
        )
    )


def aggregate_route_hours(
    traffic: DataFrame, extra: Sequence[Column] = ()
) -> DataFrame:
    """Sum traffic by route and hour of day. The output has the same measures, so it can be re-aggregated."""
    return traffic.groupBy("route_id", "hour_of_day").agg(
        *aliased_exprs(
            n_payments="sum(n_payments)",
            n_amounts="sum(n_amounts)",
            log_amount_sum=numeric.stable_sum("log_amount_sum"),
        ),
        *extra,
    )


def aggregate_cells(
    traffic: DataFrame, scope_cols: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute each cell's volume, mean log amount, `hourly_volumes` and any `extra` aggregates."""
    hours = config.WINDOW_HOURS
    hourly_sums = (
        f"sum(IF(hour_of_day % {hours} = {offset}, n_payments, 0))"
        for offset in range(hours)
    )
    return traffic.groupBy(
        *scope_cols, "route_id", clock.time_window("hour_of_day").alias("time_window")
    ).agg(
        *aliased_exprs(
            volume_in_window="sum(n_payments)",
            avg_log_amount_in_window=F.try_divide(
                numeric.stable_sum("log_amount_sum"), F.sum("n_amounts")
            ),
            hourly_volumes=f"array({', '.join(hourly_sums)})",
        ),
        *extra,
    )


def with_load(cells: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Add the network-wide volume and amount bounds, and the min-max scaled `vol_norm` and `amt_norm`."""
    return with_global_aggregates(cells, scope_cols, **LOAD_BOUNDS).withColumns(
        scaled_load()
    )


def scaled_load(
    volume: str = "volume_in_window", amount: str = "avg_log_amount_in_window"
) -> dict[str, Column]:
    """Return the `vol_norm` and `amt_norm` expressions, which require the `LOAD_BOUNDS` columns."""
    return {
        "vol_norm": numeric.min_max_scale(volume, "min_volume", "max_volume"),
        "amt_norm": numeric.min_max_scale(amount, "min_amount", "max_amount"),
    }


def route_fragilities(routes: DataFrame) -> DataFrame:
    """Return each route's `route_fragility`, or null where it is not a finite number."""
    return routes.select(
        "route_id", numeric.finite_or_null("fragility").alias("route_fragility")
    )


def fit_cells(
    traffic: DataFrame,
    routes: DataFrame,
    scope_cols: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> tuple[DataFrame, bool]:
    """Return checkpointed cells with their load and fragility, and whether they are small enough to broadcast."""
    cells = aggregate_cells(traffic, scope_cols, extra).join(
        route_fragilities(routes), "route_id", "left"
    )
    if scope_cols:
        cells, can_broadcast = checkpoint_and_check_size(cells)
        return with_load(cells, scope_cols), can_broadcast
    # Observe the network-wide bounds while checkpointing to avoid another pass over the cells.
    observation = Observation()
    cells, can_broadcast = checkpoint_and_check_size(
        cells.observe(observation, *aliased_exprs(**LOAD_BOUNDS))
    )
    bounds = {
        name: F.lit(value).cast("double") for name, value in observation.get.items()
    }
    return cells.withColumns(bounds).withColumns(scaled_load()), can_broadcast


def score_route_hours(
    cells: DataFrame, setting: StressSettings = DEFAULT_STRESS
) -> DataFrame:
    """Return one row per observed route and hour of day, with its `n_payments` and `stress_score`."""
    return (
        cells.selectExpr("*", "posexplode(hourly_volumes) AS (hour_of_day, n_payments)")
        .filter("n_payments > 0")
        .withColumn("hour_of_day", F.expr("time_window + hour_of_day"))
        .withColumn("hour_risk_weight", clock.hour_risk_weight(setting=setting))
        .withColumn("stress_score", risk.stress_score(setting))
    )


def with_thresholds(
    cells: DataFrame,
    scope_cols: Sequence[str] = (),
    setting: StressSettings = DEFAULT_STRESS,
) -> DataFrame:
    """Add the Medium and High thresholds `q50` and `q85`, as exact quantiles of stress over all payments.

    Only routes in the `routes` table are scored, and each has at most ten distinct scores. The weighted
    percentile's memory use is therefore bounded by the number of routes, regardless of payment volume.
    """
    return with_global_aggregates(
        cells,
        scope_cols,
        of=score_route_hours(cells, setting),
        q50=f"percentile(stress_score, {setting.medium_quantile}D, n_payments)",
        q85=f"percentile(stress_score, {setting.high_quantile}D, n_payments)",
    )


def band_route_hours(
    cells: DataFrame, setting: StressSettings = DEFAULT_STRESS
) -> DataFrame:
    """Return the rows of `score_route_hours` with both thresholds and their `band`."""
    return score_route_hours(
        with_thresholds(cells, setting=setting), setting
    ).withColumn("band", risk.stress_band())


def stress_thresholds(
    cells: DataFrame, setting: StressSettings = DEFAULT_STRESS
) -> DataFrame:
    """Return one row with the number of scored payments, both thresholds and the payment count per band."""
    return band_route_hours(cells, setting).agg(
        *aliased_exprs(
            n_scored="coalesce(sum(IF(band IS NULL, 0, n_payments)), 0)",
            q50="max(q50)",
            q85="max(q85)",
        ),
        *risk.level_counts("band", "n_payments"),
    )


def with_mean_stress(
    cells: DataFrame, setting: StressSettings = DEFAULT_STRESS
) -> DataFrame:
    """Add `window_avg_stress`. Stress is linear in the hour weight, so its mean is the score at the mean weight."""
    weighted_terms = (
        clock.hour_risk_weight(f"time_window + {offset}", setting)
        * F.expr(f"hourly_volumes[{offset}] / volume_in_window")
        for offset in range(config.WINDOW_HOURS)
    )
    weighted_cells = cells.withColumn(
        "hour_risk_weight", reduce(operator.add, weighted_terms)
    )
    return weighted_cells.withColumn(
        "window_avg_stress", risk.stress_score(setting)
    ).drop("hour_risk_weight")


def with_window_stress(
    cells: DataFrame,
    scope_cols: Sequence[str] = (),
    setting: StressSettings = DEFAULT_STRESS,
) -> DataFrame:
    """Add the thresholds, the cell's mean stress, a flag for whether it reaches `q85`, and the flag's rolling mean.

    The rolling mean covers the route's most recent observed windows and does not wrap around midnight.
    """
    partition_keys = ", ".join([*scope_cols, "route_id"])
    rolling_window = f"PARTITION BY {partition_keys} ORDER BY time_window ROWS {config.ROLLING_WINDOWS - 1} PRECEDING"
    return (
        with_mean_stress(with_thresholds(cells, scope_cols, setting), setting)
        .withColumn(
            "window_stressed",
            F.expr(f"IF(window_avg_stress >= q85 - {config.TOLERANCE}D, 1, 0)"),
        )
        .withColumn(
            "rolling_failure_rate",
            F.expr(f"avg(window_stressed) OVER ({rolling_window})"),
        )
    )


def with_spike_ratio(cells: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Add the route's mean volume over its observed windows, and each cell's volume relative to it."""
    route_partition = f"PARTITION BY {', '.join([*scope_cols, 'route_id'])}"
    return cells.withColumn(
        "route_avg_volume", F.expr(f"avg(volume_in_window) OVER ({route_partition})")
    ).withColumn("volume_spike_ratio", F.expr("volume_in_window / route_avg_volume"))


def score_payments(
    payments: DataFrame, routes: DataFrame, setting: StressSettings = DEFAULT_STRESS
) -> DataFrame:
    """Enrich each routed payment with its time features, cell load, fragility, stress score, thresholds and band."""
    cells, can_broadcast = fit_cells(to_traffic_measures(payments), routes)
    join_keys = ["route_id", "hour_of_day"]
    scores = band_route_hours(cells, setting).select(
        *join_keys,
        *CELL_LOAD_COLUMNS,
        "route_fragility",
        "stress_score",
        "q50",
        "q85",
        "band",
    )
    return attach(
        with_time_features(filter_routed_payments(payments), setting),
        scores,
        join_keys,
        known_small=can_broadcast,
    )


def compare_settings(
    cells: DataFrame, settings: Mapping[str, StressSettings]
) -> DataFrame:
    """Score every observed route and hour under each named setting, and flag bands that differ from the baseline.

    The baseline is the setting named 'default', falling back to `DEFAULT_STRESS`.
    """
    join_keys = ["route_id", "hour_of_day"]

    def score_with_setting(name: str) -> DataFrame:
        setting = settings[name]
        return score_route_hours(
            with_window_stress(cells, setting=setting), setting
        ).select(
            F.lit(name).alias("setting"),
            *join_keys,
            "n_payments",
            clock.is_peak_hour(setting=setting).alias("is_peak_hour"),
            "stress_score",
            *aliased_exprs(
                medium_threshold="q50", high_threshold="q85", band=risk.stress_band()
            ),
            "rolling_failure_rate",
        )

    rescored = reduce(DataFrame.union, map(score_with_setting, settings))
    baseline = band_route_hours(
        cells, settings.get("default", DEFAULT_STRESS)
    ).selectExpr(*join_keys, "band AS usual_band")
    return rescored.join(baseline, join_keys).selectExpr(
        *rescored.columns, "band <> usual_band AS band_changed"
    )

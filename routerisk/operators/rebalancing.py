"""Recommend traffic shifts from high-stress routes to low-stress routes.

A *cell-channel* is one channel's traffic in one cell. Each iteration rescores all cells, pairs the sources that
have the most traffic to offload with the targets that have the most headroom in the same channel and time
window, and moves as much as fits. Moved payments have the source cell-channel's average amount and timing, so a
move changes the volume, mean amount and hour mix of both cells. Iteration stops when no move meets the minimum size.

The normalisation bounds for `vol_norm` and `amt_norm` and the stress threshold stay fixed at their observed
values. They represent the network's capacity, which moving traffic does not change. Payments are read once;
iterations run on the cell-channel aggregates.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.config import DEFAULT_STRESS, PEAK_WEIGHT, TOLERANCE
from routerisk.functions import clock, numeric, risk
from routerisk.functions.expressions import explode_rows, aliased_exprs
from routerisk.operators import features, routing, stress
from routerisk.operators.staging import checkpoint, checkpoint_with_metrics

_CELL_CHANNEL_KEY = (*stress.CELL_KEY, "type")
_MEASURES = ("n_payments", "n_amounts", "log_amount_sum", "hour_weight_sum")
_CELL_PARTITION = "PARTITION BY route_id, time_window"


@dataclass(frozen=True)
class ShiftPolicy:
    """Constraints on moving traffic between routes."""

    # Source routes aim for, and target routes stay under, the High stress threshold minus this margin.
    margin: float = 0.01
    # The minimum size of one move and the maximum total moved, as shares of the source cell-channel's traffic.
    min_share: float = 0.1
    max_share: float = 0.5
    # A route receives no more traffic if the weighted mean load of its planned providers reaches this limit.
    max_provider_load: float = 0.8


def recommend_shifts(
    payments: DataFrame,
    routes: DataFrame,
    route_shares: DataFrame,
    provider_shares: DataFrame,
    policy: ShiftPolicy | None = None,
) -> DataFrame:
    """Return one row per time window, channel, source and target route, with both routes' stress before and after.

    Only cells at or above the High threshold are sources. A cell is a target only if it is not stressed, already
    has traffic in that time window, is planned for the channel, and has planned providers with spare capacity.
    """
    policy = policy or ShiftPolicy()
    observed = checkpoint(
        _aggregate_cell_channels(
            payments, routes, route_shares, provider_shares, policy
        )
    )
    move_batches = []
    scored = _rescore(observed, policy)
    while True:
        moves, metrics = checkpoint_with_metrics(
            _propose_moves(scored, policy), n_moves="count(*)"
        )
        move_batches.append(moves)
        if not metrics["n_moves"]:
            return _summarise_moves(reduce(DataFrame.unionByName, move_batches), scored)
        scored = _rescore(
            _apply_moves(observed, reduce(DataFrame.unionByName, move_batches)), policy
        )


def _aggregate_cell_channels(
    payments: DataFrame,
    routes: DataFrame,
    route_shares: DataFrame,
    provider_shares: DataFrame,
    policy: ShiftPolicy,
) -> DataFrame:
    """Aggregate traffic by scored cell and channel, including empty eligible targets, and add cell attributes."""
    traffic, _ = features.summarise_traffic(payments)
    cells, _ = stress.fit_cells(traffic, routes)
    cells = checkpoint(
        stress.with_window_stress(cells)
        .filter("window_avg_stress IS NOT NULL")
        .selectExpr(
            *stress.CELL_KEY,
            "route_fragility",
            *stress.LOAD_BOUNDS,
            "q85 AS stress_limit",
            "window_avg_stress AS stress_before",
            "window_stressed = 1 AS gives",
        )
    )
    eligible_targets = (
        cells.filter("NOT gives")
        .join(routing.filter_valid_shares(provider_shares), "route_id")
        .join(features.provider_load(traffic), ["provider_id", "time_window"], "left")
        .groupBy(*stress.CELL_KEY)
        .agg(
            *aliased_exprs(
                load="sum(weight * coalesce(provider_load_norm, 0)) / sum(weight)"
            )
        )
        .filter(f"load < {policy.max_provider_load}D")
        .join(routing.filter_valid_shares(route_shares), "route_id")
        .selectExpr(*_CELL_CHANNEL_KEY, "true AS receives")
    )
    windowed_traffic = traffic.withColumns(
        {
            "time_window": clock.time_window("hour_of_day"),
            "hour_weight_sum": clock.hour_risk_weight() * F.col("n_payments"),
        }
    )
    return (
        windowed_traffic.unionByName(eligible_targets, allowMissingColumns=True)
        .groupBy(*_CELL_CHANNEL_KEY)
        .agg(
            *aliased_exprs(
                **{
                    measure: numeric.stable_sum(f"coalesce({measure}, 0)")
                    for measure in _MEASURES
                },
                n_observed="coalesce(sum(n_payments), 0)",
                receives="count(receives) > 0",
            )
        )
        .join(cells, list(stress.CELL_KEY))
    )


def _apply_moves(observed: DataFrame, moves: DataFrame) -> DataFrame:
    deltas = (
        {
            "route_id": route_col,
            **{measure: f"{sign}{measure}" for measure in _MEASURES},
        }
        for route_col, sign in (("from_route", "-"), ("to_route", "+"))
    )
    attribute_aggs = {
        name: f"max({name})"
        for name in observed.columns
        if name not in (*_CELL_CHANNEL_KEY, *_MEASURES)
    }
    return (
        observed.unionByName(
            moves.select("time_window", "type", explode_rows(deltas)),
            allowMissingColumns=True,
        )
        .repartition(*stress.CELL_KEY)
        .groupBy(*_CELL_CHANNEL_KEY)
        .agg(
            *aliased_exprs(
                **{measure: f"sum({measure})" for measure in _MEASURES},
                **attribute_aggs,
            )
        )
    )


def _rescore(cell_channels: DataFrame, policy: ShiftPolicy) -> DataFrame:
    """Add each cell's current load, its `stress_score`, and the score's `excess` over threshold minus margin."""
    cell_sum = f"sum({{}}) OVER ({_CELL_PARTITION})".format
    return (
        cell_channels.selectExpr(
            "*",
            f"{cell_sum('n_payments')} AS volume",
            f"{cell_sum('n_amounts')} AS amounts",
            f"try_divide({cell_sum('log_amount_sum')}, {cell_sum('n_amounts')}) AS mean_amount",
            f"try_divide({cell_sum('hour_weight_sum')}, {cell_sum('n_payments')}) AS hour_risk_weight",
        )
        .withColumns(stress.scaled_load("volume", "mean_amount"))
        .withColumn("stress_score", risk.stress_score())
        .withColumn(
            "excess",
            F.expr(f"round(stress_score - stress_limit + {policy.margin}D, 12)"),
        )
    )


def _stress_per_payment(source: str, cell: str) -> list[str]:
    """Return SQL for the volume, amount and hour terms that one average source payment adds to a cell's stress.

    `source` and `cell` are the column prefixes of the source cell-channel and the affected cell.
    """
    amount_delta = f"({source}log_amount_sum - {source}n_amounts * {cell}mean_amount) / {source}n_payments"
    hour_delta = (
        f"({source}hour_weight_sum / {source}n_payments - {cell}hour_risk_weight)"
    )
    return [
        f"{DEFAULT_STRESS.volume_weight}D / ({cell}max_volume - {cell}min_volume)",
        f"{DEFAULT_STRESS.amount_weight}D * {amount_delta} / {cell}amounts / ({cell}max_amount - {cell}min_amount)",
        f"{DEFAULT_STRESS.hour_weight}D * {hour_delta} / {cell}volume / {PEAK_WEIGHT}D",
    ]


def _propose_moves(cell_channels: DataFrame, policy: ShiftPolicy) -> DataFrame:
    """Return the next iteration's moves, each with the measures it transfers from `from_route` to `to_route`."""
    # Removing small payments raises a route's mean amount, so a source qualifies only if offloading lowers stress.
    can_offload = f"gives AND type IS NOT NULL AND spare >= least_move AND stress_score >= stress_limit - {TOLERANCE}D"
    stress_reduction = (
        f"IF({can_offload}, greatest({' + '.join(_stress_per_payment('', ''))}, 0), 0)"
    )
    required_payments = f"ceil(try_divide(excess * n_payments, sum(relief * n_payments) OVER ({_CELL_PARTITION})))"
    rank_window = "PARTITION BY time_window, type, gives ORDER BY IF(gives, -offer, excess * volume), route_id"
    pairs = (
        cell_channels.selectExpr(
            "*",
            f"greatest(ceil({policy.min_share}D * n_observed), 1) AS least_move",
            f"floor({policy.max_share}D * n_observed) - (n_observed - n_payments) AS spare",
        )
        .withColumn("relief", F.expr(stress_reduction))
        .withColumn(
            "offer", F.expr(f"least(greatest({required_payments}, least_move), spare)")
        )
        .filter("relief > 0 OR (receives AND excess < 0)")
        .repartition("time_window", "type")
        .selectExpr(
            "time_window",
            "type",
            "gives",
            f"row_number() OVER ({rank_window}) AS place",
            "struct(*) AS lane",
        )
        .groupBy("time_window", "type", "place")
        .agg(
            *aliased_exprs(
                giver="first(lane) FILTER (WHERE gives)",
                taker="first(lane) FILTER (WHERE NOT gives)",
            )
        )
        .filter("giver IS NOT NULL AND taker IS NOT NULL")
    )
    # Counting only the terms that raise the target's stress guarantees that it stays within its headroom.
    stress_increase = " + ".join(
        f"greatest({term}, 0)" for term in _stress_per_payment("giver.", "taker.")
    )
    headroom = (
        "-taker.excess / count(*) OVER (PARTITION BY taker.route_id, time_window)"
    )
    return (
        pairs.withColumn(
            "moved",
            F.expr(f"least(giver.offer, floor({headroom} / ({stress_increase})))"),
        )
        .filter("moved >= giver.least_move")
        .selectExpr(
            "time_window",
            "type",
            "giver.route_id AS from_route",
            "taker.route_id AS to_route",
            "giver.n_observed",
            "moved AS n_payments",
            *(
                f"giver.{measure} * moved / giver.n_payments AS {measure}"
                for measure in _MEASURES[1:]
            ),
        )
    )


def _summarise_moves(moves: DataFrame, cell_channels: DataFrame) -> DataFrame:
    cells = cell_channels.select(
        *stress.CELL_KEY, "stress_limit", "stress_before", "stress_score"
    ).distinct()

    def prefix_cell_columns(prefix: str) -> DataFrame:
        stress_cols = (f"{prefix}_stress_before", f"{prefix}_stress_after")
        return cells.toDF(
            f"{prefix}_route", "time_window", "stress_limit", *stress_cols
        )

    return (
        moves.groupBy("time_window", "type", "from_route", "to_route")
        .agg(
            *aliased_exprs(
                payments_moved="bigint(sum(n_payments))",
                share_moved="sum(n_payments) / max(n_observed)",
            )
        )
        .join(
            prefix_cell_columns("from").drop("stress_limit"),
            ["from_route", "time_window"],
        )
        .join(prefix_cell_columns("to"), ["to_route", "time_window"])
        .select(
            *aliased_exprs(
                time_window_label=clock.time_window_label("time_window"), channel="type"
            ),
            "from_route",
            "to_route",
            "payments_moved",
            "share_moved",
            "from_stress_before",
            "from_stress_after",
            "to_stress_before",
            "to_stress_after",
            "stress_limit",
        )
    )

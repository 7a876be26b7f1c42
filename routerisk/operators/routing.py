"""Assign payments to routes and providers, and compare actual traffic with the routing plan."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk import config
from routerisk.functions import draws
from routerisk.functions.expressions import aliased_exprs, present
from routerisk.operators.lookup import attach, with_global_aggregates
from routerisk.sources.schemas import TABLE_SCHEMAS
from routerisk.sources.tables import create_local_dataframe

Weights = Mapping[str, Mapping[str, int]]

_VALID_WEIGHT_CONDITION = "weight > 0 AND weight < double('inf')"

# Range join bins: a random draw is compared only with the choices that overlap its bin of the unit interval.
_SLOTS = 64


@dataclass(frozen=True)
class Network:
    """A small network defined in code: route weights per channel, provider weights per route, and route fragility."""

    route_weights: Weights
    provider_weights: Weights
    fragility: Mapping[str, float]

    def routes(self, spark: SparkSession) -> DataFrame:
        """Return the network's `routes` table."""
        return create_local_dataframe(
            spark, list(self.fragility.items()), TABLE_SCHEMAS["routes"]
        )

    def assign(self, payments: DataFrame, seed: int = config.SEED) -> DataFrame:
        """Sample each payment's `route_id` by channel, then its `provider_id` by route; null if no weights exist."""
        route_draw, provider_draw = (
            draws.uniform(salt, seed, "txn_id") for salt in ("route_id", "provider_id")
        )
        route = draws.weighted_choice("type", route_draw, self.route_weights)
        provider = draws.weighted_choice(
            "route_id", provider_draw, self.provider_weights
        )
        return payments.withColumn("route_id", route).withColumn(
            "provider_id", provider
        )


DEFAULT_NETWORK = Network(
    config.ROUTE_PERCENTAGES, config.PROVIDER_PERCENTAGES, config.ROUTE_FRAGILITY
)


def filter_valid_shares(shares: DataFrame) -> DataFrame:
    """Return the rows of a share table whose weight is finite and positive."""
    return shares.filter(_VALID_WEIGHT_CONDITION)


def sample_from_shares(
    payments: DataFrame,
    shares: DataFrame,
    key_col: str,
    choice_col: str,
    seed: int = config.SEED,
) -> DataFrame:
    """Sample `choice_col` for each payment, in proportion to the weights in `shares` for its `key_col` value.

    Each key's choices split the unit interval by cumulative weight, and a payment gets the choice whose interval
    contains its uniform draw. The choice is null if the key has no valid weight.
    """
    key_partition = f"PARTITION BY {key_col}"
    intervals = (
        filter_valid_shares(shares)
        .selectExpr(
            key_col,
            choice_col,
            f"weight / max(weight) OVER ({key_partition}) AS weight",
        )
        .selectExpr(
            key_col,
            choice_col,
            f"sum(weight) OVER ({key_partition} ORDER BY {choice_col}) AS reached",
        )
        .selectExpr(
            key_col, choice_col, f"reached / max(reached) OVER ({key_partition}) AS _to"
        )
        .selectExpr(
            "*",
            f"lag(_to, 1, 0D) OVER ({key_partition} ORDER BY {choice_col}) AS _from",
        )
        .selectExpr(
            "*",
            f"explode(sequence(int(_from * {_SLOTS}), int(_to * {_SLOTS}))) AS _slot",
        )
    )
    payment_draws = payments.withColumn(
        "_draw", draws.uniform(choice_col, seed, "txn_id")
    ).withColumn("_slot", F.expr(f"int(_draw * {_SLOTS})"))
    matched = attach(
        payment_draws,
        intervals,
        [key_col, "_slot"],
        where="_from <= _draw AND _draw < _to",
    )
    return matched.select(*payments.columns, choice_col)


def count_unassigned_payments(routed: DataFrame) -> DataFrame:
    """Count payments with no route by channel, and payments with no provider by route."""
    group_keys = aliased_exprs(
        kind="IF(route_id IS NULL, 'type', 'route')", name="coalesce(route_id, type)"
    )
    return (
        routed.groupBy(*group_keys)
        .agg(*aliased_exprs(n_payments="count_if(provider_id IS NULL)"))
        .filter("n_payments > 0")
    )


def dead_ends(route_shares: DataFrame, provider_shares: DataFrame) -> DataFrame:
    """Return the routing plan's channels with no valid route weight and routes with no valid provider weight."""
    has_weight = f"({_VALID_WEIGHT_CONDITION}) IS TRUE AS has_weight"
    return (
        route_shares.selectExpr("'type' AS kind", "type AS name", has_weight)
        .union(route_shares.selectExpr("'route'", "route_id", "false"))
        .union(provider_shares.selectExpr("'route'", "route_id", has_weight))
        .groupBy("kind", "name")
        .agg(*aliased_exprs(has_weight="any(has_weight)"))
        .filter("NOT has_weight")
        .drop("has_weight")
    )


def share_drift(payments: DataFrame, route_shares: DataFrame) -> DataFrame:
    """Return the actual and planned traffic share for each observed or planned channel-route pair."""
    actual = payments.filter(present("type", "route_id")).selectExpr(
        "type", "route_id", "1L AS n", "0D AS weight"
    )
    planned = route_shares.selectExpr(
        "type",
        "route_id",
        "0L AS n",
        f"IF({_VALID_WEIGHT_CONDITION}, weight, 0) AS weight",
    )
    pairs = (
        actual.unionByName(planned)
        .groupBy("type", "route_id")
        .agg(*aliased_exprs(n="sum(n)", weight="sum(weight)"))
    )
    return with_global_aggregates(
        pairs, ["type"], channel_n="sum(n)", channel_weight="sum(weight)"
    ).selectExpr(
        "type",
        "route_id",
        "n AS n_payments",
        "coalesce(try_divide(n, channel_n), 0) AS actual_share",
        "coalesce(try_divide(weight, channel_weight), 0) AS planned_share",
    )

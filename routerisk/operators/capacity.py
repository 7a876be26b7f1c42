"""Utilisation of providers' contracted capacity. A *link* is a (route, provider) pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.functions import clock, numeric
from routerisk.functions.expressions import aliased_exprs
from routerisk.operators import stress
from routerisk.operators.lookup import with_global_aggregates
from routerisk.operators.staging import checkpoint

_LINK_KEY = ["route_id", "provider_id"]
_CELL_WINDOW = "OVER (PARTITION BY route_id, time_window)"


def link_utilisation(payments: DataFrame, capacities: DataFrame) -> DataFrame:
    """Compute each link's payment count and capacity for every time window in which its route has traffic.

    Capacity is the link's `capacity_share` of all routed payments; a link without a share is uncapped and adds no
    spare capacity. `excess` is the traffic above capacity. `movable` is the excess that the route's other providers
    can absorb, allocated proportionally across its overloaded links; the rest needs another route or more capacity.
    """
    traffic = stress.filter_routed_payments(payments).groupBy(
        *_LINK_KEY, *aliased_exprs(time_window=clock.time_window())
    )
    traffic = checkpoint(traffic.agg(*aliased_exprs(n_payments="count(*)")))
    capacity_shares = capacities.select(
        *_LINK_KEY, numeric.finite_or_null("capacity_share").alias("share")
    )
    shares_by_window = (
        traffic.select(*stress.CELL_KEY).distinct().join(capacity_shares, "route_id")
    )
    links = traffic.filter("provider_id IS NOT NULL").join(
        shares_by_window, [*_LINK_KEY, "time_window"], "full"
    )
    return (
        with_global_aggregates(
            links.fillna({"n_payments": 0}), of=traffic, n_all="sum(n_payments)"
        )
        .withColumn("capacity", F.expr("share * n_all"))
        .withColumn("excess", F.expr("greatest(n_payments - capacity, 0)"))
        .withColumn(
            "spare", F.expr(f"sum(greatest(capacity - n_payments, 0)) {_CELL_WINDOW}")
        )
        .selectExpr(
            *_LINK_KEY,
            "time_window",
            "n_payments",
            "capacity",
            "try_divide(n_payments, capacity) AS utilisation",
            "excess",
            f"excess * least(try_divide(spare, sum(excess) {_CELL_WINDOW}), 1) AS movable",
        )
    )

"""Network monitoring jobs: risk hotspots, incidents, exposure and traffic rebalancing."""

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.functions import clock
from routerisk.operators import (
    capacity,
    components,
    monitoring,
    rebalancing,
    routing,
    stress,
)
from routerisk.sources.folders import Folder
from routerisk.sources.stored import PartitionedTable
from routerisk.sources.tables import read_payments_and_routes, read_table

_DAILY_STRESS_SCHEMA = {
    "day_no": "bigint",
    "route_id": "string",
    "time_window": "int",
    "volume_in_window": "bigint",
    "q85": "double",
    "window_avg_stress": "double",
    "window_stressed": "int",
    "rolling_failure_rate": "double",
    "input_checksum": "bigint",
}


def backfill_daily_stress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo_days: Iterable[int] = (),
    days_per_pass: int = 92,
) -> DataFrame:
    """Backfill stress scores into a table partitioned by day, scoring each day independently.

    A partition is up to date when its total volume matches the source row count and its checksum matches the current
    payments and routes. Up-to-date partitions are skipped unless listed in `redo_days`. Missing, partially written and
    stale partitions are computed in batches of `days_per_pass` days, so an interruption loses at most one batch.
    """
    payments, routes = read_payments_and_routes(spark, data_dir)
    table = PartitionedTable(
        Folder.for_job(spark, output_dir, "backfill") / "daily_stress",
        _DAILY_STRESS_SCHEMA,
        "day_no",
    )
    source_stats = _day_checksums(payments, routes)
    target_stats_df = (
        table.read()
        .groupBy("day_no")
        .agg(F.sum("volume_in_window"), F.max("input_checksum"))
    )
    target_stats = {day: stats for day, *stats in target_stats_df.collect()}
    redo_days = set(redo_days)
    for day in redo_days.intersection(target_stats).difference(source_stats):
        table.clear(day)

    pending_days = sorted(
        day
        for day, stats in source_stats.items()
        if target_stats.get(day) != stats or day in redo_days
    )
    for days in batched(pending_days, days_per_pass):
        # A range predicate on the stored `step` column is pushed down, so the scan can skip files for other days.
        range_filter = F.col("step").between(
            days[0] * clock.HOURS_PER_DAY, (days[-1] + 1) * clock.HOURS_PER_DAY - 1
        )
        stress_df = monitoring.daily_stress(
            payments.filter(range_filter & clock.day_no().isin(*days)), routes
        )
        checksum_expr = F.expr(
            f"map({', '.join(f'{day}L, {source_stats[day][1]}L' for day in days)})[day_no]"
        )
        table.replace(stress_df.withColumn("input_checksum", checksum_expr))
    return table.read().drop("input_checksum")


def risk_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank route and time-of-day pairs by high-risk payment count, and include their average stress."""
    return monitoring.risk_hotspots(*read_payments_and_routes(spark, data_dir))


def risk_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, risk and timeouts over a cube of route, channel, provider and time of day."""
    return monitoring.risk_subtotals(_payments(spark, data_dir))


def dated_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows in which a route's volume exceeded twice its trailing average for that time of day."""
    return monitoring.dated_volume_spikes(_payments(spark, data_dir))


def sustained_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a route stayed at high risk for three or more consecutive windows."""
    return monitoring.sustained_risk_episodes(_payments(spark, data_dir))


def rising_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows in which a route's timeout count rose while its success rate fell."""
    return monitoring.rising_timeouts(_payments(spark, data_dir))


def provider_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's peak window per day and the route that contributed the most load."""
    return monitoring.provider_bottlenecks(_payments(spark, data_dir))


def top_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten payments per day and channel whose amounts deviate most from the channel baseline."""
    return monitoring.top_amount_anomalies(_payments(spark, data_dir))


def recipient_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipient's total high-risk amount and riskiest route."""
    return monitoring.recipient_exposure(_payments(spark, data_dir))


def approx_affected_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of senders with a timeout at each provider, per day and over the trailing week."""
    return monitoring.approx_affected_senders(_payments(spark, data_dir))


def routing_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's actual traffic share per route with the routing plan."""
    return routing.share_drift(
        _payments(spark, data_dir), read_table(spark, data_dir, "route_shares")
    )


def shared_provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of routes linked by shared providers, within which overload can propagate."""
    return components.shared_provider_groups(_payments(spark, data_dir))


def link_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route-provider link's load above agreed capacity and how much the route's other links can absorb."""
    return capacity.link_utilisation(
        _payments(spark, data_dir), read_table(spark, data_dir, "link_capacity")
    )


def recommend_traffic_shift(
    spark: SparkSession, data_dir: str, policy: rebalancing.ShiftPolicy | None = None
) -> DataFrame:
    """Recommend how much traffic to shift from high-stress to lower-stress routes, and project the resulting stress."""
    share_tables = (
        read_table(spark, data_dir, name)
        for name in ("route_shares", "provider_shares")
    )
    return rebalancing.recommend_shifts(
        *read_payments_and_routes(spark, data_dir), *share_tables, policy
    )


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routed_payments")


def _day_checksums(payments: DataFrame, routes: DataFrame) -> dict[int, list[int]]:
    """Return each day's payment count and an order-independent checksum of all inputs to its stress scores."""
    hash_sum_sql = "sum(CAST(xxhash64({}) AS decimal(20)))".format
    routes_checksum = routes.agg(F.expr(hash_sum_sql("route_id, fragility"))).first()[0]
    checksum_expr = F.expr(
        f"xxhash64({hash_sum_sql('route_id, step, amount')}, '{routes_checksum}')"
    )
    daily_stats_df = (
        stress.filter_routed_payments(payments)
        .groupBy(clock.day_no())
        .agg(F.count("*"), checksum_expr)
    )
    return {day: stats for day, *stats in daily_stats_df.collect()}

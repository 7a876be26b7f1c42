"""Compute each channel's baseline amount by iteratively removing outliers (sigma clipping)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.functions import numeric
from routerisk.functions.expressions import aliased_exprs
from routerisk.operators.lookup import attach, checkpoint_and_check_size
from routerisk.operators.moments import log_amount_moments, merged_moment_aggregates
from routerisk.operators.staging import checkpoint, checkpoint_with_metrics

# Values within this fraction of the distance from the mean to a clipping bound are aggregated as a channel's core.
_CORE_SHARE = 0.6


def trimmed_baselines(payments: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Return each channel's mean and standard deviation of log amounts after clipping at `n_sigma` to convergence.

    Outliers are removed from the tails, so each channel's core is pre-aggregated into a single row, and the
    iterations run on those rows and the distinct tail values instead of on all payments. If a clipping bound
    moves inside a core, the payments are re-aggregated using the narrower bounds.
    """
    amounts = payments.filter("type IS NOT NULL").filter(numeric.has_log_amount())
    amounts = amounts.select("type", numeric.log_amount().alias("log_amount"))
    untrimmed = amounts.groupBy("type").agg(*log_amount_moments())
    channel_stats, can_broadcast = checkpoint_and_check_size(
        _compute_trim_bounds(untrimmed, n_sigma, n_total="sum(n_amounts)", n_rounds="0")
    )

    metrics = {"unsettled": True, "core_is_cut": True}
    while metrics["unsettled"]:
        if metrics["core_is_cut"]:
            partial_moments = checkpoint(
                _aggregate_core_and_tails(
                    attach(
                        amounts,
                        channel_stats,
                        ["type"],
                        "inner",
                        known_small=can_broadcast,
                    ),
                    n_sigma,
                )
            )
        within_bounds = "log_amount_min >= keep_from AND log_amount_max <= keep_to"
        trimmed = _compute_trim_bounds(
            attach(
                partial_moments,
                channel_stats,
                ["type"],
                "inner",
                within_bounds,
                known_small=can_broadcast,
            ),
            n_sigma,
            n_total="max(n_total)",
            n_rounds="max(n_rounds + int(has_outliers))",
            core_from="min(log_amount_min) FILTER (WHERE tail_value IS NULL)",
            core_to="max(log_amount_max) FILTER (WHERE tail_value IS NULL)",
        )
        channel_stats, metrics = checkpoint_with_metrics(
            trimmed,
            unsettled="any(has_outliers)",
            core_is_cut="any(core_from < keep_from OR core_to > keep_to)",
        )
    return channel_stats.select(
        "type", "n_total", "n_kept", "n_rounds", "mean_log_amount", "sd_log_amount"
    )


def _compute_trim_bounds(
    partial_moments: DataFrame, n_sigma: float, **extra_aggs: str
) -> DataFrame:
    """Merge each channel's moments and compute its next bounds. Bounds never widen, so removal is permanent."""
    summary_aggs = aliased_exprs(
        n_kept="sum(n_amounts)",
        smallest="min(log_amount_min)",
        largest="max(log_amount_max)",
    )
    return (
        partial_moments.groupBy("type")
        .agg(*merged_moment_aggregates(), *summary_aggs, *aliased_exprs(**extra_aggs))
        .selectExpr(
            "*",
            f"greatest(smallest, mean_log_amount - {n_sigma}D * sd_log_amount) AS keep_from",
            f"least(largest, mean_log_amount + {n_sigma}D * sd_log_amount) AS keep_to",
        )
        .withColumn("has_outliers", F.expr("smallest < keep_from OR largest > keep_to"))
    )


def _aggregate_core_and_tails(amounts: DataFrame, n_sigma: float) -> DataFrame:
    """Return one row of partial moments for each channel's core and one for each distinct value in its tails."""
    in_core = (
        f"abs(log_amount - mean_log_amount) <= {_CORE_SHARE * n_sigma}D * sd_log_amount"
    )
    return (
        amounts.filter("log_amount >= keep_from AND log_amount <= keep_to")
        .groupBy("type", *aliased_exprs(tail_value=f"IF({in_core}, NULL, log_amount)"))
        .agg(*log_amount_moments())
    )

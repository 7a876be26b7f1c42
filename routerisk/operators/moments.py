"""Mergeable partial aggregates of `log_amount`, so several roll-ups can share one pass over the payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.functions.numeric import stable_sum


def log_amount_moments() -> list[Column]:
    """Return partial aggregates for a subset of a channel: count, sum, sum of squared deviations, min and max."""
    return aliased_exprs(
        n_amounts="count(log_amount)",
        log_amount_sum=stable_sum("log_amount"),
        log_amount_scatter="var_pop(log_amount) * count(log_amount)",
        log_amount_min="min(log_amount)",
        log_amount_max="max(log_amount)",
    )


def merged_moment_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates into `mean_log_amount` and the sample `sd_log_amount`.

    The standard deviation is null unless there are at least two distinct values. The total sum of squared
    deviations is the within-group term plus the between-group term (Chan, Golub and LeVeque, 1979). The latter
    uses covariances, which unlike raw sums of squares are numerically stable when values are close together.
    """
    mean = "sum(log_amount_sum) / sum(n_amounts)"
    partial_mean = "log_amount_sum / n_amounts"
    between_group_ss = f"count(*) * (covar_pop(log_amount_sum, {partial_mean}) - {mean} * covar_pop(n_amounts, {partial_mean}))"
    stddev = f"sqrt(try_divide(sum(log_amount_scatter) + greatest({between_group_ss}, 0), sum(n_amounts) - 1))"
    # The last digits of a variance depend on row order. Round them off so reruns produce identical features.
    rounded_stddev = f"try_cast(format_string('%.12e', {stddev}) AS double)"
    return aliased_exprs(
        mean_log_amount=stable_sum("log_amount_sum") / F.sum("n_amounts"),
        sd_log_amount=f"IF(min(log_amount_min) < max(log_amount_max), {rounded_stddev}, NULL)",
    )


def channel_baselines(partial_moments: DataFrame) -> DataFrame:
    """Compute `mean_log_amount` and `sd_log_amount` per channel from `log_amount_moments` partial aggregates."""
    return (
        partial_moments.filter("type IS NOT NULL AND n_amounts > 0")
        .groupBy("type")
        .agg(*merged_moment_aggregates())
    )

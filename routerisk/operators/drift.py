"""Feature drift relative to the training baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.config import MODEL_FEATURES, TOLERANCE
from routerisk.functions.expressions import aliased_exprs
from routerisk.operators.quantiles import values_at_ranks
from routerisk.operators.staging import checkpoint, stage

_BINS = 10

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_BIN_SHARE = 0.0001


def population_stability(
    baseline: DataFrame, current: DataFrame, period_col: str
) -> DataFrame:
    """Compute the population stability index (`psi`) of `current` against `baseline`, per feature and period.

    Bin edges are the exact deciles of the baseline. As a rule of thumb, a PSI above 0.25 calls for retraining.
    Returns no rows if the baseline is empty.
    """
    baseline = stage(baseline.select(*MODEL_FEATURES)).unpivot(
        [], list(MODEL_FEATURES), "feature", "value"
    )
    current = current.unpivot([period_col], list(MODEL_FEATURES), "feature", "value")
    decile_ranks = {f"cut_{k}": f"(({k} * n - 1) DIV {_BINS})" for k in range(1, _BINS)}
    # Safe to broadcast: one row per feature.
    bin_edges = F.broadcast(
        checkpoint(values_at_ranks(baseline, "feature", "value", decile_ranks))
    )
    bin_index = F.expr(
        " + ".join(
            f"int(value - {edge_col} > {TOLERANCE}D)" for edge_col in decile_ranks
        )
    )
    bin_shares = f"array({', '.join(f'greatest(avg(int(bin = {k})), {_MIN_BIN_SHARE}D)' for k in range(_BINS))})"

    def assign_bins(df: DataFrame) -> DataFrame:
        return df.join(bin_edges, "feature").withColumn("bin", bin_index)

    expected = (
        assign_bins(baseline)
        .groupBy("feature")
        .agg(*aliased_exprs(n_baseline="count(*)", expected=bin_shares))
    )
    observed = (
        assign_bins(current)
        .groupBy(period_col, "feature")
        .agg(*aliased_exprs(n_new="count(*)", observed=bin_shares))
    )
    psi = "aggregate(zip_with(observed, expected, (a, b) -> (a - b) * ln(a / b)), 0D, (total, term) -> total + term)"
    return observed.join(expected, "feature").selectExpr(
        period_col, "feature", "n_baseline", "n_new", f"{psi} AS psi"
    )

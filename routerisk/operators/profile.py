"""Descriptive statistics of payments for the exploratory charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.functions import clock, numeric
from routerisk.functions.expressions import explode_rows, aliased_exprs, present, quote
from routerisk.operators.lookup import attach
from routerisk.operators.ordering import with_position
from routerisk.operators.quantiles import exact_quantiles

HISTOGRAM_BINS = 80

# Distance from the quartiles to the box plot fences, as a multiple of the interquartile range.
WHISKER_IQR_FACTOR = 1.5


def type_counts(payments: DataFrame) -> DataFrame:
    """Count payments per channel, with `sort_position` starting at 1 for the most frequent."""
    counts = (
        payments.filter("type IS NOT NULL")
        .groupBy("type")
        .agg(*aliased_exprs(n="count(*)"))
    )
    return with_position(counts, [F.desc("n"), "type"]).selectExpr(
        "type", "int(position + 1) AS sort_position", "n"
    )


def hourly_volume(payments: DataFrame) -> DataFrame:
    """Count payments per observed hour of day."""
    return (
        payments.filter("step IS NOT NULL")
        .groupBy(*aliased_exprs(hour_of_day=clock.hour_of_day()))
        .agg(*aliased_exprs(n="count(*)"))
    )


def amount_histogram(payments: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute equal-width histograms of the finite amounts ('raw') and their logarithms ('log').

    Empty bins are included, and the last bin includes the maximum. A scale with no values produces no rows.
    """
    values = payments.filter(numeric.is_finite("amount")).select(
        *aliased_exprs(raw="amount", log=numeric.log_amount())
    )
    bounds = values.agg(
        *aliased_exprs(
            raw="array(min(raw), max(raw))",
            log="array(log1p(min(IF(raw > -1, raw, NULL))), log1p(max(raw)))",
        )
    ).first()
    axes = {
        scale: _HistogramAxis(low, high, bins)
        for scale, (low, high) in bounds.asDict().items()
        if low is not None
    }
    spark = payments.sparkSession
    if not axes:
        return spark.createDataFrame(
            [], "amount_scale string, bin int, bin_lo double, bin_hi double, n bigint"
        )

    empty_bins = spark.range(bins, numPartitions=1).selectExpr(
        *(f"int(id) AS {scale}" for scale in axes), "0L AS n"
    )
    binned = values.withColumns(
        {f"{scale}_guess": axis.guess(scale) for scale, axis in axes.items()}
    ).select(
        *aliased_exprs(
            **{
                scale: axis.bin(scale, f"{scale}_guess") for scale, axis in axes.items()
            },
            n="1L",
        )
    )
    scale_rows = (
        {
            "amount_scale": quote(scale),
            "bin": scale,
            "bin_lo": axis.edge(scale),
            "bin_hi": axis.edge(f"{scale} + 1"),
        }
        for scale, axis in axes.items()
    )
    return (
        binned.unionByName(empty_bins)
        .groupBy(*axes)
        .agg(*aliased_exprs(n="sum(n)"))
        .select(explode_rows(scale_rows), "n")
        .filter("bin IS NOT NULL")
        .groupBy("amount_scale", "bin", "bin_lo", "bin_hi")
        .agg(*aliased_exprs(n="sum(n)"))
    )


def amount_box_stats(payments: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count of the finite amounts in each channel."""
    amounts = (
        payments.filter("type IS NOT NULL")
        .filter(numeric.is_finite("amount"))
        .select("type", "amount")
    )
    quartiles = exact_quantiles(
        amounts, "type", "amount", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    lower_fence = f"q1 - {WHISKER_IQR_FACTOR}D * (q3 - q1)"
    upper_fence = f"q3 + {WHISKER_IQR_FACTOR}D * (q3 - q1)"
    return (
        attach(amounts, quartiles, ["type"], "inner")
        .groupBy("type")
        .agg(
            *aliased_exprs(
                **{column: f"max({column})" for column in ("n", "q1", "median", "q3")},
                whisker_lo=f"least(min(amount) FILTER (WHERE amount >= {lower_fence}), max(q1))",
                whisker_hi=f"greatest(max(amount) FILTER (WHERE amount <= {upper_fence}), max(q3))",
                n_outliers=f"count_if(amount < {lower_fence} OR amount > {upper_fence})",
            )
        )
    )


def approx_amount_quantiles(payments: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the amount quartiles and 99th percentile per route and channel in a single pass.

    The relative rank error within each group is at most `1 / accuracy`.
    """
    percentiles = (25, 50, 75, 99)
    estimates = f"percentile_approx(amount, array({', '.join(f'{p / 100}D' for p in percentiles)}), {accuracy})"
    return (
        payments.filter(present("route_id", "type"))
        .filter(numeric.is_finite("amount"))
        .groupBy("route_id", "type")
        .agg(*aliased_exprs(n="count(*)", estimates=estimates))
        .selectExpr(
            "route_id",
            "type",
            "n",
            *(f"estimates[{index}] AS p{p}" for index, p in enumerate(percentiles)),
        )
    )


class _HistogramAxis:
    """Equal-width bins from `low` to `high`. A zero-width range is padded by 0.5 on both sides."""

    def __init__(self, low: float, high: float, bins: int):
        margin = 0.5 if low == high else 0.0
        self.low = low - margin
        self.high = high + margin
        self.bins = bins
        self.width = (self.high / 2 - self.low / 2) / bins * 2

    def edge(self, index: str) -> str:
        return f"IF({index} = {self.bins}, {self.high}D, ({index}) * {self.width}D + ({self.low}D))"

    def guess(self, value: str) -> Column:
        return F.expr(
            f"int(least(try_divide({value} - ({self.low}D), {self.width}D), {self.bins - 1}))"
        )

    def bin(self, value: str, estimated_bin: str) -> str:
        """Return SQL that corrects `estimated_bin` against the reported bin edges.

        Floating-point division can be off by one bin for a value on an edge.
        """
        return f"""CASE WHEN {value} < {self.edge(estimated_bin)} THEN {estimated_bin} - 1
                        WHEN {value} >= {self.edge(f"{estimated_bin} + 1")} THEN least({estimated_bin} + 1, {self.bins - 1})
                        WHEN {value} IS NOT NULL THEN {estimated_bin} END"""

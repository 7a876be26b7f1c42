"""Operations dashboard tables derived from a forecast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.config import RISK_LEVELS
from routerisk.functions import numeric, risk
from routerisk.functions.expressions import (
    explode_rows,
    aliased_exprs,
    quote,
    quote_all,
)
from routerisk.operators.lookup import attach
from routerisk.operators.ordering import running_totals, with_position
from routerisk.sources.schemas import FORECAST_SCHEMA

# Risk levels selected by default, and the maximum number of alerts in a feed.
DEFAULT_RISKS = ("High", "Medium")
ALERT_FEED_LENGTH = 8

# Maps each filter dimension to its forecast column.
DIMENSIONS = {"route": "route", "channel": "channel", "window": "time_window_label"}


@dataclass(frozen=True)
class Selection:
    """A dashboard filter. None matches every value, and an empty list matches nothing."""

    risks: Sequence[str] | None = DEFAULT_RISKS
    routes: Sequence[str] | None = None
    channels: Sequence[str] | None = None
    windows: Sequence[str] | None = None

    def apply(self, forecast: DataFrame) -> DataFrame:
        """Return the forecast rows that match this filter."""
        selections = (self.risks, self.routes, self.channels, self.windows)
        for column, allowed_values in zip(
            ("failure_risk", *DIMENSIONS.values()), selections
        ):
            if allowed_values is not None:
                forecast = forecast.filter(F.col(column).isin(list(allowed_values)))
        return forecast


def risk_count_aggregates(weight: str = "1") -> list[Column]:
    """Build the `n_high`, `n_medium`, `n_low` and `n_total` aggregates. The total includes invalid and null levels."""
    return [
        *risk.level_counts(weight=weight),
        *aliased_exprs(n_total=f"coalesce(sum({weight}), 0)"),
    ]


def count_combinations(forecast: DataFrame) -> DataFrame:
    """Pre-aggregate `n_rows` by the filterable columns. Totals and filter options can be derived from the result."""
    return forecast.groupBy("failure_risk", *DIMENSIONS.values()).agg(
        *aliased_exprs(n_rows="count(*)")
    )


def risk_kpis(forecast: DataFrame, weight: str = "1") -> DataFrame:
    """Return one row with the count and integer percentage of each risk level, and the total."""
    percentages = {
        f"pct_{level}": numeric.rounded_quotient(f"100 * n_{level}", "n_total").cast(
            "int"
        )
        for level in map(str.lower, RISK_LEVELS)
    }
    return forecast.agg(*risk_count_aggregates(weight)).withColumns(percentages)


def risk_crosstab(forecast: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Cross-tabulate `column` by risk level. The result always has High, Medium and Low columns."""
    counts = (
        forecast.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*risk.level_counts(weight=weight))
    )
    return counts.toDF(column, *RISK_LEVELS)


def filter_options(forecast: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each dimension, numbered from 1 in code point order."""
    options = (
        forecast.select(
            explode_rows(
                {"dimension": quote(name), "choice": column}
                for name, column in DIMENSIONS.items()
            )
        )
        .filter("choice IS NOT NULL")
        .distinct()
        .withColumn("choices", F.lit(1))
    )
    return running_totals(options, ["dimension"], ["choice"], "choices").selectExpr(
        "dimension", "choice", "int(choices_running) AS sort_position"
    )


def match_filters(forecast: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return each forecast row once per matching saved filter, with that `filter_id`.

    Filters are exploded into (risk level, route) join keys, so a row only joins to filters that select its level
    and either its route or all routes. The channel and window lists are applied as a residual join condition.
    """
    # The empty route key is a wildcard; the '=' prefix distinguishes it from a route with an empty name.
    risk_levels = (
        f"array_distinct(coalesce(risk_list, array({quote_all(DEFAULT_RISKS)})))"
    )
    route_keys = "coalesce(transform(array_distinct(route_list), name -> '=' || name), array(''))"
    filter_index = saved_filters.withColumn(
        "failure_risk", F.expr(f"explode({risk_levels})")
    ).selectExpr(
        "filter_id",
        "failure_risk",
        f"explode({route_keys}) AS route_key",
        "channel_list",
        "window_list",
    )
    keyed_forecast = forecast.selectExpr(
        "*", "explode(array('=' || route, '')) AS route_key"
    )
    join_condition = """(channel_list IS NULL OR array_contains(channel_list, channel))
                AND (window_list IS NULL OR array_contains(window_list, time_window_label))"""
    return attach(
        keyed_forecast,
        filter_index,
        ["failure_risk", "route_key"],
        "inner",
        join_condition,
    ).select("filter_id", *forecast.columns)


def count_matches(forecast: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Count the forecast rows that match each saved filter, including filters with no matches."""
    matched = match_filters(count_combinations(forecast), saved_filters).select(
        "filter_id", "n_rows"
    )
    zero_counts = saved_filters.selectExpr("filter_id", "0L AS n_rows")
    return (
        matched.unionByName(zero_counts)
        .groupBy("filter_id")
        .agg(*aliased_exprs(n_rows="sum(n_rows)"))
    )


def sort_by_severity(forecast: DataFrame) -> DataFrame:
    """Return rows with a valid risk level and a zero-based `sort_position`: most severe first, then file order."""
    valid_rows = forecast.filter(risk.is_risk_level()).select(
        "row_no", risk.severity_rank().alias("severity"), *FORECAST_SCHEMA
    )
    ordered = with_position(valid_rows, ["severity", "row_no"], "sort_position")
    return ordered.select("row_no", "sort_position", "severity", *FORECAST_SCHEMA)


def alert_feed(forecast: DataFrame, max_alerts: int = ALERT_FEED_LENGTH) -> DataFrame:
    """Return the first `max_alerts` High-risk rows in file order as numbered alert messages."""
    return (
        forecast.filter("failure_risk = 'High'")
        .orderBy("row_no")
        .limit(max_alerts)
        .select("row_no", risk.alert_message().alias("message"))
        .agg(*aliased_exprs(feed="sort_array(collect_list(struct(row_no, message)))"))
        .selectExpr("posexplode(feed) AS (place, alert)")
        .selectExpr("place + 1 AS alert_no", "alert.*")
    )


def alert_feeds(
    forecast: DataFrame, saved_filters: DataFrame, max_alerts: int = ALERT_FEED_LENGTH
) -> DataFrame:
    """Build the alert feed for every saved filter.

    Rows with the same route, channel and window match the same filters, so only the first `max_alerts` per group
    can appear in any feed. Spark applies these rank limits before the shuffle, so hot keys do not cause skew.
    """

    def limit_per_group(df: DataFrame, partition_by: str) -> DataFrame:
        ranked = df.withColumn(
            "alert_no",
            F.expr(f"row_number() OVER (PARTITION BY {partition_by} ORDER BY row_no)"),
        )
        return ranked.filter(f"alert_no <= {max_alerts}")

    candidates = limit_per_group(
        forecast.filter("failure_risk = 'High'"), ", ".join(DIMENSIONS.values())
    )
    feeds = limit_per_group(match_filters(candidates, saved_filters), "filter_id")
    return feeds.select(
        "filter_id", "alert_no", "row_no", risk.alert_message().alias("message")
    )

"""Route forecast: risk level, likely reason and recommended action per route, channel, time of day and provider."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.functions import clock, risk
from routerisk.functions.expressions import aliased_exprs, present, quote
from routerisk.operators import stress
from routerisk.operators.features import NetworkStatistics, summarise_traffic
from routerisk.operators.ordering import with_previous
from routerisk.sources.schemas import FORECAST_KEY

# Payment columns from which the forecast key is derived.
GROUP_KEY = ("route_id", "type", "time_window", "provider_id")

METRIC_COLUMNS = (
    "failure_risk",
    "transaction_count",
    "volume_spike_ratio",
    "timeout_rate_pct",
    "success_rate_pct",
)
CONTEXT_SIGNALS = (
    "volume_spike_ratio",
    "rolling_failure_rate",
    "provider_load_norm",
    "route_fragility",
)


@dataclass(frozen=True)
class AdviceRule:
    """A likely reason and recommended action for forecast rows that match the SQL `condition`."""

    condition: str
    reason: str
    action: str


# The first matching rule applies. Actions are suggestions for manual review and never block a payment.
ADVICE_RULES = (
    AdviceRule("failure_risk = 'Low'", "Normal conditions", "No action needed"),
    AdviceRule(
        "volume_spike_ratio >= 1.5",
        "Volume spike on the route",
        "Consider shifting traffic to calmer routes",
    ),
    AdviceRule(
        "rolling_failure_rate >= 0.6",
        "High rolling failure rate: sustained stress",
        "Escalate to the route owner",
    ),
    AdviceRule(
        "provider_load_norm >= 0.8",
        "Heavy provider load",
        "Check the provider's capacity",
    ),
    AdviceRule(
        "route_fragility >= 0.5", "High route fragility", "Prepare a fallback route"
    ),
    AdviceRule(
        "timeout_rate >= 0.15",
        "Elevated timeout rate",
        "Check switch and network health",
    ),
    AdviceRule("true", "No single signal stands out", "Keep monitoring"),
)


def forecast_aggregates(
    risk_col: str, weight: str = "1", timeout_rate: str = "double(timed_out)"
) -> list[Column]:
    """Return additive aggregates for a forecast group: counts of risk levels, payments, timeouts and known outcomes."""
    return [
        *risk.level_counts(risk_col, weight),
        *aliased_exprs(
            transaction_count=f"sum({weight})",
            n_timeouts=f"sum({timeout_rate} * {weight})",
            n_outcomes=f"sum(IF({timeout_rate} IS NULL, 0, {weight}))",
        ),
    ]


def with_forecast_columns(aggregated: DataFrame) -> DataFrame:
    """Add the dashboard key columns, most frequent risk level and timeout metrics to aggregated groups."""
    return aggregated.withColumns(
        {
            "route": F.col("route_id"),
            "channel": F.col("type"),
            "time_window_label": clock.time_window_label("time_window"),
            "provider": F.col("provider_id"),
            "failure_risk": risk.most_frequent_risk(),
            "timeout_rate": F.try_divide("n_timeouts", "n_outcomes"),
        }
    ).selectExpr(
        "*",
        "100 * timeout_rate AS timeout_rate_pct",
        "100 - 100 * timeout_rate AS success_rate_pct",
    )


def with_advice(
    forecast: DataFrame, rules: Sequence[AdviceRule] = ADVICE_RULES
) -> DataFrame:
    """Add `reason` and `recommended_action` from the first rule that matches each row."""

    def first_match(values: Sequence[str]) -> Column:
        cases = (
            f"WHEN {rule.condition} THEN {quote(value)}"
            for rule, value in zip(rules, values)
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    return forecast.withColumns(
        {
            "reason": first_match([rule.reason for rule in rules]),
            "recommended_action": first_match([rule.action for rule in rules]),
        }
    )


def build_forecast_with_advice(
    features: DataFrame,
    risk_col: str,
    weight: str = "1",
    timeout_rate: str = "double(timed_out)",
) -> DataFrame:
    """Aggregate feature rows into a forecast with context signals and advice.

    `risk_col` holds each row's risk level, `weight` is the number of payments the row represents, and
    `timeout_rate` is the fraction of those that timed out, or null if unknown.
    """
    # Context signals are constant within a group.
    signals = aliased_exprs(**{signal: f"max({signal})" for signal in CONTEXT_SIGNALS})
    count_exprs = forecast_aggregates(risk_col, weight, timeout_rate)
    aggregated = (
        features.filter(present("type", "provider_id"))
        .groupBy(*GROUP_KEY)
        .agg(*count_exprs, *signals)
    )
    return with_advice(with_forecast_columns(aggregated))


def build_forecast_from_labels(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Build a forecast with advice from existing risk labels, in a single pass over the payments."""
    traffic, can_broadcast = summarise_traffic(payments, "failure_risk", "timed_out")
    labelled = traffic.filter(risk.is_risk_level()).withColumn(
        "time_window", clock.time_window("hour_of_day")
    )
    features = NetworkStatistics.of_traffic(
        traffic, can_broadcast, routes
    ).with_context(labelled)
    return build_forecast_with_advice(features, "failure_risk", "n_payments")


def route_forecast(predictions: DataFrame) -> DataFrame:
    """Return each model's most frequent prediction per route, channel, time of day and provider."""
    aggregated = _aggregate_predictions(predictions).filter(
        present("type", "provider_id")
    )
    return with_forecast_columns(aggregated).select(
        "model_name", *FORECAST_KEY, *METRIC_COLUMNS
    )


def main_provider_forecast(predictions: DataFrame) -> DataFrame:
    """Like `route_forecast`, but aggregate across providers and report the one with the most payments."""
    count_cols = (
        "n_high",
        "n_medium",
        "n_low",
        "transaction_count",
        "n_timeouts",
        "n_outcomes",
    )
    top_provider = "min_by(provider_id, struct(-transaction_count, provider_id)) FILTER (WHERE provider_id IS NOT NULL)"
    aggregated = (
        _aggregate_predictions(predictions)
        .filter("type IS NOT NULL")
        .groupBy("model_name", "route_id", "type", "time_window", "volume_spike_ratio")
        .agg(
            *aliased_exprs(
                provider_id=top_provider,
                **{column: f"sum({column})" for column in count_cols},
            )
        )
    )
    return with_forecast_columns(aggregated).select(
        "model_name", *FORECAST_KEY, *METRIC_COLUMNS
    )


def risk_changes(forecast: DataFrame) -> DataFrame:
    """Return forecasts whose risk level changed since the previous forecast for the same key, with the direction."""
    valid_forecasts = forecast.filter(present(*FORECAST_KEY, "issued_step")).filter(
        risk.is_risk_level()
    )
    valid_forecasts = valid_forecasts.select(
        "row_no", *FORECAST_KEY, "issued_step", risk.severity_rank().alias("severity")
    )
    return (
        with_previous(
            valid_forecasts,
            FORECAST_KEY,
            ["issued_step", "row_no"],
            "severity",
            "previous_severity",
        )
        .filter("severity <> previous_severity")
        .select(
            "row_no",
            *FORECAST_KEY,
            "issued_step",
            *aliased_exprs(
                previous_risk=risk.severity_to_risk_level("previous_severity"),
                failure_risk=risk.severity_to_risk_level(),
                direction="IF(severity < previous_severity, 'up', 'down')",
            ),
        )
    )


def outcomes_by_forecast_risk(payments: DataFrame, forecast: DataFrame) -> DataFrame:
    """Count payments, labels and timeouts per route and active forecast level ('None' if there is no forecast).

    This implements an as-of join as a union and a window. Both sides are aggregated to one row per key and
    hour, then the latest earlier forecast is forward-filled onto each payment row. Regardless of skew, each
    window partition has at most two rows per hour of history.
    """
    hourly_payments = (
        stress.filter_routed_payments(payments)
        .groupBy(
            *aliased_exprs(route="route_id", channel="type", provider="provider_id"),
            "step",
        )
        .agg(
            *aliased_exprs(n_payments="count(*)"),
            *risk.level_counts(),
            *aliased_exprs(n_timeouts="count_if(timed_out)"),
        )
        .withColumn("time_window_label", clock.time_window_label())
    )
    hourly_forecasts = (
        forecast.filter(present(*FORECAST_KEY, "issued_step"))
        .filter(risk.is_risk_level())
        .groupBy(*FORECAST_KEY, *aliased_exprs(step="issued_step"))
        .agg(F.max_by(risk.severity_rank(), "row_no").alias("severity"))
    )
    # Payment rows have a null severity and sort first, so a forecast takes effect the hour after it is issued.
    as_of_window = f"PARTITION BY {', '.join(FORECAST_KEY)} ORDER BY step, severity NULLS FIRST ROWS UNBOUNDED PRECEDING"
    count_cols = ("n_payments", "n_high", "n_medium", "n_low", "n_timeouts")
    return (
        hourly_payments.unionByName(hourly_forecasts, allowMissingColumns=True)
        .withColumn(
            "in_force", F.expr(f"last(severity) IGNORE NULLS OVER ({as_of_window})")
        )
        .filter("n_payments IS NOT NULL")
        .groupBy(
            *aliased_exprs(
                route_id="route",
                forecast_risk=F.coalesce(
                    risk.severity_to_risk_level("in_force"), F.lit("None")
                ),
            )
        )
        .agg(*aliased_exprs(**{column: f"sum({column})" for column in count_cols}))
    )


def _aggregate_predictions(predictions: DataFrame) -> DataFrame:
    """Aggregate per model and group, keeping null channels and providers, and add the cell's volume spike ratio."""
    route_partition = "PARTITION BY model_name, route_id"
    cell_volume = f"sum(transaction_count) OVER ({route_partition}, time_window)"
    window_count = f"size(collect_set(time_window) OVER ({route_partition}))"
    avg_volume = f"sum(transaction_count) OVER ({route_partition}) / {window_count}"
    return (
        stress.filter_routed_payments(predictions)
        .withColumn("time_window", clock.time_window())
        .groupBy("model_name", *GROUP_KEY)
        .agg(*forecast_aggregates("predicted_risk"))
        .selectExpr("*", f"{cell_volume} / ({avg_volume}) AS volume_spike_ratio")
    )

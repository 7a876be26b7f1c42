"""Model-based route forecasts, and feature attributions for the High-risk ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.config import MODEL_FEATURES
from routerisk.functions.expressions import aliased_exprs, present, quote_all
from routerisk.ml.classifiers import RiskClassifier
from routerisk.operators import forecast
from routerisk.operators.features import select_model_features
from routerisk.operators.lookup import attach
from routerisk.operators.staging import stage
from routerisk.sources.schemas import FORECAST_KEY

# Human-readable feature names used in the reason text.
FEATURE_DESCRIPTIONS = {
    "log_amount": "payment size",
    "hour_of_day": "hour of day",
    "is_peak_hour": "share of evening-peak traffic",
    "hour_risk_weight": "riskiness of the time of day",
    "route_fragility": "route fragility",
    "volume_in_window": "traffic on the route",
    "avg_log_amount_in_window": "typical payment size on the route",
    "vol_norm": "traffic against other routes",
    "amt_norm": "payment size against other routes",
    "volume_spike_ratio": "traffic against the route's own norm",
    "amount_channel_deviation": "payment size against the channel's norm",
    "rolling_failure_rate": "stress over the last windows",
    "provider_load_norm": "provider load",
}


def score_features(
    features: DataFrame, model: RiskClassifier, *extra_columns: str
) -> DataFrame:
    """Predict the risk of every payment in a feature table, keeping the forecast inputs and `extra_columns`.

    The `signals` struct preserves the context signals as they were before nulls were filled with 0.
    """
    df = features.withColumn("signals", F.struct(*forecast.CONTEXT_SIGNALS))
    return model.predict(
        select_model_features(
            df, *extra_columns, *forecast.GROUP_KEY, "timeout_rate", "signals"
        )
    )


def aggregate_predictions(scored: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate `score_features` output into a forecast with reasons and actions, weighting each row by `weight`."""
    df = scored.selectExpr(
        *forecast.GROUP_KEY,
        "timeout_rate",
        "signals.*",
        "predicted_risk",
        f"{weight} AS n_payments",
    )
    return forecast.build_forecast_with_advice(
        df, "predicted_risk", "n_payments", "timeout_rate"
    )


def forecast_from_features(features: DataFrame, model: RiskClassifier) -> DataFrame:
    """Build the `aggregate_predictions` forecast from a feature table.

    Payments are grouped by model signature, and each group is scored once.
    """
    signals = {f"_{name}": F.col(name) for name in forecast.CONTEXT_SIGNALS}
    df = select_model_features(
        features.withColumns(signals), *forecast.GROUP_KEY, "timeout_rate", *signals
    )
    agg_exprs = {
        "n": "count(*)",
        "timeout_rate": "avg(timeout_rate)",
        "signals": f"struct({', '.join(f'max(_{name}) AS {name}' for name in forecast.CONTEXT_SIGNALS)})",
    }
    signature_groups = (
        model.with_signature(df)
        .groupBy(
            *forecast.GROUP_KEY,
            "signature",
            *aliased_exprs(has_outcome="timeout_rate IS NOT NULL"),
        )
        .agg(
            *aliased_exprs(
                **agg_exprs, **{name: f"min({name})" for name in MODEL_FEATURES}
            )
        )
    )
    return aggregate_predictions(model.predict(signature_groups), weight="n")


def high_risk_contributions(scored: DataFrame, model: RiskClassifier) -> DataFrame:
    """Compute each feature's contribution to the mean `p_high` of every High forecast.

    Starting from a baseline payment, features are set to their actual values one at a time, once in vector order
    and once in reverse. A feature's `contribution` is the mean of its two marginal changes in `p_high`. This
    estimates its Shapley value, and is exact if feature interactions are at most pairwise. A forecast's
    contributions always sum to its `p_high` minus the baseline's.
    """
    scored = stage(scored.filter(present("type", "provider_id")))
    baseline = [f"{value}D" for value in _compute_baseline_features(scored)]
    high_risk_keys = (
        aggregate_predictions(scored)
        .filter("failure_risk = 'High'")
        .select(*forecast.GROUP_KEY, *FORECAST_KEY)
    )

    # Blend `b` uses actual values for the features before index `b` or, if `b > n_features`, for those from
    # `b - n_features` onwards. The rest use baseline values.
    n_features = len(MODEL_FEATURES)
    blended_features = {
        name: F.expr(
            f"IF(blend > {index} AND blend <= {n_features + index}, {name}, {baseline[index]})"
        )
        for index, name in enumerate(MODEL_FEATURES)
    }
    # Payments with the same signature have blends that score identically, so one row represents all `n`.
    sums_expr = f"array({', '.join(f'sum({name})' for name in MODEL_FEATURES)})"
    blended_df = (
        model.with_signature(
            attach(scored, high_risk_keys, forecast.GROUP_KEY, "inner").select(
                *FORECAST_KEY, *MODEL_FEATURES
            )
        )
        .groupBy(*FORECAST_KEY, "signature")
        .agg(
            *aliased_exprs(
                n="count(*)",
                sums=sums_expr,
                **{name: f"min({name})" for name in MODEL_FEATURES},
            )
        )
        .withColumn("blend", F.expr(f"explode(sequence(0, {2 * n_features - 1}))"))
        .withColumns(blended_features)
    )
    mean_exprs = {
        "p_high": "sum(n * p_high) / sum(n)",
        "value": "sum(get(sums, blend)) / sum(n)",
    }
    blend_scores = (
        model.predict(blended_df)
        .groupBy(*FORECAST_KEY, "blend")
        .agg(*aliased_exprs(transaction_count="sum(n)", **mean_exprs))
        .groupBy(*FORECAST_KEY, "transaction_count")
        .agg(
            *aliased_exprs(
                walk="sort_array(collect_list(struct(blend, p_high, value)))"
            )
        )
    )
    forward_delta = "walk[index + 1].p_high - walk[index].p_high"
    reverse_delta = f"walk[{n_features} + index].p_high - walk[({n_features} + index + 1) % {2 * n_features}].p_high"
    return blend_scores.selectExpr(
        "*", f"posexplode(array({quote_all(MODEL_FEATURES)})) AS (index, feature)"
    ).selectExpr(
        *FORECAST_KEY,
        "transaction_count",
        f"walk[{n_features}].p_high AS p_high",
        "walk[0].p_high AS typical_p_high",
        "feature",
        "walk[index].value AS feature_value",
        f"array({', '.join(baseline)})[index] AS typical_value",
        f"({forward_delta} + {reverse_delta}) / 2 AS contribution",
    )


def rank_top_reasons(contributions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return up to `top_n` features per forecast, ranked by contribution, with reason text.

    The top feature is always kept, and the others only if their contribution is positive.
    """
    window_spec = (
        f"PARTITION BY {', '.join(FORECAST_KEY)} ORDER BY contribution DESC, feature"
    )
    description = f"map({quote_all(text for item in FEATURE_DESCRIPTIONS.items() for text in item)})[feature]"
    reason = f"""format_string('%s %s changes the chance of High by %+.0f points',
                               IF(feature_value >= typical_value, 'Higher', 'Lower'), {description}, 100 * contribution)"""
    return (
        contributions.withColumn(
            "feature_rank", F.expr(f"row_number() OVER ({window_spec})")
        )
        .filter(f"feature_rank <= {top_n} AND (feature_rank = 1 OR contribution > 0)")
        .withColumn("reason", F.expr(reason))
    )


def _compute_baseline_features(scored: DataFrame) -> list[float]:
    """Return each feature's median over payments not predicted High, or over all payments if all are High.

    Means are unsuitable because they can be values the model never saw, such as a peak flag of 0.3. Rounding
    bounds the number of distinct values that the exact median has to hold in memory.
    """
    medians = (f"percentile(round({name}, 3), 0.5)" for name in MODEL_FEATURES)
    baseline_df = scored.selectExpr(
        *(
            f"coalesce({median} FILTER (WHERE predicted_risk <> 'High'), {median}, 0)"
            for median in medians
        )
    )
    return list(baseline_df.first())

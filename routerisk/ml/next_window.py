"""Forecast a route's share of High-risk payments in a dated window, using only data from before that window."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.config import HISTORY_CUTOFF_STEP, SEED, WINDOW_HOURS
from routerisk.functions import clock, numeric, risk
from routerisk.functions.expressions import aliased_exprs
from routerisk.ml.classifiers import repartition_deterministically
from routerisk.operators import stress
from routerisk.operators.staging import checkpoint_with_metrics

_REGRESSOR_PARAMS = {
    "numTrees": 20,
    "maxDepth": 8,
    "featureSubsetStrategy": "0.5",
    "minInstancesPerNode": 5,
}

# Window specs for the per-route lookback features. Every frame ends before the current window.
_ROUTE_LOOKBACK_TEMPLATE = "PARTITION BY route_id ORDER BY window_start RANGE BETWEEN {} PRECEDING AND 1 PRECEDING"
_LOOKBACK_WINDOWS = {
    "last_window": _ROUTE_LOOKBACK_TEMPLATE.format(WINDOW_HOURS),
    "last_day": _ROUTE_LOOKBACK_TEMPLATE.format(clock.HOURS_PER_DAY),
    "ever": _ROUTE_LOOKBACK_TEMPLATE.format("UNBOUNDED"),
    "same_time": _ROUTE_LOOKBACK_TEMPLATE.replace(
        "route_id", "route_id, time_window"
    ).format("UNBOUNDED"),
}

# Sentinel for features that are not available yet; valid feature values are non-negative.
_MISSING_VALUE = -1


def window_history(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Return `n_labelled`, `actual_high_share` and point-in-time `inputs` per route and labelled dated window."""
    windows = (
        stress.to_traffic_measures(payments)
        .groupBy("route_id", *aliased_exprs(window_start=clock.window_start()))
        .agg(
            *aliased_exprs(
                n_payments="count(*)",
                n_labelled=F.count_if(risk.is_risk_level()),
                n_high="count_if(failure_risk = 'High')",
                n_low="count_if(failure_risk = 'Low')",
                n_timeouts="count_if(timed_out)",
                log_amount_sum=numeric.stable_sum("log_amount"),
            )
        )
        .join(stress.route_fragilities(routes), "route_id", "left")
        .withColumn("time_window", clock.time_window("window_start"))
        .withColumn("hour_risk_weight", clock.hour_risk_weight("time_window"))
    )
    # Smooth class shares towards a uniform prior, so that small samples do not produce extreme values.
    lookback_exprs = {}
    for name, window_spec in _LOOKBACK_WINDOWS.items():
        window_sum = f"sum({{}}) OVER ({window_spec})".format
        lookback_exprs |= {
            f"{name}_high": f"({window_sum('n_high')} + 1 / 3) / ({window_sum('n_labelled')} + 1)",
            f"{name}_low": f"({window_sum('n_low')} + 1 / 3) / ({window_sum('n_labelled')} + 1)",
            f"{name}_timeouts": f"{window_sum('n_timeouts')} / ({window_sum('n_payments')} + 1)",
            f"{name}_amount": f"{window_sum('log_amount_sum')} / {window_sum('n_payments')}",
            f"{name}_volume": f"avg(n_payments) OVER ({window_spec})",
        }
    feature_exprs = [
        "route_fragility",
        "time_window",
        "hour_risk_weight",
        *lookback_exprs,
        "last_day_high / ever_high",
        "last_day_volume / ever_volume",
    ]
    return (
        windows.select("*", *aliased_exprs(**lookback_exprs))
        .filter("n_labelled > 0")
        .selectExpr(
            "route_id",
            "window_start",
            "n_labelled",
            "n_high / n_labelled AS actual_high_share",
            f"array({', '.join(f'coalesce(double({expr}), {_MISSING_VALUE})' for expr in feature_exprs)}) AS inputs",
        )
    )


def forecast_high_share(
    payments: DataFrame,
    routes: DataFrame,
    cutoff_step: int = HISTORY_CUTOFF_STEP,
    seed: int = SEED,
) -> DataFrame:
    """Fit on the windows that end before `cutoff_step`, and predict the High-risk share of every later window.

    Features are the route's fragility, the time of day, and the route's labels, timeouts, amounts and
    volume over several lookback windows. Predicts 0 if there is no labelled history.
    """
    is_history = f"window_start + {WINDOW_HOURS} <= {cutoff_step}"
    windows, counts = checkpoint_with_metrics(
        window_history(payments, routes), n_history=f"count_if({is_history})"
    )
    windows = windows.withColumn("features", array_to_vector(F.col("inputs")))
    forecast_df = windows.filter(f"window_start >= {cutoff_step}")
    if counts["n_history"]:
        history = repartition_deterministically(
            windows.filter(is_history),
            counts["n_history"],
            ["route_id", "window_start"],
        )
        regressor = RandomForestRegressor(
            labelCol="actual_high_share",
            weightCol="n_labelled",
            seed=seed,
            **_REGRESSOR_PARAMS,
        )
        forecast_df = regressor.fit(history).transform(forecast_df)
    else:
        forecast_df = forecast_df.withColumn("prediction", F.lit(0.0))
    return forecast_df.selectExpr(
        "route_id",
        "window_start",
        "n_labelled",
        "actual_high_share",
        "least(greatest(prediction, 0), 1) AS predicted_high_share",
    )

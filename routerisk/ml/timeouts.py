"""Predict actual timeouts from a payment's features and the outcomes received before the start of its hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.config import MODEL_FEATURES, STEP_ORIGIN
from routerisk.functions.expressions import aliased_exprs
from routerisk.ml import bagging
from routerisk.ml.binning import Bins
from routerisk.ml.classifiers import sampled
from routerisk.operators import stress
from routerisk.operators.features import FEATURE_SOURCES, NetworkStatistics
from routerisk.operators.lookup import attach
from routerisk.operators.ordering import running_totals
from routerisk.operators.staging import stage, stage_with

RECENT_HOURS = 3

_RANDOM_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 8,
    "maxBins": 64,
    "featureSubsetStrategy": "0.4",
}
_SCOPES = ("route", "provider")


def with_recent_outcomes(payments: DataFrame, origin: str = STEP_ORIGIN) -> DataFrame:
    """Add the count and timeout rate of recent payments for each payment's route and provider.

    Includes only payments from the preceding `RECENT_HOURS` whose outcome arrived before the payment's hour began.
    """
    elapsed_us = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '{origin}', received_at)"
    outcome_counts = stage(
        payments.filter("timed_out IS NOT NULL")
        .groupBy(
            "route_id",
            "provider_id",
            "step",
            *aliased_exprs(received_step=f"floor({elapsed_us} / 3600000000.0)"),
        )
        .agg(*aliased_exprs(n="count(*)", n_timeouts="count_if(timed_out)"))
    )
    known_outcomes = (
        outcome_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(1), F.lit(RECENT_HOURS)))
        )
        .withColumn("step", F.try_add("step", "age"))
        .filter("received_step < step")
    )
    for scope in _SCOPES:
        aggs = aliased_exprs(
            **{
                f"{scope}_recent_count": "sum(n)",
                f"{scope}_recent_rate": "sum(n_timeouts) / sum(n)",
            }
        )
        payments = attach(
            payments,
            known_outcomes.groupBy(f"{scope}_id", "step").agg(*aggs),
            [f"{scope}_id", "step"],
        )
    return payments


def predict_timeouts(
    payments: DataFrame,
    routes: DataFrame,
    cutoff_step: int,
    seed: int,
    max_training_rows: int | None,
) -> DataFrame:
    """Predict `p_timeout` for every routed payment at or after `cutoff_step`, using a random forest.

    The forest is fitted on all earlier payments with a known outcome, or on a sample of about `max_training_rows`.
    If there are none, every probability is 0.5.
    """
    statistics = NetworkStatistics.fit(payments.filter(f"step < {cutoff_step}"), routes)
    deduped_df = stage(
        stress.filter_routed_payments(payments)
        .select(*FEATURE_SOURCES, "timed_out", "received_at")
        .distinct()
    )
    feature_cols = [
        *MODEL_FEATURES,
        *(
            f"{scope}_recent_{metric}"
            for scope in _SCOPES
            for metric in ("count", "rate")
        ),
    ]
    feature_exprs = {
        f"input_{name}": f"coalesce(double({name}), 0D)" for name in feature_cols
    }
    output_cols = [
        "txn_id",
        "step",
        "timed_out",
        *(f"{scope}_recent_rate" for scope in _SCOPES),
    ]
    is_train = f"step < {cutoff_step} AND timed_out IS NOT NULL"
    features_df = statistics.apply(with_recent_outcomes(deduped_df)).select(
        *output_cols, *aliased_exprs(**feature_exprs)
    )
    features_df, counts = stage_with(
        features_df,
        n=f"count_if({is_train})",
        bad=f"count_if({is_train} AND timed_out)",
    )

    scoring_df = features_df.filter(f"step >= {cutoff_step}")
    n_examples = counts["n"]
    if not n_examples:
        return scoring_df.select(*output_cols, F.lit(0.5).alias("p_timeout"))
    examples = features_df.filter(is_train).selectExpr(
        "txn_id", *feature_exprs, "int(timed_out) AS label"
    )
    if max_training_rows is not None and n_examples > max_training_rows:
        examples = sampled(examples, max_training_rows / n_examples, seed=seed)
        n_examples = max_training_rows
    bins = Bins.fit(
        examples,
        n_examples,
        list(feature_exprs),
        _RANDOM_FOREST_PARAMS["maxBins"],
        seed,
    )
    # Classes are not reweighted, so the leaf values can be read as probabilities.
    split_rule = bagging.build_split_rule(
        _RANDOM_FOREST_PARAMS, len(feature_cols), (1, 1), seed
    )
    sizes = (counts["n"] - counts["bad"], counts["bad"])
    trees = bagging.grow_forest(
        bins.tally(examples, len(sizes)),
        sizes,
        _RANDOM_FOREST_PARAMS["numTrees"],
        split_rule,
    )
    probabilities = bagging.class_probabilities(
        bagging.broadcast_trees(trees), bins, len(sizes)
    )
    return bins.apply(scoring_df).select(
        *output_cols, probabilities[1].alias("p_timeout")
    )


def prediction_quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the count, exact ROC AUC, and predicted and actual timeout rates for rows with a known outcome."""
    by_score = predictions.filter("timed_out IS NOT NULL").groupBy(
        F.lit(0).alias("whole"), "p_timeout"
    )
    counts = by_score.agg(
        *aliased_exprs(
            n="count(*)", bad="count_if(timed_out)", good="count_if(NOT timed_out)"
        )
    )
    metric_exprs = aliased_exprs(
        n_outcomes="coalesce(sum(n), 0)",
        roc_auc="try_divide(sum(bad * (good_running - good / 2)), double(sum(bad)) * sum(good))",
        predicted_share="sum(p_timeout * n) / sum(n)",
        actual_share="sum(bad) / sum(n)",
    )
    return (
        running_totals(counts, ["whole"], ["p_timeout"], "good")
        .agg(*metric_exprs)
        .first()
        .asDict()
    )

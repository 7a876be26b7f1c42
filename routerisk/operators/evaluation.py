"""Classification metrics, computed for any number of models at once.

All functions take a table of scores with `model_name`, `actual_risk`, `p_high`, `p_low` and `p_medium`.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.config import RISK_CLASSES, RISK_LEVELS
from routerisk.functions import clock, numeric, risk
from routerisk.functions.expressions import (
    explode_rows,
    aliased_exprs,
    present,
    quote,
    quote_all,
)
from routerisk.operators.lookup import with_global_aggregates
from routerisk.operators.ordering import running_totals
from routerisk.operators.staging import checkpoint

# Models within this tolerance of the best AUC are treated as tied on AUC.
AUC_TOLERANCE = 0.005

CALIBRATION_BINS = 10

# Additive confusion counts over labelled predictions. An alarm is a predicted High; an incident is an actual High.
ALARM_COUNTS = {
    "n": "count(*)",
    "n_correct": "count_if(predicted_risk = actual_risk)",
    "tp": "count_if(predicted_risk = 'High' AND actual_risk = 'High')",
    "fp": "count_if(predicted_risk = 'High' AND actual_risk <> 'High')",
    "fn": "count_if(predicted_risk <> 'High' AND actual_risk = 'High')",
    "tn": "count_if(predicted_risk <> 'High' AND actual_risk <> 'High')",
}


def predictions(scores: DataFrame) -> DataFrame:
    """Keep rows whose three probabilities are all finite, and add `predicted_risk`."""
    return scores.filter(numeric.is_finite(*risk.PROBABILITY_COLUMNS)).withColumn(
        "predicted_risk", risk.predicted_risk()
    )


def filter_labelled_predictions(scores: DataFrame) -> DataFrame:
    """Return the predictions that have a valid `actual_risk` label."""
    return predictions(scores).filter(risk.is_risk_level("actual_risk"))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count each (actual, predicted) pair of risk levels. Returns nine rows per model, including zero counts."""
    cells = (
        f"""struct({actual} AS actual_risk, {predicted} AS predicted_risk,
                   count_if(actual_risk = {actual} AND predicted_risk = {predicted}) AS n)"""
        for actual, predicted in product(map(quote, RISK_LEVELS), repeat=2)
    )
    matrices = (
        filter_labelled_predictions(scores)
        .groupBy("model_name")
        .agg(*aliased_exprs(cells=f"array({', '.join(cells)})"))
    )
    return matrices.selectExpr("model_name", "inline(cells)")


def classification_report(scores: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, their macro and weighted averages, and accuracy.

    Ratios with a zero denominator are treated as 0.
    """
    class_counts = (
        confusion_matrix(scores)
        .selectExpr("*", f"explode(array({quote_all(RISK_CLASSES)})) AS level")
        .groupBy("model_name", "level")
        .agg(
            *aliased_exprs(
                hits="sum(n) FILTER (WHERE actual_risk = level AND predicted_risk = level)",
                support="sum(n) FILTER (WHERE actual_risk = level)",
                predicted="sum(n) FILTER (WHERE predicted_risk = level)",
                accuracy="sum(n) FILTER (WHERE actual_risk = predicted_risk) / sum(n)",
            )
        )
    )
    ratios = {
        "precision": "hits, predicted",
        "recall": "hits, support",
        "f1": "2 * hits, predicted + support",
    }
    weighted_means = {
        name: f"sum(weight * coalesce(try_divide({ratio}), 0)) / sum(weight)"
        for name, ratio in ratios.items()
    }
    # Every report row is a weighted mean over classes: a single class, equal weights, or weights by support.
    return (
        class_counts.selectExpr(
            "*",
            "stack(3, level, 1L, 'macro avg', 1L, 'weighted avg', support) AS (item, weight)",
        )
        .groupBy("model_name", "item")
        .agg(
            *aliased_exprs(
                **weighted_means, support="sum(support)", accuracy="max(accuracy)"
            )
        )
    )


def with_alarm_rates(counts: DataFrame) -> DataFrame:
    """Add the false positive and false negative rates for the High class; null when the denominator is zero."""
    return counts.selectExpr(
        "*",
        "try_divide(fp, fp + tn) AS false_alarm_rate",
        "try_divide(fn, fn + tp) AS missed_incident_rate",
    )


def high_risk_rates(
    scores: DataFrame, group_cols: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute alarm counts, both alarm rates and `accuracy` per group, excluding groups with a null key."""
    counts = (
        filter_labelled_predictions(scores)
        .filter(present(*group_cols))
        .groupBy(*group_cols)
        .agg(*aliased_exprs(**ALARM_COUNTS))
    )
    return with_alarm_rates(counts).withColumn("accuracy", F.expr("n_correct / n"))


def roc_auc(scores: DataFrame) -> DataFrame:
    """Compute exact one-vs-rest AUC per model and class, and each model's support-weighted mean.

    Rows are pre-aggregated by distinct probability, so the distributed sort only processes those counts.
    """
    group_cols = ["model_name"]
    counts = _score_counts(
        _explode_by_class(filter_labelled_predictions(scores), group_cols), group_cols
    )
    aucs = _class_aucs(
        running_totals(counts, [*group_cols, "label"], ["score"], "negatives"),
        group_cols,
    )
    return aucs.select(
        *group_cols,
        risk.decode_label().alias("risk_class"),
        "support",
        "auc",
        "weighted_auc",
    )


def approx_daily_roc_auc(scores: DataFrame, resolution: int = 1024) -> DataFrame:
    """Approximate weighted AUC per model and day. Probabilities within `1 / resolution` may be treated as ties.

    Binning leaves about `resolution` rows per model, day and class, few enough to sort with a regular window.
    """
    group_cols = ["model_name", "day_no"]
    daily = (
        filter_labelled_predictions(scores)
        .filter("step IS NOT NULL")
        .withColumn("day_no", clock.day_no())
    )
    binned = _explode_by_class(daily, group_cols).withColumn(
        "score", F.expr(f"rint(score * {resolution})")
    )
    cumulative_counts = _score_counts(binned, group_cols).withColumn(
        "negatives_running",
        F.expr(
            "sum(negatives) OVER (PARTITION BY model_name, day_no, label ORDER BY score)"
        ),
    )
    return (
        _class_aucs(cumulative_counts, group_cols)
        .groupBy(*group_cols)
        .agg(*aliased_exprs(n="sum(support)", roc_auc="max(weighted_auc)"))
    )


def model_comparison(scores: DataFrame) -> DataFrame:
    """Compute AUC, accuracy and alarm rates per model, and flag the best model as `selected`.

    Among models within `AUC_TOLERANCE` of the best AUC, the one with the lowest false alarm rate is selected.
    Ties are broken by higher AUC, then by model name.
    """
    aucs = (
        roc_auc(scores)
        .groupBy("model_name")
        .agg(*aliased_exprs(roc_auc="max(weighted_auc)"))
    )
    model_metrics = checkpoint(high_risk_rates(scores).join(aucs, "model_name"))
    within_tolerance = f"round(best_auc - roc_auc, 12) <= {AUC_TOLERANCE}D"
    best_model = f"min_by(model_name, struct(false_alarm_rate, -roc_auc, model_name)) FILTER (WHERE {within_tolerance})"
    return with_global_aggregates(
        with_global_aggregates(model_metrics, best_auc="max(roc_auc)"),
        winner=best_model,
    ).selectExpr(
        "model_name",
        "n",
        "roc_auc",
        "accuracy",
        "false_alarm_rate",
        "missed_incident_rate",
        "model_name <=> winner AS selected",
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute alarm counts and rates per model, using each distinct `p_high` as an inclusive decision threshold."""
    threshold_counts = (
        filter_labelled_predictions(scores)
        .groupBy("model_name", *aliased_exprs(threshold="p_high"))
        .agg(
            *aliased_exprs(
                incidents="count_if(actual_risk = 'High')",
                calm="count_if(actual_risk <> 'High')",
            )
        )
        .withColumn("thresholds", F.lit(1))
    )
    cumulative_counts = running_totals(
        threshold_counts,
        ["model_name"],
        [F.desc("threshold")],
        "thresholds",
        "incidents",
        "calm",
    )
    return with_alarm_rates(
        cumulative_counts.selectExpr(
            "model_name",
            "thresholds_running AS threshold_rank",
            "threshold",
            "incidents_running AS tp",
            "calm_running AS fp",
            "incidents_total - incidents_running AS fn",
            "calm_total - calm_running AS tn",
        )
    )


def calibration(scores: DataFrame, n_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compute the mean predicted probability and observed frequency per model, class and probability bin."""
    return (
        _explode_by_class(filter_labelled_predictions(scores), ["model_name"])
        .groupBy(
            "model_name",
            "label",
            *aliased_exprs(
                bin=f"int(least(greatest(score * {n_bins}, 0), {n_bins - 1}))"
            ),
        )
        .agg(
            *aliased_exprs(
                n="count(*)",
                mean_probability="avg(score)",
                actual_share="avg(int(positive))",
            )
        )
        .select(
            "model_name",
            risk.decode_label().alias("risk_class"),
            "bin",
            "n",
            "mean_probability",
            "actual_share",
        )
    )


def disagreement(scores: DataFrame) -> DataFrame:
    """Cross-tabulate each model pair's predictions on payments both scored, and count how often each was correct.

    Payments are pre-aggregated by their combination of predictions. Model pairs are then generated once per
    distinct combination, so the number of pairs does not grow with the number of payments.
    """
    prediction_struct = (
        "struct(model_name, predicted_risk, predicted_risk <=> actual_risk AS is_right)"
    )
    pair_cols = aliased_exprs(
        model_a="a.model_name",
        model_b="b.model_name",
        risk_a="a.predicted_risk",
        risk_b="b.predicted_risk",
    )
    return (
        predictions(scores)
        .groupBy("txn_id")
        .agg(*aliased_exprs(verdicts=f"sort_array(collect_set({prediction_struct}))"))
        .groupBy("verdicts")
        .agg(*aliased_exprs(payments="count(*)"))
        .selectExpr("*", "posexplode(verdicts) AS (place, a)")
        .selectExpr(
            "payments", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b"
        )
        .groupBy(*pair_cols)
        .agg(
            *aliased_exprs(
                n="sum(payments)",
                n_a_right="sum(IF(a.is_right, payments, 0))",
                n_b_right="sum(IF(b.is_right, payments, 0))",
            )
        )
    )


def _explode_by_class(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode each row into one row per class, with that class's `score` and a one-vs-rest `positive` flag."""
    class_rows = (
        {
            "label": str(label),
            "score": probability_col,
            "positive": f"actual_risk = {quote(level)}",
        }
        for label, (level, probability_col) in enumerate(
            risk.PROBABILITY_COLUMN_BY_LEVEL.items()
        )
    )
    return df.select(*group_cols, explode_rows(class_rows))


def _score_counts(class_scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    count_exprs = aliased_exprs(
        positives="count_if(positive)", negatives="count_if(NOT positive)"
    )
    return class_scores.groupBy(*group_cols, "label", "score").agg(*count_exprs)


def _class_aucs(cumulative_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute AUCs via the Mann-Whitney U statistic from score counts with a running total of negatives."""
    # Pair counts overflow 64-bit integers on large datasets, so use decimals to keep them exact.
    doubled_u = "sum(CAST(positives AS decimal(16)) * CAST(2 * negatives_running - negatives AS decimal(16)))"
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    weighted_auc = f"try_divide(sum(auc * support) OVER ({window_spec}), sum(IF(auc IS NULL, 0, support)) OVER ({window_spec}))"
    return (
        cumulative_counts.groupBy(*group_cols, "label")
        .agg(
            *aliased_exprs(
                support="sum(positives)",
                auc=f"try_divide(double({doubled_u}), 2D * sum(positives) * sum(negatives))",
            )
        )
        .withColumn("weighted_auc", F.expr(weighted_auc))
    )

"""Evaluate classifiers using the `model_scores` audit log table."""

from pyspark.sql import DataFrame, SparkSession

from routerisk.operators import evaluation
from routerisk.sources.tables import read_table

_ALARM_METRICS = ("tp", "fp", "fn", "tn", "false_alarm_rate", "missed_incident_rate")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted risk."""
    return evaluation.confusion_matrix(_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, their averages, and overall accuracy."""
    return evaluation.classification_report(_scores(spark, data_dir))


def roc_auc_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact one-vs-rest ROC AUC per risk level, and the support-weighted average."""
    return evaluation.roc_auc(_scores(spark, data_dir))


def approx_daily_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's daily ROC AUC from binned probabilities."""
    return evaluation.approx_daily_roc_auc(_scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models and select the one with the lowest false alarm rate within tolerance of the best AUC."""
    return evaluation.model_comparison(_scores(spark, data_dir))


def high_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false alarm and missed incident rates over the full audit log."""
    return evaluation.high_risk_rates(_scores(spark, data_dir)).select(
        "model_name", *_ALARM_METRICS
    )


def high_risk_rates_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false alarm and missed incident rates by route and channel."""
    group_cols = ("model_name", "route_id", "type")
    return evaluation.high_risk_rates(_scores(spark, data_dir), group_cols).select(
        *group_cols, *_ALARM_METRICS
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false alarm and missed incident rates at every alert threshold on the High-class probability."""
    return evaluation.threshold_sweep(_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed frequency of each risk level."""
    return evaluation.calibration(_scores(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate predicted risk for each pair of models, and count each model's correct predictions."""
    return evaluation.disagreement(_scores(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")

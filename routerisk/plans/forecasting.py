"""Generate route forecasts, explain them, and evaluate them against actual outcomes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.config import HISTORY_CUTOFF_STEP, SEED
from routerisk.functions import risk
from routerisk.ml import explain, next_window
from routerisk.ml.classifiers import RiskClassifier
from routerisk.ml.training import Experiment, TrainingArtifacts, TrainingSettings
from routerisk.operators import evaluation, features, forecast
from routerisk.plans.training import train_on_log
from routerisk.sources.csv_files import read_forecast_csv, write_forecast_csv
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import FORECAST_KEY
from routerisk.sources.tables import read_payments_and_routes, read_table


def publish_route_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings | None = None,
    training_dir: str | None = None,
) -> DataFrame:
    """Publish a predicted risk level, reason and action per route, channel, time window and provider.

    Trains the boosted trees model, or loads it and its training statistics from the `training_dir` written by
    `train_and_compare_models`. Then scores every payment, writes the dashboard CSV and returns the forecast read
    back from storage. Empty channel names are preserved because the channel is part of the row key.
    """
    _, scored = _score_log(spark, data_dir, settings, training_dir)
    folder = Folder.for_job(spark, output_dir, "forecast")
    path = write_forecast_csv(explain.aggregate_predictions(scored), folder, "forecast")
    return read_forecast_csv(spark, path, keep_empty_text=True)


def explain_predicted_risk(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings | None = None,
    training_dir: str | None = None,
) -> DataFrame:
    """Rank the top features by descending contribution for each High-risk row of the published forecast."""
    model, scored = _score_log(spark, data_dir, settings, training_dir)
    return explain.rank_top_reasons(explain.high_risk_contributions(scored, model))


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_step: int = HISTORY_CUTOFF_STEP,
    settings: TrainingSettings | None = None,
) -> DataFrame:
    """Train and save both models on payments before `cutoff_step`, then reload them to score later payments."""
    payments, routes = read_payments_and_routes(spark, data_dir)
    folder = Folder.for_job(spark, output_dir, "saved-models")
    train_on_log(
        payments.filter(f"step < {cutoff_step}"), routes, folder / "training", settings
    )
    return write_scores(
        payments.filter(f"step >= {cutoff_step}"),
        TrainingArtifacts.load(folder / "training"),
        folder,
    )


def score_new_payments(
    spark: SparkSession,
    batch_dir: str,
    training_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a new batch of `routed_payments` with saved models and statistics, without refitting."""
    payments = read_table(
        spark, batch_dir, "routed_payments", required=features.FEATURE_SOURCES
    )
    artifacts = TrainingArtifacts.load(Folder(spark, training_dir))
    return write_scores(
        payments, artifacts, Folder.for_job(spark, output_dir, "scores")
    )


def write_scores(
    payments: DataFrame, artifacts: TrainingArtifacts, folder: Folder
) -> DataFrame:
    """Write both models' predictions for payments with a route and a step, plus the boosted trees forecast.

    Labels and outcomes are optional. Models with an empty training set produce no predictions.
    """
    if "timed_out" not in payments.columns:
        payments = payments.withColumn("timed_out", F.lit(None).cast("boolean"))
    deduplicated = (
        payments.filter(F.lit(artifacts.n_train > 0))
        .groupBy(*features.FEATURE_SOURCES, "timed_out")
        .count()
    )
    features_df = artifacts.statistics.apply(
        features.with_observed_rates(
            deduplicated.withColumnRenamed("count", "n_copies")
        )
    )
    scores_by_model = (
        explain.score_features(
            features_df, artifacts.model(name), "txn_id", "n_copies"
        ).withColumns(
            {"model_name": F.lit(name), "selected": F.lit(name == artifacts.selected)}
        )
        for name in artifacts.MODELS
    )
    scored = folder.write_table(
        "scored_payments", reduce(DataFrame.union, scores_by_model)
    )
    boosted_scores = scored.filter("model_name = 'boosted_trees'")
    write_forecast_csv(
        explain.aggregate_predictions(boosted_scores, weight="n_copies"),
        folder,
        "forecast",
    )
    feature_cols = (
        "volume_in_window",
        "provider_load_norm",
        "amount_channel_deviation",
    )
    return scored.select(
        "model_name",
        "txn_id",
        "selected",
        *feature_cols,
        "predicted_risk",
        *risk.PROBABILITY_COLUMNS,
    )


def reason_and_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent label per route, channel, time window and provider, with signals, reason and action."""
    return forecast.build_forecast_from_labels(
        *read_payments_and_routes(spark, data_dir)
    ).select(
        *FORECAST_KEY,
        "failure_risk",
        *forecast.CONTEXT_SIGNALS,
        "timeout_rate",
        "reason",
        "recommended_action",
    )


def route_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scored payments to one risk level per route, channel, time window and provider."""
    return forecast.route_forecast(
        evaluation.predictions(read_table(spark, data_dir, "model_scores"))
    )


def route_forecast_main_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the forecast by route, channel and time window, including each group's highest-volume provider."""
    return forecast.main_provider_forecast(
        evaluation.predictions(read_table(spark, data_dir, "model_scores"))
    )


def forecast_next_window(
    spark: SparkSession,
    data_dir: str,
    cutoff_step: int = HISTORY_CUTOFF_STEP,
    seed: int = SEED,
) -> DataFrame:
    """Return each route's predicted and actual High-risk payment share per event-time window from `cutoff_step` on."""
    return next_window.forecast_high_share(
        *read_payments_and_routes(spark, data_dir), cutoff_step, seed
    )


def forecast_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find risk level changes between consecutively issued forecasts."""
    return forecast.risk_changes(read_table(spark, data_dir, "forecast_rows"))


def forecast_vs_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual labels and timeouts by route and the forecast risk level in effect at payment time."""
    payments, forecasts = (
        read_table(spark, data_dir, name)
        for name in ("routed_payments", "forecast_rows")
    )
    return forecast.outcomes_by_forecast_risk(payments, forecasts)


def _score_log(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings | None,
    training_dir: str | None,
) -> tuple[RiskClassifier, DataFrame]:
    payments = read_table(spark, data_dir, "routed_payments")
    if training_dir:
        artifacts = TrainingArtifacts.load(Folder(spark, training_dir))
        statistics = artifacts.statistics
        model = artifacts.model("boosted_trees")
    else:
        settings = settings or TrainingSettings()
        statistics = features.NetworkStatistics.fit(
            payments, read_table(spark, data_dir, "routes"), settings.stress
        )
        model = Experiment.prepare(
            features.model_input(payments, statistics), settings=settings
        ).fit_boosted_trees()
    return model, explain.score_features(
        statistics.apply(features.with_observed_rates(payments)), model
    )

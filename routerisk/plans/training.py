"""Jobs that prepare training data from the switch log, fit the classifiers and evaluate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.config import HISTORY_CUTOFF_STEP, MODEL_FEATURES, SEED
from routerisk.functions import clock, risk
from routerisk.functions.expressions import aliased_exprs
from routerisk.ml import labels, leakage, smote, split, timeouts, training
from routerisk.ml.scoring import Scorer
from routerisk.ml.training import Experiment, TrainingArtifacts, TrainingSettings
from routerisk.operators import evaluation, features, stress
from routerisk.plans.features import model_input
from routerisk.sources.folders import Folder
from routerisk.sources.tables import read_payments_and_routes, read_table


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings | None = None,
) -> DataFrame:
    """Train a random forest and boosted trees on balanced data, evaluate both on the test set, and select one."""
    return train_on_log(
        *read_payments_and_routes(spark, data_dir),
        Folder.for_job(spark, output_dir, "training"),
        settings,
    )


def train_on_log(
    payments: DataFrame,
    routes: DataFrame,
    folder: Folder,
    settings: TrainingSettings | None = None,
) -> DataFrame:
    """Fit network statistics and both models on a switch log, save them together, and return the model comparison."""
    settings = settings or TrainingSettings()
    statistics = features.NetworkStatistics.fit(payments, routes, settings.stress)
    return training.train_and_compare(
        features.model_input(payments, statistics),
        statistics,
        folder,
        settings=settings,
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk label distribution and the class weights that would balance it."""
    return labels.label_distribution(read_table(spark, data_dir, "routed_payments"))


def stress_band_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the stress band alone predicts the labels, as a baseline for trained models."""
    return labels.band_baseline(*read_payments_and_routes(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign labelled payments to an exact 80/20 train/test split, stratified by label."""
    labelled_df = stress.filter_routed_payments(
        read_table(spark, data_dir, "routed_payments")
    ).filter(risk.is_risk_level())
    examples = labelled_df.select(
        "txn_id", risk.encode_label().alias("label")
    ).distinct()
    return split.stratified_split(examples, seed=seed).rows


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Return the feature matrix with SMOTE rows added to balance the training classes. Test rows are unchanged."""
    splits = split.stratified_split(model_input(spark, data_dir), seed=seed)
    training.report_class_balance(
        Folder.for_job(spark, output_dir, "oversample"), splits
    )
    balanced_df = smote.oversample(splits.train, splits.train_sizes, seed=seed)
    return (
        balanced_df.withColumn(
            "origin", F.expr("IF(copy_no = 0, 'train', 'synthetic')")
        )
        .unionByName(
            smote.with_provenance_columns(splits.test).withColumn(
                "origin", F.lit("test")
            )
        )
        .selectExpr(
            "txn_id",
            "copy_no",
            "origin",
            "neighbour_id AS neighbour_txn_id",
            "gap",
            *MODEL_FEATURES,
            "label",
        )
    )


def random_forest_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings | None = None,
    training_dir: str | None = None,
) -> DataFrame:
    """Return the random forest's predicted risk and class probabilities for the test set."""
    if training_dir:
        return TrainingArtifacts.load(Folder(spark, training_dir)).test_predictions(
            "random_forest"
        )
    experiment = _prepare_experiment(spark, data_dir, settings)
    return experiment.test_predictions(experiment.fit_forest())


def boosted_trees_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings | None = None,
    training_dir: str | None = None,
) -> DataFrame:
    """Return the boosted trees' predicted risk and class probabilities for the test set."""
    if training_dir:
        return TrainingArtifacts.load(Folder(spark, training_dir)).test_predictions(
            "boosted_trees"
        )
    experiment = _prepare_experiment(spark, data_dir, settings)
    return experiment.test_predictions(experiment.fit_boosted_trees())


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings | None = None,
    training_dir: str | None = None,
) -> DataFrame:
    """Rank the thirteen features by their share of total split gain in each trained model."""
    if training_dir:
        return TrainingArtifacts.load(Folder(spark, training_dir)).folder.read_table(
            "feature_importance"
        )
    return training.rank_feature_importances(
        spark, _prepare_experiment(spark, data_dir, settings).fit_both()
    )


def boosting_loss_curve(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings | None = None,
    training_dir: str | None = None,
) -> DataFrame:
    """Compute training and test log loss after each boosting round to detect underfitting and overfitting.

    If given, `training_dir` must come from a run on the same switch log, because its train/test split is recreated.
    """
    if training_dir:
        artifacts = TrainingArtifacts.load(Folder(spark, training_dir))
        return _prepare_experiment(spark, data_dir, artifacts.settings).loss_curve(
            artifacts.model("boosted_trees")
        )
    experiment = _prepare_experiment(spark, data_dir, settings)
    return experiment.loss_curve(experiment.fit_boosted_trees())


def label_leakage_check(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compare accuracy on labels binned directly from the stress score with accuracy on the actual labels."""
    payments, routes = read_payments_and_routes(spark, data_dir)
    features_df = features.NetworkStatistics.fit(payments, routes).apply(
        features.deduplicate_labelled_payments(payments)
    )
    banded_df = features_df.filter("stress_score IS NOT NULL").withColumn(
        "band", risk.stress_band()
    )
    return leakage.check_leakage(
        features.select_model_features(banded_df, "txn_id", "label", "band"), seed
    )


def backtest_later_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_step: int = HISTORY_CUTOFF_STEP,
    seed: int = SEED,
) -> DataFrame:
    """Train on the payments before `cutoff_step`, and measure daily accuracy and alarm rates on the rest."""
    payments, routes = read_payments_and_routes(spark, data_dir)
    scorer = Scorer.fit(payments.filter(f"step < {cutoff_step}"), routes, seed)
    scored_df = scorer.score(
        features.deduplicate_labelled_payments(
            payments.filter(f"step >= {cutoff_step}")
        )
    )
    scored_df = scored_df.select(
        "*", *aliased_exprs(day_no=clock.day_no(), actual_risk=risk.decode_label())
    ).drop("label")
    saved_df = Folder.for_job(spark, output_dir, "backtest").write_table(
        "scored_payments", scored_df
    )
    return evaluation.high_risk_rates(saved_df, ["day_no"]).selectExpr(
        "day_no",
        "n AS n_scored",
        "tp + fn AS n_high",
        "accuracy",
        "false_alarm_rate",
        "missed_incident_rate",
    )


def predict_payment_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_step: int = HISTORY_CUTOFF_STEP,
    seed: int = SEED,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Predict each payment's timeout probability from `cutoff_step` onward, using only data known before its hour.

    Writes a `quality` report with the AUC and the predicted and actual timeout rates for payments with known outcomes.
    """
    folder = Folder.for_job(spark, output_dir, "timeouts")
    predictions = timeouts.predict_timeouts(
        *read_payments_and_routes(spark, data_dir), cutoff_step, seed, max_training_rows
    )
    saved_df = folder.write_table("predictions", predictions)
    folder.report("quality", **timeouts.prediction_quality(saved_df))
    return saved_df


def _prepare_experiment(
    spark: SparkSession, data_dir: str, settings: TrainingSettings | None
) -> Experiment:
    settings = settings or TrainingSettings()
    payments, routes = read_payments_and_routes(spark, data_dir)
    statistics = features.NetworkStatistics.fit(payments, routes, settings.stress)
    return Experiment.prepare(
        features.model_input(payments, statistics), settings=settings
    )

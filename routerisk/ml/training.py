"""The training pipeline: split, balance, fit, and evaluate on a held-out test set."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.config import DEFAULT_STRESS, RISK_CLASSES, SEED, StressSettings
from routerisk.functions import risk
from routerisk.ml import smote
from routerisk.ml.classifiers import (
    BOOSTING_PARAMS,
    FOREST_PARAMS,
    BoostedTrees,
    DeepForest,
    RiskClassifier,
    TrainingRows,
    sampled,
)
from routerisk.ml.split import Split, stratified_split
from routerisk.operators import evaluation
from routerisk.operators.features import NetworkStatistics
from routerisk.operators.staging import stage
from routerisk.session import run_concurrently
from routerisk.sources.folders import Folder
from routerisk.sources.tables import create_local_dataframe

# Fraction of cores given to boosting when both models are fitted. The forest needs more compute per aggregation.
_BOOSTING_SHARE = 1 / 3


@dataclass(frozen=True)
class TrainingSettings:
    """The random seed, the hyperparameters of both classifiers, and the stress scoring settings.

    The classifiers are fitted on all training rows unless `max_training_rows` is set, in which case any class
    exceeding a third of that limit is downsampled by key hash before over-sampling. Every test row is still scored.
    """

    seed: int = SEED
    forest: Mapping[str, Any] = field(default_factory=FOREST_PARAMS.copy)
    boosting: Mapping[str, Any] = field(default_factory=BOOSTING_PARAMS.copy)
    stress: StressSettings = DEFAULT_STRESS
    max_training_rows: int | None = None


@dataclass(frozen=True)
class Experiment:
    """Examples split into a training and a test set, with only the training set balanced."""

    split: Split
    balanced: TrainingRows
    settings: TrainingSettings

    @classmethod
    def prepare(
        cls,
        examples: DataFrame,
        key: str = "txn_id",
        settings: TrainingSettings | None = None,
    ) -> Self:
        """Split and balance examples with `txn_id`, the model features, `label` and a unique bigint `key`."""
        settings = settings or TrainingSettings()
        split = stratified_split(examples, key, seed=settings.seed)
        train, sizes = split.train, split.train_sizes
        quota = (
            math.inf
            if settings.max_training_rows is None
            else settings.max_training_rows / len(RISK_CLASSES)
        )
        if max(sizes.values(), default=0) > quota:
            sample_fractions = F.lit(
                [
                    quota / max(sizes.get(label, 0), 1)
                    for label in range(len(RISK_CLASSES))
                ]
            )
            train = stage(
                sampled(train, sample_fractions[F.col("label")], key, settings.seed)
            )
            sizes = dict(train.groupBy("label").count().collect())
        # The original examples are already staged, so only the synthetic ones are written.
        synthetic = stage(
            smote.oversample(train, sizes, key, seed=settings.seed).filter(
                "copy_no > 0"
            )
        )
        balanced = (
            smote.with_provenance_columns(train)
            .select(*synthetic.columns)
            .union(synthetic)
        )
        return cls(
            split,
            TrainingRows(balanced, _to_class_counts(smote.balanced_sizes(sizes))),
            settings,
        )

    def fit_forest(self, cores: int | None = None) -> DeepForest:
        """Fit the random forest on the balanced training set, using all cores unless `cores` is set."""
        return DeepForest.fit(
            self.balanced, self.settings.forest, self.settings.seed, cores
        )

    def fit_boosted_trees(self, cores: int | None = None) -> BoostedTrees:
        """Fit the boosted trees on the balanced training set, using all cores unless `cores` is set."""
        return BoostedTrees.fit(
            self.balanced, self.settings.boosting, self.settings.seed, cores
        )

    def fit_both(self) -> dict[str, RiskClassifier]:
        """Fit both classifiers concurrently and return them keyed by name.

        Boosting runs many short sequential jobs, which are starved if the forest's long tasks occupy every core.
        Each model is therefore limited to its own share of the cores.
        """
        spark = self.split.rows.sparkSession
        cores = spark.sparkContext.defaultParallelism
        boosting_cores = math.ceil(cores * _BOOSTING_SHARE)
        tasks = partial(self.fit_forest, max(cores - boosting_cores, 1)), partial(
            self.fit_boosted_trees, boosting_cores
        )
        return dict(zip(TrainingArtifacts.MODELS, run_concurrently(spark, *tasks)))

    def test_predictions(self, model: RiskClassifier) -> DataFrame:
        """Return the actual and predicted risk of every test example, with the three class probabilities."""
        return model.predict(self.split.test).select(
            "txn_id",
            risk.decode_label().alias("actual_risk"),
            "predicted_risk",
            *risk.PROBABILITY_COLUMNS,
        )

    def loss_curve(self, model: BoostedTrees) -> DataFrame:
        """Return the log loss on the balanced training set and on the test set after each boosting round."""
        test = TrainingRows(self.split.test, _to_class_counts(self.split.test_sizes))
        tasks = (
            partial(model.log_losses, examples) for examples in (self.balanced, test)
        )
        losses = zip(*run_concurrently(self.split.rows.sparkSession, *tasks))
        rows = [
            (round_no, *round_losses)
            for round_no, round_losses in enumerate(losses, start=1)
        ]
        schema = {
            "round_no": "int",
            "train_log_loss": "double",
            "test_log_loss": "double",
        }
        return create_local_dataframe(self.split.rows.sparkSession, rows, schema)


@dataclass(frozen=True)
class TrainingArtifacts:
    """The artifacts saved by `train_and_compare`: both models, the selected model's name, and feature statistics."""

    folder: Folder
    settings: TrainingSettings
    statistics: NetworkStatistics
    selected: str | None
    n_train: int

    MODELS = {"random_forest": DeepForest, "boosted_trees": BoostedTrees}

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a completed run. Fails if the statistics are missing, since features cannot be rebuilt without them."""
        metadata = (
            folder.read_json("training.json") if folder.has("training.json") else {}
        )
        if not metadata.get("finished"):
            raise FileNotFoundError(f"{folder.path} holds no finished training run")
        statistics = NetworkStatistics.load(folder / "statistics")
        settings = TrainingSettings(
            **{**metadata["settings"], "stress": statistics.setting}
        )
        return cls(
            folder, settings, statistics, metadata["selected"], metadata["n_train"]
        )

    def model(self, name: str) -> RiskClassifier:
        """Load a saved model by its name in `MODELS`."""
        return self.MODELS[name].load(self.folder / "models" / name)

    def test_predictions(self, name: str) -> DataFrame:
        """Read the saved test set predictions of a model by its name in `MODELS`."""
        return (
            self.folder.read_table("test_predictions")
            .filter(F.col("model_name") == name)
            .drop("model_name")
        )


def report_class_balance(folder: Folder, split: Split) -> None:
    """Report the training set's class counts and shares before and after over-sampling."""

    def describe_classes(sizes: Mapping[int, int]) -> dict[str, dict[str, float]]:
        total = sum(sizes.values())
        return {
            RISK_CLASSES[label]: {"n": n, "share": n / total}
            for label, n in sizes.items()
            if n
        }

    before = describe_classes(split.train_sizes)
    after = describe_classes(smote.balanced_sizes(split.train_sizes))
    folder.report(
        "class_balance",
        n_train=split.n_train,
        n_test=split.n_test,
        before=before,
        after=after,
    )


def rank_feature_importances(
    spark: SparkSession, models: Mapping[str, RiskClassifier]
) -> DataFrame:
    """Rank each model's features by descending importance, starting at 1 and breaking ties by name."""
    rows = []
    for name, model in models.items():
        ranked = sorted(
            model.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows += [
            (name, feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
    schema = {
        "model_name": "string",
        "feature": "string",
        "importance": "double",
        "importance_rank": "int",
    }
    return create_local_dataframe(spark, rows, schema)


def train_and_compare(
    examples: DataFrame,
    statistics: NetworkStatistics,
    folder: Folder,
    key: str = "txn_id",
    settings: TrainingSettings | None = None,
) -> DataFrame:
    """Fit both classifiers, write their evaluation tables, and return a comparison that flags the selected model.

    The models are saved with the `statistics` used to compute the features, for `TrainingArtifacts.load`.
    """
    folder.report("training", finished=False)
    experiment = Experiment.prepare(examples, key, settings)
    report_class_balance(folder, experiment.split)
    models = experiment.fit_both()
    prediction_dfs = (
        experiment.test_predictions(model).select(F.lit(name).alias("model_name"), "*")
        for name, model in models.items()
    )
    predictions = folder.write_table(
        "test_predictions", reduce(DataFrame.unionByName, prediction_dfs)
    )

    def build_comparison() -> DataFrame:
        model_names = create_local_dataframe(
            folder.spark, [(name,) for name in models], {"model_name": "string"}
        )
        return model_names.join(
            evaluation.model_comparison(predictions), "model_name", "left"
        ).selectExpr(
            "model_name",
            f"{experiment.split.n_train}L AS n_train",
            "coalesce(n, 0) AS n_test",
            f"{sum(smote.balanced_sizes(experiment.split.train_sizes).values())}L AS n_balanced",
            "* EXCEPT (model_name, n, selected)",
            "selected IS TRUE AS selected",
        )

    comparison_df, *_ = run_concurrently(
        folder.spark,
        lambda: folder.write_table("model_comparison", build_comparison()),
        lambda: folder.write_table(
            "classification_report", evaluation.classification_report(predictions)
        ),
        lambda: folder.write_table(
            "confusion_matrix", evaluation.confusion_matrix(predictions)
        ),
        lambda: folder.write_table(
            "feature_importance", rank_feature_importances(folder.spark, models)
        ),
        partial(statistics.save, folder / "statistics"),
        *(
            partial(model.save, folder / "models" / name)
            for name, model in models.items()
        ),
    )
    selected_row = comparison_df.filter("selected").first()
    folder.report(
        "training",
        finished=True,
        settings=asdict(experiment.settings),
        selected=selected_row and selected_row.model_name,
        n_train=experiment.split.n_train,
    )
    return comparison_df


def _to_class_counts(sizes: Mapping[int, int]) -> tuple[int, ...]:
    return tuple(sizes.get(label, 0) for label in range(len(RISK_CLASSES)))

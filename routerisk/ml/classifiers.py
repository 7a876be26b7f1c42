"""Three-class risk classifiers that can be fitted on the full training set."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import Any, Self

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.config import MODEL_FEATURES, RISK_CLASSES, SEED
from routerisk.functions import draws, risk
from routerisk.functions.expressions import aliased_exprs
from routerisk.ml import bagging, boosting
from routerisk.ml.binning import Bins, Tallies
from routerisk.ml.boosters import Booster
from routerisk.ml.tree_tasks import MAX_BINS
from routerisk.operators.staging import checkpoint, stage_with
from routerisk.session import run_concurrently
from routerisk.sources.folders import Folder

# Hyperparameters of the two compared models. The memory limit only sets how many nodes MLlib processes per pass.
FOREST_PARAMS = {
    "numTrees": 100,
    "maxDepth": 15,
    "maxBins": 64,
    "featureSubsetStrategy": "sqrt",
    "maxMemoryInMB": 64,
}
BOOSTING_PARAMS = {"maxIter": 100, "maxDepth": 6, "maxBins": 64, "stepSize": 0.1}

# A smaller forest, for checks and live scoring.
QUICK_FOREST_PARAMS = {
    **FOREST_PARAMS,
    "numTrees": 10,
    "maxDepth": 10,
    "featureSubsetStrategy": "0.5",
}

# Default approximate cap on the labelled rows used to fit the smaller forests. Statistics, splits and
# evaluations always cover all rows.
MAX_TRAINING_ROWS = 20_000_000

# Rows per training task: the target for up to `_SMALL_TASK_COUNT` tasks, and the maximum beyond that.
_ROWS_PER_TASK = (5_000, 200_000)
_SMALL_TASK_COUNT = 8

# MLlib's default hyperparameters.
_FOREST_DEFAULTS = {
    "numTrees": 20,
    "maxDepth": 5,
    "maxBins": 32,
    "featureSubsetStrategy": "auto",
    "maxMemoryInMB": 256,
}
_BOOSTING_DEFAULTS = {"maxIter": 20, "maxDepth": 5, "maxBins": 32, "stepSize": 0.1}

# With these parameters MLlib samples or counts rows regardless of weight, so it needs one row per example.
_ROW_LEVEL_PARAMS = {"subsamplingRate", "minInstancesPerNode"}

_HIGH, _LOW, _MEDIUM = (
    RISK_CLASSES.index(level) for level in ("High", "Low", "Medium")
)


def sampled(
    examples: DataFrame, fraction: float | Column, key: str = "txn_id", seed: int = SEED
) -> DataFrame:
    """Sample a `fraction` of the examples by hashing `key`. A fraction of 1 or more keeps every row."""
    return examples.filter(draws.uniform("training sample", seed, key) < fraction)


def repartition_deterministically(
    df: DataFrame, n_rows: int, key_columns: Sequence[str]
) -> DataFrame:
    """Partition and sort training rows by content alone, so that MLlib's sampling is reproducible on any cluster."""
    target_rows, max_rows = _ROWS_PER_TASK
    n_partitions = max(
        min(math.ceil(n_rows / target_rows), _SMALL_TASK_COUNT),
        math.ceil(n_rows / max_rows),
        1,
    )
    return checkpoint(
        df.repartition(n_partitions, *key_columns).sortWithinPartitions(*key_columns)
    )


@dataclass(frozen=True)
class TrainingRows:
    """Staged training examples with the model features and `label`, and the size of each class."""

    table: DataFrame
    class_sizes: tuple[int, ...]
    _tallies: dict[tuple[int, int], Tallies] = field(
        default_factory=dict, repr=False, compare=False
    )
    _lock: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def of(
        cls, examples: DataFrame, max_rows: int | None = None, seed: int = SEED
    ) -> Self:
        """Stage the examples, optionally downsampling by `txn_id` to about `max_rows` at one rate for all classes."""
        count_exprs = {
            level: f"count_if(label = {label})"
            for label, level in enumerate(RISK_CLASSES)
        }
        examples, class_sizes = stage_with(examples, **count_exprs)
        n_rows = sum(class_sizes.values())
        if max_rows is not None and n_rows > max_rows:
            return cls.of(sampled(examples, max_rows / n_rows, seed=seed))
        return cls(examples, tuple(class_sizes[level] for level in RISK_CLASSES))

    @cached_property
    def rows(self) -> DataFrame:
        """One row per example, with the columns `features` and `label`."""
        return _with_feature_vector(
            repartition_deterministically(
                self.table, sum(self.class_sizes), self.table.columns
            )
        ).select("features", "label")

    def tallies(self, max_bins: int, seed: int = SEED) -> Tallies:
        """Return class counts per bin combination, cached so that concurrently fitted models share them."""
        with self._lock:
            if (max_bins, seed) not in self._tallies:
                bins = Bins.fit(
                    self.table, sum(self.class_sizes), MODEL_FEATURES, max_bins, seed
                )
                self._tallies[max_bins, seed] = bins.tally(
                    self.table, len(RISK_CLASSES)
                )
            return self._tallies[max_bins, seed]

    def tallied_by(self, bins: Bins) -> Tallies:
        """Return class counts for the given bins, reusing counts cached during fitting if available."""
        with self._lock:
            cached = [
                bin_counts
                for bin_counts in self._tallies.values()
                if bin_counts.bins == bins
            ]
        return cached[0] if cached else bins.tally(self.table, len(RISK_CLASSES))


class RiskClassifier(ABC):
    """A fitted model that predicts the probability of every risk level for each example."""

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add `p_high`, `p_low`, `p_medium` and `predicted_risk` to rows that have the model features."""
        scored = self._with_probabilities(examples).select(
            *examples.columns, *risk.PROBABILITY_COLUMNS
        )
        return scored.withColumn("predicted_risk", risk.predicted_risk())

    def with_signature(self, examples: DataFrame) -> DataFrame:
        """Add a `signature` column that is equal only for examples that are indistinguishable to the model."""
        return examples.withColumn("signature", F.struct(*MODEL_FEATURES))

    @abstractmethod
    def save(self, folder: Folder) -> None:
        """Save the model in the format read by its class's `load` method."""

    @abstractmethod
    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, or all zeros if the model has no splits."""

    @abstractmethod
    def _with_probabilities(self, examples: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class Forest(RiskClassifier):
    """An MLlib random forest. If the training set is empty, `model` is None and class probabilities are uniform."""

    model: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        examples: TrainingRows,
        params: Mapping[str, Any] = FOREST_PARAMS,
        balanced: bool = True,
        seed: int = SEED,
    ) -> Self:
        """Fit the forest. If `balanced`, use class weights that give every class the same total weight."""
        class_sizes = examples.class_sizes
        if not any(class_sizes):
            return cls(None)
        class_weights = (
            _balanced_class_weights(class_sizes) if balanced else [1] * len(class_sizes)
        )
        train_df = examples.rows.select(
            "features",
            F.col("label").alias(
                "label", metadata={"ml_attr": {"type": "nominal", "vals": RISK_CLASSES}}
            ),
            *aliased_exprs(
                weight=f"array({', '.join(f'{weight}D' for weight in class_weights)})[label]"
            ),
        )
        estimator = RandomForestClassifier(
            weightCol="weight", cacheNodeIds=True, seed=seed, **params
        )
        return cls(estimator.fit(train_df).setPredictionCol("").setRawPredictionCol(""))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a forest written by `save`."""
        is_fitted = folder.read_json("forest.json")["fitted"]
        return cls(
            RandomForestClassificationModel.load(folder.path_of("trees"))
            if is_fitted
            else None
        )

    def save(self, folder: Folder) -> None:
        if self.model:
            self.model.write().overwrite().save(folder.path_of("trees"))
        folder.report("forest", fitted=self.model is not None, features=MODEL_FEATURES)

    def importances(self) -> dict[str, float]:
        return _normalise_importances(
            [self.model.featureImportances.toArray()] if self.model else []
        )

    def _with_probabilities(self, examples: DataFrame) -> DataFrame:
        vectors = _with_feature_vector(examples)
        if not self.model:
            return vectors.withColumns(
                dict.fromkeys(risk.PROBABILITY_COLUMNS, F.lit(1 / len(RISK_CLASSES)))
            )
        scored = self.model.transform(vectors).withColumn(
            "probability", vector_to_array("probability")
        )
        probabilities = (
            f"probability[{label}] AS {name}"
            for label, name in enumerate(risk.PROBABILITY_COLUMNS)
        )
        return scored.selectExpr("*", *probabilities)


@dataclass(frozen=True)
class DeepForest(RiskClassifier):
    """A random forest with balanced class weights, for more examples and nodes than `Forest` can handle.

    If the training set is empty, `trees` is None and class probabilities are uniform.
    """

    bins: Bins | None
    trees: DataFrame | None

    @classmethod
    def fit(
        cls,
        examples: TrainingRows,
        params: Mapping[str, Any] = FOREST_PARAMS,
        seed: int = SEED,
        cores: int | None = None,
    ) -> Self:
        """Fit the forest. Only the parameters in `FOREST_PARAMS` are supported, with their MLlib semantics."""
        if unknown := params.keys() - _FOREST_DEFAULTS.keys():
            raise ValueError(f"The forest does not take {', '.join(sorted(unknown))}.")
        params = {**_FOREST_DEFAULTS, **params}
        class_sizes = examples.class_sizes
        if not any(class_sizes):
            return cls(None, None)
        rule = bagging.build_split_rule(
            params, len(MODEL_FEATURES), _balanced_class_weights(class_sizes), seed
        )
        bin_counts = examples.tallies(params["maxBins"], seed)
        return cls(
            bin_counts.bins,
            bagging.grow_forest(
                bin_counts, class_sizes, params["numTrees"], rule, cores=cores
            ),
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a forest written by `save`."""
        metadata = folder.read_json("forest.json")
        return (
            cls(_load_bins(metadata, folder), folder.read_table("trees"))
            if metadata["fitted"]
            else cls(None, None)
        )

    def save(self, folder: Folder) -> None:
        is_fitted = self.trees is not None
        if is_fitted:
            folder.write_table("trees", self.trees)
        folder.report(
            "forest",
            fitted=is_fitted,
            features=MODEL_FEATURES,
            edges=self.bins.edges if is_fitted else None,
        )

    def importances(self) -> dict[str, float]:
        trees = (
            []
            if self.trees is None
            else sorted(self.trees.select("tree", "gains").collect())
        )
        return _normalise_importances(
            [np.array(gains) / sum(gains) for _, gains in trees if any(gains)]
        )

    @cached_property
    def _probability(self) -> Column:
        return bagging.class_probabilities(
            bagging.broadcast_trees(self.trees), self.bins, len(RISK_CLASSES)
        )

    def _with_probabilities(self, examples: DataFrame) -> DataFrame:
        if self.trees is None:
            return examples.withColumns(
                dict.fromkeys(risk.PROBABILITY_COLUMNS, F.lit(1 / len(RISK_CLASSES)))
            )
        scored = self.bins.apply(examples).withColumn("probability", self._probability)
        probabilities = (
            f"probability[{label}] AS {name}"
            for label, name in enumerate(risk.PROBABILITY_COLUMNS)
        )
        return scored.selectExpr("*", *probabilities)


@dataclass(frozen=True)
class _BinaryProblem:
    """A binary classification problem with positive class `yes`, restricted to the classes in `among`."""

    name: str
    yes: int
    among: tuple[int, ...]

    @property
    def output_columns(self) -> dict[str, str]:
        """Output column parameters that let several problems' MLlib models transform the same DataFrame."""
        return {
            "predictionCol": "",
            "rawPredictionCol": "",
            "probabilityCol": f"_{self.name}",
        }

    @property
    def answers(self) -> np.ndarray:
        """The 0/1 label masks of the positive and the negative class, in that order."""
        labels = np.arange(len(RISK_CLASSES))
        return np.array(
            [labels == self.yes, np.isin(labels, self.among) & (labels != self.yes)],
            int,
        )

    def size(self, examples: TrainingRows) -> int:
        return sum(examples.class_sizes[label] for label in self.among)

    def counts(self, counts_df: DataFrame, bins: Bins) -> DataFrame:
        """Return the number of positive (`yes`) and negative (`no`) examples per bin combination."""
        negatives = " + ".join(
            f"counts[{label}]" for label in self.among if label != self.yes
        )
        return counts_df.selectExpr(
            *bins.columns, f"counts[{self.yes}] AS yes", f"{negatives} AS no"
        ).filter("yes + no > 0")

    def rows(self, counts_df: DataFrame, bins: Bins) -> DataFrame:
        """Return one training row per observed bin combination and binary label, with its example count as `weight`."""
        vectors = _with_feature_vector(self.counts(counts_df, bins), bins.columns)
        return vectors.selectExpr(
            "features", "stack(2, 1D, yes, 0D, no) AS (label, weight)"
        ).filter("weight > 0")


_BINARY_PROBLEMS = (
    _BinaryProblem("high", _HIGH, (_HIGH, _LOW, _MEDIUM)),
    _BinaryProblem("medium", _MEDIUM, (_LOW, _MEDIUM)),
)


@dataclass(frozen=True)
class BoostedTrees(RiskClassifier):
    """Gradient-boosted trees for three ordered classes.

    One booster estimates P(High), and another estimates P(Medium | not High).
    Their products are probabilities that sum to 1, and their log losses add up to the three-class log loss.
    An entry of `parts` is None if its binary problem had no training examples.

    The boosters use the features' bin indices, so their hundreds of passes scan aggregated counts, not raw examples.
    """

    parts: tuple[Booster | None, ...]
    sizes: tuple[int, ...]
    rounds: int
    bins: Bins

    @classmethod
    def fit(
        cls,
        examples: TrainingRows,
        params: Mapping[str, Any] = BOOSTING_PARAMS,
        seed: int = SEED,
        cores: int | None = None,
    ) -> Self:
        """Fit both boosters in shared passes.

        Falls back to MLlib, which is slower, if a parameter is out of range or not in `BOOSTING_PARAMS`.
        """
        params = {**_BOOSTING_DEFAULTS, **params}
        rounds, depth, n_bins, step_size = (params[name] for name in _BOOSTING_DEFAULTS)
        bin_counts = examples.tallies(n_bins, seed)
        nonempty_problems = [
            problem for problem in _BINARY_PROBLEMS if problem.size(examples)
        ]
        in_range = (
            rounds > 0
            and 0 <= depth <= boosting.MAX_DEPTH
            and 1 < n_bins <= MAX_BINS
            and 0 < step_size <= 1
        )
        if not nonempty_problems:
            fitted = []
        elif in_range and params.keys() == _BOOSTING_DEFAULTS.keys():
            label_masks = np.array([problem.answers for problem in nonempty_problems])
            fitted = boosting.fit_boosters(
                bin_counts,
                label_masks,
                sum(examples.class_sizes),
                rounds,
                depth,
                step_size,
                cores,
            )
        else:
            fitted = _boost_with_mllib(bin_counts, nonempty_problems, params, seed)
        boosters = tuple(
            map(dict(zip(nonempty_problems, fitted)).get, _BINARY_PROBLEMS)
        )
        return cls(
            boosters,
            tuple(problem.size(examples) for problem in _BINARY_PROBLEMS),
            rounds,
            bin_counts.bins,
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load boosted trees written by `save`."""
        metadata = folder.read_json("boosted_trees.json")
        boosters = (
            Booster.load(folder / problem.name) if size else None
            for problem, size in zip(_BINARY_PROBLEMS, metadata["sizes"])
        )
        return cls(
            tuple(boosters),
            tuple(metadata["sizes"]),
            metadata["rounds"],
            _load_bins(metadata, folder),
        )

    @cached_property
    def boosters(self) -> tuple[GBTClassificationModel | None, ...]:
        """The boosters in `parts` as MLlib models, for pipelines that supply vectors of bin indices."""
        return tuple(
            booster and booster.as_mllib(len(MODEL_FEATURES), **problem.output_columns)
            for problem, booster in zip(_BINARY_PROBLEMS, self.parts)
        )

    def save(self, folder: Folder) -> None:
        for problem, booster in zip(_BINARY_PROBLEMS, self.parts):
            if booster:
                booster.save(
                    folder / problem.name, len(MODEL_FEATURES), **problem.output_columns
                )
        folder.report(
            "boosted_trees",
            sizes=self.sizes,
            rounds=self.rounds,
            features=MODEL_FEATURES,
            edges=self.bins.edges,
        )

    def importances(self) -> dict[str, float]:
        return _normalise_importances(
            [
                booster.split_gains(len(MODEL_FEATURES))
                for booster in self.parts
                if booster
            ]
        )

    def with_signature(self, examples: DataFrame) -> DataFrame:
        return self.bins.apply(examples).select(
            *examples.columns, F.struct(*self.bins.columns).alias("signature")
        )

    def log_losses(self, examples: TrainingRows) -> list[float | None]:
        """Return the mean log loss after each boosting round, or None for each round if there are no examples.

        Losses are computed from the boosters' margins, so they stay finite without clipping the probabilities.
        """
        n_examples = sum(examples.class_sizes)
        if not n_examples:
            return [None] * self.rounds
        counts_df = examples.tallied_by(self.bins).table

        def sum_losses(problem: _BinaryProblem, booster: Booster | None) -> np.ndarray:
            if not booster:
                return np.full(
                    self.rounds, problem.size(examples) * math.log(len(problem.among))
                )
            return booster.total_losses(
                problem.counts(counts_df, self.bins), self.bins.columns
            )

        return (
            sum(map(sum_losses, _BINARY_PROBLEMS, self.parts)) / n_examples
        ).tolist()

    def _with_probabilities(self, examples: DataFrame) -> DataFrame:
        binary_probabilities = {
            f"_{problem.name}": (
                booster.chance_of_yes(self.bins.columns)
                if booster
                else F.lit(1 / len(problem.among))
            )
            for problem, booster in zip(_BINARY_PROBLEMS, self.parts)
        }
        scored = self.bins.apply(examples).withColumns(binary_probabilities)
        return scored.selectExpr(
            "*",
            "_high AS p_high",
            "(1 - _high) * (1 - _medium) AS p_low",
            "(1 - _high) * _medium AS p_medium",
        )


def _boost_with_mllib(
    bin_counts: Tallies,
    problems: Sequence[_BinaryProblem],
    params: Mapping[str, Any],
    seed: int,
) -> list[Booster]:
    counts_df = repartition_deterministically(
        bin_counts.table, bin_counts.n_rows, bin_counts.bins.columns
    )

    def fit_booster(problem: _BinaryProblem) -> GBTClassificationModel:
        train_df = problem.rows(counts_df, bin_counts.bins)
        if _ROW_LEVEL_PARAMS & params.keys():
            train_df = train_df.withColumn(
                "weight", F.expr("explode(array_repeat(1, int(weight)))")
            )
        return GBTClassifier(weightCol="weight", seed=seed, **params).fit(train_df)

    fit_jobs = (lambda problem=problem: fit_booster(problem) for problem in problems)
    return [
        Booster.of_mllib(model)
        for model in run_concurrently(counts_df.sparkSession, *fit_jobs)
    ]


def _with_feature_vector(
    examples: DataFrame, columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*columns)))


def _balanced_class_weights(class_sizes: Sequence[int]) -> tuple[float, ...]:
    mean_size = sum(class_sizes) / np.count_nonzero(class_sizes)
    return tuple(mean_size / size if size else 1 for size in class_sizes)


def _load_bins(metadata: Mapping[str, Any], folder: Folder) -> Bins:
    if "edges" not in metadata:
        raise ValueError(
            f"The model in {folder.path} was saved without its bins. Train it again."
        )
    return Bins(metadata["edges"])


def _normalise_importances(gains: list[np.ndarray]) -> dict[str, float]:
    total_gains = sum(gains, np.zeros(len(MODEL_FEATURES)))
    return dict(zip(MODEL_FEATURES, (total_gains / (total_gains.sum() or 1)).tolist()))

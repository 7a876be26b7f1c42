"""Score new payments with a model and statistics fitted on historical data."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from routerisk.config import SEED
from routerisk.functions import risk
from routerisk.ml.classifiers import (
    MAX_TRAINING_ROWS,
    QUICK_FOREST_PARAMS,
    Forest,
    TrainingRows,
)
from routerisk.operators.features import (
    NetworkStatistics,
    select_model_features,
    model_input,
)
from routerisk.session import run_concurrently
from routerisk.sources.folders import Folder


@dataclass(frozen=True)
class Scorer:
    """The fitted statistics and model needed to score each new payment independently of the others."""

    statistics: NetworkStatistics
    forest: Forest

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        routes: DataFrame,
        seed: int = SEED,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> Self:
        """Fit on `history` without class balancing, so predicted probabilities reflect the true class distribution."""
        statistics = NetworkStatistics.fit(history, routes)
        examples = TrainingRows.of(
            model_input(history, statistics), max_training_rows, seed
        )
        return cls(
            statistics,
            Forest.fit(examples, QUICK_FOREST_PARAMS, balanced=False, seed=seed),
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a scorer written by `save`."""
        tasks = (
            lambda: NetworkStatistics.load(folder / "statistics"),
            lambda: Forest.load(folder / "model"),
        )
        return cls(*run_concurrently(folder.spark, *tasks))

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        """Return whether the folder has the `_SUCCESS` marker of a completed save."""
        return folder.has("_SUCCESS")

    def save(self, folder: Folder) -> None:
        """Write the statistics and the model, followed by a `_SUCCESS` marker."""
        tasks = (
            lambda: self.statistics.save(folder / "statistics"),
            lambda: self.forest.save(folder / "model"),
        )
        run_concurrently(folder.spark, *tasks)
        folder.write_text("_SUCCESS", "")

    def score(self, payments: DataFrame) -> DataFrame:
        """Return the routed payments with `predicted_risk` and the three class probabilities."""
        examples = select_model_features(
            self.statistics.apply(payments), *payments.columns
        )
        return self.forest.predict(examples).select(
            *payments.columns, "predicted_risk", *risk.PROBABILITY_COLUMNS
        )

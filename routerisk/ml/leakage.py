"""Target leakage check that detects labels derived from the features."""

from pyspark.sql import DataFrame

from routerisk.config import SEED
from routerisk.functions import risk
from routerisk.functions.expressions import aliased_exprs, quote
from routerisk.ml.classifiers import MAX_TRAINING_ROWS, Forest, TrainingRows
from routerisk.ml.split import stratified_split
from routerisk.operators.staging import stage
from routerisk.session import run_concurrently

# A single tree with fine bins is enough to closely approximate a label that is a function of the features.
_PROBE_TREE_PARAMS = {
    "numTrees": 1,
    "bootstrap": False,
    "featureSubsetStrategy": "all",
    "maxDepth": 10,
    "maxBins": 128,
}


def check_leakage(
    examples: DataFrame, seed: int = SEED, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return the holdout accuracy of a single tree for two targets: the stress `band` and the observed `label`.

    The band is a function of the features, so its accuracy is nearly perfect. If the label's is too,
    the labels were derived from the features and say nothing about real failures.
    """
    examples = stage(examples)

    def compute_holdout_accuracy(
        label_source: str, labelled_df: DataFrame
    ) -> DataFrame:
        split = stratified_split(labelled_df, seed=seed)
        tree = Forest.fit(
            TrainingRows.of(split.train, max_training_rows, seed),
            _PROBE_TREE_PARAMS,
            balanced=False,
            seed=seed,
        )
        scored = tree.predict(split.test).withColumn("actual_risk", risk.decode_label())
        return scored.agg(
            *aliased_exprs(
                label_source=quote(label_source),
                n_rows=f"{split.n_train}L + count(*)",
                n_test="count(*)",
                accuracy="avg(int(predicted_risk = actual_risk))",
            )
        )

    hard_band_metrics, observed_metrics = run_concurrently(
        examples.sparkSession,
        lambda: compute_holdout_accuracy(
            "hard_band", examples.withColumn("label", risk.encode_label("band"))
        ),
        lambda: compute_holdout_accuracy("observed", examples),
    )
    return hard_band_metrics.unionByName(observed_metrics)

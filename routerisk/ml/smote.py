"""Class balancing by synthetic minority over-sampling (SMOTE; Chawla et al., 2002)."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.config import MODEL_FEATURES, SEED
from routerisk.functions import draws
from routerisk.functions.expressions import aliased_exprs
from routerisk.ml.neighbours import BLOCK_SIZE, NeighbourIndex

NEIGHBOURS = 5

# Features are not scaled, so volume dominates distances between cells and the amount dominates within a cell.
_SORT_AXES = (
    MODEL_FEATURES.index("volume_in_window"),
    MODEL_FEATURES.index("log_amount"),
)

# Tie-breakers for cells of equal volume. The irregular step size keeps round values off the grid boundaries.
_SORT_STEPS = {"hour_of_day": 1, "route_fragility": 0.093, "amt_norm": 0.093}
_SORT_GRID = {MODEL_FEATURES.index(name): step for name, step in _SORT_STEPS.items()}

# If a class needs more synthetic examples per row than this, they are chunked across tasks to avoid skew.
_COPIES_PER_CHUNK = 1000


def balanced_sizes(class_sizes: Mapping[int, int]) -> dict[int, int]:
    """Return the class sizes after over-sampling, where every non-empty class matches the majority class."""
    return {
        label: max(class_sizes.values()) for label, size in class_sizes.items() if size
    }


def with_provenance_columns(examples: DataFrame) -> DataFrame:
    """Add the SMOTE provenance columns to original examples, with default values."""
    return examples.selectExpr(
        "*", "0 AS copy_no", "bigint(NULL) AS neighbour_id", "double(NULL) AS gap"
    )


def oversample(
    train: DataFrame,
    sizes: Mapping[int, int],
    key: str = "txn_id",
    k: int = NEIGHBOURS,
    seed: int = SEED,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the training examples plus enough synthetic ones for each class to match the majority class.

    A synthetic example is interpolated by a random fraction `gap` from a random base example towards `neighbour_id`,
    one of the base's `k` nearest neighbours in the same class. It inherits the base's `key` and `label`, and has a
    `copy_no` starting at 1 per base. `sizes` gives the number of training examples per label.
    """
    originals = with_provenance_columns(train.select(key, "label", *MODEL_FEATURES))
    deficits = {
        label: target - sizes[label]
        for label, target in balanced_sizes(sizes).items()
        if target > sizes[label]
    }
    if not deficits:
        return originals

    points = train.filter(F.col("label").isin(list(deficits))).selectExpr(
        "label", f"{key} AS id", f"array({', '.join(MODEL_FEATURES)}) AS vector"
    )
    index = NeighbourIndex(
        points,
        {label: sizes[label] for label in deficits},
        _SORT_AXES,
        block_size,
        _SORT_GRID,
    )
    query_dfs = (
        _sample_neighbor_counts(
            train.sparkSession, label, sizes[label], n_synthetic, k, seed
        )
        for label, n_synthetic in deficits.items()
    )
    neighbour_pairs = (
        index.search(reduce(DataFrame.unionByName, query_dfs), k)
        .selectExpr(
            "label",
            "id",
            "vector",
            "neighbour_id",
            "copies[rank] + 1 AS first",
            "copies[rank + 1] AS last",
        )
        .filter("first <= last")
        .join(
            points.selectExpr("id AS neighbour_id", "vector AS neighbour"),
            "neighbour_id",
        )
    )
    if any(
        n_synthetic > _COPIES_PER_CHUNK * sizes[label]
        for label, n_synthetic in deficits.items()
    ):
        neighbour_pairs = (
            neighbour_pairs.withColumn(
                "first", F.expr(f"explode(sequence(first, last, {_COPIES_PER_CHUNK}))")
            )
            .withColumn("last", F.expr(f"least(last, first + {_COPIES_PER_CHUNK - 1})"))
            .repartition(
                train.sparkSession.sparkContext.defaultParallelism, "id", "first"
            )
        )
    synthetic = (
        neighbour_pairs.withColumn(
            "copy_no", F.expr("explode(sequence(int(first), int(last)))")
        )
        .withColumn("gap", draws.uniform("gap", seed, "id", "copy_no"))
        .selectExpr(
            f"id AS {key}",
            "label",
            "copy_no",
            "neighbour_id",
            "gap",
            *(
                f"vector[{i}] + gap * (neighbour[{i}] - vector[{i}]) AS {name}"
                for i, name in enumerate(MODEL_FEATURES)
            ),
        )
    )
    return originals.unionByName(synthetic)


def _sample_neighbor_counts(
    spark: SparkSession,
    label: int,
    class_size: int,
    n_synthetic: int,
    k: int,
    seed: int,
) -> DataFrame:
    """Sample a base example and a neighbour rank for each synthetic example of a class, and count them per base.

    `copies[r]` is the cumulative count of the base's synthetic examples with a neighbour rank below `r`.
    """
    n_neighbours = max(min(k, class_size - 1), 1)
    return (
        spark.range(n_synthetic)
        .withColumn("base", draws.uniform(f"base {label}", seed, "id"))
        .withColumn("pick", draws.uniform(f"rank {label}", seed, "id"))
        .selectExpr(
            f"{label} AS label",
            f"floor(base * {class_size}) AS place",
            f"floor(pick * {n_neighbours}) AS rank",
        )
        .groupBy("label", "place")
        .agg(
            *aliased_exprs(
                copies=f"array({', '.join(f'count_if(rank < {rank})' for rank in range(k + 1))})"
            )
        )
    )

"""Feature binning and aggregation of training examples by bin.

Tree learners only compare values against bin edges. Examples with identical bins follow the same path through every
tree, so training on one row with their counts gives the same splits as training on the individual examples.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.operators.staging import stage_with

# As in MLlib, bin edges are computed from sample quantiles and then applied to the full dataset.
_EDGE_SAMPLE_ROWS = 100_000


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges for each feature. Each edge is the inclusive lower bound of the next bin."""

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        n_rows: int,
        features: Sequence[str],
        max_bins: int,
        seed: int,
    ) -> Self:
        """Fit up to `max_bins` quantile bins per feature, or one bin per distinct value if there are fewer."""
        hash_bucket = F.pmod(
            F.xxhash64(F.lit(seed), *examples_df.columns), F.lit(max(n_rows, 1))
        )
        sample = (
            examples_df.filter(hash_bucket < _EDGE_SAMPLE_ROWS)
            .select(*features)
            .toArrow()
        )
        return cls(
            {
                name: _compute_bin_edges(sample[name].to_numpy(), max_bins)
                for name in features
            }
        )

    @property
    def columns(self) -> list[str]:
        """The names of the columns that `apply` adds."""
        return [f"_bin_{name}" for name in self.edges]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a zero-based bin index column for each feature."""
        # A Bucketizer needs two buckets, so a constant feature gets an empty second one.
        splits = [
            [-math.inf, *(edges or [sys.float_info.max]), math.inf]
            for edges in self.edges.values()
        ]
        binned_df = Bucketizer(
            splitsArray=splits, inputCols=list(self.edges), outputCols=self.columns
        ).transform(df)
        return binned_df.withColumns(
            {name: F.col(name).cast("smallint") for name in self.columns}
        )

    def tally(self, examples_df: DataFrame, n_classes: int) -> "Tallies":
        """Group examples by their bin indices and count each `label` per group."""
        counts = F.array(
            *(F.count_if(F.col("label") == label) for label in range(n_classes))
        )
        counts_df = (
            self.apply(examples_df).groupBy(*self.columns).agg(counts.alias("counts"))
        )
        counts_df, metrics = stage_with(counts_df, n="count(*)")
        return Tallies(self, counts_df, metrics["n"])


@dataclass(frozen=True)
class Tallies:
    """Aggregated training data: `table` has one row per combination of `bins`, with per-label example `counts`."""

    bins: Bins
    table: DataFrame
    n_rows: int


def _compute_bin_edges(sample: np.ndarray, max_bins: int) -> list[float]:
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) > max_bins:
        quantile_indices = np.searchsorted(
            np.cumsum(counts), np.arange(1, max_bins) * len(sample) / max_bins
        )
        midpoints = midpoints[np.minimum(quantile_indices, len(midpoints) - 1)]
    return np.unique(midpoints).tolist()

"""A stratified train/test split of exact size.

`randomSplit` and `sampleBy` only approximate the sizes, and ranking within each class would run on just three
tasks. Instead, every example gets a seeded 64-bit hash, and the lowest hashes in each class form its test set. The
threshold is found by iteratively refining a histogram, so examples are neither sorted nor shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.config import RISK_CLASSES, SEED
from routerisk.functions import draws
from routerisk.operators.staging import stage

TEST_SHARE = Fraction(1, 5)

# Each histogram pass narrows the search by this many bits, and returns at most 2 ** bits rows per class.
_BITS_PER_PASS = 10


@dataclass(frozen=True)
class Split:
    """Examples with a `split_name` of 'train' or 'test', and the class sizes of each set."""

    rows: DataFrame
    train_sizes: Mapping[int, int]
    test_sizes: Mapping[int, int]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split_name = 'train'").drop("split_name")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split_name = 'test'").drop("split_name")

    @property
    def n_train(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def n_test(self) -> int:
        return sum(self.test_sizes.values())


def stratified_split(
    examples: DataFrame,
    key: str = "txn_id",
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> Split:
    """Split examples into train and test sets, stratified by the class index `label`. `key` must be a unique bigint."""
    # Recomputing the hash is cheaper than storing it.
    hashed_df = stage(examples).withColumn(
        "_draw", draws.random_bits("split", seed, key)
    )
    counts = dict(hashed_df.groupBy("label").count().collect())
    sizes = {
        label: counts[label] for label in range(len(RISK_CLASSES)) if label in counts
    }
    quotas = allocate_quotas(math.ceil(sum(sizes.values()) * test_share), sizes)
    thresholds = _find_sampling_thresholds(hashed_df, sizes, quotas)
    is_test = " OR ".join(
        f"(label = {label} AND _draw <= {threshold}L)"
        for label, threshold in thresholds.items()
    )
    split_df = hashed_df.withColumn(
        "split_name", F.expr(f"IF({is_test or 'false'}, 'test', 'train')")
    ).drop("_draw")
    return Split(
        split_df, {label: size - quotas[label] for label, size in sizes.items()}, quotas
    )


def allocate_quotas(n_samples: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate `n_samples` in proportion to the class sizes, using the largest remainder method."""
    total = sum(sizes.values())
    quotas = {label: n_samples * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: n_samples * sizes[label] % total, reverse=True
    )
    for label in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@dataclass(frozen=True)
class _Range:
    """A range of `2 ** bits` hash values starting at `low`.

    It contains `rows` examples of one class, of which `wanted` must be sampled.
    """

    low: int
    bits: int
    rows: int
    wanted: int

    @property
    def high(self) -> int:
        return self.low + 2**self.bits - 1

    @property
    def is_settled(self) -> bool:
        return self.rows == self.wanted or self.bits == 0

    @property
    def part_bits(self) -> int:
        return (
            0
            if self.rows <= 2**_BITS_PER_PASS
            else max(self.bits - _BITS_PER_PASS, 0)
        )

    def narrowed(self, bucket_counts: Mapping[int, int]) -> "_Range":
        """Return the range of the bucket that contains the sampling threshold."""
        remaining = self.wanted
        for bucket, n_rows in sorted(bucket_counts.items()):
            if n_rows >= remaining:
                return _Range(
                    bucket << self.part_bits, self.part_bits, n_rows, remaining
                )
            remaining -= n_rows
        raise ValueError("The range holds fewer examples than were counted before.")


def _find_sampling_thresholds(
    hashed_df: DataFrame, sizes: Mapping[int, int], quotas: Mapping[int, int]
) -> dict[int, int]:
    """For each class with a non-zero quota, find an inclusive hash threshold that selects exactly that many rows."""
    ranges = {
        label: _Range(-(2**63), 64, sizes[label], quota)
        for label, quota in quotas.items()
        if quota
    }
    while pending := {
        label: hash_range
        for label, hash_range in ranges.items()
        if not hash_range.is_settled
    }:
        when_clauses = " ".join(
            f"WHEN label = {label} AND _draw >= {hash_range.low}L AND _draw <= {hash_range.high}L "
            f"THEN shiftright(_draw, {hash_range.part_bits})"
            for label, hash_range in pending.items()
        )
        buckets = hashed_df.selectExpr(
            "label", f"CASE {when_clauses} END AS part"
        ).filter("part IS NOT NULL")
        counts = buckets.groupBy("label", "part").count().collect()
        for label, hash_range in pending.items():
            ranges[label] = hash_range.narrowed(
                {bucket: n for row_label, bucket, n in counts if row_label == label}
            )
    return {label: hash_range.high for label, hash_range in ranges.items()}

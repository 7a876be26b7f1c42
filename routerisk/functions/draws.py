"""Deterministic, hash-based random sampling.

Each value is a hash of the seed, a salt and the row key. Unlike `rand`, it does not depend on row
order or partitioning, so a retried task produces the same values. Different salts produce
independent samples.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from routerisk.functions.expressions import quote, quote_all


def random_bits(salt: str, seed: int, *key_cols: str) -> Column:
    """Sample a uniform 64-bit integer. Collision-free when the key is a single bigint column."""
    return F.expr(_hash_sql(salt, seed, key_cols))


def uniform(salt: str, seed: int, *key_cols: str) -> Column:
    """Sample a uniform double from the open interval (0, 1)."""
    return F.expr(_uniform_sql(salt, seed, key_cols))


def standard_normal(salt: str, seed: int, *key_cols: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = _uniform_sql(f"{salt} radius", seed, key_cols)
    angle = _uniform_sql(f"{salt} angle", seed, key_cols)
    return F.expr(f"sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})")


def weighted_choice(
    group_col: str, uniform_sample: Column, weights: Mapping[str, Mapping[str, int]]
) -> Column:
    """Map `uniform_sample` to a weighted choice, using the `weights` entry for the value of `group_col`.

    Weights should be small integers, such as percentages: each choice is repeated in an array in proportion to its
    weight, and the sample indexes into it. Returns null if the group has no positive weights.
    """
    branches = []
    for group, choices in weights.items():
        weight_gcd = math.gcd(*choices.values()) or 1
        population = [
            choice
            for choice, weight in choices.items()
            for _ in range(weight // weight_gcd)
        ]
        branches.append(f"WHEN {quote(group)} THEN array({quote_all(population)})")
    population = F.expr(f"CASE {group_col} {' '.join(branches)} END")
    return F.get(population, (uniform_sample * F.array_size(population)).cast("int"))


def _hash_sql(salt: str, seed: int, key_cols: tuple[str, ...]) -> str:
    return f"xxhash64({int(seed)}L, {quote(salt)}, {', '.join(key_cols)})"


def _uniform_sql(salt: str, seed: int, key_cols: tuple[str, ...]) -> str:
    return f"((shiftrightunsigned({_hash_sql(salt, seed, key_cols)}, 12) + 0.5D) / {2**52}D)"

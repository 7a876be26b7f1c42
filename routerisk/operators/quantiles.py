"""Exact quantiles of large groups, without sorting or shuffling their rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.functions.numeric import magnitude_bucket
from routerisk.operators.lookup import attach
from routerisk.operators.ordering import running_totals

_RESOLUTION = 256


def exact_quantiles(
    table: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with its row count `n` and a column for each of the named `quantiles`.

    Quantiles interpolate linearly between the sorted values. Group keys must not be null and values must be finite.
    """
    positions = {
        name: f"({probability}D * (n - 1))" for name, probability in quantiles.items()
    }
    ranks = {
        f"{func}_{name}": f"{func}({pos})"
        for name, pos in positions.items()
        for func in ("floor", "ceil")
    }
    quantile_exprs = (
        f"floor_{name} + (ceil_{name} - floor_{name}) * ({pos} - floor({pos})) AS {name}"
        for name, pos in positions.items()
    )
    return values_at_ranks(table, group_col, value_col, ranks).selectExpr(
        group_col, "n", *quantile_exprs
    )


def values_at_ranks(
    table: DataFrame, group_col: str, value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with its row count `n` and its values at the named `ranks`.

    Each rank is a SQL expression over `n` that gives a zero-based position in the sorted values.

    Spark's `percentile` holds a group's distinct values in one task's memory. To avoid that, a first pass counts
    the values per logarithmic bucket to find the few buckets containing the requested ranks, and a second pass
    ranks only the distinct values in those buckets.
    """
    bucketed = table.select(
        group_col, value_col, magnitude_bucket(value_col, _RESOLUTION).alias("bucket")
    )
    target_buckets = (
        bucketed.groupBy(group_col, "bucket")
        .agg(*aliased_exprs(size="count(*)"))
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {group_col} ORDER BY bucket) - size AS first_rank",
            f"sum(size) OVER (PARTITION BY {group_col}) AS n",
        )
        .filter(" OR ".join(_contains_rank_sql(rank) for rank in ranks.values()))
        .select(group_col, "bucket", "n", F.col("first_rank").alias("bucket_rank"))
    )
    candidates = (
        attach(bucketed, target_buckets, [group_col, "bucket"], "inner")
        .groupBy(group_col, "n", "bucket_rank", value_col)
        .agg(*aliased_exprs(size="count(*)"))
    )
    ranked = running_totals(
        candidates, [group_col, "bucket_rank"], [value_col], "size"
    ).withColumn("first_rank", F.expr("bucket_rank + size_running - size"))
    aggregates = {
        name: f"max({value_col}) FILTER (WHERE {_contains_rank_sql(rank)})"
        for name, rank in ranks.items()
    }
    return ranked.groupBy(group_col, "n").agg(*aliased_exprs(**aggregates))


def _contains_rank_sql(rank: str) -> str:
    return f"(first_rank <= {rank} AND {rank} < first_rank + size)"

"""Row numbering, running totals and lag over groups that are too large for one task.

A window function sends each group to a single task, which fails with low-cardinality or skewed keys, such
as three classes or one key with a third of the rows. Here the rows are range-partitioned evenly, each
partition is processed independently, and state is carried across partition boundaries in a table with at
most two rows per partition. That table is bounded by the number of shuffle partitions, not by data volume.

Range boundaries are sampled, so the partitioned data is checkpointed before anything depends on them.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.operators.staging import checkpoint_with_metrics

SortKeys = Sequence[str | Column]

# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def with_position(
    table: DataFrame, order_by: SortKeys, output_col: str = "position"
) -> DataFrame:
    """Sort the table and add a unique, consecutive row index starting at 0.

    Rows that tie on `order_by` land in the same partition, so the sort keys should end with a tiebreaker.
    """
    partition_id = f"int(shiftright(_row, {_ROW_BITS}))"
    numbered = table.orderBy(*order_by).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    ordered, metrics = checkpoint_with_metrics(numbered, last=f"max({partition_id})")
    partition_sizes = (
        dict(ordered.groupBy(F.expr(partition_id)).count().collect())
        if metrics["last"]
        else {}
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return ordered.withColumn(
        output_col, F.expr(f"{offset_sql} + (_row & {2**_ROW_BITS - 1})")
    ).drop("_row")


def running_totals(
    table: DataFrame, group_cols: Sequence[str], order_by: SortKeys, *count_cols: str
) -> DataFrame:
    """Add `<column>_running` and `<column>_total` for each column in `count_cols`.

    The first is the cumulative sum within the group, ordered by `order_by` and including tied rows. The
    second is the group total. Group columns must not be null.
    """
    partitioned, has_multiple_partitions = _range_partition(
        table, [*group_cols, *order_by]
    )
    local_window = Window.partitionBy("_slice", *group_cols)
    local_totals = partitioned.select(
        "*",
        *(
            F.sum(column)
            .over(local_window.orderBy(*order_by))
            .alias(f"{column}_running")
            for column in count_cols
        ),
        *(
            F.sum(column).over(local_window).alias(f"{column}_total")
            for column in count_cols
        ),
    )
    if not has_multiple_partitions:
        return local_totals.drop("_slice")

    group_window = f"PARTITION BY {', '.join(group_cols)}"
    partition_offsets = (
        partitioned.groupBy("_slice", *group_cols)
        .agg(*aliased_exprs(**{column: f"sum({column})" for column in count_cols}))
        .selectExpr(
            "_slice",
            *group_cols,
            f"count(*) OVER ({group_window}) AS _slices",
            *(
                f"sum({column}) OVER ({group_window} ORDER BY _slice) - {column} AS _{column}_before"
                for column in count_cols
            ),
            *(
                f"sum({column}) OVER ({group_window}) AS _{column}_all"
                for column in count_cols
            ),
        )
        .filter("_slices > 1")
    )
    return local_totals.join(
        F.broadcast(partition_offsets), ["_slice", *group_cols], "left"
    ).selectExpr(
        *table.columns,
        *(
            f"{column}_running + coalesce(_{column}_before, 0) AS {column}_running"
            for column in count_cols
        ),
        *(
            f"coalesce(_{column}_all, {column}_total) AS {column}_total"
            for column in count_cols
        ),
    )


def with_previous(
    table: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the previous row's `value_col` within each group, or null for the first row.

    `order_by` is ascending and must be unique within a group. Group columns and `value_col` must not be null.
    """
    partitioned, has_multiple_partitions = _range_partition(
        table, [*group_cols, *order_by]
    )
    lagged = partitioned.withColumn(
        output_col,
        F.lag(value_col).over(
            Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
        ),
    )
    if not has_multiple_partitions:
        return lagged.drop("_slice")

    boundary_values = (
        partitioned.groupBy("_slice", *group_cols)
        .agg(F.max_by(value_col, F.struct(*order_by)).alias("_last"))
        .withColumn(
            "_carried",
            F.lag("_last").over(Window.partitionBy(*group_cols).orderBy("_slice")),
        )
        .filter("_carried IS NOT NULL")
    )
    return lagged.join(
        F.broadcast(boundary_values), ["_slice", *group_cols], "left"
    ).selectExpr(*table.columns, f"coalesce({output_col}, _carried) AS {output_col}")


def _range_partition(table: DataFrame, keys: SortKeys) -> tuple[DataFrame, bool]:
    """Return the range-partitioned rows, with the partition id in `_slice`, and whether there are multiple partitions."""
    partitioned = table.repartitionByRange(*keys).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned, metrics = checkpoint_with_metrics(partitioned, last="max(_slice)")
    return partitioned, bool(metrics["last"])

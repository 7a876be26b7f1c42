"""Join helpers for enriching rows with aggregates and lookup values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.operators.staging import checkpoint, checkpoint_with_metrics

# Session config key and default for the broadcast threshold, in bytes of memory.
BROADCAST_LIMIT_SETTING = "spark.routerisk.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Number of hot keys to salt in a shuffle join, and the number of salt buckets for each.
# Every unsalted key then accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SALT_BUCKETS = 256

# Per-row overhead in a broadcast hash table, excluding the column values.
_ROW_OVERHEAD_BYTES = 48


def checkpoint_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed table and whether it is small enough to broadcast."""
    table, metrics = checkpoint_with_metrics(table, size=_size_in_bytes_sql(table))
    return table, metrics["size"] <= _broadcast_limit(table)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialised table is small enough to broadcast."""
    return table.agg(F.expr(_size_in_bytes_sql(table))).first()[0] <= _broadcast_limit(
        table
    )


def attach(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: str | None = None,
    known_small: bool = False,
) -> DataFrame:
    """Equi-join `rows`, which may be large and heavily skewed, to a lookup `table`.

    A small table is broadcast to avoid shuffling the rows. A larger one uses a sort-merge join with the
    hot keys salted. Set `known_small` to skip the size check if the caller has already checked this table
    or a finer-grained one it was aggregated from. `how` is 'left' or 'inner', and `where` is an additional
    join condition.
    """
    table, can_broadcast = (
        (table, True) if known_small else checkpoint_and_check_size(table)
    )
    if not can_broadcast:
        rows, table = _salt_hot_keys(rows, table, on)
        on = [*on, "_salt"]
    table_keys = {key: f"_table_{key}" for key in on}
    table = table.withColumnsRenamed(table_keys).hint(
        "broadcast" if can_broadcast else "merge"
    )
    conditions = [
        *(f"{key} = {table_key}" for key, table_key in table_keys.items()),
        f"({where or 'true'})",
    ]
    return rows.join(table, F.expr(" AND ".join(conditions)), how).drop(
        "_salt", *table_keys.values()
    )


def with_global_aggregates(
    table: DataFrame,
    scope: Sequence[str] = (),
    of: DataFrame | None = None,
    **aggregates: str | Column,
) -> DataFrame:
    """Add aggregates computed over `of` (default: `table`) to every row, grouped by `scope` if given.

    This replaces an unbounded window aggregate without moving the whole partition to one task. The table
    is read twice, so it should be checkpointed or come directly from an aggregation.
    """
    source = table if of is None else of
    if scope:
        return table.join(
            source.groupBy(*scope).agg(*aliased_exprs(**aggregates)), list(scope)
        )
    global_aggregates = source.agg(F.struct(*aliased_exprs(**aggregates))).scalar()
    return (
        table.withColumn("_overall", global_aggregates)
        .select("*", "_overall.*")
        .drop("_overall")
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys`, broadcasting the keys if they are small enough."""
    keys, can_broadcast = checkpoint_and_check_size(keys.distinct())
    return rows.join(
        F.broadcast(keys) if can_broadcast else keys, keys.columns, "left_semi"
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    # Nulls compare equal inside a struct, so frequent null keys are salted like any other hot key.
    join_key = F.struct(*on).alias("_key")
    key_counts = rows.groupBy(join_key).agg(*aliased_exprs(_frequency="count(*)"))
    hot_keys = F.broadcast(
        checkpoint(key_counts.orderBy(F.desc("_frequency")).limit(_MAX_HOT_KEYS))
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.select("*", join_key).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", F.expr(salt_sql)).drop("_key", "_frequency")

    # Salt by input partition id: unlike a row hash, it also distributes exact duplicates.
    return (
        with_salt(
            rows,
            f"IF(_frequency IS NULL, 0, pmod(spark_partition_id(), {_SALT_BUCKETS}))",
        ),
        with_salt(
            table,
            f"explode(sequence(0, IF(_frequency IS NULL, 0, {_SALT_BUCKETS - 1})))",
        ),
    )


def _size_in_bytes_sql(table: DataFrame) -> str:
    variable_width_cols = (
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "array", "map", "struct"))
    )
    variable_bytes = (
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_width_cols
    )
    fixed_bytes = f"{_ROW_OVERHEAD_BYTES + 8 * len(table.columns)}L"
    return f"coalesce(sum({' + '.join([fixed_bytes, *variable_bytes])}), 0)"


def _broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )

"""Incrementally updated Parquet tables that stay consistent if a job fails mid-batch."""

import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from routerisk.operators.lookup import filter_by_keys
from routerisk.operators.staging import checkpoint_with_metrics
from routerisk.sources.folders import Folder, OwnFolder
from routerisk.sources.schemas import Schema, to_ddl
from routerisk.sources.tables import cast_to_schema, create_local_dataframe

# A version stays readable until this many newer versions exist.
RETAINED_VERSIONS = 4

# This many deltas in one tier are compacted into a single delta in the next tier.
COMPACTION_FACTOR = 8

_MAX_KEY_RANGES = 64

CombineFn = Callable[[DataFrame], DataFrame]


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges covering every bigint `key` in `df`, for Parquet data skipping."""
    probabilities = [i / _MAX_KEY_RANGES for i in range(_MAX_KEY_RANGES + 1)]
    boundaries = df.agg(F.percentile_approx(key, probabilities, 1000)).scalar()
    buckets = df.select(key, boundaries.alias("cuts")).groupBy(
        F.expr(f"size(filter(cuts, cut -> cut < {key}))")
    )
    predicates = [
        (
            f"{key} IS NULL"
            if low is None
            else f"{key} >= {low}L AND {key} <= {high}L OR {key} IS NULL AND {has_null}"
        )
        for _, low, high, has_null in buckets.agg(
            F.min(key), F.max(key), F.bool_or(F.isnull(key))
        ).collect()
    ]
    return F.expr(" OR ".join(predicates) or "false")


class _VersionLog:
    """A log of numbered, atomically committed table versions.

    Each version writes new data files, then a JSON manifest listing the table's folders. Files are immutable,
    so a failure leaves the previous version intact, and a committed version is never applied twice. Files
    written by this instance are deleted once none of the last `RETAINED_VERSIONS` manifests references them.
    """

    def __init__(self, folder: Folder, schema: Schema):
        self._folder = folder
        self._versions = folder / "versions"
        self._schema = schema
        self._written: list[OwnFolder] = []
        self._recently_listed: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        versions = (
            name.removesuffix(".json")
            for name in self._versions.names()
            if name.endswith(".json")
        )
        return max(map(int, versions), default=None)

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return self._versions.has(f"{version}.json")

    def _listing(self, version: int | None) -> dict[str, str]:
        return {} if version is None else self._versions.read_json(f"{version}.json")

    def _listing_before(self, version: int) -> dict[str, str]:
        # Batch IDs are usually consecutive, so try the previous one first to avoid listing all versions.
        return self._listing(
            version - 1 if self.has(version - 1) else self.latest_version()
        )

    def _read(self, folder_names: Iterable[str]) -> DataFrame:
        paths = [self._folder.path_of(name) for name in folder_names]
        spark = self._folder.spark
        return (
            spark.read.schema(to_ddl(self._schema)).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], self._schema)
        )

    def _new_folder(self, version: int) -> OwnFolder:
        self._written.append(OwnFolder(self._folder, f"data/{version}"))
        return self._written[-1]

    def _commit(self, version: int, manifest: dict[str, str]) -> None:
        self._versions.commit(f"{version}.json", manifest)
        self._recently_listed.append(
            {name.partition("/part=")[0] for name in manifest.values()}
        )
        referenced_names = set().union(*self._recently_listed)
        for expired_folder in [
            folder for folder in self._written if folder.name not in referenced_names
        ]:
            expired_folder.remove()
            self._written.remove(expired_folder)


class VersionedTable(_VersionLog):
    """A copy-on-write table for upserts. With a bigint `partition_expr`, a merge rewrites only affected partitions.

    Files within a partition are sorted by the `order` columns.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        partition_expr: Column | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(folder, schema)
        self._part = partition_expr
        self._order = order

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version, optionally pruned to `partitions`. The result is empty before the first commit."""
        manifest = self._listing(self.latest_version())
        selected_partitions = (
            manifest
            if partitions is None
            else manifest.keys() & {f"part={value}" for value in partitions}
        )
        return self._read(manifest[name] for name in selected_partitions)

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        if not self.has(version):
            self._commit(version, self._write(version, df))

    def merge(self, version: int, changes: DataFrame, combine_fn: CombineFn) -> None:
        """Upsert `changes` by applying `combine_fn` to their union with the existing rows."""
        if self.has(version):
            return
        manifest = self._listing_before(version)
        affected_partitions = set(manifest)
        if self._part is not None:
            changes, metrics = checkpoint_with_metrics(
                changes, parts=F.collect_set(self._part)
            )
            affected_partitions &= {f"part={value}" for value in metrics["parts"]}
        existing_df = self._read([manifest.pop(name) for name in affected_partitions])
        merged_df = combine_fn(existing_df.unionByName(changes.select(*self._schema)))
        self._commit(version, manifest | self._write(version, merged_df))

    def _write(self, version: int, df: DataFrame) -> dict[str, str]:
        target = self._new_folder(version)
        df = cast_to_schema(df, self._schema)
        if self._part is None:
            df.write.parquet(target.path)
            return {"all": target.name}
        df = (
            df.withColumn("part", self._part)
            .hint("rebalance", "part")
            .sortWithinPartitions("part", *self._order)
        )
        df.write.partitionBy("part").parquet(target.path)
        return {
            partition: f"{target.name}/{partition}"
            for partition in target.names()
            if partition.startswith("part=")
        }


class ChangeTable(_VersionLog):
    """A merge-on-read table for changes spread across the key space. Each version writes only its delta.

    `combine_fn` reduces rows to one per bigint `key` and must be associative and commutative. Deltas are merged
    on read and compacted in tiers, so each change is rewritten only a logarithmic number of times.
    """

    def __init__(self, folder: Folder, schema: Schema, key: str, combine_fn: CombineFn):
        super().__init__(folder, schema)
        self._key = key
        self._combine = combine_fn

    def deltas(self) -> DataFrame:
        """Return the unmerged delta rows of the latest committed version."""
        return self._read(self._listing(self.latest_version()).values())

    def read(self) -> DataFrame:
        """Merge the deltas and return one row per key."""
        return self._combine(self.deltas())

    def add(self, version: int, changes: DataFrame) -> None:
        """Write `changes` as a new delta, compacting any tiers that become full."""
        if self.has(version):
            return
        manifest, tier, deltas_to_compact = self._listing_before(version), 0, []
        while (
            len(
                tier_deltas := [
                    name for name in manifest if name.startswith(f"tier={tier}/")
                ]
            )
            + 1
            >= COMPACTION_FACTOR
        ):
            deltas_to_compact += [manifest.pop(name) for name in tier_deltas]
            tier += 1
        merged_df = self._combine(
            self._read(deltas_to_compact).union(cast_to_schema(changes, self._schema))
        )
        target = self._new_folder(version)
        merged_df.sortWithinPartitions(self._key).write.parquet(target.path)
        self._commit(version, manifest | {f"tier={tier}/{version}": target.name})


class PartitionedTable:
    """A plain Parquet table partitioned by a bigint calendar column, such as the day.

    Files are sorted by the bigint column `clustered_by`, if one is given.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        partition_col: str,
        clustered_by: str | None = None,
    ):
        self._folder = folder
        self._schema = schema
        self._period = partition_col
        self._clustered_by = clustered_by or partition_col

    def periods(self) -> set[int]:
        """Return the existing partition values."""
        prefix = f"{self._period}="
        return {
            int(name.removeprefix(prefix))
            for name in self._folder.names()
            if name.startswith(prefix)
        }

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        existing_partitions = self.periods()
        selected_partitions = (
            existing_partitions
            if partitions is None
            else existing_partitions.intersection(partitions)
        )
        paths = [
            self._folder.path_of(self._name(partition))
            for partition in sorted(selected_partitions)
        ]
        if not paths:
            return create_local_dataframe(self._folder.spark, [], self._schema)
        reader = self._folder.spark.read.schema(to_ddl(self._schema)).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*self._schema)

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the distinct rows whose `key` is not yet in the table, using a null-safe anti join.

        Only the partitions and `clustered_by` ranges covered by `df` are scanned, so rows with the same key must
        match on both columns. Appending only these rows is idempotent, even after a partial write. The table
        itself serves as the deduplication state, so no state store has to retain every key indefinitely.
        """
        df, metrics = checkpoint_with_metrics(
            df.distinct(), periods=f"collect_set({self._period})"
        )
        partitions = self.periods().intersection(metrics["periods"])
        if not partitions:
            return df
        existing_df = self.read(partitions).filter(
            build_key_range_filter(df, self._clustered_by)
        )
        # Prefilter existing rows to likely duplicates by key hash, to avoid a full shuffle of the rest.
        key_hash = F.xxhash64(*key).alias("_fingerprint")
        candidates_df = filter_by_keys(
            existing_df.select(*key, key_hash), df.select(key_hash)
        )
        candidates_df = candidates_df.selectExpr(
            *(f"{column} AS _stored_{column}" for column in key)
        )
        join_condition = F.expr(
            " AND ".join(f"{column} <=> _stored_{column}" for column in key)
        )
        return df.join(candidates_df, join_condition, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        # With the default attempt ID, Hadoop would also commit task files left over from a killed run.
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        writer.mode("append").parquet(self._folder.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self._folder.path)

    def clear(self, partition: int) -> None:
        """Truncate a partition."""
        self._folder.write_table(
            self._name(partition), self.read([]).drop(self._period)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing avoids small files while still splitting partitions that are too large for one task.
        rebalanced_df = df.select(*self._schema).hint("rebalance", self._period)
        return rebalanced_df.sortWithinPartitions(
            self._period, self._clustered_by
        ).write.partitionBy(self._period)

    def _name(self, partition: int) -> str:
        return f"{self._period}={partition}"

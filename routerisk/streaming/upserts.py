"""Streaming upsert jobs that keep the latest change per key, regardless of arrival order."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import present
from routerisk.operators import stress
from routerisk.operators.lookup import filter_by_keys
from routerisk.operators.staging import checkpoint
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import (
    FORECAST_SCHEMA,
    FORECAST_KEY,
    ROUTED_PAYMENT_SCHEMA,
)
from routerisk.sources.stored import ChangeTable, VersionedTable, build_key_range_filter
from routerisk.streaming.job import IncrementalJob

_CHANGE_SCHEMA = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "is_delete": "boolean",
}
_ISSUED_FORECAST_SCHEMA = {
    **FORECAST_SCHEMA,
    "issued_step": "bigint",
    "row_no": "bigint",
}

# The version of a table before its first batch.
_INITIAL_VERSION = -1


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by `order_columns` (nulls sort first), using map-side partial aggregation."""
    value_columns = [column for column in df.columns if column not in key_columns]
    return (
        df.groupBy(*key_columns)
        .agg(F.max_by(F.struct(*value_columns), F.struct(*order_columns)).alias("row"))
        .select(*key_columns, "row.*")
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each payment, breaking ties by the highest `change_id`."""
    return get_latest_records(changes, ["txn_id"], ["changed_at", "change_id"])


def newest_forecasts(forecast: DataFrame) -> DataFrame:
    """Return the most recently issued row for each forecast key, breaking ties by the later row in the file."""
    return get_latest_records(forecast, FORECAST_KEY, ["issued_step", "row_no"])


class CorrectedLog(IncrementalJob):
    """Upserts a stream of corrections into the switch log, keeping one row per payment.

    Corrections are scattered across the log, so copy-on-write would rewrite every file on every batch.
    The table therefore uses merge-on-read over two datasets: a base snapshot of the log, written once,
    and the latest change for each corrected payment. Deletes are retained as tombstones so that a
    late-arriving older change cannot restore a deleted payment.

    Each batch appends one delta to the change table; earlier deltas are only compacted periodically.
    """

    source = "payment_corrections"
    payment_columns: Sequence[str] = tuple(ROUTED_PAYMENT_SCHEMA)

    def __init__(self, folder: Folder, log: DataFrame, id_range: Column | None = None):
        """Write the deduplicated `log` as the base snapshot, partitioned by `id_range`, unless it already exists."""
        super().__init__(folder)
        self.columns = (*self.payment_columns, *_CHANGE_SCHEMA)
        payment_schema = {
            column: ROUTED_PAYMENT_SCHEMA[column] for column in self.payment_columns
        }
        self._start = VersionedTable(
            folder / "starting_log", payment_schema, id_range, order=["txn_id"]
        )
        self._start.replace(_INITIAL_VERSION, log.select(*payment_schema).distinct())
        self._changes = ChangeTable(
            folder / "winning_changes",
            payment_schema | _CHANGE_SCHEMA,
            "txn_id",
            winning_changes,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        unchanged_df = self._start.read().join(
            self._changes.deltas(), "txn_id", "left_anti"
        )
        corrected_df = self._changes.read().filter("NOT is_delete")
        return unchanged_df.unionByName(
            corrected_df.selectExpr(
                *self.payment_columns, "change_id AS last_change_id"
            ),
            allowMissingColumns=True,
        )


class CellLoadUpdateJob(CorrectedLog):
    """Incrementally updates cell load by retracting superseded rows from its aggregates and adding corrected rows.

    The log is sorted and range-partitioned by `txn_id`, with about `payments_per_range` payments per partition.
    Each batch reads only the affected partitions and, within them, skips pages outside its key ranges.
    """

    payment_columns = ("txn_id", "step", "amount", "route_id")

    def __init__(
        self, folder: Folder, log: DataFrame, payments_per_range: int = 10_000_000
    ):
        """Write the cell load inputs from `log` and their initial aggregates, unless they already exist."""
        if not folder.has("layout.json"):
            folder.commit(
                "layout.json", {"id_range": _id_range(log, payments_per_range)}
            )
        self._id_range = F.expr(folder.read_json("layout.json")["id_range"])
        super().__init__(folder, log, self._id_range)
        measures_schema = {
            "n_payments": "bigint",
            "n_amounts": "bigint",
            "log_amount_sum": "double",
        }
        self._sums = VersionedTable(
            folder / "route_hours",
            {"route_id": "string", "hour_of_day": "int", **measures_schema},
        )
        self._sums.replace(
            _INITIAL_VERSION,
            stress.aggregate_route_hours(
                stress.to_traffic_measures(self._start.read())
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Update the aggregates first: this needs the change table as it was before this batch.
        if not self._sums.has(batch_id):
            delta_df = stress.to_traffic_measures(
                self._difference(batch_df), weight="sign"
            )
            self._sums.merge(
                batch_id,
                delta_df,
                lambda df: stress.aggregate_route_hours(df).filter("n_payments > 0"),
            )
        super().process(batch_df, batch_id)

    def result(self) -> DataFrame:
        return stress.with_load(stress.aggregate_cells(self._sums.read())).select(
            *stress.CELL_KEY, *stress.CELL_LOAD_COLUMNS
        )

    def stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Read the base rows and earlier changes, pruned to the batch's `txn_id` ranges."""
        partitions = batch_df.agg(F.collect_set(self._id_range)).first()[0]
        stored_df = self._start.read(partitions).unionByName(
            self._changes.deltas(), allowMissingColumns=True
        )
        return stored_df.filter(build_key_range_filter(batch_df, "txn_id"))

    def _difference(self, batch_df: DataFrame) -> DataFrame:
        """Return the pre-image (`sign` -1) and post-image (`sign` 1) of each payment affected by the batch."""
        # Base rows have a null `changed_at`, so any change supersedes them.
        before_df = checkpoint(
            winning_changes(
                filter_by_keys(self.stored_near(batch_df), batch_df.select("txn_id"))
            )
        )
        after_df = winning_changes(
            before_df.unionByName(batch_df.select(*self.columns))
        )
        signed_df = before_df.withColumn("sign", F.lit(-1)).unionByName(
            after_df.withColumn("sign", F.lit(1))
        )
        return signed_df.filter("is_delete IS NOT TRUE")


class ForecastUpsertJob(IncrementalJob):
    """Upserts the latest forecast per route, channel, time of day and provider. Incomplete keys are quarantined."""

    source = "forecast_rows"
    columns = tuple(_ISSUED_FORECAST_SCHEMA)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._current = VersionedTable(folder / "current", _ISSUED_FORECAST_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        has_key = present(*FORECAST_KEY)
        self.quarantine(batch_df.filter(~has_key), batch_id)
        self._current.merge(batch_id, batch_df.filter(has_key), newest_forecasts)

    def result(self) -> DataFrame:
        return self._current.read()


def _id_range(log: DataFrame, payments_per_range: int) -> str:
    """Build a SQL expression that assigns each `txn_id` to an equal-width range partition.

    IDs far outside the log's range are clamped to the outermost partitions, so outliers cannot inflate the partition count.
    """
    n_ranges = math.ceil(log.count() / payments_per_range)
    if n_ranges < 2:
        return "0L"
    min_id, max_id = log.agg(F.min("txn_id"), F.max("txn_id")).first()
    width = max((max_id - min_id) // n_ranges, 1)
    return f"least(greatest(txn_id DIV {width}, {min_id // width}), {max_id // width + n_ranges})"

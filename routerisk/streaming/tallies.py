"""Streaming jobs that incrementally aggregate counts per time window or day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.config import STEP_ORIGIN, WINDOW_HOURS
from routerisk.functions import clock, risk
from routerisk.functions.expressions import aliased_exprs, present
from routerisk.operators import evaluation, stress
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import Schema
from routerisk.sources.stored import VersionedTable
from routerisk.streaming.job import IncrementalJob


class _IncrementalCountJob(IncrementalJob):
    """Merges each batch's `counts` per `key` into a table, rewriting only the affected weekly partitions.

    Addition is commutative and the table is versioned by batch ID, so late and replayed batches
    produce the same totals. Ratios are computed on read.
    """

    def __init__(
        self, folder: Folder, key: Schema, counts: dict[str, str], week: Column
    ):
        super().__init__(folder)
        self._key: Sequence[str] = list(key)
        self._counts = counts
        self._table = VersionedTable(
            folder / "counts", {**key, **dict.fromkeys(counts, "bigint")}, week
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = aliased_exprs(
            **{column: f"sum({column})" for column in self._counts}
        )
        batch_counts_df = batch_df.groupBy(*self._key).agg(
            *aliased_exprs(**self._counts)
        )
        self._table.merge(
            batch_id, batch_counts_df, lambda df: df.groupBy(*self._key).agg(*sum_exprs)
        )


class RouteHealthJob(_IncrementalCountJob):
    """Tracks traffic, high-risk payments, timeouts, success rate and late arrivals per route and time window."""

    source = "routed_payments"
    columns = ("step", "route_id", "timed_out", "failure_risk", "received_at")

    def __init__(self, folder: Folder, origin: str = STEP_ORIGIN):
        counts = {
            "n_payments": "count(*)",
            "n_high": "count_if(failure_risk = 'High')",
            "n_timeouts": "count_if(timed_out)",
            "n_successes": "count_if(NOT timed_out)",
            "n_late": f"count_if(received_step - {WINDOW_HOURS} >= window_start)",
        }
        key_schema = {"route_id": "string", "window_start": "bigint"}
        super().__init__(
            folder,
            key_schema,
            counts,
            clock.floor_div("window_start", clock.HOURS_PER_WEEK),
        )
        self._origin = origin

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stress.filter_routed_payments(stream_df).select(
            "route_id",
            "failure_risk",
            "timed_out",
            *aliased_exprs(
                window_start=clock.window_start(),
                received_step=clock.timestamp_to_step("received_at", self._origin),
            ),
        )

    def result(self) -> DataFrame:
        return self._table.read().selectExpr(
            "* EXCEPT (n_successes, n_late)",
            "try_divide(n_successes, n_successes + n_timeouts) AS success_rate",
            "n_late",
        )


class ProviderLoadJob(_IncrementalCountJob):
    """Tracks each provider's load and distinct route count over sliding windows with a one-hour slide.

    Counts are stored per route because distinct counts are not additive across batches.
    """

    source = "routed_payments"
    columns = ("provider_id", "route_id", "step")

    def __init__(self, folder: Folder):
        key_schema = {
            "provider_id": "string",
            "first_step": "bigint",
            "route_id": "string",
        }
        super().__init__(
            folder,
            key_schema,
            {"n_payments": "sum(n)"},
            clock.floor_div("first_step", clock.HOURS_PER_WEEK),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(present(*self.columns))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts_df = batch_df.groupBy(*self.columns).agg(
            *aliased_exprs(n="count(*)")
        )
        windowed_df = hourly_counts_df.withColumn(
            "first_step", F.expr(f"explode(sequence(step - {WINDOW_HOURS - 1}, step))")
        )
        super().process(windowed_df, batch_id)

    def result(self) -> DataFrame:
        by_provider_window = self._table.read().groupBy("provider_id", "first_step")
        return by_provider_window.agg(
            *aliased_exprs(provider_load="sum(n_payments)", n_routes="count(*)")
        )


class ModelQualityJob(_IncrementalCountJob):
    """Tracks each model's daily accuracy, false alarms and missed incidents from a stream of labelled predictions."""

    source = "model_scores"
    columns = ("model_name", "step", "actual_risk", *risk.PROBABILITY_COLUMNS)

    def __init__(self, folder: Folder):
        key_schema = {"model_name": "string", "day_no": "bigint"}
        super().__init__(
            folder,
            key_schema,
            evaluation.ALARM_COUNTS,
            clock.floor_div("day_no", clock.DAYS_PER_WEEK),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        labelled_df = evaluation.filter_labelled_predictions(
            stream_df.filter("step IS NOT NULL")
        )
        return labelled_df.select(
            "model_name",
            "actual_risk",
            "predicted_risk",
            *aliased_exprs(day_no=clock.day_no()),
        )

    def result(self) -> DataFrame:
        daily_df = self._table.read().withColumn("accuracy", F.expr("n_correct / n"))
        return evaluation.with_alarm_rates(
            daily_df.select("model_name", "day_no", "accuracy", "tp", "fp", "fn", "tn")
        )

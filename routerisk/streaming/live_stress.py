"""Route stress scores updated incrementally from the payment stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from routerisk.operators import stress
from routerisk.session import with_isolated_session
from routerisk.sources.folders import Folder
from routerisk.sources.stored import VersionedTable
from routerisk.streaming.job import IncrementalJob

_SCORES_SCHEMA = {
    "route_id": "string",
    "hour_of_day": "int",
    "n_payments": "bigint",
    "stress_score": "double",
    "band": "string",
}


class LiveStressJob(IncrementalJob):
    """Maintains the stress score and band for each route and hour of day.

    A streaming aggregation holds the traffic totals, with state bounded at 24 rows per route. Any payment can
    shift the network-wide min/max values and thresholds, so each batch rescores all routes from those totals.
    """

    source = "routed_payments"
    columns = ("step", "amount", "route_id")
    output_mode = "complete"

    def __init__(self, folder: Folder, routes: DataFrame, state_partitions: int = 4):
        super().__init__(folder)
        self._state_partitions = state_partitions
        self._routes = routes
        self._scores = VersionedTable(folder / "stress", _SCORES_SCHEMA)

    def start(self, stream: DataFrame, **trigger_options: str | bool) -> StreamingQuery:
        # A query has one state store per shuffle partition, fixed when it first starts. The session's setting is
        # sized for payments, but the overhead of thousands of stores for so little state would dominate every batch.
        conf_overrides = {"spark.sql.shuffle.partitions": self._state_partitions}
        return super().start(
            with_isolated_session(stream, conf_overrides), **trigger_options
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stress.aggregate_route_hours(stress.to_traffic_measures(stream))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        route_hour_scores, _ = stress.fit_cells(batch_df, self._routes)
        self._scores.replace(batch_id, stress.band_route_hours(route_hour_scores))

    def result(self) -> DataFrame:
        return self._scores.read()

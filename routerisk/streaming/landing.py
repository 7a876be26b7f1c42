"""Streaming jobs that append each record exactly once, despite duplicate or late delivery."""

from pyspark.sql import DataFrame

from routerisk.functions import clock, risk
from routerisk.functions.expressions import aliased_exprs
from routerisk.ml.scoring import Scorer
from routerisk.operators import stress
from routerisk.operators.features import FEATURE_SOURCES
from routerisk.operators.ingest import rejection_reason
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import FORECAST_KEY, PAYMENT
from routerisk.sources.stored import PartitionedTable
from routerisk.streaming.job import IncrementalJob


class PaymentLandingJob(IncrementalJob):
    """Ingests a payment feed into daily partitions and quarantines invalid rows with a rejection reason.

    Payments are deduplicated on all payment columns, so a different payment that reuses a `txn_id` is still appended.
    """

    source = "payments"
    columns = (*PAYMENT, "received_at")

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._payments = PartitionedTable(
            folder / "payments", {**PAYMENT, "day_no": "bigint"}, "day_no", "txn_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumns(
            {"reason": rejection_reason(check_amount=True), "day_no": clock.day_no()}
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine(batch_df.filter("reason IS NOT NULL"), batch_id)
        valid_df = batch_df.filter("reason IS NULL").select(*PAYMENT, "day_no")
        self._payments.append(self._payments.unseen(valid_df, list(PAYMENT)))

    def result(self) -> DataFrame:
        return self._payments.read()


class AlertOutboxJob(IncrementalJob):
    """Writes alert messages for high-risk forecasts, deduplicated by message and issue hour."""

    source = "forecast_rows"
    columns = (
        "issued_step",
        *FORECAST_KEY,
        "failure_risk",
        "reason",
        "recommended_action",
    )

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = {"issued_step": "bigint", "message": "string", "week_no": "bigint"}
        self._outbox = PartitionedTable(
            folder / "outbox", schema, "week_no", "issued_step"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            "failure_risk = 'High' AND issued_step IS NOT NULL"
        ).select(
            "issued_step",
            *aliased_exprs(
                message=risk.alert_message(),
                week_no=clock.floor_div("issued_step", clock.HOURS_PER_WEEK),
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._outbox.append(self._outbox.unseen(batch_df, ["issued_step", "message"]))

    def result(self) -> DataFrame:
        return self._outbox.read().drop("week_no")


class LiveScoringJob(IncrementalJob):
    """Predicts the risk of each incoming payment once, using a pre-fitted scorer."""

    source = "routed_payments"
    columns = FEATURE_SOURCES

    def __init__(self, folder: Folder, scorer: Scorer):
        super().__init__(folder)
        self._scorer = scorer
        schema = {
            "txn_id": "bigint",
            "step": "bigint",
            "route_id": "string",
            "predicted_risk": "string",
            **dict.fromkeys(risk.PROBABILITY_COLUMNS, "double"),
            "day_no": "bigint",
        }
        self._predictions = PartitionedTable(
            folder / "predictions", schema, "day_no", "txn_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stress.filter_routed_payments(stream).withColumn(
            "day_no", clock.day_no()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            self._predictions.append(
                self._scorer.score(self._predictions.unseen(batch_df, ["txn_id"]))
            )

    def result(self) -> DataFrame:
        return self._predictions.read().drop("day_no")

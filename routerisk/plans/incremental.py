"""Run the incremental jobs over the tables in a data directory until all available input is processed.

Rerunning a job with the same `output_dir` resumes from its checkpoint. To consume a live feed instead, start the
job from `routerisk.streaming` on a stream from `routerisk.sources.feeds.read_parquet_stream`.
"""

from pyspark.sql import DataFrame, SparkSession

from routerisk.config import HISTORY_CUTOFF_STEP, SEED
from routerisk.ml.scoring import Scorer
from routerisk.sources.feeds import replay_table
from routerisk.sources.folders import Folder
from routerisk.sources.tables import read_payments_and_routes, read_table
from routerisk.streaming.job import IncrementalJob
from routerisk.streaming.landing import (
    AlertOutboxJob,
    LiveScoringJob,
    PaymentLandingJob,
)
from routerisk.streaming.live_stress import LiveStressJob
from routerisk.streaming.tallies import ModelQualityJob, ProviderLoadJob, RouteHealthJob
from routerisk.streaming.upserts import (
    CellLoadUpdateJob,
    CorrectedLog,
    ForecastUpsertJob,
)


def merge_payment_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving labels, payment updates and deletes into the stored switch log."""
    payments = read_table(spark, data_dir, "routed_payments")
    return _replay(
        CorrectedLog(Folder.for_job(spark, output_dir, "corrected-log"), payments),
        data_dir,
    )


def maintain_cell_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update route load statistics as corrections arrive, without a full recompute."""
    payments = read_table(spark, data_dir, "routed_payments")
    return _replay(
        CellLoadUpdateJob(Folder.for_job(spark, output_dir, "cell-load"), payments),
        data_dir,
    )


def upsert_current_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest forecast for each route, channel, time window and provider."""
    return _replay(
        ForecastUpsertJob(Folder.for_job(spark, output_dir, "current-forecast")),
        data_dir,
    )


def stream_ingest_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a payment stream into a table, deduplicating redelivered payments and quarantining invalid rows."""
    return _replay(
        PaymentLandingJob(Folder.for_job(spark, output_dir, "landing")), data_dir
    )


def stream_route_stress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each route's stress score and band as payments arrive."""
    job = LiveStressJob(
        Folder.for_job(spark, output_dir, "live-stress"),
        read_table(spark, data_dir, "routes"),
    )
    return _replay(job, data_dir)


def stream_route_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each route's volume, timeouts, success rate and late arrivals per event-time window."""
    return _replay(
        RouteHealthJob(Folder.for_job(spark, output_dir, "route-health")), data_dir
    )


def stream_provider_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each provider's load across routes over a three-hour sliding window with a one-hour slide."""
    return _replay(
        ProviderLoadJob(Folder.for_job(spark, output_dir, "provider-load")), data_dir
    )


def stream_alert_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit deduplicated alert messages for incoming High-risk forecasts."""
    return _replay(
        AlertOutboxJob(Folder.for_job(spark, output_dir, "alerts")), data_dir
    )


def stream_model_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's daily accuracy and alarm rates as labelled predictions arrive."""
    return _replay(
        ModelQualityJob(Folder.for_job(spark, output_dir, "model-quality")), data_dir
    )


def stream_score_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_step: int = HISTORY_CUTOFF_STEP,
    seed: int = SEED,
) -> DataFrame:
    """Score streaming payments at or after `cutoff_step` with a saved scorer trained on pre-cutoff data.

    A resumed run reuses the saved scorer, so all stored predictions come from the same model.
    """
    folder = Folder.for_job(spark, output_dir, "live-scoring")
    scorer_folder = folder / "scorer"
    if not Scorer.is_saved(scorer_folder):
        payments, routes = read_payments_and_routes(spark, data_dir)
        Scorer.fit(payments.filter(f"step < {cutoff_step}"), routes, seed).save(
            scorer_folder
        )
    job = LiveScoringJob(folder, Scorer.load(scorer_folder))
    return job.catch_up(
        replay_table(data_dir, job.source, job.columns, folder).filter(
            f"step >= {cutoff_step}"
        )
    )


def _replay(job: IncrementalJob, data_dir: str) -> DataFrame:
    return job.catch_up(replay_table(data_dir, job.source, job.columns, job.folder))

"""Resumable end-to-end pipeline from raw CSV exports to model selection and forecasting."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.config import DEFAULT_STRESS, SEED, StressSettings
from routerisk.functions import risk
from routerisk.ml import explain
from routerisk.ml.training import TrainingArtifacts, TrainingSettings, train_and_compare
from routerisk.operators import features, routing
from routerisk.operators.ordering import with_position
from routerisk.operators.staging import cached
from routerisk.plans.dashboard import refresh_dashboard_from_csv
from routerisk.plans.enrichment import write_enriched
from routerisk.plans.features import write_features
from routerisk.plans.intake import write_ingested, write_profile
from routerisk.sources.csv_files import (
    read_forecast_csv,
    read_written_csv,
    write_forecast_csv,
)
from routerisk.sources.exports import read_export_lines
from routerisk.sources.folders import Folder, fingerprint_files
from routerisk.sources.schemas import (
    ENRICHED_SCHEMA,
    FEATURES_SCHEMA,
    FORECAST_KEY,
    TABLE_SCHEMAS,
)
from routerisk.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Row and column counts of a stage's output tables, keyed by table name.
TableShapes = dict[str, dict[str, int]]

_FORECAST_MODEL = "boosted_trees"


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    stress_settings: StressSettings = DEFAULT_STRESS,
) -> DataFrame:
    """Ingest, profile, enrich, build features, then train and compare models. Reuse `output_dir` to resume a run.

    Returns the model comparison with per-stage row counts.
    """
    settings = TrainingSettings(seed, stress=stress_settings)
    return PipelineRun.of_lines(
        data_dir, Folder.for_job(spark, output_dir, "run"), settings
    ).run()


def forecast_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    stress_settings: StressSettings = DEFAULT_STRESS,
) -> DataFrame:
    """Run the full pipeline, including the route forecast, dashboard tables and alert feed.

    Resumes from the `output_dir` of an earlier `run_all_stages` call with the same input and settings.
    """
    settings = TrainingSettings(seed, stress=stress_settings)
    return PipelineRun.of_lines(
        data_dir, Folder.for_job(spark, output_dir, "run"), settings
    ).publish()


def run_csv_exports(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    settings: TrainingSettings | None = None,
    generate_ids: bool = False,
) -> DataFrame:
    """Build the forecast and dashboard from a CSV file or directory, and return the model comparison."""
    folder = Folder.for_job(spark, output_dir, "run")
    read_lines = partial(read_export_lines, spark, csv_path)
    pipeline = PipelineRun(
        csv_path, read_lines, folder, settings or TrainingSettings(), generate_ids
    )
    pipeline.publish()
    return pipeline.run()


class PipelineRun:
    """Runs the stages in order. Each stage reads persisted upstream output and writes to its own subdirectory.

    A stage is complete only once its completion marker exists in `finished/`, and that marker is written last.
    After an interruption, the first stage without a marker is rerun from scratch, so partial output is
    overwritten and never read. Resuming raises `ValueError` if a stage was completed with different settings
    or with input files that differ from those currently under `input_path`.
    """

    STAGES = (
        "ingest",
        "profile",
        "enrich",
        "features",
        "train",
        "forecast",
        "dashboard",
    )

    def __init__(
        self,
        input_path: str,
        read_lines: Callable[[], DataFrame],
        folder: Folder,
        settings: TrainingSettings,
        generate_ids: bool = False,
    ):
        self._input_path = input_path
        self._read_lines = read_lines
        self._folder = folder
        self._settings = settings
        self._generate_ids = generate_ids
        self._records = folder / "finished"

    @classmethod
    def of_lines(
        cls, data_dir: str, folder: Folder, settings: TrainingSettings
    ) -> Self:
        """Create a run that reads the `payment_lines` table in `data_dir`."""
        read_lines = partial(
            read_table,
            folder.spark,
            data_dir,
            "payment_lines",
            required=TABLE_SCHEMAS["payment_lines"],
        )
        return cls(table_path(data_dir, "payment_lines"), read_lines, folder, settings)

    def run(self) -> DataFrame:
        """Run pending stages through training, and return the model comparison with per-stage row counts."""
        self._finish("train")
        n_accepted = self._rows("ingest", "payments")
        n_rejected = self._rows("ingest", "quarantine")
        return self._folder.read_table("train/model_comparison").selectExpr(
            "model_name",
            f"{n_accepted + n_rejected}L AS n_lines",
            f"{n_rejected}L AS n_rejected",
            f"{self._rows('enrich', 'enriched')}L AS n_enriched",
            f"{self._rows('features', 'features')}L AS n_features",
            "* EXCEPT (model_name, n_balanced)",
        )

    def publish(self) -> DataFrame:
        """Run all pending stages, and return the forecast as read by the dashboard."""
        self._finish("dashboard")
        return read_forecast_csv(
            self._folder.spark, self._folder.path_of("forecast/forecast")
        )

    def ingest(self, folder: Folder) -> TableShapes:
        """Parse and validate the export lines."""
        return _compute_table_shapes(
            write_ingested(self._read_lines(), folder, self._generate_ids)
        )

    def profile(self, folder: Folder) -> TableShapes:
        """Profile the accepted payments."""
        return _compute_table_shapes(
            write_profile(self._folder.read_table("ingest/payments"), folder)
        )

    def enrich(self, folder: Folder) -> TableShapes:
        """Enrich the accepted payments with routes, stress scores, rates and labels."""
        write_enriched(
            self._folder.read_table("ingest/payments"),
            folder,
            self._settings.seed,
            self._settings.stress,
        )
        return _read_reported_shape(folder, "enriched")

    def features(self, folder: Folder) -> TableShapes:
        """Add the context features to the enriched table, keeping its routes, rates and labels."""
        enriched_df = read_written_csv(
            self._folder / "enrich", "enriched", ENRICHED_SCHEMA
        )
        payments = enriched_df.select(
            *features.FEATURE_SOURCES, "timeout_rate", "success_rate", "failure_risk"
        )
        routes = routing.DEFAULT_NETWORK.routes(folder.spark)
        with cached(payments):
            write_features(
                payments,
                routes,
                folder,
                self._rows("enrich", "enriched"),
                self._settings.stress,
            )
        return _read_reported_shape(folder, "features")

    def train(self, folder: Folder) -> TableShapes:
        """Train and compare the models, using each labelled row of the feature table as one example."""
        labelled_df = read_written_csv(
            self._folder / "features", "features", FEATURES_SCHEMA
        ).filter(risk.is_risk_level())
        input_df = features.select_model_features(
            labelled_df.withColumn("label", risk.encode_label()), "txn_id", "label"
        )
        # `txn_id` is not unique, so also sort by a row hash to number examples deterministically. Read order only
        # breaks ties between exact duplicates, which are interchangeable.
        sort_keys = ["txn_id", F.xxhash64(*input_df.columns), "read_no"]
        # Cache the input: a sort scans it twice, and CSV parsing dominates the cost.
        with cached(input_df):
            examples = with_position(
                input_df.withColumn("read_no", F.monotonically_increasing_id()),
                sort_keys,
                "example_no",
            )
        statistics = features.NetworkStatistics.load(
            self._folder / "features" / "statistics"
        )
        comparison = train_and_compare(
            examples.drop("read_no"), statistics, folder, "example_no", self._settings
        )
        return _compute_table_shapes(
            {
                "test_predictions": folder.read_table("test_predictions"),
                "model_comparison": comparison,
            }
        )

    def forecast(self, folder: Folder) -> TableShapes:
        """Score every row of the feature table, and aggregate the predictions into the dashboard's forecast CSV."""
        model = TrainingArtifacts.load(self._folder / "train").model(_FORECAST_MODEL)
        forecast = explain.forecast_from_features(
            read_written_csv(self._folder / "features", "features", FEATURES_SCHEMA),
            model,
        )
        path = write_forecast_csv(forecast.orderBy(*FORECAST_KEY), folder, "forecast")
        return _compute_table_shapes(
            {"forecast": read_forecast_csv(folder.spark, path)}
        )

    def dashboard(self, folder: Folder) -> TableShapes:
        """Write the dashboard tables and alerts from the forecast file, plus the forecast model's quality metrics."""
        refresh_dashboard_from_csv(
            folder.spark, self._folder.path_of("forecast/forecast"), folder.path
        )
        metrics_df = self._folder.read_table("train/model_comparison").filter(
            F.col("model_name") == _FORECAST_MODEL
        )
        quality_df = metrics_df.select(
            "model_name",
            "roc_auc",
            "accuracy",
            "false_alarm_rate",
            "missed_incident_rate",
        )
        folder.write_table("model_quality", quality_df)
        return _compute_table_shapes(
            {name: folder.read_table(name) for name in ("shown_rows", "alerts")}
        )

    def _finish(self, last_stage: str) -> None:
        options = {**asdict(self._settings), "generate_ids": self._generate_ids}
        fingerprint = fingerprint_files(self._folder.spark, self._input_path)
        for stage in self.STAGES[: self.STAGES.index(last_stage) + 1]:
            if not self._records.has(f"{stage}.json"):
                shapes = getattr(self, stage)(self._folder / stage)
                self._records.commit(
                    f"{stage}.json",
                    {"input": fingerprint, "options": options, "tables": shapes},
                )
                log.info("Finished stage %s: %s", stage, shapes)
            marker = self._records.read_json(f"{stage}.json")
            if marker["options"] != options:
                raise ValueError(
                    f"{self._folder.path} holds a run with another seed or other settings."
                )
            if marker["input"] != fingerprint:
                raise ValueError(
                    f"{self._folder.path} holds a run on other input than {self._input_path} is now."
                )

    def _rows(self, stage: str, table: str) -> int:
        return self._records.read_json(f"{stage}.json")["tables"][table]["n_rows"]


def _compute_table_shapes(tables: dict[str, DataFrame]) -> TableShapes:
    return {
        name: {"n_rows": table.count(), "n_columns": len(table.columns)}
        for name, table in tables.items()
    }


def _read_reported_shape(folder: Folder, name: str) -> TableShapes:
    report = folder.read_json(f"{name}.json")
    return {name: {"n_rows": report["n_rows"], "n_columns": report["n_columns"]}}

"""Compute stress and context features from the switch log, individually or as a full feature table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession

from routerisk.config import (
    STRESS_SCENARIOS,
    DEFAULT_STRESS,
    HISTORY_CUTOFF_STEP,
    StressSettings,
)
from routerisk.functions import clock, risk
from routerisk.functions.expressions import aliased_exprs
from routerisk.operators import drift, features, stress
from routerisk.operators.features import FEATURE_SOURCES, NetworkStatistics
from routerisk.sources.csv_files import write_csv
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import FEATURES_SCHEMA
from routerisk.sources.tables import read_payments_and_routes, read_table


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stress_settings: StressSettings = DEFAULT_STRESS,
) -> DataFrame:
    """Compute all features for payments with a route and a step, run quality checks, and write the result to CSV."""
    payments, routes = read_payments_and_routes(
        spark, data_dir, required=(*FEATURE_SOURCES, "timed_out", "failure_risk")
    )
    folder = Folder.for_job(spark, output_dir, "features")
    return write_features(
        features.with_observed_rates(payments), routes, folder, setting=stress_settings
    )


def write_features(
    payments: DataFrame,
    routes: DataFrame,
    folder: Folder,
    n_payments: int | None = None,
    setting: StressSettings = DEFAULT_STRESS,
) -> DataFrame:
    """Write `features`, `statistics` and a report, and return the feature table read back from storage.

    The statistics are computed once, on save. Quality metrics are observed during the write to avoid an extra
    scan. Where possible, `n_payments` is observed the same way if the caller does not provide it.
    """
    statistics = NetworkStatistics.fit(payments, routes, setting)
    statistics_folder = folder / "statistics"
    statistics.save(statistics_folder)
    # An observed count is exact only with no downstream shuffle: a map stage may run twice, or be pruned when empty.
    observe_input_count = n_payments is None and statistics.small
    input_observation = Observation()
    output_observation = Observation()
    input_df = (
        payments.observe(input_observation, *aliased_exprs(n_rows="count(*)"))
        if observe_input_count
        else payments
    )
    metric_exprs = [
        *aliased_exprs(n_rows="count(*)"),
        *features.feature_check_aggregates(),
    ]
    features_df = (
        statistics.as_saved_in(statistics_folder)
        .apply(input_df)
        .observe(output_observation, *metric_exprs)
    )
    written = write_csv(features_df, folder, "features", FEATURES_SCHEMA)
    if n_payments is None:
        n_payments = (
            input_observation.get["n_rows"] if observe_input_count else payments.count()
        )
    metrics = output_observation.get
    folder.report(
        "features",
        n_rows=metrics["n_rows"],
        n_columns=len(FEATURES_SCHEMA),
        n_left_out=n_payments - metrics["n_rows"],
        checks={
            feature: metrics[feature].asDict() for feature in features.CONTEXT_FEATURES
        },
    )
    return written


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's log amount, hour of day, time window, hour weight and peak flag."""
    payments = read_table(spark, data_dir, "payments").select(
        "txn_id", "step", "amount"
    )
    return stress.with_time_features(payments).drop("amount")


def cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and mean log amount per route and time window, raw and min-max scaled across the network."""
    return stress.with_load(
        stress.aggregate_cells(_read_traffic(spark, data_dir))
    ).select(*stress.CELL_KEY, *stress.CELL_LOAD_COLUMNS)


def stress_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's route stress score from volume, payment amount, hour of day and fragility."""
    scored = stress.score_payments(*read_payments_and_routes(spark, data_dir))
    return scored.select(
        "txn_id", "route_id", "hour_of_day", "route_fragility", "stress_score"
    )


def stress_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantile thresholds between the three stress bands, and the payment count per band."""
    return stress.stress_thresholds(_cells(spark, data_dir))


def volume_spike_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each route's volume per time window to its average across windows."""
    cells = stress.with_spike_ratio(
        stress.aggregate_cells(_read_traffic(spark, data_dir))
    )
    return cells.select(
        *stress.CELL_KEY, "volume_in_window", "route_avg_volume", "volume_spike_ratio"
    )


def amount_channel_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each payment's log amount within its channel."""
    deviations = features.with_channel_deviation(
        read_table(spark, data_dir, "routed_payments")
    )
    return deviations.select("txn_id", "type", "log_amount", "amount_channel_deviation")


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each route's stressed time windows and compute the flag's rolling mean over the last three windows."""
    cells = stress.with_window_stress(_cells(spark, data_dir))
    return cells.select(
        *stress.CELL_KEY, "window_avg_stress", "window_stressed", "rolling_failure_rate"
    )


def provider_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's total load across its routes, per time window."""
    return features.provider_load(_read_traffic(spark, data_dir))


def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and correlation with stress for the five context features, for review before training."""
    return features.feature_checks(
        features.feature_table(*read_payments_and_routes(spark, data_dir))
    )


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix: thirteen observable features and the encoded label, one row per labelled payment."""
    payments, routes = read_payments_and_routes(spark, data_dir)
    return features.model_input(payments, NetworkStatistics.fit(payments, routes))


def frozen_model_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_step: int = HISTORY_CUTOFF_STEP,
) -> DataFrame:
    """Compute model features for payments at or after `cutoff_step`, using only saved pre-cutoff statistics."""
    payments, routes = read_payments_and_routes(spark, data_dir)
    statistics_folder = Folder.for_job(spark, output_dir, "frozen") / "statistics"
    NetworkStatistics.fit(payments.filter(f"step < {cutoff_step}"), routes).save(
        statistics_folder
    )
    new_payments = (
        payments.filter(f"step >= {cutoff_step}").select(*FEATURE_SOURCES).distinct()
    )
    return features.select_model_features(
        NetworkStatistics.load(statistics_folder).apply(new_payments), "txn_id"
    )


def compare_stress_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compared: Mapping[str, StressSettings] = STRESS_SCENARIOS,
) -> DataFrame:
    """Rescore every route and hour under several named stress settings, and flag band changes.

    Payments are scanned once. Each setting's thresholds and payment counts per band are written to `thresholds`.
    """
    folder = Folder.for_job(spark, output_dir, "stress-settings")
    rescored = folder.write_table(
        "route_hours", stress.compare_settings(_cells(spark, data_dir), compared)
    )
    per_setting = rescored.groupBy("setting", "medium_threshold", "high_threshold")
    folder.write_table(
        "thresholds", per_setting.agg(*risk.level_counts("band", "n_payments"))
    )
    return rescored


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff_step: int = HISTORY_CUTOFF_STEP
) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) against training data, from `cutoff_step` on."""
    payments, routes = read_payments_and_routes(spark, data_dir)
    history = payments.filter(f"step < {cutoff_step}")
    statistics = NetworkStatistics.fit(history, routes)
    post_cutoff = statistics.apply(
        payments.filter(f"step >= {cutoff_step}").select(*FEATURE_SOURCES).distinct()
    )
    features_with_day = features.select_model_features(
        post_cutoff.withColumn("day_no", clock.day_no()), "day_no"
    )
    return drift.population_stability(
        features.model_input(history, statistics), features_with_day, "day_no"
    )


def _read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stress.to_traffic_measures(read_table(spark, data_dir, "routed_payments"))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    payments, routes = read_payments_and_routes(spark, data_dir)
    return stress.fit_cells(stress.to_traffic_measures(payments), routes)[0]

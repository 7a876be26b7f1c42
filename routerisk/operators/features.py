"""Context features that compare a payment's route, provider and amount with baseline statistics."""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.config import DEFAULT_STRESS, MODEL_FEATURES, StressSettings
from routerisk.functions import clock, numeric, risk
from routerisk.functions.expressions import explode_rows, aliased_exprs, quote
from routerisk.operators import stress
from routerisk.operators.lookup import (
    attach,
    fits_broadcast,
    checkpoint_and_check_size,
    with_global_aggregates,
)
from routerisk.operators.moments import channel_baselines, log_amount_moments
from routerisk.session import run_concurrently
from routerisk.sources.folders import Folder

CONTEXT_FEATURES = (
    "volume_spike_ratio",
    "amount_channel_deviation",
    "rolling_failure_rate",
    "is_peak_hour",
    "provider_load_norm",
)

# The payment columns from which every model feature is derived.
FEATURE_SOURCES = ("txn_id", "step", "type", "amount", "route_id", "provider_id")


@dataclass(frozen=True)
class NetworkStatistics:
    """Baseline statistics per cell, provider and channel, fitted on a set of payments.

    Applying them to the same payments produces the feature table. Saving and applying them to later payments
    produces features without look-ahead leakage. `small` indicates that the tables passed the broadcast size
    check; their size depends on the network topology, not on traffic volume.
    """

    routes: DataFrame
    cells: DataFrame
    providers: DataFrame
    channels: DataFrame
    small: bool
    setting: StressSettings

    _TABLES = ("routes", "cells", "providers", "channels")

    @classmethod
    def fit(
        cls,
        payments: DataFrame,
        routes: DataFrame,
        setting: StressSettings = DEFAULT_STRESS,
    ) -> Self:
        """Fit all statistics in a single pass over the routed payments."""
        return cls.of_traffic(*summarise_traffic(payments), routes, setting)

    @classmethod
    def of_traffic(
        cls,
        traffic: DataFrame,
        can_broadcast_traffic: bool,
        routes: DataFrame,
        setting: StressSettings = DEFAULT_STRESS,
    ) -> Self:
        """Derive all statistics from the result of `summarise_traffic`."""
        (cells, _), can_broadcast_routes = run_concurrently(
            traffic.sparkSession,
            lambda: stress.fit_cells(traffic, routes),
            lambda: fits_broadcast(routes),
        )
        cells = stress.with_spike_ratio(
            stress.with_window_stress(cells, setting=setting)
        ).select(
            *stress.CELL_KEY,
            *stress.CELL_LOAD_COLUMNS,
            "volume_spike_ratio",
            "rolling_failure_rate",
            "q50",
            "q85",
        )
        return cls(
            routes=stress.route_fragilities(routes),
            cells=cells,
            providers=provider_load(traffic),
            channels=channel_baselines(traffic),
            small=can_broadcast_traffic and can_broadcast_routes,
            setting=setting,
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load statistics written by `save`. Raises `FileNotFoundError` if any part is missing."""
        missing = [
            name
            for name in (*cls._TABLES, "stress_settings.json")
            if not folder.has(name)
        ]
        if missing:
            raise FileNotFoundError(
                f"The statistics in {folder.path} lack {', '.join(missing)}"
            )

        def load_table(name: str) -> tuple[DataFrame, bool]:
            table = folder.read_table(name)
            return table, fits_broadcast(table)

        loaded = run_concurrently(
            folder.spark, *(lambda name=name: load_table(name) for name in cls._TABLES)
        )
        setting = StressSettings(**folder.read_json("stress_settings.json"))
        return cls(
            *(table for table, _ in loaded),
            small=all(can_broadcast for _, can_broadcast in loaded),
            setting=setting,
        )

    def save(self, folder: Folder) -> None:
        """Write the statistics as Parquet tables, followed by their stress settings."""
        write_tasks = (
            lambda name=name: folder.write_table(name, getattr(self, name))
            for name in self._TABLES
        )
        run_concurrently(folder.spark, *write_tasks)
        folder.report("stress_settings", **asdict(self.setting))

    def as_saved_in(self, folder: Folder) -> Self:
        """Return a copy backed by the tables that `save` wrote, without recomputing them or rechecking their size."""

        def read_saved_table(name: str) -> DataFrame:
            return folder.spark.read.schema(getattr(self, name).schema).parquet(
                folder.path_of(name)
            )

        return replace(self, **{name: read_saved_table(name) for name in self._TABLES})

    def apply(self, payments: DataFrame) -> DataFrame:
        """Add all features, the stress score and its thresholds to the routed payments. Missing values stay null."""
        enriched = self.with_context(
            stress.with_time_features(
                stress.filter_routed_payments(payments), self.setting
            )
        )
        return attach(
            enriched, self.channels, ["type"], known_small=self.small
        ).withColumns(
            {
                "amount_channel_deviation": channel_z_score(),
                "stress_score": risk.stress_score(self.setting),
            }
        )

    def with_context(self, df: DataFrame) -> DataFrame:
        """Add the features that depend only on `route_id`, `provider_id` and `time_window`."""
        df = attach(df, self.routes, ["route_id"], known_small=self.small)
        df = attach(df, self.cells, stress.CELL_KEY, known_small=self.small)
        return attach(
            df, self.providers, ["provider_id", "time_window"], known_small=self.small
        )


def summarise_traffic(
    payments: DataFrame, *extra_group_cols: str
) -> tuple[DataFrame, bool]:
    """Return counts and amount moments per route, hour, provider and channel, and whether they can be broadcast."""
    return checkpoint_and_check_size(
        stress.with_time_features(stress.filter_routed_payments(payments))
        .groupBy("route_id", "hour_of_day", "provider_id", "type", *extra_group_cols)
        .agg(*aliased_exprs(n_payments="count(*)"), *log_amount_moments())
    )


def channel_z_score(log_amount: str = "log_amount") -> Column:
    """Return the z-score of a log amount against its channel's `mean_log_amount` and `sd_log_amount`."""
    return F.expr(f"try_divide({log_amount} - mean_log_amount, sd_log_amount)")


def with_channel_deviation(payments: DataFrame) -> DataFrame:
    """Add `log_amount` and `amount_channel_deviation` to the routed payments."""
    routed_payments = stress.with_time_features(stress.filter_routed_payments(payments))
    channels = channel_baselines(
        routed_payments.groupBy("type").agg(*log_amount_moments())
    )
    return attach(routed_payments, channels, ["type"]).withColumn(
        "amount_channel_deviation", channel_z_score()
    )


def provider_load(traffic: DataFrame) -> DataFrame:
    """Count payments per provider and time window across all routes, and add the count min-max scaled to [0, 1]."""
    loads = (
        traffic.filter("provider_id IS NOT NULL")
        .groupBy(
            "provider_id", *aliased_exprs(time_window=clock.time_window("hour_of_day"))
        )
        .agg(*aliased_exprs(provider_load="sum(n_payments)"))
    )
    loads_with_bounds = with_global_aggregates(
        loads, lowest="min(provider_load)", highest="max(provider_load)"
    )
    scaled_load = numeric.min_max_scale("provider_load", "lowest", "highest")
    return loads_with_bounds.select(
        *loads.columns, scaled_load.alias("provider_load_norm")
    )


def with_observed_rates(payments: DataFrame) -> DataFrame:
    """Add `timeout_rate` and `success_rate` (0 or 1) from the payment switch's `timed_out` flag."""
    return payments.selectExpr(
        "*",
        "double(timed_out) AS timeout_rate",
        "1 - double(timed_out) AS success_rate",
    )


def feature_table(
    payments: DataFrame, routes: DataFrame, setting: StressSettings = DEFAULT_STRESS
) -> DataFrame:
    """Compute all features for the routed payments, using statistics fitted on those same payments."""
    return NetworkStatistics.fit(payments, routes, setting).apply(payments)


def feature_check_aggregates() -> list[Column]:
    """Build one aggregate struct per context feature, with its null count and Pearson correlation with stress."""
    checks = {}
    for feature in CONTEXT_FEATURES:
        column_pair = f"{feature}, stress_score"
        paired_feature = f"IF(stress_score IS NULL, NULL, {feature})"
        paired_stress = f"IF({feature} IS NULL, NULL, stress_score)"
        both_vary = f"min({paired_feature}) < max({paired_feature}) AND min({paired_stress}) < max({paired_stress})"
        # Spark's `corr` fails on a constant column in ANSI mode.
        pearson = f"try_divide(covar_pop({column_pair}), stddev_pop({paired_feature}) * stddev_pop({paired_stress}))"
        checks[
            feature
        ] = f"""struct(count_if({feature} IS NULL) AS n_null, count({column_pair}) AS n_pairs,
                                     IF({both_vary}, {pearson}, NULL) AS correlation)"""
    return aliased_exprs(**checks)


def feature_checks(features: DataFrame) -> DataFrame:
    """Return one row per context feature with its null count and correlation with stress over complete pairs."""
    fields = ("n_null", "n_pairs", "correlation")
    rows = (
        {"feature": quote(name), **{field: f"{name}.{field}" for field in fields}}
        for name in CONTEXT_FEATURES
    )
    return features.agg(*feature_check_aggregates()).select(explode_rows(rows))


def select_model_features(features: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols`, followed by the model features cast to double with nulls filled with 0."""
    return features.selectExpr(
        *passthrough_cols,
        *(f"coalesce(double({name}), 0D) AS {name}" for name in MODEL_FEATURES),
    )


def deduplicate_labelled_payments(payments: DataFrame) -> DataFrame:
    """Return the distinct feature source columns and encoded `label` of routed payments with a valid label."""
    labelled = stress.filter_routed_payments(payments).filter(risk.is_risk_level())
    return labelled.select(
        *FEATURE_SOURCES, risk.encode_label().alias("label")
    ).distinct()


def model_input(payments: DataFrame, statistics: NetworkStatistics) -> DataFrame:
    """Build the training matrix: one row per labelled payment with `txn_id`, the model features and `label`.

    Payments are deduplicated before the features are added, so fewer columns are shuffled.
    """
    examples = select_model_features(
        statistics.apply(deduplicate_labelled_payments(payments)), "txn_id", "label"
    )
    return examples.select("txn_id", *MODEL_FEATURES, "label")

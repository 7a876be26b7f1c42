"""Serve the operations dashboard from the `forecast_rows` table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.operators import dashboard
from routerisk.operators.staging import cached, checkpoint
from routerisk.session import run_concurrently
from routerisk.sources.csv_files import read_forecast_csv, write_forecast_csv
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import FORECAST_SCHEMA
from routerisk.sources.tables import read_table


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all dashboard tables and return the risk counts for each panel."""
    return write_dashboard(
        _read_forecast(spark, data_dir), Folder.for_job(spark, output_dir, "dashboard")
    )


def refresh_dashboard_from_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    risks: Sequence[str] = dashboard.DEFAULT_RISKS,
    routes: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
    windows: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh the dashboard from a published forecast CSV, applying the given filters."""
    forecast = read_forecast_csv(spark, csv_path).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    selection = dashboard.Selection(risks, routes, channels, windows)
    return write_dashboard(
        forecast, Folder.for_job(spark, output_dir, "dashboard"), selection
    )


def write_dashboard(
    forecast: DataFrame, folder: Folder, selection: dashboard.Selection | None = None
) -> DataFrame:
    """Write KPIs, filter options, both crosstabs, sorted rows and alerts from a single scan of the forecast.

    The `selection` applies only to the sorted rows, the alerts and the returned 'shown' panel.
    """
    selection = selection or dashboard.Selection()
    selection_label = (
        "'default'" if selection == dashboard.Selection() else "'selection'"
    )
    with cached(forecast.select("row_no", *FORECAST_SCHEMA)) as cached_forecast:
        counts = checkpoint(dashboard.count_combinations(cached_forecast))
        builders = {
            "risk_kpis": lambda: dashboard.risk_kpis(counts, "n_rows"),
            "filter_options": lambda: dashboard.filter_options(counts),
            "risk_by_route": lambda: dashboard.risk_crosstab(counts, "route", "n_rows"),
            "risk_by_window": lambda: dashboard.risk_crosstab(
                counts, "time_window_label", "n_rows"
            ),
            "shown_rows": lambda: dashboard.sort_by_severity(
                selection.apply(cached_forecast)
            ),
            "alerts": lambda: dashboard.alert_feed(selection.apply(cached_forecast)),
        }
        run_concurrently(
            folder.spark,
            *(
                lambda name=name: folder.write_table(name, builders[name]())
                for name in builders
            ),
        )

    count_aggs = dashboard.risk_count_aggregates("n_rows")

    def aggregate_panel(panel: str) -> DataFrame:
        column = dashboard.DIMENSIONS[panel]
        return (
            counts.filter(f"{column} IS NOT NULL")
            .groupBy(column)
            .agg(*count_aggs)
            .selectExpr(f"'{panel}'", "*")
        )

    panels = (
        counts.agg(*count_aggs).selectExpr("'kpi' AS panel", "'all' AS item", "*"),
        aggregate_panel("route"),
        aggregate_panel("window"),
        selection.apply(counts)
        .agg(*count_aggs)
        .selectExpr("'shown'", selection_label, "*"),
    )
    return reduce(DataFrame.union, panels)


def forecast_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the forecast as CSV with the dashboard's headers and read it back, preserving types and values."""
    folder = Folder.for_job(spark, output_dir, "handover")
    return read_forecast_csv(
        spark, write_forecast_csv(_read_forecast(spark, data_dir), folder, "forecast")
    )


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall counts and percentages of High, Medium and Low forecast rows."""
    return dashboard.risk_kpis(_read_forecast(spark, data_dir))


def risk_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count High, Medium and Low forecast rows per route."""
    return dashboard.risk_crosstab(_read_forecast(spark, data_dir), "route")


def risk_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count High, Medium and Low forecast rows per time window, in chronological order."""
    return dashboard.risk_crosstab(
        _read_forecast(spark, data_dir), "time_window_label"
    ).orderBy("time_window_label")


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes, channels and time windows that a user can filter by."""
    return dashboard.filter_options(_read_forecast(spark, data_dir))


def filter_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the forecast rows that match each saved filter, and write a report of the match counts."""
    forecast = _read_forecast(spark, data_dir)
    filters = read_table(spark, data_dir, "saved_filters")
    Folder.for_job(spark, output_dir, "filters").write_table(
        "matches", dashboard.count_matches(forecast, filters)
    )
    return dashboard.match_filters(
        forecast.select("row_no", *dashboard.DIMENSIONS.values(), "failure_risk"),
        filters,
    )


def forecast_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast sorted with the most severe rows first."""
    return dashboard.sort_by_severity(_read_forecast(spark, data_dir))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's unfiltered alert feed: the first High rows, formatted as messages."""
    return dashboard.alert_feed(_read_forecast(spark, data_dir))


def high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved filter's alert feed: its first eight High rows as messages for the operations team."""
    return dashboard.alert_feeds(
        _read_forecast(spark, data_dir), read_table(spark, data_dir, "saved_filters")
    )


def _read_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_rows", required=FORECAST_SCHEMA)

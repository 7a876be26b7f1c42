"""Jobs that ingest, validate and profile payments before scoring."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from routerisk.operators import ingest, profile, trimming
from routerisk.operators.staging import cached
from routerisk.session import run_concurrently
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import PAYMENT, TABLE_SCHEMAS
from routerisk.sources.tables import read_payments_and_routes, read_table


def ingest_payment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV payment exports into a typed table and quarantine invalid lines.

    Returns one row per data line with its status. Payment columns are populated only when the status is 'ok'.
    """
    lines = read_table(
        spark, data_dir, "payment_lines", required=TABLE_SCHEMAS["payment_lines"]
    )
    tables = write_ingested(lines, Folder.for_job(spark, output_dir, "ingest"))
    status_df = (
        tables["payments"]
        .selectExpr("*", "'ok' AS status")
        .unionByName(tables["quarantine"], True)
    )
    return status_df.select("line_id", "file_id", "status", *PAYMENT)


def write_ingested(
    lines: DataFrame, folder: Folder, generate_ids: bool = False
) -> dict[str, DataFrame]:
    """Parse export lines once, write the `payments` and `quarantine` tables, and return them keyed by name."""
    parsed_df = ingest.parse_payment_lines(lines, generate_ids)
    with cached(
        parsed_df.selectExpr(
            "* EXCEPT (line_text)", "IF(status = 'ok', NULL, line_text) AS line_text"
        )
    ) as df:
        tables = {
            "payments": df.filter("status = 'ok'").select(
                "line_id", "file_id", *PAYMENT
            ),
            "quarantine": df.filter("status <> 'ok'").select(*lines.columns, "status"),
        }
        return {name: folder.write_table(name, table) for name, table in tables.items()}


def profile_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile payments by channel, hour of day and amount, and write the source tables for the charts.

    Returns the counts as one table, with the sections 'type', 'hour', 'raw' and 'log'.
    """
    payments = read_table(
        spark, data_dir, "payments", required=("step", "type", "amount")
    )
    tables = write_profile(payments, Folder.for_job(spark, output_dir, "profile"))
    sections = (
        tables["type_counts"].selectExpr("'type'", "type", "sort_position", "n"),
        tables["hourly_volume"].selectExpr(
            "'hour'", "string(hour_of_day)", "hour_of_day", "n"
        ),
        tables["amount_histogram"].selectExpr(
            "amount_scale", "string(bin)", "bin", "n"
        ),
    )
    return reduce(DataFrame.union, sections).toDF(
        "section", "item", "sort_position", "n"
    )


def write_profile(payments: DataFrame, folder: Folder) -> dict[str, DataFrame]:
    """Write the four profile tables concurrently and return them keyed by name."""
    builders = {
        "type_counts": profile.type_counts,
        "hourly_volume": profile.hourly_volume,
        "amount_histogram": profile.amount_histogram,
        "amount_box_stats": profile.amount_box_stats,
    }
    write_tasks = (
        lambda name=name: folder.write_table(name, builders[name](payments))
        for name in builders
    )
    return dict(zip(builders, run_concurrently(folder.spark, *write_tasks)))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per channel, most frequent first, to show which channels have enough data."""
    return profile.type_counts(read_table(spark, data_dir, "payments"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per hour of day to show daily seasonality."""
    return profile.hourly_volume(read_table(spark, data_dir, "payments"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw and log-transformed amounts to show their skew."""
    return profile.amount_histogram(read_table(spark, data_dir, "payments"))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each channel's amounts."""
    return profile.amount_box_stats(read_table(spark, data_dir, "payments"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles and the top percentile per route and channel in a single pass."""
    return profile.approx_amount_quantiles(
        read_table(spark, data_dir, "routed_payments")
    )


def trimmed_channel_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's baseline amount and spread after trimming outliers that would distort them."""
    return trimming.trimmed_baselines(read_table(spark, data_dir, "payments"))


def payment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count switch log rows that are duplicated, incomplete or have no match in the routes table."""
    return ingest.quality_report(*read_payments_and_routes(spark, data_dir))

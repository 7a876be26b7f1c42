"""Enrich payments with the routes, rates and labels missing from the source data."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from routerisk.config import DEFAULT_STRESS, RISK_LEVELS, SEED, StressSettings
from routerisk.functions.expressions import aliased_exprs, quote
from routerisk.operators import outcomes, routing, stress
from routerisk.operators.ingest import rejection_reason
from routerisk.session import run_concurrently
from routerisk.sources.csv_files import write_csv
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import ENRICHED_SCHEMA, PAYMENT
from routerisk.sources.tables import read_payments_and_routes, read_table


def enrich_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    stress_settings: StressSettings = DEFAULT_STRESS,
) -> DataFrame:
    """Add a route, provider, stress score, timeout rate and label to unrouted payments, and write them to CSV."""
    payments = read_table(spark, data_dir, "payments", required=PAYMENT)
    return write_enriched(
        payments, Folder.for_job(spark, output_dir, "enrich"), seed, stress_settings
    )


def write_enriched(
    payments: DataFrame,
    folder: Folder,
    seed: int = SEED,
    setting: StressSettings = DEFAULT_STRESS,
) -> DataFrame:
    """Write `enriched`, `quarantine` and a report, and return the enriched table read back from storage."""
    validated = payments.select(
        *PAYMENT, rejection_reason(check_amount=False).alias("reason")
    )
    folder.write_table("quarantine", validated.filter("reason IS NOT NULL"))
    observation = Observation()
    enriched = outcomes.enrich(
        validated.filter("reason IS NULL"), seed, setting=setting
    )
    written = write_csv(
        enriched.observe(observation, *_label_aggregates("failure_risk")),
        folder,
        "enriched",
        ENRICHED_SCHEMA,
    )
    folder.report("enriched", n_columns=len(ENRICHED_SCHEMA), **observation.get)
    return written


def assign_routes_and_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Deterministically assign payments to the default routes and providers, and report unknown channels."""
    payments = read_table(spark, data_dir, "payments").select("txn_id", "type")
    routed = routing.DEFAULT_NETWORK.assign(payments, seed)
    Folder.for_job(spark, output_dir, "assign").write_table(
        "unassigned", routing.count_unassigned_payments(routed)
    )
    return routed


def split_traffic_by_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Deterministically assign payments by routing weight, and report channels and routes with no valid weight."""
    payments = read_table(spark, data_dir, "payments").select("txn_id", "type")
    route_shares, provider_shares = (
        read_table(spark, data_dir, name)
        for name in ("route_shares", "provider_shares")
    )
    routed = routing.sample_from_shares(
        payments, route_shares, "type", "route_id", seed
    )
    routed = routing.sample_from_shares(
        routed, provider_shares, "route_id", "provider_id", seed
    )
    folder = Folder.for_job(spark, output_dir, "split")
    run_concurrently(
        spark,
        lambda: folder.write_table(
            "unassigned", routing.count_unassigned_payments(routed)
        ),
        lambda: folder.write_table(
            "dead_ends", routing.dead_ends(route_shares, provider_shares)
        ),
    )
    return routed


def draw_timeout_rates(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate timeout and success rates for each routed payment from its stress score and seeded noise."""
    rates = outcomes.with_timeout_rates(
        stress.score_payments(*read_payments_and_routes(spark, data_dir)), seed
    )
    return rates.select("txn_id", "stress_score", "timeout_rate", "success_rate")


def draw_risk_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Sample a noisy label for each routed payment from its stress band, and report thresholds and class shares."""
    labelled = outcomes.with_sampled_risk(
        stress.score_payments(*read_payments_and_routes(spark, data_dir)), seed=seed
    )
    metrics = labelled.agg(*_label_aggregates("drawn_risk")).first()
    Folder.for_job(spark, output_dir, "labels").report("labels", **metrics.asDict())
    return labelled.select("txn_id", "stress_score", "band", "drawn_risk")


def _label_aggregates(label: str) -> list[Column]:
    count_exprs = {
        level.lower(): f"count_if({label} = {quote(level)})" for level in RISK_LEVELS
    }
    return aliased_exprs(
        n_rows="count(*)",
        q50="max(q50)",
        q85="max(q85)",
        **{f"n_{level}": count_expr for level, count_expr in count_exprs.items()},
        **{
            f"share_{level}": f"try_divide({count_expr}, count({label}))"
            for level, count_expr in count_exprs.items()
        },
    )

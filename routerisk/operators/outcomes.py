"""Simulated outcomes for payments whose actual timeouts and risk labels are unknown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk import config
from routerisk.functions import draws
from routerisk.operators import stress
from routerisk.operators.routing import DEFAULT_NETWORK, Network, Weights


def with_timeout_rates(scored: DataFrame, seed: int = config.SEED) -> DataFrame:
    """Add `timeout_rate`, derived from `stress_score` with Gaussian noise, and its complement `success_rate`."""
    rate = f"{config.TIMEOUT_PER_STRESS}D * stress_score + {config.TIMEOUT_NOISE_SD}D * _noise"
    return (
        scored.withColumn("_noise", draws.standard_normal("timeout", seed, "txn_id"))
        .withColumn(
            "timeout_rate",
            F.expr(f"IF(stress_score IS NULL, NULL, least(greatest({rate}, 0), 1))"),
        )
        .withColumn("success_rate", F.expr("1 - timeout_rate"))
        .drop("_noise")
    )


def with_sampled_risk(
    scored: DataFrame,
    output_col: str = "drawn_risk",
    seed: int = config.SEED,
    weights: Weights = config.LABEL_PERCENTAGES,
) -> DataFrame:
    """Add a risk label sampled using the weights for the payment's `band`.

    Using the band itself as the label would cause target leakage, as a model could recompute it from its features.
    """
    uniform_sample = draws.uniform("label", seed, "txn_id")
    return scored.withColumn(
        output_col, draws.weighted_choice("band", uniform_sample, weights)
    )


def enrich(
    payments: DataFrame,
    seed: int = config.SEED,
    network: Network = DEFAULT_NETWORK,
    setting: config.StressSettings = config.DEFAULT_STRESS,
) -> DataFrame:
    """Assign payments to network routes, compute stress scores, and simulate timeout rates and risk labels."""
    scored = stress.score_payments(
        network.assign(payments, seed), network.routes(payments.sparkSession), setting
    )
    return with_sampled_risk(with_timeout_rates(scored, seed), "failure_risk", seed)

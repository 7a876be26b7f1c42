"""Column expressions for stress scores, risk levels and alerts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routerisk.config import (
    DEFAULT_STRESS,
    PEAK_WEIGHT,
    RISK_CLASSES,
    RISK_LEVELS,
    TOLERANCE,
    StressSettings,
)
from routerisk.functions.expressions import aliased_exprs, quote, quote_all

# Probability column name for each risk class, in class-index order.
PROBABILITY_COLUMN_BY_LEVEL = {level: f"p_{level.lower()}" for level in RISK_CLASSES}
PROBABILITY_COLUMNS = tuple(PROBABILITY_COLUMN_BY_LEVEL.values())


def is_risk_level(risk: str = "failure_risk") -> Column:
    """Return true where the value is exactly 'High', 'Medium' or 'Low'."""
    return F.expr(f"{risk} IN ({quote_all(RISK_LEVELS)})")


def encode_label(risk: str = "failure_risk") -> Column:
    """Encode a risk level as a class index (High 0, Low 1, Medium 2), regardless of which classes are present."""
    return _index_in(risk, RISK_CLASSES)


def decode_label(label: str = "label") -> Column:
    """Decode a class index to its risk level."""
    return F.expr(f"get(array({quote_all(RISK_CLASSES)}), {label})")


def severity_rank(risk: str = "failure_risk") -> Column:
    """Map a risk level to its severity rank for sorting: High 0, Medium 1, Low 2."""
    return _index_in(risk, RISK_LEVELS)


def severity_to_risk_level(rank: str = "severity") -> Column:
    """Map a severity rank to its risk level."""
    return F.expr(f"get(array({quote_all(RISK_LEVELS)}), {rank})")


def stress_score(setting: StressSettings = DEFAULT_STRESS) -> Column:
    """Compute route stress as a weighted sum of `vol_norm`, `amt_norm`, `hour_risk_weight` and `route_fragility`."""
    weights = {
        "vol_norm": setting.volume_weight,
        "amt_norm": setting.amount_weight,
        f"(hour_risk_weight / {PEAK_WEIGHT}D)": setting.hour_weight,
        "route_fragility": setting.fragility_weight,
    }
    return F.expr(
        " + ".join(f"{weight}D * {signal}" for signal, weight in weights.items())
    )


def stress_band(
    score: str = "stress_score",
    medium_threshold: str = "q50",
    high_threshold: str = "q85",
) -> Column:
    """Return the highest band whose threshold the score meets, or null if the score is null."""
    return F.expr(f"""CASE WHEN {score} >= {high_threshold} - {TOLERANCE}D THEN 'High'
                 WHEN {score} >= {medium_threshold} - {TOLERANCE}D THEN 'Medium'
                 WHEN {score} IS NOT NULL THEN 'Low' END""")


def predicted_risk() -> Column:
    """Return the most probable class from `p_high`, `p_low` and `p_medium`, breaking ties in that order."""
    return F.expr("""CASE WHEN p_high >= p_low AND p_high >= p_medium THEN 'High'
                WHEN p_low >= p_medium THEN 'Low' ELSE 'Medium' END""")


def level_counts(risk: str = "failure_risk", weight: str = "1") -> list[Column]:
    """Build the count aggregates `n_high`, `n_medium` and `n_low`, weighting each row by `weight`."""
    return aliased_exprs(
        **{
            f"n_{level.lower()}": f"coalesce(sum(IF({risk} = {quote(level)}, {weight}, 0)), 0)"
            for level in RISK_LEVELS
        }
    )


def most_frequent_risk() -> Column:
    """Return the most frequent level from `n_high`, `n_medium` and `n_low`, breaking ties by highest severity."""
    return F.expr("""CASE WHEN n_high >= n_medium AND n_high >= n_low THEN 'High'
                WHEN n_medium >= n_low THEN 'Medium' ELSE 'Low' END""")


def alert_message() -> Column:
    """Format a forecast row as a three-line alert for the operations team. Nulls render as empty strings."""
    return F.expr(
        """concat_ws('', 'Channel: ', channel, ' | Route: ', route, ' | Provider: ', provider,
                     ' | Time Window: ', time_window_label, ' | Risk: ', failure_risk, chr(10),
                     'Reason: ', reason, chr(10),
                     'Action: ', recommended_action)"""
    )


def _index_in(value: str, levels: tuple[str, ...]) -> Column:
    branches = " ".join(
        f"WHEN {quote(level)} THEN {index}" for index, level in enumerate(levels)
    )
    return F.expr(f"CASE {value} {branches} END")

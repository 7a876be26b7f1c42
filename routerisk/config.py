"""Business constants for the risk model."""

from dataclasses import dataclass

SEED = 42

# Payment channels, as they appear in the `type` column.
CHANNELS = ("TRANSFER", "CASH_OUT", "CASH_IN", "PAYMENT", "DEBIT")

# Default routing for payments that arrive without a route: the percentage of each channel's
# traffic assigned to each route.
ROUTE_PERCENTAGES = {
    "TRANSFER": {
        "Route_A": 30,
        "Route_B": 30,
        "Route_C": 20,
        "Route_D": 15,
        "Route_E": 5,
    },
    "CASH_OUT": {
        "Route_A": 15,
        "Route_B": 15,
        "Route_C": 35,
        "Route_D": 30,
        "Route_E": 5,
    },
    "CASH_IN": {
        "Route_A": 20,
        "Route_B": 20,
        "Route_C": 25,
        "Route_D": 25,
        "Route_E": 10,
    },
    "PAYMENT": {
        "Route_A": 20,
        "Route_B": 20,
        "Route_C": 20,
        "Route_D": 25,
        "Route_E": 15,
    },
    "DEBIT": {
        "Route_A": 20,
        "Route_B": 20,
        "Route_C": 20,
        "Route_D": 20,
        "Route_E": 20,
    },
}

# Percentage of each default route's traffic assigned to each provider.
PROVIDER_PERCENTAGES = {
    "Route_A": {"Provider_1": 60, "Provider_2": 40},
    "Route_B": {"Provider_1": 50, "Provider_3": 50},
    "Route_C": {"Provider_2": 40, "Provider_3": 60},
    "Route_D": {"Provider_2": 30, "Provider_3": 70},
    "Route_E": {"Provider_3": 100},
}

# Infrastructure fragility of each default route, from 0 (robust) to 1 (fragile).
ROUTE_FRAGILITY = {
    "Route_A": 0.1,
    "Route_B": 0.1,
    "Route_C": 0.3,
    "Route_D": 0.5,
    "Route_E": 0.8,
}

# `step` is the number of whole hours since midnight on this date (timezone-naive).
STEP_ORIGIN = "2025-03-01"

# Payments before this step are historical data and may be used to fit statistics and models.
HISTORY_CUTOFF_STEP = 576

# Time window size in hours, and the lookback of the rolling failure rate in windows.
WINDOW_HOURS = 3
ROLLING_WINDOWS = 3

# Business hours (inclusive range), and the risk weight for each period of the day.
BUSINESS_HOURS = (9, 17)
PEAK_WEIGHT = 1.5
BUSINESS_WEIGHT = 1.2
OFF_HOURS_WEIGHT = 0.7


@dataclass(frozen=True)
class StressSettings:
    """Stress score weights, peak hours (inclusive), and quantile thresholds for the Medium and High bands."""

    volume_weight: float = 0.35
    amount_weight: float = 0.25
    hour_weight: float = 0.20
    fragility_weight: float = 0.20
    first_peak_hour: int = 18
    last_peak_hour: int = 21
    medium_quantile: float = 0.50
    high_quantile: float = 0.85

    def __post_init__(self):
        if not 0 <= self.first_peak_hour <= self.last_peak_hour <= 23:
            raise ValueError("The peak must be a range of hours within 0..23.")
        if not 0 <= self.medium_quantile <= self.high_quantile <= 1:
            raise ValueError("The quantiles must rise from Medium to High within 0..1.")


DEFAULT_STRESS = StressSettings()

# Default scenarios for comparing stress settings.
STRESS_SCENARIOS = {
    "default": DEFAULT_STRESS,
    "fragility_first": StressSettings(0.25, 0.15, 0.20, 0.40),
    "early_peak": StressSettings(0.30, 0.20, 0.35, 0.15, 16, 19, 0.60, 0.90),
}

# Tolerance for floating-point comparisons. Many payments fall exactly on a threshold, and
# rounding error must not move them to another band.
TOLERANCE = 1e-9

# The simulated timeout rate is the stress score times this factor, plus Gaussian noise with this standard deviation.
TIMEOUT_PER_STRESS = 0.25
TIMEOUT_NOISE_SD = 0.02

# Label sampling probabilities for each stress band, in percent.
LABEL_PERCENTAGES = {
    "High": {"High": 85, "Medium": 15},
    "Medium": {"Medium": 70, "High": 15, "Low": 15},
    "Low": {"Low": 85, "Medium": 15},
}

# Risk levels in descending severity order and in model class-index order, respectively.
RISK_LEVELS = ("High", "Medium", "Low")
RISK_CLASSES = ("High", "Low", "Medium")

# Model inputs, in feature vector order. Stress, timeout rate and success rate are excluded to
# prevent label leakage.
MODEL_FEATURES = (
    "log_amount",
    "hour_of_day",
    "is_peak_hour",
    "hour_risk_weight",
    "route_fragility",
    "volume_in_window",
    "avg_log_amount_in_window",
    "vol_norm",
    "amt_norm",
    "volume_spike_ratio",
    "amount_channel_deviation",
    "rolling_failure_rate",
    "provider_load_norm",
)

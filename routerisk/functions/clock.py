"""Time arithmetic on `step`, the number of whole hours since the start of the log.

A *time window* is a time-of-day bucket across all days. A *dated window* is a three-hour tumbling window
on a specific day. Negative steps, caused by clock errors, are floored like any other step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routerisk import config
from routerisk.config import DEFAULT_STRESS, WINDOW_HOURS, StressSettings
from routerisk.functions.expressions import quote, quote_all

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK
WINDOW_LABELS = tuple(
    f"{start:02d}-{start + WINDOW_HOURS - 1:02d}"
    for start in range(0, HOURS_PER_DAY, WINDOW_HOURS)
)


def floor_div(dividend: str, divisor: int) -> Column:
    """Return `dividend / divisor` rounded down. Exact for any 64-bit integer."""
    return F.expr(
        f"({dividend}) DIV {divisor} - IF(({dividend}) % {divisor} < 0, 1, 0)"
    )


def timestamp_to_step(timestamp: str, origin: str = config.STEP_ORIGIN) -> Column:
    """Convert a timezone-naive timestamp to a step, regardless of the session time zone."""
    return F.expr(
        f"datediff({timestamp}, DATE {quote(origin)}) * {HOURS_PER_DAY}L + hour({timestamp})"
    )


def day_no(step: str = "step") -> Column:
    """Return the zero-based day number of a step."""
    return floor_div(step, HOURS_PER_DAY)


def hour_of_day(step: str = "step") -> Column:
    """Return the hour of day (0-23) of a step."""
    return F.expr(f"int(pmod({step}, {HOURS_PER_DAY}))")


def time_window(step: str = "step") -> Column:
    """Return the time window's start hour for a step or an hour of day."""
    return F.expr(f"int(pmod({step}, {HOURS_PER_DAY}) - pmod({step}, {WINDOW_HOURS}))")


def time_window_label(step: str = "step") -> Column:
    """Return the time window label ('00-02' to '21-23') for a step or an hour of day."""
    index = f"int(pmod({step}, {HOURS_PER_DAY}) DIV {WINDOW_HOURS})"
    return F.expr(f"get(array({quote_all(WINDOW_LABELS)}), {index})")


def window_start(step: str = "step") -> Column:
    """Return the first step of the dated window containing `step`."""
    return F.expr(f"{step} - pmod({step}, {WINDOW_HOURS})")


def is_peak_hour(
    hour: str = "hour_of_day", setting: StressSettings = DEFAULT_STRESS
) -> Column:
    """Return 1 for peak hours and 0 for other hours."""
    return F.expr(
        f"int({_hour_between_sql(hour, setting.first_peak_hour, setting.last_peak_hour)})"
    )


def hour_risk_weight(
    hour: str = "hour_of_day", setting: StressSettings = DEFAULT_STRESS
) -> Column:
    """Return the risk weight for an hour of day: highest for peak hours, lowest for off-hours."""
    return F.expr(
        f"""CASE WHEN {_hour_between_sql(hour, setting.first_peak_hour, setting.last_peak_hour)} THEN {config.PEAK_WEIGHT}D
                 WHEN {_hour_between_sql(hour, *config.BUSINESS_HOURS)} THEN {config.BUSINESS_WEIGHT}D
                 WHEN {hour} IS NOT NULL THEN {config.OFF_HOURS_WEIGHT}D END"""
    )


def _hour_between_sql(hour: str, first_hour: int, last_hour: int) -> str:
    return f"{hour} >= {first_hour} AND {hour} <= {last_hour}"

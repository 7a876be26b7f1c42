"""Numeric expressions that treat NaN and infinity as missing and never fail in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routerisk.config import TOLERANCE


def is_finite(*values: str) -> Column:
    """Return true where all values are finite. Supports Parquet predicate pushdown."""
    # Spark orders NaN above infinity, so the upper bound excludes it too.
    return F.expr(
        " AND ".join(
            f"{value} > double('-inf') AND {value} < double('inf')" for value in values
        )
    )


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def has_log_amount(amount: str = "amount") -> Column:
    """Return true where `log_amount` is defined, without computing the logarithm."""
    return F.expr(f"{amount} > -1 AND {amount} < double('inf')")


def log_amount(amount: str = "amount") -> Column:
    """Return ln(1 + amount) if the amount is finite and greater than -1, otherwise null."""
    return F.expr(f"IF({amount} < double('inf'), log1p({amount}), NULL)")


def min_max_scale(value: str, low: str, high: str) -> Column:
    """Scale the value so that `low` maps to 0 and `high` to 1. Returns null if the range is below `TOLERANCE`."""
    return F.expr(
        f"IF({high} - {low} >= {TOLERANCE}D, ({value} - {low}) / ({high} - {low}), NULL)"
    )


def rounded_quotient(dividend: str, divisor: str) -> Column:
    """Divide two counts and round to the nearest integer, ties to even. Returns null if the divisor is 0.

    Uses integer arithmetic because a double cannot reliably distinguish an exact tie from a near tie.
    """
    safe_divisor = f"nullif({divisor}, 0)"
    quotient = f"(({dividend}) DIV {safe_divisor})"
    remainder = f"(({dividend}) % {safe_divisor})"
    return F.expr(
        f"{quotient} + IF(2 * {remainder} + {quotient} % 2 > {divisor}, 1, 0)"
    )


def magnitude_bucket(value: str, resolution: int) -> Column:
    """Map a finite value to an order-preserving, log-scale bucket index.

    Each bucket has a relative width of about `1 / resolution`. The full range of finite doubles maps to fewer
    than `1420 * resolution` buckets, regardless of the data distribution.
    """
    return F.expr(f"floor(signum({value}) * log1p(abs({value})) * {resolution})")


def stable_sum(value: str) -> Column:
    """Sum doubles with a bitwise-identical result regardless of row order and partitioning.

    Each value is split into an integer part and two binary fixed-point fractions. Each component sum is exact, and
    so order-independent, for at least half a billion rows; beyond that, normal floating-point rounding may occur.
    Any remainder below the finer precision (less than 1e-15 per value) is discarded.
    """
    scale = 2**25
    integer_part = f"rint({value})"
    coarse = f"rint(({value}) * {scale}D) / {scale}D"
    fine = f"rint(({value}) * {scale**2}D) / {scale**2}D"
    return F.expr(
        f"sum({integer_part}) + (sum({coarse} - {integer_part}) + sum({fine} - {coarse}))"
    )

"""Numeric expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in ASCII digits. A plain cast would also accept "12d", "0x1p3" and "NaN".
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_number(text: Column) -> Column:
    """Parse a string as a finite decimal number. Invalid input yields null."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf),
        normalize_negative_zero(number),
    )


def normalize_negative_zero(number: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return number + F.lit(0.0)


def safe_divide(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """Return the quotient, or ``default`` if the denominator is zero or either operand is null."""
    return F.coalesce(
        normalize_negative_zero(F.try_divide(numerator, denominator)), F.lit(default)
    )


def inverse_decay(count: Column, eps: float = 1e-5) -> Column:
    """Compute ``x * exp(-x)`` with ``x = 1 / (count + eps)``. It is 0 at 0, peaks at 1, then decays as 1 / count."""
    inverse = 1.0 / (count + eps)
    return inverse * F.exp(-inverse)


def log_frequency(frequency: Column) -> Column:
    """Compute ``ln(1 + frequency)``, which maps 0 to 0."""
    return F.log1p(frequency)


def blend_with_mean(latest: Column, mean: Column, weight: float = 0.6) -> Column:
    """Return the weighted average of the latest value and the long-run mean."""
    return weight * latest + (1 - weight) * mean


def deterministic_uniform(key: Column, seed: int, salt: str) -> Column:
    """Hash the arguments to a uniform value in [0, 1), so results are stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), key), 11) / float(
        1 << 53
    )

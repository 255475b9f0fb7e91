"""Price arithmetic that tolerates invalid values and floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOISE_DECIMALS = 10
# Below this magnitude a double has ample precision for ten decimal places.
_ARITHMETIC_LIMIT = 1e4


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def round_half_away(value: Column, decimals: int = 4) -> Column:
    """Round half away from zero, first to ten decimal places and then to ``decimals``.

    The first step removes floating-point error, so a mean that lies exactly halfway rounds the
    same way regardless of summation order. Spark's ``round`` converts each value to a decimal via a
    string; typical magnitudes use an arithmetic fast path that is ten times cheaper.

    ``value`` appears several times in the result: pass a window expression by its column name.
    """
    scale = 10.0**decimals
    rounding_offset = 0.5 + 0.5 * 10.0 ** (decimals - _NOISE_DECIMALS)
    fast_path = (value * scale + F.signum(value) * rounding_offset).cast("long") / scale
    fallback = F.round(F.round(value, _NOISE_DECIMALS), decimals)
    return F.when(F.abs(value) < _ARITHMETIC_LIMIT, fast_path).otherwise(fallback)


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is null or zero."""
    return F.try_divide(new - old, old) * 100

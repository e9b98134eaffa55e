"""Exact half-away-from-zero rounding on integers.

Rates, means and durations are published rounded to a fixed number of
decimals. Doing that on doubles misses ties (100 * 23 / 160 is 14.375 exactly,
but the double product rounds to 14.37), so every rounded figure here is
computed from integer numerators and denominators:

    round_half_up(a / b, d) = ((2 * a * 10^d + b) div (2 * b)) / 10^d

for a >= 0 and b > 0, with the sign handled separately. Values that were
already rounded are turned back into integer units (hundredths, tenths)
before they are averaged again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a, b) -> Column:
    """Integer division (truncates toward zero; exact, no doubles)."""
    return F.call_function("div", _col(a), _col(b))


def _exact(c) -> Column:
    # decimal(38, 0) keeps sums of microseconds and scaled numerators from overflowing.
    return _col(c).cast("decimal(38,0)")


def half_up_units(num, den, digits: int) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, as a long count of units.

    Both inputs are integral and ``num >= 0``; NULL when ``den`` is NULL or 0.
    """
    scale = 10 ** digits
    n = _exact(num)
    d = _exact(F.nullif(_col(den), F.lit(0)))
    return idiv(n * F.lit(2 * scale) + d, d * F.lit(2)).cast("long")


def half_up_ratio(num, den, digits: int) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, as a double."""
    return (half_up_units(num, den, digits) / F.lit(10 ** digits)).cast("double")


def signed_half_up_ratio(num, den, digits: int) -> Column:
    """Like :func:`half_up_ratio` for a numerator of either sign (half away from zero)."""
    n = _exact(num)
    magnitude = half_up_units(F.abs(n), den, digits)
    return (F.when(n < 0, -magnitude).otherwise(magnitude) / F.lit(10 ** digits)).cast("double")


def percent(count, total, digits: int) -> Column:
    """``100 * count / total`` rounded half up to ``digits`` decimals."""
    return half_up_ratio(_exact(count) * F.lit(100), total, digits)


def to_units(value, digits: int) -> Column:
    """Integer units of an already rounded double (14.38 -> 1438 at 2 digits)."""
    return F.round(_col(value) * F.lit(10 ** digits)).cast("long")


def mean_of_rounded(value, from_digits: int, to_digits: int) -> Column:
    """Aggregate: mean of values rounded to ``from_digits``, rounded to ``to_digits``.

    The values are summed as integer units, so the mean is exact before its
    own rounding. Only for non-negative values.
    """
    units = to_units(value, from_digits)
    return half_up_ratio(F.sum(units), F.count(units) * F.lit(10 ** from_digits), to_digits)


def micros_to_minutes(micros, digits: int = 1) -> Column:
    """A non-negative duration in microseconds as minutes rounded half up."""
    return half_up_ratio(micros, F.lit(60_000_000), digits)

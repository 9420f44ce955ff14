"""Arithmetic on doubles that matches decimal arithmetic on invoice amounts.

Floating-point sums depend on row order, and a decimal tie such as 0.285 is stored slightly below its true value and
would round down. DECIMAL columns avoid both problems but take twice as long and can overflow.
"""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column

_FIXED_POINT_SCALE = 1e4
_MAX_EXACT_UNITS = float(2**53)
_SIGNIFICANT_DIGITS = 15

# A few ULPs: larger than the rounding error of a short calculation, smaller than the gap between distinct results.
_ROUNDING_EPSILON = 2**-50
_MAX_ROUNDING_ADJUSTMENT = 0.01


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, or null if there are none.

    Each value is split into an integer, an integer number of ten-thousandths and a residual that is usually zero.
    The first two sum exactly as doubles, regardless of row order, up to a total of 9 quadrillion. The result is
    accurate to the cent as far as double precision allows, which is up to 70 trillion.
    """
    value = as_column(value)
    units = F.when(
        F.abs(value) < _MAX_EXACT_UNITS / _FIXED_POINT_SCALE,
        F.rint(value * _FIXED_POINT_SCALE),
    ).otherwise(0.0)
    int_part = F.rint(units / _FIXED_POINT_SCALE)
    int_sum = F.sum(int_part)
    frac_sum = F.sum(units - int_part * _FIXED_POINT_SCALE)
    # A single division gives the double nearest to the decimal total, as long as the dividend is exact.
    is_exact = F.abs(int_sum) < _MAX_EXACT_UNITS / _FIXED_POINT_SCALE / 2
    total = F.when(
        is_exact, (int_sum * _FIXED_POINT_SCALE + frac_sum) / _FIXED_POINT_SCALE
    ).otherwise(int_sum + frac_sum / _FIXED_POINT_SCALE)
    return total + F.sum(value - units / _FIXED_POINT_SCALE)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return :func:`exact_sum`, treating nulls as zero."""
    return F.coalesce(exact_sum(value), F.lit(0.0))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the non-null values, or null if there are none."""
    return F.try_divide(exact_sum(value), F.count(value))


def exact_add(*terms: ColumnOrName) -> Column:
    """Add a few terms row-wise and round to the precision of the largest. Return null if any term is null.

    Without rounding, cancellation between large values would leave floating-point error in a small result.
    """
    max_abs = F.greatest(F.lit(1.0), *[F.abs(term) for term in terms])
    scale = F.pow(
        10.0,
        _SIGNIFICANT_DIGITS
        - F.least(F.ceil(F.log10(max_abs)), F.lit(_SIGNIFICANT_DIGITS)),
    )
    return F.rint(functools.reduce(operator.add, map(as_column, terms)) * scale) / scale


def round_half_up(value: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` decimal places, with decimal ties rounded away from zero. The result is never -0.0."""
    scale = 10.0**digits
    scaled = as_column(value) * scale
    adjustment = F.greatest(
        F.least(scaled * _ROUNDING_EPSILON, F.lit(_MAX_ROUNDING_ADJUSTMENT)),
        F.lit(-_MAX_ROUNDING_ADJUSTMENT),
    )
    return F.rint(scaled + adjustment) / scale + 0.0


def cents(value: ColumnOrName) -> Column:
    """Round half up to two decimal places."""
    return round_half_up(value, 2)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def to_usd(amount: ColumnOrName, usd_rate: ColumnOrName) -> Column:
    """Convert to USD at ``usd_rate`` local units per dollar, rounded to cents. Return null for a non-positive rate."""
    return cents(safe_divide(amount, usd_rate))

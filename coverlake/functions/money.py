"""Arithmetic on monetary amounts.

Amounts are stored as doubles but summed as decimals. A sum of doubles depends on the order in which
partitions finish, so a client exactly at the cap could be covered in one run and not in the next.

No single decimal type can represent every valid amount, so an *exact* value is a struct of two
separately summed fields. ``fixed`` is a decimal for amounts below 1e15 with up to ten decimal
places, and ``rest`` is a double for the rare amounts that are larger or have more decimal places.
This keeps sums from overflowing or dropping amounts.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# One digit below Spark's maximum decimal precision, so adding two values preserves the scale.
_FIXED_TYPE = "decimal(37,10)"
EXACT_TYPE = f"struct<fixed:{_FIXED_TYPE},rest:double>"

_SCALE_FACTOR = 1e10
_AMOUNT_LIMIT = 1e15
# At or above this magnitude, a double has at most ten significant decimal places.
_LOW_PRECISION_THRESHOLD = 1e5


def _to_column(value: Column | str | float) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def _split_amount(amount: Column | str | float) -> tuple[Column, Column]:
    amount = _to_column(amount).cast("double")
    fits_scale = F.rint(amount * _SCALE_FACTOR) / _SCALE_FACTOR == amount
    fits_decimal = (F.abs(amount) < _AMOUNT_LIMIT) & (
        (F.abs(amount) >= _LOW_PRECISION_THRESHOLD) | fits_scale
    )
    rest = F.when(fits_decimal, 0.0).otherwise(amount)
    return (amount - rest).cast(_FIXED_TYPE), rest


def _from_parts(fixed: Column, rest: Column) -> Column:
    return F.struct(fixed.cast(_FIXED_TYPE).alias("fixed"), rest.alias("rest"))


def to_exact(amount: Column | str | float) -> Column:
    """Convert a double to an exact value. Both fields are null for null input."""
    if isinstance(amount, int):
        return _from_parts(F.lit(amount), F.lit(0.0))
    return _from_parts(*_split_amount(amount))


def to_double(value: Column | str) -> Column:
    """Convert an exact value to the nearest double, preserving its sign."""
    return _to_column(value).fixed.cast("double") + _to_column(value).rest


def zero_if_null(value: Column | str) -> Column:
    """Replace a null exact value with 0."""
    value = _to_column(value)
    return _from_parts(
        F.coalesce(value.fixed, F.lit(0)), F.coalesce(value.rest, F.lit(0.0))
    )


def add_exact(left: Column | str, right: Column | str) -> Column:
    """Return the sum of two exact values."""
    left, right = _to_column(left), _to_column(right)
    return _from_parts(left.fixed + right.fixed, left.rest + right.rest)


def subtract_exact(left: Column | str, right: Column | str) -> Column:
    """Return the difference of two exact values."""
    left, right = _to_column(left), _to_column(right)
    return _from_parts(left.fixed - right.fixed, left.rest - right.rest)


def percent_of(value: Column | str, percent: Column | int) -> Column:
    """Return the given percentage of an exact value."""
    value = _to_column(value)
    factor = F.lit(percent / 100).cast("decimal(4,2)")
    # Multiplying the full decimal would exceed the maximum precision and Spark would reduce the scale.
    frac_part = (value.fixed % 1).cast("decimal(11,10)")
    int_part = (value.fixed - frac_part).cast("decimal(27,0)")
    return _from_parts(
        (int_part * factor).cast(_FIXED_TYPE) + frac_part * factor, value.rest * factor
    )


def exceeds(left: Column | str, right: Column | str) -> Column:
    """Check whether the exact value ``left`` is greater than ``right``."""
    left, right = _to_column(left), _to_column(right)
    is_diff_positive = to_double(subtract_exact(left, right)) > 0
    return F.when(left.rest == right.rest, left.fixed > right.fixed).otherwise(
        is_diff_positive
    )


def sum_exact_values(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum exact values as an aggregate or over a window. Return null if there are no values."""
    sums = F.sum(_to_column(value).fixed), F.sum(_to_column(value).rest)
    return _from_parts(
        *(part if window is None else part.over(window) for part in sums)
    )


def exact_sum(amount: Column | str) -> Column:
    """Aggregate doubles into an exact sum for further arithmetic."""
    return _from_parts(*map(F.sum, _split_amount(amount)))


def total(amount: Column | str) -> Column:
    """Sum doubles exactly and cast to double for output. Return null if there are no values."""
    fixed, rest = map(F.sum, _split_amount(amount))
    return fixed.cast("double") + rest


def total_sql(amount: str) -> str:
    """Return the SQL expression equivalent to :func:`total`."""
    fits_scale = f"rint({amount} * {_SCALE_FACTOR:e}) / {_SCALE_FACTOR:e} = {amount}"
    fits_decimal = f"abs({amount}) < {_AMOUNT_LIMIT:e} AND (abs({amount}) >= {_LOW_PRECISION_THRESHOLD:e} OR {fits_scale})"
    rest = f"if({fits_decimal}, 0, {amount})"
    return f"double(sum(CAST({amount} - {rest} AS {_FIXED_TYPE}))) + sum({rest})"


def convert_at_rate(amount: Column, rate: Column) -> Column:
    """Multiply the amount by the rate and round to cents, half away from zero."""
    return F.round(amount * rate, 2)

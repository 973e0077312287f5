"""Null-safe arithmetic, exact aggregates and numeric string parsing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Relative tolerance: smaller differences between doubles may be floating-point rounding error.
ROUNDING_TOLERANCE = 1e-13

_DECIMAL_NUMBER = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_BIGINT_OVERFLOW_BOUND = 1e19


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null for a null input or a zero divisor."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the change from ``baseline`` to ``value`` as a fraction of ``baseline``."""
    return safe_divide(value - baseline, baseline)


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double half up to ``scale`` decimal places.

    Spark's ``round`` converts through a string, so it is only used near ties or for huge values.
    """
    scaled = value * 10**scale
    can_use_rint = (F.abs(scaled - F.rint(scaled)) < 0.499) & (F.abs(scaled) < 1e12)
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return F.when(can_use_rint, F.rint(scaled) / 10**scale + 0.0).otherwise(
        F.round(value, scale)
    )


def positive_or_null(value: Column) -> Column:
    """Return the value if positive, otherwise null. The source uses 0 for unknown amounts."""
    return F.when(value > 0, value)


def to_wide_decimal(amount: Column) -> Column:
    """Cast an integer amount to decimal so that sums stay exact beyond the bigint range."""
    return amount.cast("decimal(20,0)")


def to_scaled_units(value: Column, scale: int) -> Column:
    """Convert a value with ``scale`` decimal places to whole fixed-point units.

    Doubles add integers exactly up to 2**53, so sums of these units do not depend on the order
    in which tasks aggregate them.
    """
    return F.rint(value * 10**scale)


def exact_mean(value: Column, scale: int) -> Column:
    """Aggregate values with ``scale`` decimal places into the double nearest their exact mean.

    Equal means produce identical doubles, and exact rounding ties are preserved.
    """
    return safe_divide(F.sum(to_scaled_units(value, scale)), F.count(value) * 10**scale)


def has_variance(value: Column) -> Column:
    """Return whether a group's values differ by more than floating-point rounding error."""
    return F.max(value) - F.min(value) > F.abs(F.max(value)) * ROUNDING_TOLERANCE


def correlation(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs into their Pearson correlation; null if either side is constant."""
    return F.when(
        has_variance(x) & has_variance(y),
        safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_numeric_text(text: Column) -> Column:
    """Return whether text is a decimal number, allowing a sign, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_NUMBER)


def to_double(text: Column) -> Column:
    """Parse a numeric string as a finite double, returning null on overflow."""
    value = text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def to_integer(text: Column, integer_type: DataType) -> Column:
    """Parse text as an integer, rounding half to even. Return null if invalid or out of range."""
    # Check extreme exponents as doubles, because a decimal cast would expand every digit.
    magnitude = F.abs(text.try_cast("double"))
    rounded = F.bround(_to_tie_safe_decimal(text), 0).try_cast(integer_type)
    return F.when(
        is_numeric_text(text),
        F.when(magnitude < 0.5, F.lit(0).cast(integer_type)).when(
            magnitude < _BIGINT_OVERFLOW_BOUND, rounded
        ),
    )


def _to_tie_safe_decimal(text: Column) -> Column:
    """Parse text as a decimal without introducing a false rounding tie.

    The cast keeps 18 decimal places. If the result ends in exactly .5, the original digits
    determine the rounding direction, which avoids double rounding.
    """
    value = text.try_cast("decimal(38,18)")
    input_digits = _significant_digits(text)
    cast_digits = _significant_digits(value.cast("string"))
    is_above_tie = (input_digits > cast_digits) == (value > 0)
    nearest_integer = F.when(is_above_tie, F.ceil(value)).otherwise(F.floor(value))
    is_false_tie = (
        (F.length(text) > 18)
        & (F.abs(value % 1) == Decimal("0.5"))
        & (input_digits != cast_digits)
    )
    return F.when(is_false_tie, nearest_integer.try_cast("decimal(38,18)")).otherwise(
        value
    )


def _significant_digits(number: Column) -> Column:
    digits = F.translate(F.regexp_extract(number, r"[\d.]+", 0), ".", "")
    return F.btrim(digits, F.lit("0"))

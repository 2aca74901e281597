"""Deterministic arithmetic that is unaffected by partitioning or floating-point error.

Money is summed as integer cents. A decimal sum exceeds 18 digits of precision and no longer fits Spark's compact
representation, making it about three times as slow per row and twice as large in a shuffle. Cents are converted back to
decimals after aggregation. Division uses decimals so that exact ties round correctly.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"

# Dividing two values of this type gives a result with scale 16 in Spark.
_OPERAND_TYPE = "decimal(22,4)"
# Decimal places of a computed double that are free of floating-point error at the magnitudes reported here.
_RELIABLE_DECIMALS = 11


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents, treating null as 0."""
    return F.coalesce(
        F.rint(as_column(amount).cast("double") * 100).cast("long"), F.lit(0)
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal monetary amount."""
    return (as_column(cents) * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def decimal_constant(value: Decimal) -> Column:
    """Return a decimal literal with at least one integer digit, so that 0.5 and 1.0 have the same type."""
    scale = max(-value.as_tuple().exponent, 0)
    return F.lit(value).cast(f"decimal({max(value.adjusted(), 0) + 1 + scale},{scale})")


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate monetary amounts to an exact sum, treating nulls as 0."""
    return from_cents(F.sum(to_cents(amount)))


def mean(column: ColumnOrName) -> Column:
    """Aggregate to an unrounded mean as a double. Spark's `avg` on decimals keeps only four extra digits."""
    return fraction(F.sum(column), F.count(column))


def rounded_mean(column: ColumnOrName, scale: int, half_even: bool = False) -> Column:
    """Aggregate integers or decimals to their mean, rounded as in `rounded_ratio`."""
    return rounded_ratio(F.sum(column), F.count(column), scale, half_even)


def fraction(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as an unrounded double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator` as an unrounded double, or null if the denominator is 0."""
    return fraction(as_column(numerator) * 100, denominator)


def decimal_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the decimal quotient of two numbers with at most four decimal places, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast(_OPERAND_TYPE),
        as_column(denominator).cast(_OPERAND_TYPE),
    )


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int,
    half_even: bool = False,
) -> Column:
    """Return the quotient as decimal(18, scale). Ties round away from zero, or to even if `half_even` is set."""
    round_func = F.bround if half_even else F.round
    return round_func(decimal_divide(numerator, denominator), scale).cast(
        f"decimal(18,{scale})"
    )


def rounded_percent(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int,
    half_even: bool = False,
) -> Column:
    """Return `100 * numerator / denominator` as a double, rounded as in `rounded_ratio`."""
    return rounded_ratio(
        as_column(numerator) * 100, denominator, scale, half_even
    ).cast("double")


def rounded_double(value: ColumnOrName, scale: int) -> Column:
    """Round a double half away from zero, ignoring floating-point error (0.34999999999999 is treated as 0.35)."""
    return F.round(F.round(value, _RELIABLE_DECIMALS), scale)

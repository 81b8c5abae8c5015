"""Strict numeric parsing, decimal currency handling and safe arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column, case_when

MONEY = "decimal(38,2)"

_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
_CURRENCY_PATTERN = r"\A-?\$?,*+(?:[0-9],*+){1,12}(?:\.[0-9]{1,4})?\z"


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is finite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), as_column(number))


def whole_number(text: ColumnOrName) -> Column:
    """Parse 1-9 digits with an optional minus sign as an int. Return null for any other text."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def null_to_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def cents(number: ColumnOrName) -> Column:
    """Round a floating-point amount half-up to a two-place decimal, or null if it isn't finite."""
    return as_column(number).try_cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def parse_money(text: ColumnOrName) -> Column:
    """Parse a currency string such as `-$52,300.50` as a decimal, or null if it is malformed."""
    text = F.trim(text)
    digits = F.translate(text, "$,", "")
    return F.when(text.rlike(_CURRENCY_PATTERN), digits.try_cast("decimal(16,4)"))


def tiered_cost(
    usage: ColumnOrName, base_rate: Decimal, tiers: dict[int, Decimal]
) -> Column:
    """Price all usage at the rate of the highest threshold it exceeds, or `base_rate` if none."""
    usage = as_column(usage)
    branches = [
        (usage > threshold, tiers[threshold])
        for threshold in sorted(tiers, reverse=True)
    ]
    return usage * case_when(branches, base_rate)


def floor_divide(number: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    number = as_column(number)
    divisor = F.lit(divisor)
    return F.call_function("div", number, divisor) - (number % divisor < 0).cast("long")


def zero_below(number: ColumnOrName, tolerance: float) -> Column:
    """Replace values with magnitude below `tolerance` with 0 to suppress floating-point noise."""
    return F.when(F.abs(number) < tolerance, 0.0).otherwise(as_column(number))


def ntile_bucket(position: ColumnOrName, size: ColumnOrName, n_buckets: int) -> Column:
    """Return the NTILE bucket for a position in `size` rows (both 1-based), larger buckets first."""
    offset = as_column(position) - 1
    size = as_column(size)
    base_size = floor_divide(size, n_buckets)
    n_large = size % n_buckets
    large_bucket_index = floor_divide(offset, base_size + 1)
    small_bucket_index = floor_divide(offset - n_large, F.greatest(base_size, F.lit(1)))
    return (
        F.when(large_bucket_index < n_large, large_bucket_index).otherwise(
            small_bucket_index
        )
        + 1
    ).cast("int")

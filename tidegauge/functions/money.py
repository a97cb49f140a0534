"""Exact decimal arithmetic for dollar amounts.

Amounts stay decimal from parsing through aggregation, so totals do not depend on row order.
Spark silently reduces the scale when a result would exceed a precision of 38; the three types
below leave just enough headroom to prevent that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, try_divide

AMOUNT_TYPE = "decimal(27,9)"  # a single transfer, below 10^18 dollars
TOTAL_TYPE = (
    "decimal(37,9)"  # a sum of amounts; two totals can be added or subtracted exactly
)
STORAGE_TYPE = "decimal(38,9)"  # used in tables and results

AMOUNT_DIGITS = 18


def scale_amount(digits: Column, decimals: Column) -> Column:
    """Return ``digits / 10^decimals`` rounded half up to nine places, or null if it reaches 10^18.

    The value is cast from scientific notation instead of divided, because the decimal parser is exact
    for digit strings of any length.
    """
    return concat(digits, lit("E-"), decimals.cast("string")).try_cast(AMOUNT_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, treating nulls as zero."""
    return coalesce(F.sum(amount), lit(0)).cast(STORAGE_TYPE)


def difference(minuend: Column, subtrahend: Column) -> Column:
    """Return the exact difference between two totals."""
    return minuend.cast(TOTAL_TYPE) - subtrahend.cast(TOTAL_TYPE)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, with ties away from zero."""
    return F.round(amount, 2).cast("decimal(32,2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base``. The denominator keeps its sign, so -20 to -10 gives -0.5."""
    return ratio(value.cast("double") - base.cast("double"), base)

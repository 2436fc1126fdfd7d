"""Money arithmetic: exact decimals, rounded half-up to cents only at the end."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(20, 2)
# Every amount carries at most 4 decimal places (units x unit price), so ten-thousandths
# of a euro count it exactly.
UNITS_PER_EURO = 10_000


def exact_sum(amount: Column) -> Column:
    """Exact sum of amounts with up to 4 decimal places, as ``decimal(35,4)``.

    The amounts are added as whole ten-thousandths in a ``bigint`` buffer, which keeps
    the aggregate on fast fixed-width arithmetic instead of wide decimal buffers; ANSI
    mode raises on overflow instead of wrapping. Null when every amount is null.
    """
    units = (amount * F.lit(UNITS_PER_EURO)).cast("bigint")
    return F.sum(units).cast(DecimalType(30, 0)) * F.lit(Decimal("0.0001"))


def cents(amount: Column) -> Column:
    """Rounds an exact amount half-up to cents, as ``decimal(20,2)``."""
    return F.round(amount, 2).cast(CENTS)


def cents_or_zero(amount: Column) -> Column:
    """``cents`` with a missing amount taken as 0."""
    return cents(F.coalesce(amount, F.lit(0)))


def margin_pct(margin: Column, sale: Column) -> Column:
    """Unrounded margin percentage as a double when sale > 0, else 0, even for a loss."""
    return F.when(sale > 0, margin.cast("double") * F.lit(100.0) / sale.cast("double")).otherwise(F.lit(0.0))


def _margin_pct_hundredths(margin: Column, sale: Column) -> Column:
    """The margin percentage in whole hundredths, rounded half-up (away from 0) once.

    Both amounts are taken as whole ten-thousandths and divided as whole numbers: a decimal
    quotient would already be cut to a few places before it is rounded.
    """
    part, whole = (
        (amount.cast(DecimalType(28, 4)) * F.lit(UNITS_PER_EURO)).cast(DecimalType(30, 0)) for amount in (margin, sale)
    )
    rounded = F.call_function("div", F.abs(part) * F.lit(20_000) + whole, whole * F.lit(2))
    return F.when(sale > 0, F.when(margin < 0, -rounded).otherwise(rounded)).otherwise(F.lit(0))


def margin_pct_rounded(margin: Column, sale: Column) -> Column:
    """Margin percentage rounded half-up to 2 places from exact values, as a double."""
    return _margin_pct_hundredths(margin, sale).cast("double") / F.lit(100.0)


def euro_text(amount: Column) -> Column:
    """'1,234.56 €': rounded half-up to cents, thousands separated by commas."""
    return F.concat(F.format_number(F.round(amount, 2), 2), F.lit(" €"))


def pct_text(margin: Column, sale: Column) -> Column:
    """'28.48%': the margin percentage, half-up to 2 places; never '-0.00%'."""
    rounded = (_margin_pct_hundredths(margin, sale) * F.lit(Decimal("0.01"))).cast(DecimalType(24, 2))
    return F.concat(F.regexp_replace(F.format_number(rounded, 2), ",", ""), F.lit("%"))


def lenient_number(text: Column, default: Column | float | int = 0) -> Column:
    """Numeric text as ``decimal(12,2)``; empty, blank or malformed text takes the default.

    Unlike a prefix parser, '12abc' is malformed as a whole and takes the default too.
    """
    if not isinstance(default, Column):
        default = F.lit(default)
    value = F.trim(text.cast("string")).try_cast(DecimalType(12, 2))
    return F.coalesce(value, default.cast(DecimalType(12, 2)))


def units_at_least_one(units: Column) -> Column:
    """Units as closure validation counts them: null or zero units count as one."""
    return F.coalesce(F.nullif(units, F.lit(0)), F.lit(1))

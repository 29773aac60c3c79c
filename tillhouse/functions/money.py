"""Monetary arithmetic using exact decimals, so results do not depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

from tillhouse.schema import EXACT_AMOUNT_TYPE, MONEY_TYPE


def net_amount() -> Column:
    """Return the order line amount after discount, or null if any input is null."""
    return expr("quantity * list_price * (1 - discount)")


def round_to_cents(amount: str | Column) -> Column:
    """Round an amount to cents, half away from zero."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def loyalty_points(spend: str | Column) -> Column:
    """Award one point per 10 spent: round `spend / 10` to cents, then half to even to an integer.

    Rounding `spend` to one decimal place is equivalent to rounding `spend / 10` to two, and avoids
    a division.
    """
    return bround(F.round(spend, 1) * lit(Decimal("0.1")), 0).cast("bigint")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `100 * numerator / denominator`, or null if `denominator` is 0.

    The result is rounded to two decimal places, half away from zero. Decimal division rounds its
    own result, so double rounding could push a value just below the midpoint upwards. Subtracting
    the remainder first truncates the quotient instead.
    """
    scaled = numerator.cast(EXACT_AMOUNT_TYPE) * 100_000
    divisor = denominator.cast(EXACT_AMOUNT_TYPE)
    thousandths = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(thousandths * lit(Decimal("0.001")), 2)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for display. Apply only after all arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})

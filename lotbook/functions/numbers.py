"""Exact arithmetic for money and shares, plus a few floating-point helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotbook.schemas import MONEY, SHARE_COUNT, STORED_DECIMAL

TICKS_PER_UNIT = 10**STORED_DECIMAL.scale
# Floating-point results below this magnitude are treated as rounding error.
EPSILON = 1e-9


def round_to_cents(amount: Column) -> Column:
    """Cast a decimal amount to ``MONEY``, rounding half away from zero."""
    return amount.cast(MONEY)


def cast_shares(shares: Column) -> Column:
    """Cast a share total to a fixed precision so that multiplying by it loses no decimal places."""
    return shares.cast(SHARE_COUNT)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts in a group as ``MONEY``, returning 0 if there are no non-null values."""
    return round_to_cents(coalesce_zero(F.sum(amount)))


def to_ticks(price: Column) -> Column:
    """Convert a stored price to integer ticks (its smallest increment), which are exact and cheaper than decimals."""
    return F.rint(price.cast("double") * TICKS_PER_UNIT).cast("long")


def from_ticks(ticks: Column) -> Column:
    """Convert integer ticks back to a stored price. Inverse of ``to_ticks``."""
    return (
        ticks.cast("decimal(12,0)") * F.lit(1 / TICKS_PER_UNIT).cast(STORED_DECIMAL)
    ).cast(STORED_DECIMAL)


def price_ratio(price: Column, base_price: Column) -> Column:
    """Divide two stored prices. Equal ratios give identical doubles, regardless of the prices."""
    return F.try_divide(to_ticks(price), to_ticks(base_price))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(F.abs(value) < float("inf"), value)


def zero_if_negligible(value: Column) -> Column:
    """Replace a double with exactly 0 if its magnitude is below ``EPSILON``."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)

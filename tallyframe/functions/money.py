"""Money arithmetic with reproducible rounding.

Amounts are exact decimals. Where a formula leaves decimals (an interest rate
is a double), the double is rounded to whole ten-thousandths of a currency
unit with one explicit rule, ties away from zero:

    units(x) = floor(x * 10000 + 0.5)      for x >= 0
    units(x) = -floor(-x * 10000 + 0.5)    for x < 0

Spark's own ``round`` on a double rounds the double's exact binary value,
other engines scale first; spelling the rule out makes every engine agree.
Four-place amounts are then carried as BIGINT ten-thousandths, which doubles
hold exactly up to about 9 * 10^11 currency units.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TEN_THOUSANDTH = Decimal("0.0001")


def round_half_away(x: Column) -> Column:
    """Nearest integer (BIGINT) to double ``x``, ties away from zero."""
    return F.when(x >= 0, F.floor(x + F.lit(0.5))).otherwise(-F.floor(-x + F.lit(0.5)))


def to_units(x: Column) -> Column:
    """Double currency amount to BIGINT ten-thousandths, ties away from zero."""
    return round_half_away(x * F.lit(10000.0))


def decimal_to_units(x: Column) -> Column:
    """Exact decimal with at most four places to BIGINT ten-thousandths."""
    return (x * F.lit(10000)).cast("bigint")


def units_to_decimal(units: Column) -> Column:
    """BIGINT ten-thousandths to DECIMAL(19,4), exactly."""
    return (units.cast("decimal(19,0)") * F.lit(TEN_THOUSANDTH)).cast("decimal(19,4)")


def cents(x: Column, precision: int = 19) -> Column:
    """Round an exact decimal to two places, ties away from zero."""
    return F.round(x, 2).cast(f"decimal({precision},2)")


def line_gross(unit_price: Column, quantity: Column) -> Column:
    """unit_price × quantity, exact (DECIMAL(19,4) × SMALLINT)."""
    return unit_price * quantity


def line_discount(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price × quantity × discount rounded to four places, ties away from zero."""
    return F.round(unit_price * quantity * discount, 4)


ONE = Decimal("1")


def one_minus(discount: Column) -> Column:
    """1 − discount as DECIMAL(6,4).

    An integer literal would widen to DECIMAL(15,4), pushing the line product
    past precision 38, where Spark silently rounds it to six places.
    """
    return F.lit(ONE) - discount


def line_net(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price × quantity × (1 − discount), a NULL discount counting as none; exact."""
    return unit_price * quantity * one_minus(F.coalesce(discount, F.lit(Decimal("0.0000"))))


def line_subtotal(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price × quantity × (1 − discount), NULL when any input is NULL; exact."""
    return unit_price * quantity * one_minus(discount)

"""Exact money arithmetic.

A line's gross value is unit price times quantity. Its discounted value is
that gross value kept to 4 places, times one minus the discount kept to 4
places, rounded once to 4 places, half away from zero. The operand types are
chosen so that the product is exact before that single rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROSS_TYPE = "decimal(25,4)"
FACTOR_TYPE = "decimal(10,4)"
TOTAL_TYPE = "decimal(38,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_value(price="unit_price", qty="order_qty") -> Column:
    """Unit price times quantity, exact to 4 places."""
    return (_col(price) * _col(qty)).cast(GROSS_TYPE)


def line_value(price="unit_price", qty="order_qty", discount="unit_discount") -> Column:
    """Discounted line value; null when the discount is null."""
    factor = (F.lit(1) - _col(discount)).cast(FACTOR_TYPE)
    return (gross_value(price, qty) * factor).cast(GROSS_TYPE)


def round_percent(part, whole) -> Column:
    """100 * part / whole rounded once to 2 places, half away from zero.

    Both arguments are non-negative counts. Integer arithmetic keeps it exact:
    hundredths = floor((20000 * part + whole) / (2 * whole)).
    """
    numerator = (F.lit(20000) * _col(part) + _col(whole)).cast("decimal(38,0)")
    denominator = (F.lit(2) * _col(whole)).cast("decimal(38,0)")
    hundredths = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    return (hundredths / F.lit(100)).cast("decimal(18,2)")

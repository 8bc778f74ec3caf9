"""Prices, tax rates and tax arithmetic, all in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(6,2)"
RATE_TYPE = "decimal(7,6)"
AMOUNT_TYPE = "decimal(18,2)"

# A price once '$' and ',' are removed: optional minus, digits, at most two fraction digits.
PRICE_PATTERN = r"^-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
# A tax rate in plain or exponent notation.
RATE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A signed whole number of units.
QTY_PATTERN = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c) -> Column:
    """Strips every '$' and ',', trims, and reads a decimal(6,2); out of range or junk gives NULL."""
    t = F.trim(F.translate(_col(c), "$,", ""))
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast(PRICE_TYPE))


def parse_quantity(c) -> Column:
    """Trimmed optional minus and digits as int; blanks, decimals and junk give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(QTY_PATTERN), t.try_cast("int"))


def parse_rate(c) -> Column:
    """A rate read exactly as decimal(7,6); values needing more than six fraction digits give NULL."""
    t = F.trim(_col(c))
    narrow = t.try_cast(RATE_TYPE)
    wide = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(RATE_PATTERN) & (narrow == wide), narrow)


def amount(c) -> Column:
    """Widen to the amount type used for line totals, subtotals, tax and totals."""
    return _col(c).cast(AMOUNT_TYPE)


def line_total(quantity, unit_price) -> Column:
    """quantity times unit price, exact; NULL when either is NULL."""
    return (_col(quantity).cast("decimal(10,0)") * _col(unit_price)).cast(AMOUNT_TYPE)


def sales_tax(subtotal, rate) -> Column:
    """subtotal times rate, rounded once to cents with halves away from zero, computed exactly."""
    return F.round(_col(subtotal).cast(AMOUNT_TYPE) * _col(rate).cast(RATE_TYPE), 2).cast(AMOUNT_TYPE)

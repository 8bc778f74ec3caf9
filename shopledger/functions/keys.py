"""Normalising ids and zips as they arrive in the raw feeds.

All of these are plain Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A customer or product id: 1 to 18 ASCII digits once blanks are trimmed (fits a long).
SHORT_ID_PATTERN = r"^[0-9]{1,18}\z"
# An order id or an order-line id: any run of ASCII digits; the value must fit a long.
DIGITS_PATTERN = r"^[0-9]+\z"
# A zip: 1 to 5 digits, later left-padded with zeros.
ZIP_PATTERN = r"^[0-9]{1,5}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_id(c) -> Column:
    """Customer and product ids: trimmed 1-18 digits as long, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SHORT_ID_PATTERN), t.try_cast("long"))


def digits_id(c) -> Column:
    """Order ids and foreign keys: trimmed digits whose value fits a long, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("long"))


def zip5(c) -> Column:
    """Trimmed 1-5 digit zip, left-padded with zeros to five; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ZIP_PATTERN), F.lpad(t, 5, "0"))


def tax_zip(c) -> Column:
    """A zip of the tax file: as `zip5`, but never zero."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ZIP_PATTERN) & (t.try_cast("int") > 0), F.lpad(t, 5, "0"))


def blank_to_null(c) -> Column:
    """NULL when the text is NULL or only blanks, else the text as sent."""
    x = _col(c)
    return F.when(F.trim(x) != "", x)

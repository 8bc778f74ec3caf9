"""Strict date parsing for the raw feeds.

Each parser first checks the written shape with a regular expression and only then builds
the date with `try_to_date`, so impossible calendar dates (2023-02-30) become NULL instead of
failing the job, and no lenient parser can accept two-digit years.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year, day and month with or without a leading zero.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# Year-first dates with a dash or a slash, two-digit month and day.
YMD_DASH_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YMD_SLASH_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c) -> Column:
    """`M/d/yyyy` text as a date; blanks, zero dates, two-digit years and junk give NULL."""
    t = F.trim(_col(c))
    iso = F.concat_ws(
        "-",
        F.regexp_extract(t, MDY_PATTERN, 3),
        F.lpad(F.regexp_extract(t, MDY_PATTERN, 1), 2, "0"),
        F.lpad(F.regexp_extract(t, MDY_PATTERN, 2), 2, "0"),
    )
    return F.when(t.rlike(MDY_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_ymd(c) -> Column:
    """`yyyy-MM-dd` or `yyyy/MM/dd` text as a real calendar date, else NULL."""
    t = F.trim(_col(c))
    ok = t.rlike(YMD_DASH_PATTERN) | t.rlike(YMD_SLASH_PATTERN)
    return F.when(ok, F.try_to_date(F.translate(t, "/", "-"), "yyyy-MM-dd"))


def is_cancelled(c) -> Column:
    """True when a ship date says the order was cancelled, in any case and with blanks."""
    return F.lower(F.trim(_col(c))) == "cancelled"


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))

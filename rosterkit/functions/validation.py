"""Validation rules for person records as boolean column expressions.

Each rule yields TRUE or FALSE, never NULL, so it can be used directly in ``filter``
and in ``when`` chains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.schema import REQUIRED_ADDRESS_FIELDS, REQUIRED_FIELDS

# Accepted email shape, anchored at the start only: text without '@', '@', text without
# '@', a dot, text without '@'; anything may follow.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"

# Year-month-day with ASCII digits: four-digit year, one- or two-digit month and day,
# nothing before or after (``\z`` so that a trailing newline is not accepted).
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"

# Reasons, in the order the rules are checked.
REJECT_REASONS = ["missing_field", "bad_email", "bad_date", "bad_address"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all(cols) -> Column:
    return reduce(lambda a, b: a & b, cols)


def required_fields_ok(fields=REQUIRED_FIELDS) -> Column:
    """TRUE iff every required top-level field is present (non-NULL)."""
    return _all([F.col(f).isNotNull() for f in fields])


def email_ok(email) -> Column:
    """TRUE iff the address begins with the accepted shape."""
    e = _col(email)
    return F.coalesce(e.rlike(EMAIL_PATTERN), F.lit(False))


def _is_leap(year: Column) -> Column:
    return ((F.pmod(year, F.lit(4)) == 0) & (F.pmod(year, F.lit(100)) != 0)) | (
        F.pmod(year, F.lit(400)) == 0)


def date_ok(text) -> Column:
    """TRUE iff the text is exactly a real Gregorian ``yyyy-M-d`` date in years 0001-9999.

    The shape is checked with a regular expression and the calendar with integer
    arithmetic, so no date parser leniency (signs, padding, suffixes) can leak in.
    """
    t = _col(text)
    shaped = F.coalesce(t.rlike(DATE_PATTERN), F.lit(False))
    y = F.regexp_extract(t, DATE_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(t, DATE_PATTERN, 2).try_cast("int")
    d = F.regexp_extract(t, DATE_PATTERN, 3).try_cast("int")
    month_days = (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(m.isin(4, 6, 9, 11), 30)
        .when(m == 2, F.when(_is_leap(y), 29).otherwise(28))
    )
    real = (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= month_days)
    return F.when(shaped, F.coalesce(real, F.lit(False))).otherwise(F.lit(False))


def address_ok(address="address", fields=REQUIRED_ADDRESS_FIELDS) -> Column:
    """TRUE iff the address is present and carries street, city and country."""
    a = _col(address)
    return a.isNotNull() & _all([a.getField(f).isNotNull() for f in fields])


def reject_reason() -> Column:
    """The first broken rule of a typed record, or NULL when the record is valid."""
    return (
        F.when(~required_fields_ok(), F.lit("missing_field"))
        .when(~email_ok("email"), F.lit("bad_email"))
        .when(~date_ok("birthday"), F.lit("bad_date"))
        .when(~address_ok("address"), F.lit("bad_address"))
    )


def record_valid() -> Column:
    """TRUE iff a typed record passes all four rules."""
    return (required_fields_ok() & email_ok("email") & date_ok("birthday")
            & address_ok("address"))

"""De-identification expressions: provider, masked email, age decade and its start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.functions.validation import date_ok
from rosterkit.schema import MASK_TOKEN

# A decade label '[lo-hi]'; group 1 is lo, group 2 is hi.
AGE_LABEL_PATTERN = r"^\[(-?[0-9]+)-(-?[0-9]+)\]\z"
# The whole integer right after a leading '['.
AGE_START_PATTERN = r"^\[(-?[0-9]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of) -> Column:
    """The run date as a column; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def email_provider(email) -> Column:
    """Text between the first and second '@' of the lower-cased address.

    NULL when there is no '@'; an empty string when nothing lies between.
    """
    e = F.lower(_col(email))
    between = F.substring_index(F.substring_index(e, "@", 2), "@", -1)
    return F.when(F.instr(e, "@") > 0, between)


def mask_email(email, token: str = MASK_TOKEN) -> Column:
    """The mask token, '@', then the provider; NULL when there is no provider."""
    return F.concat(F.lit(token + "@"), email_provider(email))


def age_group(birthday, as_of=None, validate: bool = True) -> Column:
    """Decade label of ``year(as_of) - birth year`` such as '[30-39]' or '[-10--1]'.

    Month and day are ignored.  With ``validate`` the label is NULL unless the
    birthday is a real ``yyyy-M-d`` date.
    """
    b = _col(birthday)
    age = F.year(as_of_date(as_of)) - F.substring(b, 1, 4).try_cast("int")
    lo = age - F.pmod(age, F.lit(10))
    label = F.concat(F.lit("["), lo.cast("string"), F.lit("-"),
                     (lo + 9).cast("string"), F.lit("]"))
    return F.when(date_ok(b), label) if validate else label


def age_start(label, two_digit: bool = False) -> Column:
    """Start age read back from a decade label.

    By default the whole integer after the leading '[' ('[100-109]' gives 100).  With
    ``two_digit`` the 2nd and 3rd characters are read as a number instead, so
    '[100-109]' gives 10 and '[0-9]' gives 0 (the leading integer of '0-').
    """
    lab = _col(label)
    if two_digit:
        head = F.substring(lab, 2, 2)
        return F.regexp_extract(head, r"^(-?[0-9]+)", 1).try_cast("int")
    return F.regexp_extract(lab, AGE_START_PATTERN, 1).try_cast("int")


def age_label_ok(label) -> Column:
    """TRUE iff the label is '[lo-hi]' with lo a multiple of 10 and hi = lo + 9."""
    lab = _col(label)
    lo = F.regexp_extract(lab, AGE_LABEL_PATTERN, 1).try_cast("long")
    hi = F.regexp_extract(lab, AGE_LABEL_PATTERN, 2).try_cast("long")
    shaped = F.coalesce(lab.rlike(AGE_LABEL_PATTERN), F.lit(False))
    good = (F.pmod(lo, F.lit(10)) == 0) & (hi == lo + 9)
    return shaped & F.coalesce(good, F.lit(False))

"""Cleaning rules: email case, name capitalization and phone digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that is not a Unicode decimal digit (general category Nd).
NON_DIGIT_PATTERN = r"\P{Nd}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_email(email) -> Column:
    """Lower-case the whole address (full Unicode mapping); nothing is trimmed."""
    return F.lower(_col(email))


def capitalize(text) -> Column:
    """First character in title case, every other character in lower case.

    The rest is taken from the lower-cased whole string so context-sensitive mappings
    (a word-final sigma) see their neighbours; the first character's lower-case form
    may be longer than one code point, so its length is skipped rather than 1.
    """
    t = _col(text)
    first = F.substring(t, 1, 1)
    rest = F.substr(F.lower(t), F.length(F.lower(first)) + F.lit(1))
    return F.concat(F.initcap(first), rest)


def normalize_phone(phone) -> Column:
    """Keep only Unicode decimal digits; NULL stays NULL."""
    return F.regexp_replace(_col(phone), NON_DIGIT_PATTERN, "")

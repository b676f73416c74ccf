"""Strict text-to-number rules shared by the cleaning jobs.

Every rule is a native column expression (regex guard plus ``try_cast``), so it runs inside whole-stage
codegen and never throws on dirty input, whatever the ANSI setting. The regexes accept ASCII digits only
and anchor at ``\\z`` so that a trailing line break cannot sneak past ``$``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, ASCII digits, optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The five valid star values of a rating event.
STAR_VALUES = ["1", "2", "3", "4", "5"]
# Year given to a film whose date cannot be read.
SENTINEL_YEAR = 1900
# Rating given to a rating text that cannot be read by the registered cleaning rule.
DEFAULT_RATING = 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Integer value of text that is an optional sign and ASCII digits within 32-bit range, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """Like :func:`strict_int`, for 64-bit whole numbers."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def decimal_or_null(c: Column | str) -> Column:
    """Double value of text that is a plain decimal number (sign, digits, optional fraction), else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def release_year(date: Column | str) -> Column:
    """Year from the last four characters of a date (all of it when shorter); 1900 when unreadable."""
    tail = F.right(_col(date), F.lit(4))
    return F.coalesce(strict_int(tail), F.lit(SENTINEL_YEAR))


def clean_rating(rating: Column | str) -> Column:
    """Registered rating rule: a strict 32-bit integer, anything else 1. No range check."""
    return F.coalesce(strict_int(rating), F.lit(DEFAULT_RATING))


def star_rating(rating: Column | str) -> Column:
    """Star value 1 to 5 of a rating trimmed of ASCII spaces, else null."""
    trimmed = F.trim(_col(rating))
    return F.when(trimmed.isin(*STAR_VALUES), trimmed.cast("int"))


def blank_to_null(c: Column | str) -> Column:
    """Text trimmed of surrounding spaces, with the empty string turned into null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)

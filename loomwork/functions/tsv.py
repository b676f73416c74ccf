"""Splitting tab-separated lines, with and without regard to double quotes.

Quote-aware splitting uses only native array functions. A tab is a separator when an even number of
double quotes precedes it, so the line is cut at every quote; tabs in the even-numbered pieces (outside
quotes) are swapped for a NUL marker, the pieces are joined back and the line is cut at the markers.
This costs a few linear passes per line, never backtracks, and keeps long quoted fields (tens of
kilobytes of JSON) off any regex engine's recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for separator tabs while the line is reassembled. Input text is not expected to hold NUL.
_SEPARATOR = "\u0000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_aware_split(line: Column | str) -> Column:
    """Raw fields of a line split on tabs outside double quotes (quotes still in place)."""
    pieces = F.split(_col(line), '"', -1)
    marked = F.transform(
        pieces,
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit("\t"), F.lit(_SEPARATOR))).otherwise(piece),
    )
    return F.split(F.array_join(marked, '"'), _SEPARATOR, -1)


def decode_quoted(field: Column) -> Column:
    """Remove a field's surrounding quotes and turn each doubled quote inside into one."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def quote_aware_fields(line: Column | str) -> Column:
    """Decoded fields of a line split on tabs outside double quotes."""
    return F.transform(quote_aware_split(line), decode_quoted)


def positional_fields(line: Column | str) -> Column:
    """Fields of a line split on every tab, with every double quote removed from each field."""
    return F.transform(F.split(_col(line), "\t", -1), lambda f: F.replace(f, F.lit('"'), F.lit("")))

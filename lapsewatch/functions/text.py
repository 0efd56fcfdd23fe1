"""Text standardisation and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as surrounding white space: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove surrounding white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_segment(c) -> Column:
    """Segment code without surrounding white space, upper-cased."""
    return F.upper(strip_space(c))


def clean_name(c) -> Column:
    """Name without surrounding white space; empty text becomes null."""
    s = strip_space(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def format_currency(c) -> Column:
    """Render a 2-place decimal as ``$12,345.67`` (negative: ``$-12,345.67``).

    The value is rounded half away from zero before ``format_number`` (which
    would round half to even) sees it; null stays null.
    """
    v = F.round(_col(c), 2)
    return F.concat(F.lit("$"), F.format_number(v, 2))


def format_percent(c) -> Column:
    """Render a 2-place decimal share as ``20.20%``, keeping trailing zeros."""
    v = F.round(_col(c), 2).cast("decimal(38,2)")
    return F.concat(v.cast("string"), F.lit("%"))

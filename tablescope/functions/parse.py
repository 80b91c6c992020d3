"""Strict parsers that turn raw text columns into typed columns.

The record tables arrive as text exports, so every job starts by retyping.
Spark's own casts are too lenient for that (a bare ``2020`` or
``2020-03-05 12:00`` casts to a date, ``NaN`` and ``1.5d`` cast to doubles)
and, under ANSI mode, a plain ``cast`` fails the whole job on one bad value.
These helpers gate each value with a regular expression first and then use
``try_cast``, so a malformed value becomes NULL and never raises.

Everything here is a ``Column -> Column`` expression evaluated inside the JVM,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as surrounding blanks: tab, line feed, vertical tab,
# form feed, carriage return and space.
BLANK_CHARS = "\t\n\x0b\x0c\r "
_BLANKS = r"[\t\n\x0B\f\r ]*"

# Year-month-day with a 4-digit year and a 1- or 2-digit month and day.
DATE_PATTERN = _BLANKS + r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + _BLANKS
# A decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = _BLANKS + r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + _BLANKS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(BLANK_CHARS))


def is_date_text(c: Column | str) -> Column:
    """True when the text has the year-month-day shape (the day may still be invalid)."""
    c = _col(c)
    return c.rlike("^" + DATE_PATTERN + r"\z")


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number, surrounding blanks allowed."""
    c = _col(c)
    return c.rlike("^" + NUMBER_PATTERN + r"\z")


def parse_date(c: Column | str) -> Column:
    """Text to ``DateType``; anything but a real year-month-day calendar date is NULL.

    ``2020-3-5`` gives 2020-03-05; ``2020-02-30``, ``2020/03/05``,
    ``05.03.2020`` and a lone blank give NULL.
    """
    c = _col(c)
    return F.when(is_date_text(c), _strip(c).try_cast("date"))


def parse_number(c: Column | str) -> Column:
    """Text to ``DoubleType``; empty text, ``NA``, ``n/a`` or a decimal comma give NULL."""
    c = _col(c)
    return F.when(is_number_text(c), _strip(c).try_cast("double"))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or holds only blanks."""
    c = _col(c)
    return c.isNull() | (_strip(c) == F.lit(""))

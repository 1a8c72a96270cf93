"""Strict text-to-value parsing as built-in column expressions.

Spark's casts are lenient in ways the landing files must not be: a cast to an
integer trims spaces, a cast to double accepts Java suffixes such as `1d`, and
a cast to date accepts a bare year. Every parser here first checks the text
against a pattern and only then casts, so anything else becomes NULL instead
of failing the job (ANSI mode) or silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: a $ would also match before a final line break.
# Base-10 integer: optional sign, ASCII digits only (leading zeros allowed).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Signed decimal as written in order files: optional minus, digits, optional point and digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Floating point: decimal or scientific notation, or the special values NaN and infinity.
DOUBLE_PATTERN = r"(?i)^[+-]?((([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?)|nan|inf|infinity)\z"
# Calendar date year-month-day with one- or two-digit month and day.
DATE_FORMAT = "yyyy-M-d"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c, sql_type: str = "int") -> Column:
    """Base-10 integer text to `sql_type` (int or bigint); NULL when not an integer or out of range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(sql_type))


def parse_long(c) -> Column:
    return parse_integer(c, "bigint")


def parse_double(c) -> Column:
    """Decimal or scientific text, or NaN/infinity, to double; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parse_decimal(c, precision: int = 38, scale: int = 10, pattern: str = DECIMAL_PATTERN) -> Column:
    """Exact decimal text to DECIMAL(precision, scale); NULL when not a decimal number."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast(f"decimal({precision},{scale})"))


def parse_date(c) -> Column:
    """`yyyy-M-d` text to DATE; impossible dates such as Feb 30 give NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(c, DATE_FORMAT))


def is_blank(c) -> Column:
    """True for NULL or the empty string: a field with nothing in it."""
    c = _col(c)
    return c.isNull() | (c == "")


def unparsed(raw, parsed) -> Column:
    """True when the raw field holds text but did not parse."""
    return ~is_blank(raw) & _col(parsed).isNull()


def month_key(date_col) -> Column:
    """Calendar month of a date as `yyyy-MM` text."""
    return F.date_format(_col(date_col), "yyyy-MM")

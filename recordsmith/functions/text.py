"""Tokenizing expressions for plain-text lines.

All tokenizing stays inside JVM expressions (split / regexp_extract_all /
translate / lower) so it runs in whole-stage code generation with no Python
in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed. Every
# other character, including vertical tab and no-break space, belongs to tokens.
SEPARATOR_CLASS = r" \t\n\r\f"
TOKEN_PATTERN = rf"[^{SEPARATOR_CLASS}]+"

# The 27 punctuation characters that normalized word counts replace by spaces:
# curly single quotes, hyphen, em dash, en dash, underscore, equals, apostrophe,
# backtick, plus, comma, semicolon, colon, straight double quote, exclamation and
# question marks, at sign, ampersand, parentheses, square and curly brackets,
# backslash, slash and full stop.
NORMALIZE_PUNCTUATION = "‘’-—–_=\'`+,;:\"!?@&()[]{}\\/."

# A normalized token is a separator-delimited run stripped of U+0000..U+0020 at
# both ends; the separators themselves are already gone, so only the other
# control characters can remain at the ends. Group 1 is the stripped token and
# exists only when something other than a control character is left.
_EDGE_CONTROL = r"[\x00-\x08\x0b\x0e-\x1f]*"
STRIPPED_TOKEN_PATTERN = rf"{_EDGE_CONTROL}([^{SEPARATOR_CLASS}]*[^\x00-\x20]){_EDGE_CONTROL}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(c) -> Column:
    """Array of whitespace tokens of a line in order; never contains an empty token."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def unicode_lower(c) -> Column:
    """Lower-case by the Unicode default (root) mapping, whatever the JVM locale.

    Plain `lower` follows the executor JVM's default locale for non-ASCII
    text (a Turkish locale turns `I` into a dotless `ı`). Lower-casing under
    the UNICODE collation uses the root mapping, including the final-sigma
    rule; the result is collated back to binary so grouping and sorting stay
    by code point.
    """
    return F.collate(F.lower(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def normalize_text(c) -> Column:
    """Replace the 27 punctuation characters by spaces and lower-case (Unicode default mapping)."""
    return unicode_lower(F.translate(_col(c), NORMALIZE_PUNCTUATION, " " * len(NORMALIZE_PUNCTUATION)))


def normalized_token_array(c) -> Column:
    """Array of normalized tokens of a line in order: punctuation replaced, lower-cased, stripped, non-empty."""
    return F.regexp_extract_all(normalize_text(c), F.lit(STRIPPED_TOKEN_PATTERN), 1)


def first_character(c) -> Column:
    """First character (code point) of a string."""
    return F.substring(_col(c), 1, 1)


def is_blank(c) -> Column:
    """Whether a string is empty or holds separators only."""
    return _col(c).rlike(rf"^[{SEPARATOR_CLASS}]*\z")


def one_edit_apart(a, b) -> Column:
    """Whether inserting, deleting or replacing one character, or swapping two neighbours, turns one string into the other."""
    a, b = _col(a), _col(b)
    size = F.char_length(a)
    swapped = F.exists(F.sequence(F.lit(1), size - 1), lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, size)))
    distance = F.levenshtein(a, b, 2)
    return (distance == 1) | ((distance == 2) & (size == F.char_length(b)) & swapped)

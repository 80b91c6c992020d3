"""Word splitting that matches Python's ``str.split()`` with no arguments.

A token is a maximal run of characters that are not white space. White space
is exactly the set Python's ``str.split()`` splits on; Java's ``\\s`` covers
fewer characters, and ``F.split`` leaves empty strings at the edges, so the
token is matched directly with ``regexp_extract_all``. Case, punctuation and
accents are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space characters of Python's str.split(): U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000. A token is a run of anything else.
TOKEN_PATTERN = (
    r"[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = "".join(
    map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c: Column | str) -> Column:
    """Array of the tokens of a line, in order; empty for blank lines, never an empty token."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def has_words(c: Column | str) -> Column:
    """True when the line holds at least one token."""
    return _col(c).rlike(TOKEN_PATTERN)


def fold(c: Column | str) -> Column:
    """Lower-cased text without surrounding white space, so that spellings of one name meet."""
    return F.btrim(F.lower(_col(c)), F.lit(WHITE_SPACE))

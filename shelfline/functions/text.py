"""Text expressions for the dump: decoding, white space, tokens and integers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space when a line is stripped or split:
# tab, LF, VT, FF, CR, the four information separators U+001C..U+001F, space,
# NEL (U+0085), no-break space (U+00A0), Ogham space mark (U+1680), the
# spaces U+2000..U+200A, line and paragraph separators (U+2028, U+2029),
# narrow no-break space (U+202F), medium mathematical space (U+205F) and
# ideographic space (U+3000).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A review line starts with a date: four digits, '-', one or two digits, '-',
# one or two digits.
REVIEW_LINE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# A category path segment: at least one character, then the last '[digits]'
# that still leaves one; the name is the text before it.
CATEGORY_NODE_PATTERN = r"(?s)^(.+)\[([0-9]+)\]"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE_CHARS``)."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def split_ws(c: Column) -> Column:
    """Split an already stripped string on runs of white space.

    An empty string gives an empty array, like ``str.split()``.
    """
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.split(c, WHITESPACE_CLASS + "+")
    )


def token(tokens: Column, i: int) -> Column:
    """The i-th token (0-based), or NULL when there are not that many."""
    return F.try_element_at(tokens, F.lit(i + 1))


def after_first_colon(c: Column) -> Column:
    """Everything after the first ':' of a string, stripped."""
    return strip_ws(F.substring(c, F.instr(c, ":") + 1, 2147483647))


def parse_int(c: Column) -> Column:
    """The string as an int if it is an optionally signed run of ASCII digits."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_digits(c: Column) -> Column:
    """The string as an int only if it is one or more ASCII digits."""
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))

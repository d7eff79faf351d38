"""Text expressions: Unicode-aware stripping and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() knows it: ASCII white space,
# the information separators U+001C..U+001F, NEL, NBSP and the Unicode space
# separators.  Spark's plain trim() removes only ASCII spaces.
WHITESPACE = ("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")
# Runs of Unicode white space (for splitting into tokens).
WS_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    A character-set trim (no regular expression), so it stays cheap on long
    text.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Empty string becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def strip_ws_nullify(c) -> Column:
    """Strip, then turn an empty result into NULL."""
    return blank_to_null(strip_ws(c))


def is_missing(c) -> Column:
    """NULL or the empty string (not stripped)."""
    c = _col(c)
    return c.isNull() | (c == "")

"""Number and flag parsing, and exact means.

Parsing never throws: text that is not in the accepted form becomes NULL, so a
single bad value cannot fail a job over billions of rows (Spark runs with ANSI
mode on, where a plain cast of bad text raises).  Every parser first checks the
text with a regular expression and only then casts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.functions.text import strip_ws

# Plain decimal text: ASCII digits with at most one '.' between digits.
PLAIN_DECIMAL = r"^[ \t\n\r\f]*[0-9]+(\.[0-9]+)?[ \t\n\r\f]*$"
# Decimal text where a trailing '.' is allowed ("2." reads as 2.0).
TRAILING_DOT_DECIMAL = r"^[ \t\n\r\f]*[0-9]+(\.[0-9]*)?[ \t\n\r\f]*$"
# Integer text: optional surrounding spaces and sign, ASCII digits.
INTEGER_TEXT = r"^[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*$"
# Signed decimal text as a loader accepts it: "5", "-5", "5.", ".5", "5.25".
SIGNED_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Signed decimal text whose fraction, if any, is all zeros.
ZERO_FRACTION = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded_cast(c: Column, pattern: str, to: str) -> Column:
    return F.when(c.rlike(pattern), F.trim(c).try_cast(to))


def plain_number_to_double(c) -> Column:
    """Plain decimal text (digits, one optional '.' between digits) as double."""
    c = _col(c)
    return _guarded_cast(c, PLAIN_DECIMAL, "double")


def trailing_dot_number_to_double(c) -> Column:
    """Decimal text that may end in '.', as double."""
    c = _col(c)
    return F.when(c.rlike(TRAILING_DOT_DECIMAL),
                  F.regexp_replace(F.trim(c), r"\.$", "").try_cast("double"))


def integer_text_to_long(c) -> Column:
    """Optionally signed integer text as bigint (NULL beyond 64 bits)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.regexp_replace(F.trim(c), r"^\+", "").try_cast("long"))


def decimal_text_to_double(c) -> Column:
    """Signed decimal text, stripped of Unicode white space, as double."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(SIGNED_DECIMAL), s.try_cast("double"))


def decimal_text_to_long(c) -> Column:
    """Signed decimal text with a zero fraction as bigint; any other text NULL.

    Goes through a wide decimal so that "2018.0" reads as 2018 while "2019.5"
    and numbers beyond 64 bits give NULL instead of failing.
    """
    s = strip_ws(_col(c))
    return F.when(s.rlike(ZERO_FRACTION), s.try_cast(T.DecimalType(38, 0)).try_cast("long"))


def parse_flag(c, true_words, false_words) -> Column:
    """Stripped, lower-cased text looked up in a yes/no vocabulary; else NULL."""
    pairs = []
    for w in true_words:
        pairs += [F.lit(w), F.lit(True)]
    for w in false_words:
        pairs += [F.lit(w), F.lit(False)]
    return F.try_element_at(F.create_map(*pairs), F.lower(strip_ws(_col(c))))


def round_half_up(c, scale: int = 2) -> Column:
    """Round a decimal half away from zero (SQL ROUND on numerics)."""
    return F.round(_col(c), scale)


def exact_mean(c) -> Column:
    """Aggregate: exact mean of a decimal or integer column, as a wide decimal.

    ``avg`` on decimals keeps only a few fraction digits and then rounding to
    cents rounds twice; sum and count stay exact and the quotient carries at
    least eight fraction digits.  Both are ordinary partial aggregates, so the
    map-side combine still applies.
    """
    c = _col(c)
    return F.try_divide(F.sum(c), F.count(c).cast(T.DecimalType(20, 0)))


def exact_mean_double(c) -> Column:
    """Aggregate: exact mean as a double (NULL when no value)."""
    return exact_mean(c).cast("double")


def mean_to_cents(mean: Column, precision: int = 14) -> Column:
    """An exact mean rounded half away from zero to 2 places, as decimal."""
    return F.round(mean, 2).cast(T.DecimalType(precision, 2))

"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.session import fresh_path

# ASCII characters that separate plain words: everything but letters and digits.
SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def plain_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and any non-ASCII
    characters, with A-Z in lower case.  NULL has no words."""
    spaced = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + SEPARATORS,
                         string.ascii_lowercase + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` computed once, also where ``fn`` uses it
    inside the lambda of another array function."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def positions(count: Column) -> Column:
    """The array 0 .. count-1, empty when count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and the planner knows the table's size when it chooses joins.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Normalising the wide listing file and splitting it into the six tables.

The wide file has one line per listing observation, all text, with a
``line_no`` (file order).  The steps:

    NA tokens -> NULL  (scan)
    strip text columns, blank -> NULL          normalize_text_columns
    yes/no words -> booleans                   parse_boolean_columns
    numbers out of text (units ignored)        parse_numeric_columns
    year and mileage rounded half to even      round_integer_columns
    listing id from the URL                    derive_listing_id
    first row per listing in file order        dedupe_listings
    projection into core + five satellites     split_tables

All steps are column expressions except the keep-first, which is one
aggregation keyed by listing id.  It takes ``min(struct(line_no, ...))`` so
that rows of one listing are combined on the map side before the shuffle: a
pinned advert repeated on every page is reduced to one row per partition
before any data moves, instead of being gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.functions.numbers import parse_flag
from carlot.functions.text import strip_ws_nullify
from carlot.functions.urls import listing_id_from_url
from carlot.session import work_root
from carlot.model import (
    ITEM_FIELDS,
    NA_TOKENS,
    SPLIT_TABLES,
    WIDE_BOOLEAN_COLUMNS,
    WIDE_FALSE_WORDS,
    WIDE_INTEGER_COLUMNS,
    WIDE_NUMERIC_COLUMNS,
    WIDE_TEXT_COLUMNS,
    WIDE_TRUE_WORDS,
)

ORDER = "line_no"

# Number text after deleting everything but ASCII digits, '.' and '-'.
NUMBER_AFTER_FILTER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def na_to_null(df: DataFrame, columns=None, tokens=NA_TOKENS) -> DataFrame:
    """Cells exactly equal to a missing-value token become NULL."""
    columns = [c for c in (columns or ITEM_FIELDS) if c in df.columns]
    toks = list(tokens)
    return df.withColumns({c: F.when(~F.col(c).isin(toks), F.col(c)) for c in columns})


def scan_wide(wide: DataFrame) -> DataFrame:
    """The wide rows as text: header names stripped, NA tokens as NULL.

    Padded cells and repeated lines are kept as they are.
    """
    renamed = wide.toDF(*[c.strip() for c in wide.columns])
    return na_to_null(renamed)


def normalize_text_columns(df: DataFrame, columns=WIDE_TEXT_COLUMNS) -> DataFrame:
    """Strip Unicode white space from the text columns; blank becomes NULL."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: strip_ws_nullify(c) for c in cols})


def parse_boolean_columns(df: DataFrame, columns=WIDE_BOOLEAN_COLUMNS,
                          true_words=WIDE_TRUE_WORDS, false_words=WIDE_FALSE_WORDS) -> DataFrame:
    """Yes/no words (English or Armenian, any case) to booleans; else NULL."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_flag(c, true_words, false_words) for c in cols})


def number_from_text(c) -> Column:
    """Delete all but ASCII digits, '.' and '-', then read a decimal number.

    '1,200,000 AMD' -> 1200000, 'R17' -> 17, '1,5' -> 15, '10-20' -> NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(c, r"[^0-9.\-]", "")
    # The whole-text match is empty when the rest is not a number, and an
    # empty text casts to NULL.
    return F.regexp_extract(s, NUMBER_AFTER_FILTER, 0).try_cast("double")


def parse_numeric_columns(df: DataFrame, columns=WIDE_NUMERIC_COLUMNS) -> DataFrame:
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: number_from_text(c) for c in cols})


def round_integer_columns(df: DataFrame, columns=WIDE_INTEGER_COLUMNS) -> DataFrame:
    """Round parsed numbers to whole numbers, halves to even (2.5 -> 2)."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.bround(F.col(c), 0).try_cast("long") for c in cols})


def derive_listing_id(df: DataFrame, stripped: bool = False) -> DataFrame:
    """Add listing_id from the stripped url; drop rows without one.

    ``stripped`` says the url column is already normalised.
    """
    if not stripped:
        df = df.withColumn("url", strip_ws_nullify("url"))
    return (df.withColumn("listing_id", listing_id_from_url(F.col("url"), strip=False))
            .where(F.col("listing_id").isNotNull()))


def keep_first(df: DataFrame, key: str, order: str = ORDER) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value, whole.

    A min over a struct led by the order column is a partial aggregate, so hot
    keys are combined before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return (df.groupBy(key).agg(packed)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in [order] + others]))


def dedupe_listings(df: DataFrame, order: str = ORDER, stripped: bool = False) -> DataFrame:
    """First row per listing in file order.

    Net effect of "first row per stripped url, then first row per listing id":
    for each listing id, the row with the smallest order value among rows
    carrying it.  The URL is stripped first; rows without a URL or an id are
    dropped.
    """
    return keep_first(derive_listing_id(df, stripped), "listing_id", order)


_WIDE_TYPES = {
    "price": T.DoubleType(), "mileage": T.LongType(), "engine_size": T.DoubleType(),
    "wheel_size": T.DoubleType(), "year": T.LongType(), "sunroof": T.BooleanType(),
    "cleared_customs": T.BooleanType(),
}


def parse_wide(wide: DataFrame) -> DataFrame:
    """Scan, strip, parse flags and numbers, round integers (one projection)."""
    df = scan_wide(wide)
    df = normalize_text_columns(df)
    df = parse_boolean_columns(df)
    df = parse_numeric_columns(df)
    return round_integer_columns(df)


def split_tables(parsed_deduped: DataFrame) -> dict[str, DataFrame]:
    """Project the deduplicated, parsed wide rows into core and the five
    satellites.  Absent input columns become typed NULLs; extra ones drop."""
    def col(c):
        if c in parsed_deduped.columns:
            return F.col(c)
        return F.lit(None).cast(_WIDE_TYPES.get(c, T.StringType())).alias(c)

    return {t: parsed_deduped.select(*[col(c) for c in cols]) for t, cols in SPLIT_TABLES.items()}


SPLIT_COLUMNS = [
    "listing_id", "url", "price", "year", "mileage", "make", "model", "engine_size",
    "engine_type", "transmission", "drive_type", "steering_wheel", "wheel_size", "comfort",
    "body_type", "color", "interior_material", "sunroof", "cleared_customs", "condition",
]


def split_wide(wide: DataFrame, order: str = ORDER) -> DataFrame:
    """The deduplicated, parsed listing rows with every split column (the six
    tables side by side, one row per listing) plus the order column."""
    d = dedupe_listings(parse_wide(wide), order, stripped=True)
    cols = []
    for c in SPLIT_COLUMNS + [order]:
        cols.append(F.col(c) if c in d.columns
                    else F.lit(None).cast(_WIDE_TYPES.get(c, T.StringType())).alias(c))
    return d.select(*cols)


def split_tables_from_wide(wide: DataFrame, order: str = ORDER,
                           materialize: bool = False) -> dict[str, DataFrame]:
    """The six tables of a wide file.  ``materialize`` checkpoints the
    deduplicated rows once when all six are written (each write would
    otherwise repeat the keep-first shuffle)."""
    rows = split_wide(wide, order)
    if materialize:
        work_root(wide.sparkSession)
        rows = rows.checkpoint()
    return split_tables(rows)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the wide_listings table.
# ---------------------------------------------------------------------------

_WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")
_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA_LIST}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _flag(c: str) -> str:
    s = f"lower(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'))"
    t = ", ".join(f"'{w}'" for w in WIDE_TRUE_WORDS)
    f = ", ".join(f"'{w}'" for w in WIDE_FALSE_WORDS)
    return f"CASE WHEN {s} IN ({t}) THEN true WHEN {s} IN ({f}) THEN false END"


def _num(c: str) -> str:
    s = f"regexp_replace({c}, '[^0-9.\\-]', '', 'g')"
    return f"CASE WHEN regexp_matches({s}, '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN CAST({s} AS DOUBLE) END"


def _half_even(x: str) -> str:
    return (f"CAST(CASE WHEN {x} - floor({x}) = 0.5 THEN CASE WHEN floor({x}) % 2 = 0 THEN floor({x}) "
            f"ELSE floor({x}) + 1 END ELSE round({x}) END AS BIGINT)")


SCAN_WIDE_CSV_SQL = ("SELECT line_no, " + ", ".join(f"{_na(c)} AS {c}" for c in ITEM_FIELDS)
                     + " FROM wide_listings")

NORMALIZE_TEXT_COLUMNS_SQL = ("SELECT line_no, " + ", ".join(f"{_strip(c)} AS {c}" for c in WIDE_TEXT_COLUMNS)
                              + f" FROM ({SCAN_WIDE_CSV_SQL})")

PARSE_BOOLEAN_COLUMNS_SQL = (f"SELECT line_no, {_flag('sunroof')} AS sunroof, "
                             f"{_flag('cleared_customs')} AS cleared_customs FROM ({SCAN_WIDE_CSV_SQL})")

PARSE_NUMERIC_COLUMNS_SQL = ("SELECT line_no, " + ", ".join(f"{_num(c)} AS {c}" for c in
                                                            ["price", "mileage", "engine_size", "wheel_size", "year"])
                             + f" FROM ({SCAN_WIDE_CSV_SQL})")

ROUND_INTEGER_COLUMNS_SQL = (f"SELECT line_no, {_half_even('year')} AS year, {_half_even('mileage')} AS mileage "
                             f"FROM ({PARSE_NUMERIC_COLUMNS_SQL})")

DERIVE_LISTING_ID_SQL = f"""
SELECT line_no, url, listing_id FROM (
  SELECT line_no, url, TRY_CAST(NULLIF(regexp_extract(url, '/item/([0-9]+)', 1), '') AS BIGINT) AS listing_id
  FROM (SELECT line_no, {_strip('url')} AS url FROM ({SCAN_WIDE_CSV_SQL})))
WHERE listing_id IS NOT NULL
"""

DEDUPE_LISTINGS_SQL = f"""
SELECT listing_id, line_no, url FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY line_no) AS rn FROM ({DERIVE_LISTING_ID_SQL}))
WHERE rn = 1
"""

_PARSED_SQL = ("SELECT line_no, "
               + ", ".join(f"{_strip(c)} AS {c}" for c in WIDE_TEXT_COLUMNS) + ", "
               + ", ".join(f"{_flag(c)} AS {c}" for c in WIDE_BOOLEAN_COLUMNS) + ", "
               + ", ".join(f"{_num(c)} AS {c}" for c in ["price", "engine_size", "wheel_size"]) + ", "
               + ", ".join(f"{_half_even(_num(c))} AS {c}" for c in ["year", "mileage"])
               + f" FROM ({SCAN_WIDE_CSV_SQL})")

SPLIT_TABLES_SQL = f"""
SELECT {", ".join(c for c in ["listing_id", "url", "price", "year", "mileage", "make", "model",
                              "engine_size", "engine_type", "transmission", "drive_type",
                              "steering_wheel", "wheel_size", "comfort", "body_type", "color",
                              "interior_material", "sunroof", "cleared_customs", "condition"])}
FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY line_no) AS rn
  FROM (SELECT *, TRY_CAST(NULLIF(regexp_extract(url, '/item/([0-9]+)', 1), '') AS BIGINT) AS listing_id
        FROM ({_PARSED_SQL})))
WHERE rn = 1 AND listing_id IS NOT NULL
"""

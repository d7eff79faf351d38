"""Pre-load cleaning of the staged tables, and conforming them to the schema.

The staged tables are text (as their CSV files hold them).  Every cleaner
shares one skeleton -- integer id, keep the first row per id in table order,
drop rows without an id -- and then applies per-column rules:

    core        url stripped; rows without a url dropped
    pricing     price, year, mileage numeric; out-of-range values set to NULL
    vehicle     make, model stripped
    specs       engine and wheel size positive; five text columns stripped
    appearance  three text columns stripped; sunroof from a yes/no vocabulary
    status      customs flag from the same vocabulary; condition stripped

Values are set to NULL, never the row dropped, when a value is out of range.
Text is stripped but, unlike the wide-file normaliser, an empty result stays
empty.  The rules are data (``COLUMN_RULES``), so one job serves all six.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions.numbers import (
    decimal_text_to_double,
    decimal_text_to_long,
    parse_flag,
)
from carlot.functions.dates import today_utc
from carlot.functions.text import strip_ws
from carlot.model import (
    DECLARED_TYPES,
    MIN_MODEL_YEAR,
    SPLIT_TABLES,
    STAGE_FALSE_WORDS,
    STAGE_TRUE_WORDS,
)
from carlot.operators.wide import keep_first, split_wide
from carlot.session import work_root
from carlot.sources.csv_tables import as_text

ORDER = "_ord"

# Column rules per staged table: text, number (double), integer (long) or flag.
COLUMN_RULES = {
    "core": {"url": "text"},
    "pricing": {"price": "number", "year": "integer", "mileage": "integer"},
    "vehicle": {"make": "text", "model": "text"},
    "specs": {"engine_size": "number", "engine_type": "text", "transmission": "text",
              "drive_type": "text", "steering_wheel": "text", "wheel_size": "number",
              "comfort": "text"},
    "appearance": {"body_type": "text", "color": "text", "interior_material": "text",
                   "sunroof": "flag"},
    "status": {"cleared_customs": "flag", "condition": "text"},
}


def _year_bound(as_of) -> Column:
    return F.lit((as_of or today_utc()).year)


def in_range(table: str, column: str, v: Column, as_of) -> Column:
    """Range rule of one cleaned value: the value, or NULL when out of range."""
    if table == "pricing" and column in ("price", "mileage"):
        return F.when(v >= 0, v)
    if table == "pricing" and column == "year":
        return F.when(v.between(F.lit(MIN_MODEL_YEAR), _year_bound(as_of)), v)
    if table == "specs" and column in ("engine_size", "wheel_size"):
        return F.when(v > 0, v)
    return v


def _rule(kind: str, c: Column) -> Column:
    if kind == "text":
        return strip_ws(c)
    if kind == "number":
        return decimal_text_to_double(c)
    if kind == "integer":
        return decimal_text_to_long(c)
    if kind == "flag":
        return parse_flag(c, STAGE_TRUE_WORDS, STAGE_FALSE_WORDS)
    raise ValueError(kind)


def clean_staged(table: str, staged: DataFrame, as_of: dt.date | None = None,
                 order: str = ORDER, unique: bool = False) -> DataFrame:
    """Clean one staged text table for loading.

    Output: listing_id (bigint) and the table's columns, typed (numbers
    double, integers bigint, flags boolean, text stripped), plus ``order``.
    Columns the table lacks are NULL.  ``as_of`` (default today, UTC) bounds
    the model year.  ``unique`` says that the table has one row per listing
    already, which spares the shuffle that keeps the first.
    """
    rules = COLUMN_RULES[table]
    df = staged
    if order not in df.columns:
        df = df.withColumn(order, F.monotonically_increasing_id())
    cols = {"listing_id": decimal_text_to_long("listing_id")}
    for c, kind in rules.items():
        src = F.col(c) if c in df.columns else F.lit(None).cast("string")
        cols[c] = in_range(table, c, _rule(kind, src), as_of)
    typed = df.select(F.col(order), *[v.alias(k) for k, v in cols.items()])
    # Keep the first row per id in table order.  Ids are coerced first, so
    # two spellings of one id ('7' and '7.0') collapse here.
    out = typed.where(F.col("listing_id").isNotNull())
    if not unique:
        out = keep_first(out, "listing_id", order)
    if table == "core":
        out = out.where(F.col("url").isNotNull())
    return out.select("listing_id", *rules.keys(), order)


def clean_all(staged: dict[str, DataFrame], as_of: dt.date | None = None,
              unique: bool = False) -> dict[str, DataFrame]:
    return {t: clean_staged(t, df, as_of, unique=unique) for t, df in staged.items()}


# Output types of the single-table cleaning reports.
_REPORT_CASTS = {"year": "int", "mileage": "int"}


def cleaned_report(table: str, cleaned: DataFrame) -> DataFrame:
    """A cleaned table as reported: declared columns, integers as int."""
    cols = [F.col(c).try_cast(_REPORT_CASTS[c]).alias(c) if c in _REPORT_CASTS else F.col(c)
            for c in SPLIT_TABLES[table]]
    return cleaned.select(*cols)


def stage_row_counts(staged: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Rows per table as read ('read') and after cleaning ('cleaned')."""
    parts = []
    for t in staged:
        for stage, df in (("read", staged[t]), ("cleaned", cleaned[t])):
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(t).alias("table_name"), F.lit(stage).alias("stage"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Conforming to the declared types
# ---------------------------------------------------------------------------

def conform_to_schema(cleaned: dict[str, DataFrame], order: str = ORDER):
    """Cast cleaned tables to the declared column types.

    Returns ``(typed, violations)``: the tables in the declared types (a value
    that does not fit becomes NULL there) and one row per non-fitting value:
    table_name, column_name, listing_id, value.  Decimals round half away from
    zero; NaN becomes NULL; ``cleared_customs`` gets no default.
    """
    typed, bad = {}, []
    for t, df in cleaned.items():
        decl = DECLARED_TYPES[t]
        cols = []
        for c in df.columns:
            if c == order or c not in decl:
                cols.append(F.col(c))
                continue
            target = decl[c]
            src = F.col(c)
            numeric = c in COLUMN_RULES.get(t, {}) and COLUMN_RULES[t][c] in ("number", "integer")
            if numeric:
                clean_src = F.when(~F.isnan(src.cast("double")), src) if COLUMN_RULES[t][c] == "number" else src
                cast = clean_src.try_cast(target)
                cols.append(cast.alias(c))
                bad.append(df.where(clean_src.isNotNull() & cast.isNull())
                           .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.col("listing_id"), src.cast("double").alias("value")))
            else:
                cols.append(src.cast(target).alias(c))
        typed[t] = df.select(*cols)
    violations = bad[0]
    for b in bad[1:]:
        violations = violations.unionByName(b)
    return typed, violations


def staged_batch(wide: DataFrame, materialize: bool = False,
                 tables=tuple(SPLIT_TABLES)) -> dict[str, DataFrame]:
    """The split tables as staged text, exactly as their CSV files hold
    them (see :func:`carlot.sources.csv_tables.write_table_csvs`), with the
    wide file's line order as table order and one row per listing.  Only the
    columns that ``tables`` need are read.

    Used to clean a batch straight from the wide file without the CSV hop;
    the text is the same either way.  ``materialize`` checkpoints the
    deduplicated rows once for jobs that read the batch several times.
    """
    needed = {"line_no", "url"}.union(*[SPLIT_TABLES[t] for t in tables])
    wide = wide.drop(*[c for c in wide.columns if c.strip() not in needed])
    parsed = split_wide(wide).withColumnRenamed("line_no", ORDER)
    if materialize:
        # One deduplicated batch feeds six tables; keep it instead of
        # recomputing the keep-first shuffle for each.
        work_root(wide.sparkSession)
        parsed = parsed.checkpoint()
    return {t: as_text(parsed.select(*SPLIT_TABLES[t], ORDER)) for t in tables}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over wide_listings: the staged batch is the
# split of the wide file, so each cleaner's result follows from the split.
# The model-year bound is that of the as_of date 2027-01-10.
# ---------------------------------------------------------------------------

def _split_sql() -> str:
    from carlot.operators.wide import SPLIT_TABLES_SQL
    return SPLIT_TABLES_SQL


CLEAN_CORE_SQL = f"SELECT listing_id, url FROM ({_split_sql()})"

CLEAN_PRICING_SQL = f"""
SELECT listing_id, CASE WHEN price >= 0 THEN price END AS price,
       CAST(CASE WHEN year BETWEEN 1950 AND 2027 THEN year END AS INTEGER) AS year,
       TRY_CAST(CASE WHEN mileage >= 0 THEN mileage END AS INTEGER) AS mileage
FROM ({_split_sql()})
"""

CLEAN_VEHICLE_SQL = f"SELECT listing_id, make, model FROM ({_split_sql()})"

CLEAN_SPECS_SQL = f"""
SELECT listing_id, CASE WHEN engine_size > 0 THEN engine_size END AS engine_size, engine_type,
       transmission, drive_type, steering_wheel,
       CASE WHEN wheel_size > 0 THEN wheel_size END AS wheel_size, comfort
FROM ({_split_sql()})
"""

CLEAN_APPEARANCE_SQL = f"SELECT listing_id, body_type, color, interior_material, sunroof FROM ({_split_sql()})"

CLEAN_STATUS_SQL = f"SELECT listing_id, cleared_customs, condition FROM ({_split_sql()})"

STAGE_ROW_COUNTS_SQL = f"""
WITH n AS (SELECT count(*) AS rows FROM ({_split_sql()}))
SELECT t.table_name, s.stage, n.rows
FROM (VALUES ('core'), ('pricing'), ('vehicle'), ('specs'), ('appearance'), ('status')) t(table_name),
     (VALUES ('read'), ('cleaned')) s(stage), n
"""


def _dec(x: str, p: int) -> str:
    """Decimal of a double as written in shortest form, rounded half up."""
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({p},2))"


CONFORM_TO_SCHEMA_SQL = f"""
WITH c AS ({CLEAN_PRICING_SQL.replace("TRY_CAST(CASE WHEN mileage >= 0 THEN mileage END AS INTEGER)",
                                     "CASE WHEN mileage >= 0 THEN mileage END")}),
s AS ({CLEAN_SPECS_SQL})
SELECT 'pricing' AS table_name, 'price' AS column_name, listing_id, price AS value FROM c
  WHERE price IS NOT NULL AND {_dec('price', 14)} IS NULL
UNION ALL SELECT 'pricing', 'mileage', listing_id, CAST(mileage AS DOUBLE) FROM c
  WHERE mileage IS NOT NULL AND TRY_CAST(mileage AS INTEGER) IS NULL
UNION ALL SELECT 'specs', 'engine_size', listing_id, engine_size FROM s
  WHERE engine_size IS NOT NULL AND {_dec('engine_size', 5)} IS NULL
UNION ALL SELECT 'specs', 'wheel_size', listing_id, wheel_size FROM s
  WHERE wheel_size IS NOT NULL AND {_dec('wheel_size', 5)} IS NULL
"""

CHECK_RANGES_SQL = f"""
WITH s AS ({CLEAN_SPECS_SQL})
SELECT 'specs' AS table_name, 'engine_size_pos' AS rule_name, listing_id FROM s
  WHERE {_dec('engine_size', 5)} <= 0
UNION ALL SELECT 'specs', 'wheel_size_pos', listing_id FROM s WHERE {_dec('wheel_size', 5)} <= 0
"""

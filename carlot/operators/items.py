"""Cleaning scraped items: raw text fields to typed values.

Six rules run in a fixed order; an item failing a rule is set aside with that
rule's name and later rules are not applied:

    price -> comfort -> engine_size -> mileage -> condition -> wheel_size_or_year

Every rule is a column expression, so the whole chain is one projection (one
stage, no shuffle) and the same code runs on a batch or a streaming
DataFrame.  "Missing" means NULL or the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions.numbers import INTEGER_TEXT, PLAIN_DECIMAL, trailing_dot_number_to_double
from carlot.functions.text import WS_RUN, is_missing, strip_ws
from carlot.model import KM_PER_MILE, NOT_DAMAGED_TEXT, TYPED_ITEM_COLUMNS

RULES = ["price", "comfort", "engine_size", "mileage", "condition", "wheel_size_or_year"]
KEPT = "kept"


def _trimmed_cast(c: Column, pattern: str, to: str) -> Column:
    return F.when(c.rlike(pattern), F.trim(c).try_cast(to))


# --- price -----------------------------------------------------------------

def usd_price(price: Column) -> Column:
    """'$12,500' -> 12500.0; NULL unless the text starts with '$' and the rest,
    without commas, is a plain decimal number.  No currency conversion."""
    rest = F.regexp_replace(F.substring(price, 2, 1 << 30), ",", "")
    ok = ~is_missing(price) & price.startswith("$") & rest.rlike(PLAIN_DECIMAL)
    return F.when(ok, F.trim(rest).try_cast("double"))


# --- comfort ---------------------------------------------------------------

def comfort_count(comfort: Column) -> Column:
    """Number of comma-separated pieces, empty pieces counted; 0 when missing."""
    return F.when(is_missing(comfort), F.lit(0)).otherwise(F.size(F.split(comfort, ",", -1)))


# --- engine size -----------------------------------------------------------

def _engine_body(engine: Column) -> Column:
    return F.substring(engine, F.lit(1), F.greatest(F.length(engine) - 2, F.lit(0)))


def engine_size_value(engine: Column) -> Column:
    """'2.0 L' -> 2.0 (the last two characters are cut, so '1.6L' -> 1.0);
    NULL when the rest is not a decimal number."""
    return trailing_dot_number_to_double(_engine_body(engine))


# --- mileage ---------------------------------------------------------------

def mileage_km(mileage: Column, km_per_mile: float = KM_PER_MILE) -> Column:
    """'95,000 miles' -> 152887, '55,000 km' -> 55000; NULL unless the text is
    exactly two white-space separated tokens, a signed integer (commas
    allowed) and a unit.  Miles are converted and truncated toward zero."""
    tokens = F.split(strip_ws(mileage), WS_RUN, -1)
    number = F.regexp_replace(tokens[0], ",", "")
    n = F.when(number.rlike(r"^[+-]?[0-9]+$"), number.try_cast("long"))
    unit = F.get(tokens, 1)
    km = F.when(unit == "miles", (n.cast("double") * F.lit(km_per_mile)).try_cast("long")).otherwise(n)
    ok = ~is_missing(mileage) & (F.size(tokens) == 2)
    return F.when(ok, km.try_cast("int"))


# --- condition, wheel size, year, flags ------------------------------------

def not_damaged(condition: Column, text: str = NOT_DAMAGED_TEXT) -> Column:
    return condition == F.lit(text)


def wheel_inches(wheel: Column) -> Column:
    """'R17' -> 17: the text without its first character as an integer."""
    rest = F.substring(wheel, 2, 1 << 30)
    return F.when(~is_missing(wheel), _trimmed_cast(rest, INTEGER_TEXT, "int"))


def year_int(year: Column) -> Column:
    return F.when(~is_missing(year), _trimmed_cast(year, INTEGER_TEXT, "int"))


def equals_flag(c: Column, word: str) -> Column:
    """True exactly when the text equals ``word``; missing gives false."""
    return F.coalesce(c == F.lit(word), F.lit(False))


# --- single-rule jobs ------------------------------------------------------

def clean_usd_price(raw: DataFrame) -> DataFrame:
    """Items priced in dollars, with the price as a number."""
    p = usd_price(F.col("price"))
    return raw.select("scraped_at", "url", p.alias("price")).where(F.col("price").isNotNull())


def count_comfort(raw: DataFrame) -> DataFrame:
    """Every item, with its comfort list replaced by the number of pieces."""
    return raw.select("scraped_at", "url", comfort_count(F.col("comfort")).alias("comfort"))


def clean_engine_size(raw: DataFrame) -> DataFrame:
    """Engine size in litres; items without one are kept with NULL."""
    e = F.col("engine_size")
    v = engine_size_value(e)
    return (raw.where(is_missing(e) | v.isNotNull())
            .select("scraped_at", "url", F.when(~is_missing(e), v).alias("engine_size")))


def convert_mileage(raw: DataFrame) -> DataFrame:
    """Mileage in whole kilometres; items without a usable mileage dropped."""
    return (raw.select("scraped_at", "url", mileage_km(F.col("mileage")).alias("mileage"))
            .where(F.col("mileage").isNotNull()))


def flag_condition(raw: DataFrame) -> DataFrame:
    """Not-damaged flag; items stating no condition dropped."""
    c = F.col("condition")
    return raw.where(~is_missing(c)).select("scraped_at", "url", not_damaged(c).alias("condition"))


def convert_item_fields(raw: DataFrame) -> DataFrame:
    """Typed wheel size, year, steering side and customs status."""
    return (raw.select("scraped_at", "url",
                       wheel_inches(F.col("wheel_size")).alias("wheel_size"),
                       year_int(F.col("year")).alias("year"),
                       equals_flag(F.col("steering_wheel"), "Left").alias("steering_wheel"),
                       equals_flag(F.col("cleared_customs"), "Yes").alias("cleared_customs"))
            .where(F.col("wheel_size").isNotNull() & F.col("year").isNotNull()))


# --- the whole chain -------------------------------------------------------

def typed_with_reason(raw: DataFrame, keep=("scraped_at",)) -> DataFrame:
    """Raw items plus typed columns (``_t_<field>``) and ``reject_reason``.

    reject_reason is the first failing rule, NULL for kept items.  Typed
    columns of rejected items are meaningless.
    """
    price = usd_price(F.col("price"))
    eng_missing = is_missing(F.col("engine_size"))
    eng = engine_size_value(F.col("engine_size"))
    km = mileage_km(F.col("mileage"))
    cond_missing = is_missing(F.col("condition"))
    wheel = wheel_inches(F.col("wheel_size"))
    year = year_int(F.col("year"))
    reason = (F.when(price.isNull(), F.lit("price"))
              .when(~eng_missing & eng.isNull(), F.lit("engine_size"))
              .when(km.isNull(), F.lit("mileage"))
              .when(cond_missing, F.lit("condition"))
              .when(wheel.isNull() | year.isNull(), F.lit("wheel_size_or_year")))
    return raw.withColumns({
        "_t_price": price,
        "_t_comfort": comfort_count(F.col("comfort")),
        "_t_engine_size": F.when(~eng_missing, eng),
        "_t_mileage": km,
        "_t_condition": not_damaged(F.col("condition")),
        "_t_wheel_size": wheel,
        "_t_year": year,
        "_t_steering_wheel": equals_flag(F.col("steering_wheel"), "Left"),
        "_t_cleared_customs": equals_flag(F.col("cleared_customs"), "Yes"),
        "reject_reason": reason,
    })


_TYPED = {"price", "comfort", "engine_size", "mileage", "condition", "wheel_size", "year",
          "steering_wheel", "cleared_customs"}


def _kept_columns(leading) -> list:
    return [F.col(c) for c in leading] + [F.col(f"_t_{f}").alias(f) if f in _TYPED else F.col(f) for f in TYPED_ITEM_COLUMNS]


def kept_items(typed: DataFrame, leading=("scraped_at",)) -> DataFrame:
    return typed.where(F.col("reject_reason").isNull()).select(*_kept_columns(leading))


def rejected_items(typed: DataFrame, raw_columns) -> DataFrame:
    return (typed.where(F.col("reject_reason").isNotNull())
            .select(*[F.col(c) for c in raw_columns], "reject_reason"))


def clean_items(raw: DataFrame, leading=("scraped_at",)) -> tuple[DataFrame, DataFrame]:
    """Run the six rules; return (typed items, rejected raw items with reason).

    Kept items carry every converted field; other text fields pass unchanged.
    Kept plus rejected rows equal the input rows.
    """
    typed = typed_with_reason(raw)
    return kept_items(typed, leading), rejected_items(typed, raw.columns)


def store_outcomes(raw: DataFrame, path: str, leading=("scraped_at",)) -> tuple[DataFrame, DataFrame]:
    """What :func:`clean_items` returns, stored under the new folder ``path``
    in one pass over the input and read back.

    The folder has one part for kept and one for rejected items, so either is
    read without the other.
    """
    typed = typed_with_reason(raw)
    kept = F.col("reject_reason").isNull()
    outcomes = typed.select(F.when(kept, F.struct(*_kept_columns(leading))).alias("item"),
                            F.when(~kept, F.struct(*raw.columns, "reject_reason")).alias("rejected"), kept.alias("kept"))
    outcomes.write.partitionBy("kept").parquet(path)
    stored = raw.sparkSession.read.schema(outcomes.schema).parquet(path)
    return stored.where("kept").select("item.*"), stored.where("NOT kept").select("rejected.*")


def item_reject_counts(raw: DataFrame) -> DataFrame:
    """Items per outcome: 'kept' or the first failing rule (map-side combined)."""
    return (typed_with_reason(raw)
            .groupBy(F.coalesce(F.col("reject_reason"), F.lit(KEPT)).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("items"))
            .orderBy("outcome"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw_items table, stating what the
# single-rule jobs and the rejection counts return.
# ---------------------------------------------------------------------------

# Unicode white space as Python's str.isspace() knows it.
_WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")
_STRIP = f"regexp_replace(mileage, '^{_WS}+|{_WS}+$', '', 'g')"

_RULES_SQL = f"""
SELECT *,
  CASE WHEN price IS NOT NULL AND price <> '' AND starts_with(price, '$')
        AND regexp_matches(replace(substr(price, 2), ',', ''), '^[ \\t\\n\\r\\f]*[0-9]+(\\.[0-9]+)?[ \\t\\n\\r\\f]*$')
       THEN CAST(trim(replace(substr(price, 2), ',', '')) AS DOUBLE) END AS t_price,
  CASE WHEN comfort IS NULL OR comfort = '' THEN 0 ELSE len(string_split(comfort, ',')) END AS t_comfort,
  (engine_size IS NULL OR engine_size = '') AS eng_missing,
  CASE WHEN regexp_matches(substr(engine_size, 1, greatest(length(engine_size) - 2, 0)),
                           '^[ \\t\\n\\r\\f]*[0-9]+(\\.[0-9]*)?[ \\t\\n\\r\\f]*$')
       THEN CAST(regexp_replace(trim(substr(engine_size, 1, greatest(length(engine_size) - 2, 0))),
                                '\\.$', '') AS DOUBLE) END AS t_engine,
  regexp_split_to_array({_STRIP}, '{_WS}+') AS m_tok,
  CASE WHEN regexp_matches(substr(wheel_size, 2), '^[ \\t\\n\\r\\f]*[+-]?[0-9]+[ \\t\\n\\r\\f]*$')
       THEN TRY_CAST(trim(substr(wheel_size, 2)) AS INTEGER) END AS t_wheel,
  CASE WHEN regexp_matches(year, '^[ \\t\\n\\r\\f]*[+-]?[0-9]+[ \\t\\n\\r\\f]*$')
       THEN TRY_CAST(trim(year) AS INTEGER) END AS t_year
FROM raw_items
"""

_MILEAGE_SQL = """
CASE WHEN mileage IS NOT NULL AND mileage <> '' AND len(m_tok) = 2
      AND regexp_matches(replace(m_tok[1], ',', ''), '^[+-]?[0-9]+$')
     THEN TRY_CAST(CASE WHEN m_tok[2] = 'miles'
                        THEN trunc(CAST(replace(m_tok[1], ',', '') AS DOUBLE) * CAST(1.60934 AS DOUBLE))
                        ELSE CAST(replace(m_tok[1], ',', '') AS DOUBLE) END AS INTEGER) END
"""

CLEAN_USD_PRICE_SQL = f"SELECT scraped_at, url, t_price AS price FROM ({_RULES_SQL}) WHERE t_price IS NOT NULL"

COUNT_COMFORT_SQL = f"SELECT scraped_at, url, t_comfort AS comfort FROM ({_RULES_SQL})"

CLEAN_ENGINE_SIZE_SQL = f"""
SELECT scraped_at, url, CASE WHEN eng_missing THEN NULL ELSE t_engine END AS engine_size
FROM ({_RULES_SQL}) WHERE eng_missing OR t_engine IS NOT NULL
"""

CONVERT_MILEAGE_SQL = f"""
SELECT scraped_at, url, mileage FROM (
  SELECT scraped_at, url, {_MILEAGE_SQL} AS mileage FROM ({_RULES_SQL}))
WHERE mileage IS NOT NULL
"""

FLAG_CONDITION_SQL = """
SELECT scraped_at, url, condition = 'Car is not damaged' AS condition FROM raw_items
WHERE condition IS NOT NULL AND condition <> ''
"""

CONVERT_ITEM_FIELDS_SQL = f"""
SELECT scraped_at, url, t_wheel AS wheel_size, t_year AS year,
       coalesce(steering_wheel = 'Left', false) AS steering_wheel,
       coalesce(cleared_customs = 'Yes', false) AS cleared_customs
FROM ({_RULES_SQL})
WHERE wheel_size IS NOT NULL AND wheel_size <> '' AND year IS NOT NULL AND year <> ''
  AND t_wheel IS NOT NULL AND t_year IS NOT NULL
"""

ITEM_REJECT_COUNTS_SQL = f"""
SELECT outcome, count(*) AS items FROM (
  SELECT CASE WHEN t_price IS NULL THEN 'price'
              WHEN NOT eng_missing AND t_engine IS NULL THEN 'engine_size'
              WHEN ({_MILEAGE_SQL}) IS NULL THEN 'mileage'
              WHEN condition IS NULL OR condition = '' THEN 'condition'
              WHEN wheel_size IS NULL OR wheel_size = '' OR year IS NULL OR year = ''
                   OR t_wheel IS NULL OR t_year IS NULL THEN 'wheel_size_or_year'
              ELSE 'kept' END AS outcome
  FROM ({_RULES_SQL}))
GROUP BY outcome ORDER BY outcome
"""

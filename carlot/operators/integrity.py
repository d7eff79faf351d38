"""Integrity checks of the listing database, as set-based jobs.

Parquet tables enforce no keys, so the constraints are held as data
(:mod:`carlot.model`) and checked by jobs returning violation rows; an empty
result means the tables satisfy them.

* keys: duplicated primary-key or unique values (a grouped count with a
  ``> 1`` filter, combined on the map side) and NULLs in constrained columns;
* foreign keys: child values without a parent row (a left-anti join);
* ranges: typed values breaking a value rule (one pass per table, the failed
  rule names exploded).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.functions.dates import today_utc
from carlot.model import (
    FOREIGN_KEYS,
    MIN_MODEL_YEAR,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
    RANGE_RULES,
    UNIQUE_COLUMNS,
)


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, unique and not-null violations.

    Columns: table_name, constraint_name (pk, unique_url, unique_feature_name,
    not_null_<column>), key_value (text; composite parts joined by ','; NULL
    for not-null violations), rows.
    """
    parts = []
    for t, df in tables.items():
        if t in PRIMARY_KEYS:
            key = PRIMARY_KEYS[t]
            text = F.concat_ws(",", *[F.col(k).cast("string") for k in key])
            complete = None
            for k in key:
                cond = F.col(k).isNotNull()
                complete = cond if complete is None else complete & cond
            parts.append(df.where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
                         .where(F.col("rows") > 1)
                         .select(F.lit(t).alias("table_name"), F.lit("pk").alias("constraint_name"),
                                 text.alias("key_value"), "rows"))
        for cname, col in UNIQUE_COLUMNS.get(t, {}).items():
            parts.append(df.where(F.col(col).isNotNull()).groupBy(col)
                         .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                         .select(F.lit(t).alias("table_name"), F.lit(cname).alias("constraint_name"),
                                 F.col(col).cast("string").alias("key_value"), "rows"))
        for col in NOT_NULL_COLUMNS.get(t, []):
            parts.append(df.where(F.col(col).isNull())
                         .select(F.lit(t).alias("table_name"),
                                 F.lit(f"not_null_{col}").alias("constraint_name"),
                                 F.lit(None).cast("string").alias("key_value"),
                                 F.lit(1).cast("long").alias("rows")))
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame], foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Distinct orphan values per foreign key with the child rows carrying them.

    The child is aggregated per key value first (map-side combined), so the
    anti join moves one row per distinct value, not one per child row.
    """
    parts = []
    for child, col, parent, pcol in foreign_keys:
        if child not in tables or parent not in tables:
            continue
        counts = (tables[child].where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("rows")))
        parents = tables[parent].select(F.col(pcol).alias("_k"))
        parts.append(counts.join(parents, "_k", "left_anti")
                     .select(F.lit(child).alias("child_table"), F.lit(col).alias("column_name"),
                             F.col("_k").cast("long").alias("key_value"), "rows"))
    return _union(parts)


def check_ranges(typed: dict[str, DataFrame], as_of: dt.date | None = None,
                 rules=RANGE_RULES) -> DataFrame:
    """One row per failed value rule per row: table_name, rule_name, listing_id.

    Values are the declared (typed) ones; NULL passes every rule.
    """
    max_year = F.lit((as_of or today_utc()).year)
    by_table: dict[str, list] = {}
    for t, rule, col, kind in rules:
        by_table.setdefault(t, []).append((rule, col, kind))
    parts = []
    for t, rs in by_table.items():
        if t not in typed:
            continue
        df = typed[t]
        failed = []
        for rule, col, kind in rs:
            v = F.col(col)
            if kind == "nonneg":
                bad = v < 0
            elif kind == "pos":
                bad = v <= 0
            elif kind == "year":
                bad = (v < MIN_MODEL_YEAR) | (v > max_year)
            else:
                raise ValueError(kind)
            failed.append(F.when(bad, F.lit(rule)))
        parts.append(df.select(F.lit(t).alias("table_name"),
                               F.explode(F.filter(F.array(*failed), lambda x: x.isNotNull()))
                               .alias("rule_name"), "listing_id"))
    return _union(parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables.
# ---------------------------------------------------------------------------

def _keys_sql() -> str:
    parts = []
    for t, key in PRIMARY_KEYS.items():
        text = " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
        nn = " AND ".join(f"{k} IS NOT NULL" for k in key)
        parts.append(f"SELECT '{t}' AS table_name, 'pk' AS constraint_name, {text} AS key_value, "
                     f"count(*) AS rows FROM {t} WHERE {nn} GROUP BY {', '.join(key)} HAVING count(*) > 1")
    for t, uniq in UNIQUE_COLUMNS.items():
        for cname, col in uniq.items():
            parts.append(f"SELECT '{t}', '{cname}', CAST({col} AS VARCHAR), count(*) FROM {t} "
                         f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1")
    for t, cols in NOT_NULL_COLUMNS.items():
        for col in cols:
            parts.append(f"SELECT '{t}', 'not_null_{col}', CAST(NULL AS VARCHAR), CAST(1 AS BIGINT) "
                         f"FROM {t} WHERE {col} IS NULL")
    return "\nUNION ALL ".join(parts)


def _foreign_keys_sql() -> str:
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}' AS child_table, '{col}' AS column_name, {col} AS key_value, "
                     f"count(*) AS rows FROM {child} WHERE {col} IS NOT NULL "
                     f"AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
                     f"GROUP BY {col}")
    return "\nUNION ALL ".join(parts)


CHECK_KEYS_SQL = _keys_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

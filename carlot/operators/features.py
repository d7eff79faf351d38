"""The comfort feature dimension and the listing-feature bridge.

Comfort features come from the raw comfort lists (before the item cleaner
reduces them to a count): split on ',', pieces stripped of Unicode white
space, empty pieces dropped; names compare exactly.

New names get ids after the largest existing id, in binary order of the
names.  Numbering is distributed: the new names are range-sorted, each sorted
partition counts its rows, and a running total over the partition counts (one
row per partition) gives each partition its first id.  Only that small table
of partition counts is broadcast; no step gathers the names in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlot.functions.text import strip_ws
from carlot.functions.urls import listing_id_from_url


def comfort_names(raw: DataFrame, with_listing: bool = False) -> DataFrame:
    """One row per non-empty comfort piece: name (and listing_id)."""
    cols = [F.explode(F.split(F.col("comfort"), ",", -1)).alias("_piece")]
    if with_listing:
        cols.insert(0, listing_id_from_url(F.col("url")).alias("listing_id"))
    df = (raw.where(F.col("comfort").isNotNull()).select(*cols)
          .select(*(["listing_id"] if with_listing else []), strip_ws(F.col("_piece")).alias("feature_name"))
          .where(F.col("feature_name") != ""))
    if with_listing:
        df = df.where(F.col("listing_id").isNotNull())
    return df


def number_in_order(df: DataFrame, order_col: str, start, id_col: str = "feature_id") -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order_col`` order.

    ``start`` is a Column (a scalar subquery) or a number.  The sorted rows
    are checkpointed so that partition ids seen by the counts and by the rows
    are the same.
    """
    pid = "_pid"
    sorted_df = (df.orderBy(order_col)
                 .withColumn(pid, F.spark_partition_id())
                 .withColumn("_local", F.row_number().over(Window.partitionBy(pid).orderBy(order_col)))
                 .checkpoint())
    counts = sorted_df.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        pid, F.coalesce(F.sum("_n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0)).alias("_offset"))
    start = start if not isinstance(start, (int, float)) else F.lit(start)
    return (sorted_df.join(F.broadcast(offsets), pid)
            .withColumn(id_col, (start + F.col("_offset") + F.col("_local")).cast("long"))
            .drop(pid, "_local", "_offset"))


def build_feature_dim(raw: DataFrame, feature: DataFrame) -> DataFrame:
    """Existing features unchanged plus one row per new comfort name.

    Columns: feature_id, feature_name, is_new.  Rerunning on the output adds
    nothing.
    """
    existing = feature.select(F.col("feature_id").cast("long"), "feature_name")
    new_names = (comfort_names(raw).distinct()
                 .join(existing.select("feature_name"), "feature_name", "left_anti"))
    start = existing.agg(F.coalesce(F.max("feature_id"), F.lit(0)).cast("long")).scalar()
    numbered = number_in_order(new_names, "feature_name", start)
    return (existing.withColumn("is_new", F.lit(False))
            .unionByName(numbered.select("feature_id", "feature_name", F.lit(True).alias("is_new")))
            .orderBy("feature_id"))


def build_listing_feature(raw: DataFrame, feature_dim: DataFrame, core: DataFrame) -> DataFrame:
    """Distinct (listing_id, feature_id) pairs named by raw comfort lists,
    for listings present in core.

    Pairs are made distinct before the name lookup, so a listing scraped many
    times is reduced on the map side and contributes one row per name.
    """
    pairs = comfort_names(raw, with_listing=True).distinct()
    # A few names are on most listings: adaptive execution broadcasts the
    # dimension while it is small in bytes and splits those hot names beyond.
    dim = feature_dim.select("feature_name", F.col("feature_id").cast("long"))
    return (pairs.join(dim, "feature_name", "inner")
            .select("listing_id", "feature_id")
            .join(core.select("listing_id"), "listing_id", "left_semi")
            .distinct())


def refresh_bridge(stored_bridge: DataFrame, built: DataFrame) -> DataFrame:
    """The bridge after an update: stored pairs plus built ones, each once."""
    return (stored_bridge.select(F.col("listing_id").cast("long"), F.col("feature_id").cast("long"))
            .unionByName(built.select("listing_id", "feature_id"))
            .distinct())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over raw_items, feature, listing_feature, core.
# ---------------------------------------------------------------------------

_WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")
_NAMES = f"""
SELECT url, regexp_replace(piece, '^{_WS}+|{_WS}+$', '', 'g') AS feature_name
FROM (SELECT url, unnest(string_split(comfort, ',')) AS piece FROM raw_items WHERE comfort IS NOT NULL)
"""

BUILD_FEATURE_DIM_SQL = f"""
WITH names AS (SELECT DISTINCT feature_name FROM ({_NAMES}) WHERE feature_name <> ''),
new AS (SELECT feature_name FROM names WHERE feature_name NOT IN (SELECT feature_name FROM feature)),
top AS (SELECT coalesce(max(feature_id), 0) AS m FROM feature)
SELECT feature_id, feature_name, false AS is_new FROM feature
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY feature_name), feature_name, true FROM new, top
ORDER BY feature_id
"""

BUILD_LISTING_FEATURE_SQL = f"""
WITH dim AS ({BUILD_FEATURE_DIM_SQL}),
pairs AS (
  SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(regexp_replace(url, '^{_WS}+|{_WS}+$', '', 'g'),
                                                 '/item/([0-9]+)', 1), '') AS BIGINT) AS listing_id,
         feature_name
  FROM ({_NAMES}) WHERE feature_name <> '')
SELECT DISTINCT p.listing_id, d.feature_id FROM pairs p JOIN dim d ON d.feature_name = p.feature_name
WHERE p.listing_id IN (SELECT listing_id FROM core)
"""

REFRESH_FEATURES_SQL = f"""
SELECT listing_id, feature_id FROM listing_feature
UNION
SELECT listing_id, feature_id FROM ({BUILD_LISTING_FEATURE_SQL})
"""

"""Loading batches into the listing database: repeatable, all or nothing.

* :func:`require_columns` fails a job early, naming absent columns.
* :func:`insert_ignore` selects the batch rows that conflict with no stored
  unique key (stored rows win), so loading twice equals loading once.
* :func:`load_all_or_nothing` conforms and checks every offered row, checks
  keys and foreign keys of the rows it would add, and then either publishes
  all six tables with the additions in one manifest switch or changes
  nothing.
* :func:`delete_listings_cascade` and :func:`delete_features_restrict` are
  the two delete rules of the schema.

Every conflict test is an anti or semi join on a key; the only driver-side
work is deciding whether a load passed (one emptiness test of the combined
violations) and switching the manifest.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.model import LISTING_TABLES, REQUIRED_COLUMNS, SATELLITES, SPLIT_TABLES
from carlot.operators.integrity import check_ranges
from carlot.operators.staged import clean_all, conform_to_schema, stage_row_counts
from carlot.operators.wide import keep_first
from carlot.session import work_root
from carlot.sources.database import ListingDatabase

log = logging.getLogger(__name__)

ORDER = "_ord"
SMALL_BATCH = 500_000  # rows per table up to which a batch's hashed keys, 8 bytes each, go to every task


class MissingColumnsError(ValueError):
    """Input tables lack columns a job requires."""


def missing_columns(spark: SparkSession, tables: dict[str, DataFrame],
                    required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column absent from its table (names compared
    after stripping white space): table_name, column_name."""
    rows = []
    for t, cols in required.items():
        if t not in tables:
            continue
        have = {c.strip() for c in tables[t].columns}
        rows.extend((t, c) for c in cols if c not in have)
    return spark.createDataFrame(rows, "table_name string, column_name string")


def require_columns(tables: dict[str, DataFrame], required=REQUIRED_COLUMNS) -> None:
    """Raise :class:`MissingColumnsError` naming every absent required column."""
    absent = []
    for t, cols in required.items():
        if t not in tables:
            continue
        have = {c.strip() for c in tables[t].columns}
        absent.extend(f"{t}.{c}" for c in cols if c not in have)
    if absent:
        raise MissingColumnsError("required columns missing: " + ", ".join(absent))


def comparable_keys(stored: dict[str, DataFrame], batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table, the keys of the stored rows that a small batch can meet.

    The batch's listing ids and urls, hashed, are broadcast and filter the
    stored tables where they lie, so a load shuffles rows in proportion to the
    batch.  Stored rows whose hash collides stay in; comparing the keys
    themselves is up to the caller.  The batch must hold at most
    ``SMALL_BATCH`` rows per table.  Rows found by id and by url come twice.
    """
    offered = [df.select(F.xxhash64("listing_id").alias("_hash")) for df in batch.values()]
    offered.append(batch["core"].select(F.xxhash64("url").alias("_hash")))
    work_root(offered[0].sparkSession)
    hashes = F.broadcast(reduce(DataFrame.unionByName, offered).distinct().checkpoint())
    met = lambda df, key: df.join(hashes, F.xxhash64(key) == F.col("_hash"), "left_semi")
    out = {t: met(df.select("listing_id"), "listing_id") for t, df in stored.items() if t != "core"}
    core = stored["core"].select("listing_id", "url")
    return out | {"core": met(core, "listing_id").unionByName(met(core, "url"))}


def insert_ignore(stored: dict[str, DataFrame], batch: dict[str, DataFrame],
                  order: str = ORDER) -> dict[str, DataFrame]:
    """Rows of each batch table to append.

    core: rows whose listing_id and url are both absent from stored core;
    then the first row per url in batch order.  Satellites: rows whose
    listing_id is absent from the stored satellite.  Stored rows never change.
    """
    added = {}
    for t, b in batch.items():
        s = stored[t]
        rows = b.join(s.select("listing_id"), "listing_id", "left_anti")
        if t == "core":
            rows = rows.join(s.select("url"), "url", "left_anti")
            rows = keep_first(rows, "url", order) if order in rows.columns else rows
        added[t] = rows.select(*SPLIT_TABLES[t], *([order] if order in rows.columns else []))
    return added


def added_summary(added: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(t).alias("table_name"), "listing_id") for t, df in added.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def addition_violations(stored: dict[str, DataFrame], added: dict[str, DataFrame]) -> DataFrame:
    """Key and foreign-key problems of the rows a load would add.

    Conflicts with stored keys are excluded by construction (anti joins) and
    the cleaners keep one row per non-NULL id, so what remains to check is a
    missing url and satellites whose listing has no core row, stored or added.
    """
    parts = []
    parts.append(added["core"].where(F.col("url").isNull())
                 .select(F.lit("core").alias("table_name"), F.lit("not_null_url").alias("problem"),
                         "listing_id"))
    parents = stored["core"].select("listing_id").unionByName(added["core"].select("listing_id"))
    for t in SATELLITES:
        if t in added:
            parts.append(added[t].select("listing_id").join(parents, "listing_id", "left_anti")
                         .select(F.lit(t).alias("table_name"), F.lit("fk_core").alias("problem"),
                                 "listing_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_all_or_nothing(spark: SparkSession, db: ListingDatabase, staged: dict[str, DataFrame],
                        as_of: dt.date | None = None, unique: bool = False,
                        replacing: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load a staged batch (six text tables) into the database, all or nothing.

    Steps: require columns and tables; clean; conform to the declared types;
    range-check every offered row; select insert-ignore additions; key- and
    foreign-key-check them.  Any problem: outcome ``rolled_back``, nothing
    written.  Otherwise the additions are written as new segments and all
    six tables are switched in one manifest version (``loaded``).  ``unique``
    says that every staged table has one row per listing already.  The tables
    ``replacing`` take the place of the stored ones of their names in the same
    version, or not at all.

    Returns one row per table: table_name, offered, added, outcome.
    """
    absent_tables = [t for t in LISTING_TABLES if t not in staged]
    if absent_tables:
        raise MissingColumnsError("staged tables missing: " + ", ".join(absent_tables))
    require_columns(staged)
    version, _ = db.current()
    stored = db.tables(LISTING_TABLES)
    # The cleaned batch feeds the counts, every check and the writes: keep it
    # (memory, spilling to disk) instead of re-deriving it for each of them.
    cleaned = {t: df.persist(StorageLevel.MEMORY_AND_DISK) for t, df in clean_all(staged, as_of, unique).items()}
    try:
        return _load_cleaned(spark, db, staged, cleaned, stored, version, as_of, replacing or {})
    finally:
        for df in cleaned.values():
            df.unpersist()


def _load_cleaned(spark, db, staged, cleaned, stored, version, as_of, replacing):
    typed, overflow = conform_to_schema(cleaned)
    ranges = check_ranges(typed, as_of)
    counts = {r["table_name"] + "/" + r["stage"]: r["rows"]
              for r in stage_row_counts(staged, cleaned).collect()}
    for t in LISTING_TABLES:
        log.info("load %s: read %s, cleaned %s", t, counts.get(f"{t}/read"), counts.get(f"{t}/cleaned"))
    if max(counts.get(f"{t}/cleaned", 0) for t in LISTING_TABLES) <= SMALL_BATCH:
        stored = comparable_keys(stored, typed)
    added = insert_ignore(stored, typed)
    problems = (overflow.select("table_name", F.col("column_name").alias("problem"), "listing_id")
                .unionByName(ranges.select("table_name", F.col("rule_name").alias("problem"),
                                           "listing_id"))
                .unionByName(addition_violations(stored, added)))
    ok = problems.isEmpty()
    added_counts = {t: 0 for t in LISTING_TABLES}
    if ok:
        segments = {t: [db.write_segment(t, df)] for t, df in replacing.items()}
        for t in LISTING_TABLES:
            path = db.write_segment(t, added[t])
            segments[t] = db.paths(t) + [path]
            added_counts[t] = spark.read.parquet(path).count()
        db.publish(segments, expected_version=version)
        outcome = "loaded"
    else:
        outcome = "rolled_back"
    log.info("load outcome: %s", outcome)
    rows = [(t, int(counts.get(f"{t}/cleaned", 0)), int(added_counts[t]), outcome)
            for t in LISTING_TABLES]
    return spark.createDataFrame(rows, "table_name string, offered bigint, added bigint, outcome string")


# ---------------------------------------------------------------------------
# Deletes
# ---------------------------------------------------------------------------

CASCADE_TABLES = LISTING_TABLES + ["listing_feature"]


def listings_without_pricing(core: DataFrame, pricing: DataFrame) -> DataFrame:
    return core.select("listing_id").join(pricing.select("listing_id"), "listing_id", "left_anti")


def delete_listings_cascade(tables: dict[str, DataFrame], ids: DataFrame | None = None):
    """Rows that deleting listings removes, per table and listing, and the ids
    of the deleted listings.

    ``ids`` (a one-column listing_id frame) defaults to every core listing
    without a pricing row; ids not in core delete nothing.  Returns
    ``(report, deleted)``; report columns: table_name, listing_id, rows.
    """
    if ids is None:
        ids = listings_without_pricing(tables["core"], tables["pricing"])
    deleted = tables["core"].select("listing_id").join(ids.select("listing_id"), "listing_id", "left_semi")
    parts = [tables[t].join(deleted, "listing_id", "left_semi")
             .groupBy("listing_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "listing_id", "rows") for t in CASCADE_TABLES]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report, deleted


def publish_deletion(db: ListingDatabase, ids: DataFrame | None = None) -> DataFrame:
    """Delete listings from all seven tables in one version and report what
    went.  Only the ids are written, whatever the size of the tables."""
    version, _ = db.current()
    report, deleted = delete_listings_cascade(db.tables(CASCADE_TABLES), ids)
    work_root(db.spark)
    report = report.checkpoint()
    db.publish(db.write_removal(deleted.distinct(), CASCADE_TABLES), expected_version=version)
    return report


def delete_features_restrict(feature: DataFrame, bridge: DataFrame, ids: DataFrame | None = None):
    """Outcome per requested feature; delete only when none is still used.

    Returns ``(report, remaining_feature)``; report columns: feature_id,
    feature_name, listings (bridge rows), outcome ('blocked', 'deleted' or
    'kept').  ``remaining_feature`` is the feature table after the request
    (unchanged when anything is blocked).
    """
    requested = feature if ids is None else feature.join(ids.select("feature_id"), "feature_id",
                                                         "left_semi")
    uses = bridge.groupBy("feature_id").agg(F.count(F.lit(1)).alias("listings"))
    counted = (requested.select("feature_id", "feature_name")
               .join(uses, "feature_id", "left")
               .select("feature_id", "feature_name",
                       F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings")))
    any_blocked = counted.agg(F.coalesce(F.max(F.col("listings") > 0), F.lit(False))).scalar()
    report = counted.withColumn(
        "outcome",
        F.when(F.col("listings") > 0, F.lit("blocked"))
        .when(any_blocked, F.lit("kept")).otherwise(F.lit("deleted")))
    deleted = report.where(F.col("outcome") == "deleted").select("feature_id")
    remaining = feature.join(deleted, "feature_id", "left_anti")
    return report.orderBy("feature_id"), remaining


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the rows a load of the wide file's batch
# appends to the stored tables (views core, pricing, ... and wide_listings).
# ---------------------------------------------------------------------------

def _insert_ignore_sql() -> str:
    from carlot.operators.wide import SPLIT_TABLES_SQL
    parts = [f"""SELECT 'core' AS table_name, listing_id FROM (
      SELECT b.listing_id, b.url, row_number() OVER (PARTITION BY b.url ORDER BY b.line_no) AS rn
      FROM (SELECT listing_id, url, line_no FROM ({SPLIT_TABLES_SQL.replace('SELECT listing_id, url,', 'SELECT listing_id, line_no, url,', 1)})) b
      WHERE b.listing_id NOT IN (SELECT listing_id FROM core)
        AND b.url NOT IN (SELECT url FROM core)) WHERE rn = 1"""]
    for t in SATELLITES:
        parts.append(f"SELECT '{t}', listing_id FROM ({SPLIT_TABLES_SQL}) "
                     f"WHERE listing_id NOT IN (SELECT listing_id FROM {t})")
    return "\nUNION ALL ".join(parts)


INSERT_IGNORE_SQL = _insert_ignore_sql()

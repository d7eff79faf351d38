"""Keeping the stored listing database true to the site.

Repeatable loads only ever add listings.  These jobs change what is stored:
prices follow each listing's newest scrape, listings whose adverts were taken
down go, and the fact table follows the prices.  Each writes no more than the
rows (or the model years) that changed and publishes them in one version.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.urls import listing_id_from_url
from carlot.model import DATABASE_TABLES, DECLARED_TYPES
from carlot.operators import fact, items
from carlot.operators.loading import CASCADE_TABLES
from carlot.operators.staged import in_range
from carlot.session import fresh_path, work_root
from carlot.sources.database import ListingDatabase
from carlot.sources.tables import read_table, read_tables

PRICED = ["price", "year", "mileage"]


def _database(spark: SparkSession, root: str, db_root: str | None) -> ListingDatabase:
    """The database at ``db_root``; a new one over the tables of ``root`` if there is none."""
    db = ListingDatabase(spark, db_root or fresh_path(spark, "listing-db"))
    if db.current()[0] == 0:
        db.register(root, DATABASE_TABLES)
    return db


# ---------------------------------------------------------------------------
# Stored prices
# ---------------------------------------------------------------------------

def newest_prices(kept: DataFrame, core: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Price, year and mileage of each stored listing's newest scrape.

    Of scrapes at one time the lowest price counts, then the lowest year and
    mileage.  Items that name no stored listing, or whose price does not fit
    the stored type, are ignored; values out of range become NULL.
    """
    price = F.col("price").try_cast(DECLARED_TYPES["pricing"]["price"])
    found = kept.select(listing_id_from_url(F.col("url")).alias("listing_id"), "price", "year", "mileage",
                        (-F.unix_micros("scraped_at")).alias("age")).where(F.col("listing_id").isNotNull() & price.isNotNull())
    newest = found.groupBy("listing_id").agg(F.min(F.struct("age", *PRICED)).alias("n")).select("listing_id", "n.*")
    typed = newest.withColumn("price", price)
    return (typed.select("listing_id", *[in_range("pricing", c, F.col(c), as_of).alias(c) for c in PRICED])
            .join(core.select("listing_id"), "listing_id", "left_semi"))


def changed_prices(pricing: DataFrame, newest: DataFrame) -> DataFrame:
    """The rows of ``newest`` that the stored table lacks ('inserted') or
    holds with another value ('updated'); NULL equals NULL."""
    old = pricing.select(F.col("listing_id"), F.struct(*PRICED).alias("old"))
    action = F.when(F.col("old").isNull(), F.lit("inserted")).when(~F.col("old").eqNullSafe(F.struct(*PRICED)), F.lit("updated"))
    return newest.join(old, "listing_id", "left").withColumn("action", action).where(F.col("action").isNotNull()).drop("old")


def update_stored_prices(db: ListingDatabase, raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Bring the pricing table up to date and return it with an ``action`` per
    row.  A second run finds nothing to change and publishes nothing."""
    version, _ = db.current()
    work_root(db.spark)
    changes = changed_prices(db.table("pricing"), newest_prices(items.clean_items(raw)[0], db.table("core"), as_of)).checkpoint()
    if not changes.isEmpty():
        old = db.write_removal(changes.where("action = 'updated'"), ["pricing"])
        new = db.write_segment("pricing", changes.drop("action"))
        db.publish(old | {"pricing": db.paths("pricing") + [new]}, expected_version=version)
    return (db.table("pricing").join(changes.select("listing_id", "action"), "listing_id", "left")
            .select("listing_id", *PRICED, F.coalesce("action", F.lit("unchanged")).alias("action")))


def run_update_stored_prices(spark: SparkSession, root: str, db_root: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Update the stored prices from the raw items; the whole pricing table afterwards."""
    return update_stored_prices(_database(spark, root, db_root), read_table(spark, root, "raw_items"), as_of)


# ---------------------------------------------------------------------------
# Listings taken down
# ---------------------------------------------------------------------------

def removed_listings(pages: DataFrame, raw: DataFrame, core: DataFrame) -> DataFrame:
    """Stored listings whose advert was found gone (status 404) after it was
    last seen: ``listing_id, first_seen_at, last_seen_at, removed_at``.  Being
    scraped, or a page with status 200, counts as seen."""
    fetched = pages.select(listing_id_from_url(F.col("url")).alias("listing_id"), F.col("fetched_at").alias("at"), "status")
    seen = (raw.select(listing_id_from_url(F.col("url")).alias("listing_id"), F.col("scraped_at").alias("at"))
            .unionByName(fetched.where("status = 200").drop("status"))
            .groupBy("listing_id").agg(F.min("at").alias("first_seen_at"), F.max("at").alias("last_seen_at")))
    gone = (fetched.where("status = 404").join(core.select("listing_id"), "listing_id", "left_semi")
            .join(seen, "listing_id", "left").where(F.col("last_seen_at").isNull() | (F.col("at") > F.col("last_seen_at"))))
    return (gone.groupBy("listing_id").agg(F.first("first_seen_at").alias("first_seen_at"), F.first("last_seen_at").alias("last_seen_at"),
                                           F.min("at").alias("removed_at")))


def run_retire_removed_listings(spark: SparkSession, root: str, db_root: str | None = None) -> DataFrame:
    """Find the listings taken down and delete them from all seven tables at
    once; only their ids are written.  Returns the retired listings."""
    db = _database(spark, root, db_root)
    version, _ = db.current()
    tables = read_tables(spark, root, ["listing_pages", "raw_items"])
    work_root(spark)
    retired = removed_listings(tables["listing_pages"], tables["raw_items"], db.table("core")).checkpoint()
    if not retired.isEmpty():
        db.publish(db.write_removal(retired, CASCADE_TABLES), expected_version=version)
    return retired


# ---------------------------------------------------------------------------
# The fact table
# ---------------------------------------------------------------------------

def _year_table(year: int) -> str:
    return f"listing_fact/{year}"


def read_stored_fact(store: ListingDatabase) -> DataFrame | None:
    """The stored fact table, or None before the first refresh.  Year filters
    still read only the folders of their years."""
    roots: dict[str, list[str]] = {}
    for name, paths in store.current()[1].items():
        if name.startswith("listing_fact/"):
            for path in paths:
                roots.setdefault(os.path.dirname(path), []).append(path)
    parts = [store.spark.read.option("basePath", r).parquet(*paths).select(*fact.FACT_COLUMNS) for r, paths in sorted(roots.items())]
    for part in parts[1:]:
        parts[0] = parts[0].unionByName(part)
    return parts[0] if parts else None


def _year_digests(rows: DataFrame, name: str) -> DataFrame:
    """Rows per year and a digest of them that does not depend on their order."""
    digest = F.bit_xor(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in fact.FACT_COLUMNS]))
    return rows.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias(f"rows_{name}"), digest.alias(f"digest_{name}"))


def refresh_listing_fact(store: ListingDatabase, new: DataFrame) -> DataFrame:
    """Make the stored fact table equal ``new``, writing only the years whose
    rows changed.  Returns per year ``rows_before, rows_after, rewritten``.

    Both sides are reduced to a count and a digest per year where they lie, so
    finding the years moves a few rows only.  The folders of the other years
    stay as they are; a year without rows leaves the table.
    """
    version, _ = store.current()
    old = read_stored_fact(store)
    old = new.where("false") if old is None else old
    years = _year_digests(old, "before").join(_year_digests(new, "after"), "year", "full")
    report = years.select("year", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_after")],
                          (~F.col("digest_before").eqNullSafe(F.col("digest_after")) | ~F.col("rows_before").eqNullSafe(F.col("rows_after"))).alias("rewritten"))
    rows = report.orderBy("year").collect()  # one per model year
    changed = [r.year for r in rows if r.rewritten]
    if changed:
        path = fact.write_partitioned_fact(new.where(F.col("year").isin(changed)), store.new_segment("listing_fact"))
        store.publish({_year_table(r.year): [os.path.join(path, f"year={r.year}")] if r.rows_after else [] for r in rows if r.rewritten},
                      expected_version=version)
    return store.spark.createDataFrame([tuple(r) for r in rows], "year int, rows_before bigint, rows_after bigint, rewritten boolean")


def run_refresh_listing_fact(spark: SparkSession, root: str, db_root: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Update the stored prices, then the fact table that was built before."""
    db = _database(spark, root, db_root)
    if read_stored_fact(db) is None:
        refresh_listing_fact(db, fact.build_listing_fact(db.table("pricing"), db.table("vehicle")))
    update_stored_prices(db, read_table(spark, root, "raw_items"), as_of)
    return refresh_listing_fact(db, fact.build_listing_fact(db.table("pricing"), db.table("vehicle")))

"""A listing database built from nothing but stored detail pages.

Every page with a complete advert becomes a row of a wide listing batch,
ordered by fetch time; the batch passes the same cleaning, checks and load as
a wide file.  The comfort lists of the kept pages fill the feature table and
its bridge.  All eight tables are published in one version, or none is.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.model import DATABASE_TABLES, DECLARED_TYPES, ITEM_FIELDS, LISTING_TABLES
from carlot.operators import features, loading, staged
from carlot.plans import crawling, market
from carlot.plans.backup import with_features
from carlot.session import fresh_path
from carlot.sources.csv_tables import as_text
from carlot.sources.database import ListingDatabase
from carlot.sources.tables import read_table

log = logging.getLogger(__name__)


def create_empty(db: ListingDatabase) -> None:
    """Give a new database its eight tables, without rows."""
    empty = {t: db.spark.createDataFrame([], ", ".join(f"{c} {kind.simpleString()}" for c, kind in DECLARED_TYPES[t].items())) for t in DATABASE_TABLES}
    db.publish({t: [db.write_segment(t, df)] for t, df in empty.items()}, expected_version=0)


def build_database(db: ListingDatabase, pages: DataFrame, quarantine: str, as_of: dt.date | None = None) -> DataFrame:
    """Fill the new database ``db`` from stored pages; the load's report.

    Items that fail cleaning go to ``quarantine`` with their page and the
    failing rule.  A listing fetched several times is stored as its earliest
    complete page has it.  One value that the tables cannot hold stops the
    load, and the database stays empty.
    """
    create_empty(db)
    typed = crawling.typed_once(pages)
    kept, rejected = crawling.split_detail_items(typed)
    rejected.write.mode("errorifexists").parquet(quarantine)
    log.info("pages: %d items kept, %d rejected", kept.count(), rejected.count())

    fetched = pages.select("page_id", F.struct("fetched_at", "page_id").alias("line_no"))
    wide = as_text(kept.join(fetched, "page_id").select("line_no", *ITEM_FIELDS), keep=("line_no",))
    batch = staged.staged_batch(wide, materialize=True)
    chosen = batch["core"].select(F.col("listing_id").cast("long"), F.col(f"{loading.ORDER}.page_id").alias("page_id"))
    comfort = typed.join(chosen.select("page_id"), "page_id", "left_semi").select("url", "comfort").checkpoint()
    dim = features.build_feature_dim(comfort, db.table("feature")).drop("is_new").checkpoint()
    bridge = features.build_listing_feature(comfort, dim, chosen)
    return loading.load_all_or_nothing(db.spark, db, batch, as_of, unique=True, replacing={"feature": dim, "listing_feature": bridge})


def run_build_database_from_pages(spark: SparkSession, root: str, db_root: str | None = None, quarantine: str | None = None,
                                  as_of: dt.date | None = None) -> DataFrame:
    """Build the database from the stored pages and return its listings with their features."""
    db = ListingDatabase(spark, db_root or fresh_path(spark, "listing-db"))
    build_database(db, read_table(spark, root, "listing_pages"), quarantine or fresh_path(spark, "page-quarantine"), as_of)
    tables = db.tables(DATABASE_TABLES)
    return with_features(market.listings_full(*[tables[t] for t in LISTING_TABLES]), tables)

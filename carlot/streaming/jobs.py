"""Restartable streaming jobs: item cleaning, detail-page crawl, listing ingest.

All three read newly landed Parquet files with Structured Streaming and
process each micro-batch with ``foreachBatch``:

* the cleaning and crawl streams write the kept rows and the quarantined
  rows of batch ``n`` to ``<out>/batch=<n>`` and ``<quarantine>/batch=<n>``
  with overwrite, so a batch replayed after a failure replaces its own
  output instead of adding to it (exactly-once output on top of the
  at-least-once batch replay);
* the ingest stream adds the new listings of each micro-batch to a listing
  database in one manifest version, so a replayed batch adds nothing.

Progress is kept in the checkpoint folder; ``availableNow`` processes what
has landed and stops, which is how a scheduled incremental run works.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.text import strip_ws
from carlot.model import ITEM_FIELDS, LISTING_TABLES, SPLIT_TABLES
from carlot.operators import extract, items, loading, staged, wide
from carlot.plans.crawling import detail_items
from carlot.session import work_root
from carlot.sources.csv_tables import as_text
from carlot.sources.database import ListingDatabase

log = logging.getLogger(__name__)


def table_stream_path(root: str, name: str) -> str:
    """Path a file stream reads a table from: the table's file or folder
    (written as a glob so that a single Parquet file works too)."""
    return os.path.join(root, f"{name}.parque[t]")


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def run_query(query_builder, checkpoint: str, available_now: bool = True, timeout: float | None = None):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination(timeout)
    return handle


def stream_clean_items(spark: SparkSession, source: str, schema, out: str, quarantine: str,
                       checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Clean raw items as they land: typed items to ``out``, rejects with
    their reason to ``quarantine``.  Returns the streaming query."""
    stream = read_stream(spark, source, schema, max_files)

    def batch(df: DataFrame, batch_id: int) -> None:
        typed = items.typed_with_reason(df).persist()
        try:
            write_batch(items.kept_items(typed), out, batch_id)
            write_batch(items.rejected_items(typed, df.columns), quarantine, batch_id)
        finally:
            typed.unpersist()

    return run_query(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


def stream_crawl_detail_pages(spark: SparkSession, source: str, schema, out: str, quarantine: str,
                              checkpoint: str, max_files: int | None = None,
                              available_now: bool = True):
    """Extract and clean items from detail pages as fetched pages land."""
    stream = read_stream(spark, source, schema, max_files)

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = extract.parse_pages(df, parts=extract.ITEM_PARTS).persist()
        try:
            kept, rejected = detail_items(parsed)
            write_batch(kept, out, batch_id)
            write_batch(rejected, quarantine, batch_id)
        finally:
            parsed.unpersist()

    return run_query(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All micro-batch outputs of a stream folder, with the number of the batch
    if ``schema`` names a column ``batch``; empty when the stream has not
    written yet."""
    try:
        df = spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch") if "batch" not in spark.createDataFrame([], schema).columns else df


# ---------------------------------------------------------------------------
# Incremental ingest into the listing database
# ---------------------------------------------------------------------------

def items_as_wide(kept: DataFrame) -> DataFrame:
    """Typed items as normalised wide rows, one per listing.

    Values become text (booleans True/False) and go through the wide-file
    normalisation; the row kept per listing is the earliest scrape, ties to
    the smallest stripped URL.
    """
    with_order = kept.withColumn("_ord", F.struct(F.col("scraped_at"), strip_ws(F.col("url"))))
    rows = as_text(with_order.drop("scraped_at")).select("_ord", *ITEM_FIELDS)
    parsed = wide.round_integer_columns(wide.parse_numeric_columns(
        wide.parse_boolean_columns(wide.normalize_text_columns(rows))))
    return wide.dedupe_listings(parsed, order="_ord")


STATE = "_ingest_state"
AREA = "ingest"


def ingest_batch(spark: SparkSession, db: ListingDatabase, raw_batch: DataFrame,
                 quarantine: str, batch_id: int, as_of: dt.date | None = None) -> None:
    """Clean one micro-batch of raw items and add its new listings.

    Next to the tables the stream keeps, for every listing that the tables did
    not hold before it, the earliest scrape seen so far -- also of listings
    refused because their URL is taken.  A batch matters only where it brings
    an earlier scrape: what the stream added of these listings before is
    removed and derived anew, so the order and size of the batches do not show
    in the result.  A batch writes such rows only, all in one version;
    replaying it finds nothing earlier and changes nothing.
    """
    typed = items.typed_with_reason(raw_batch).persist()
    try:
        write_batch(items.rejected_items(typed, raw_batch.columns), quarantine, batch_id)
        work_root(spark)
        version, tables = db.current()
        base = {t: db.table(t, outside=AREA) for t in LISTING_TABLES}
        found = items_as_wide(items.kept_items(typed)).join(base["core"].select("listing_id"), "listing_id", "left_anti")
        if STATE in tables:
            seen = db.table(STATE).select("listing_id", F.col("_ord").alias("_seen")).join(found.select("listing_id"), "listing_id", "left_semi")
            found = found.join(seen, "listing_id", "left").where(F.col("_seen").isNull() | (F.col("_ord") < F.col("_seen")))
        else:
            found = found.withColumn("_seen", F.lit(None).cast(found.schema["_ord"].dataType))
        found = found.checkpoint()
        rows = found.count()
        if not rows:
            return
        batch = {t: as_text(found.select(*cols, "_ord")) for t, cols in SPLIT_TABLES.items()}
        typed_tables, _ = staged.conform_to_schema(staged.clean_all(batch, as_of, unique=True))
        if rows <= loading.SMALL_BATCH:
            base = loading.comparable_keys(base, typed_tables)
        added = loading.insert_ignore(base, typed_tables)
        # Satellite rows come in only with the core row they belong to.
        core = db.write_segment("core", added["core"], AREA)
        new_ids = spark.read.parquet(core).select("listing_id")
        segments = {"core": core} | {t: db.write_segment(t, df.join(new_ids, "listing_id", "left_semi"), AREA)
                                     for t, df in added.items() if t != "core"}
        segments[STATE] = db.new_segment(STATE, AREA)
        found.select("listing_id", "_ord").write.parquet(segments[STATE])
        changes = {t: tables.get(t, []) + [path] for t, path in segments.items()}
        replaced = found.where(F.col("_seen").isNotNull()).select("listing_id")
        if not replaced.isEmpty():
            changes |= db.write_removal(replaced, segments)
        db.publish(changes, expected_version=version)
        log.info("ingest batch %s published", batch_id)
    finally:
        typed.unpersist()


def ingest_incremental(spark: SparkSession, db: ListingDatabase, source: str, schema,
                       quarantine: str, checkpoint: str, as_of: dt.date | None = None,
                       max_files: int | None = None, available_now: bool = True):
    """Stream raw items into the listing database, one load per micro-batch."""
    stream = read_stream(spark, source, schema, max_files)

    def batch(df: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, db, df, quarantine, batch_id, as_of)

    return run_query(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


# ---------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------

def run_stream_clean_items(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the cleaning stream over the raw_items table; return the kept rows."""
    from carlot.session import fresh_path
    from carlot.sources.tables import read_table
    work = work or fresh_path(spark, "stream-clean-items")
    static = read_table(spark, root, "raw_items")
    kept_schema = items.kept_items(items.typed_with_reason(static)).schema
    out = os.path.join(work, "items")
    stream_clean_items(spark, table_stream_path(root, "raw_items"), static.schema, out,
                       os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"))
    return read_batches(spark, out, kept_schema)


def run_stream_crawl_detail_pages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the detail-page stream over the listing_pages table; return the kept items."""
    from carlot.session import fresh_path
    from carlot.sources.tables import read_table
    work = work or fresh_path(spark, "stream-detail-pages")
    static = read_table(spark, root, "listing_pages")
    kept_schema = detail_items(extract.parse_pages(static, parts=extract.ITEM_PARTS))[0].schema
    out = os.path.join(work, "items")
    stream_crawl_detail_pages(spark, table_stream_path(root, "listing_pages"), static.schema, out,
                              os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"))
    return read_batches(spark, out, kept_schema)


def run_ingest_incremental(spark: SparkSession, root: str, work: str | None = None,
                           as_of: dt.date | None = None) -> DataFrame:
    """Stream raw_items into a database over the stored tables; return the
    core rows the stream added."""
    from carlot.model import DATABASE_TABLES
    from carlot.session import fresh_path
    from carlot.sources.tables import read_table
    work = work or fresh_path(spark, "ingest")
    db = ListingDatabase(spark, os.path.join(work, "db"))
    if db.current()[0] == 0:
        db.register(root, DATABASE_TABLES)
    static = read_table(spark, root, "raw_items")
    ingest_incremental(spark, db, table_stream_path(root, "raw_items"), static.schema,
                       os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"), as_of)
    stored_core = read_table(spark, root, "core").select("listing_id")
    return (db.table("core").join(stored_core, "listing_id", "left_anti")
            .select("listing_id", "url").orderBy("listing_id"))

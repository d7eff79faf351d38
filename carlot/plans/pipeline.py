"""End-to-end jobs over a table folder.

Each ``run_*`` job takes a session and a folder of Parquet tables (the stored
listing database and its inputs: ``raw_items``, ``wide_listings``,
``listing_pages``), runs one step of the pipeline and returns a DataFrame.
Jobs that write put their output under a fresh folder in the session's shared
work folder (:func:`carlot.session.fresh_path`) unless a target is given.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.model import DATABASE_TABLES, ITEM_FIELDS, LISTING_TABLES, WIDE_TEXT_COLUMNS
from carlot.operators import fact as fact_ops
from carlot.operators import features as feat_ops
from carlot.operators import integrity, items, loading, staged, wide
from carlot.session import fresh_path
from carlot.sources import csv_tables, feeds
from carlot.sources.database import ListingDatabase
from carlot.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# Item cleaning (raw_items)
# ---------------------------------------------------------------------------

def _raw(spark, root):
    return read_table(spark, root, "raw_items")


def run_clean_usd_price(spark, root):
    return items.clean_usd_price(_raw(spark, root))


def run_count_comfort(spark, root):
    return items.count_comfort(_raw(spark, root))


def run_clean_engine_size(spark, root):
    return items.clean_engine_size(_raw(spark, root))


def run_convert_mileage(spark, root):
    return items.convert_mileage(_raw(spark, root))


def run_flag_condition(spark, root):
    return items.flag_condition(_raw(spark, root))


def run_convert_item_fields(spark, root):
    return items.convert_item_fields(_raw(spark, root))


def run_clean_items(spark, root, target: str | None = None):
    """Typed items, stored under the new folder ``target`` together with the
    rejected raw items and their reasons (see :func:`items.store_outcomes`)."""
    kept, _ = items.store_outcomes(_raw(spark, root), target or fresh_path(spark, "items"))
    return kept


def run_listing_price_history(spark, root):
    """Scrapes, first and last dollar price and price edits per listing."""
    from carlot.operators.history import listing_price_history
    return listing_price_history(_raw(spark, root))


def run_item_reject_counts(spark, root):
    return items.item_reject_counts(_raw(spark, root))


def run_item_feed(spark, root, path: str | None = None):
    """Write the typed items as a JSON-lines feed and read it back."""
    kept, _ = items.clean_items(_raw(spark, root))
    path = path or fresh_path(spark, "item-feed")
    feeds.write_json_lines(kept, path)
    schema = feeds.schema_of(kept)
    return feeds.read_json_lines(spark, path, schema)


# ---------------------------------------------------------------------------
# Wide file (wide_listings)
# ---------------------------------------------------------------------------

def _wide(spark, root):
    return read_table(spark, root, "wide_listings")


def run_scan_wide_csv(spark, root):
    return wide.scan_wide(_wide(spark, root)).select("line_no", *ITEM_FIELDS)


def run_require_columns(spark, root):
    t = read_tables(spark, root, ["wide_listings"] + LISTING_TABLES)
    t["wide"] = t.pop("wide_listings")
    return loading.missing_columns(spark, t)


def run_normalize_text_columns(spark, root):
    df = wide.normalize_text_columns(wide.scan_wide(_wide(spark, root)))
    return df.select("line_no", *WIDE_TEXT_COLUMNS)


def run_parse_boolean_columns(spark, root):
    df = wide.parse_boolean_columns(wide.scan_wide(_wide(spark, root)))
    return df.select("line_no", "sunroof", "cleared_customs")


def run_parse_numeric_columns(spark, root):
    df = wide.parse_numeric_columns(wide.scan_wide(_wide(spark, root)))
    return df.select("line_no", "price", "mileage", "engine_size", "wheel_size", "year")


def run_round_integer_columns(spark, root):
    df = wide.round_integer_columns(wide.parse_numeric_columns(wide.scan_wide(_wide(spark, root))))
    return df.select("line_no", "year", "mileage")


def run_derive_listing_id(spark, root):
    return wide.derive_listing_id(wide.scan_wide(_wide(spark, root))).select("line_no", "url", "listing_id")


def run_dedupe_listings(spark, root):
    rows = _wide(spark, root).select("line_no", "url")
    return wide.dedupe_listings(wide.scan_wide(rows)).select("listing_id", "line_no", "url")


def run_split_tables(spark, root):
    return wide.split_wide(_wide(spark, root)).drop("line_no")


def run_write_table_csvs(spark, root, folder: str | None = None):
    """Write the six split tables as CSV; report header and rows read back."""
    folder = folder or fresh_path(spark, "staged-csv")
    tables = wide.split_tables_from_wide(_wide(spark, root), materialize=True)
    paths = csv_tables.write_table_csvs(tables, folder)
    parts = []
    for name, path in paths.items():
        back = spark.read.options(**csv_tables.CSV_READ_OPTIONS, multiLine="true").csv(path)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.lit(",".join(c.strip() for c in back.columns)).alias("header"), "rows"))
    return _union(parts)


def run_scan_table_csvs(spark, root, folder: str | None = None):
    """Stage the split tables as CSV, then read them back by name."""
    folder = folder or fresh_path(spark, "staged-csv")
    csv_tables.write_table_csvs(wide.split_tables_from_wide(_wide(spark, root), materialize=True), folder)
    return csv_tables.csv_table_summary(spark, csv_tables.read_table_csvs(spark, folder))


def run_split_listing_file(spark, root, folder: str | None = None):
    """Read, normalise, deduplicate and split the wide file; write the six
    tables as CSV.  Returns rows written per table."""
    w = _wide(spark, root)
    loading.require_columns({"wide": w})
    folder = folder or fresh_path(spark, "split-listing-file")
    tables = wide.split_tables_from_wide(w, materialize=True)
    paths = csv_tables.write_table_csvs(tables, folder)
    parts = []
    for name, path in paths.items():
        parts.append(spark.read.options(**csv_tables.CSV_READ_OPTIONS, multiLine="true").csv(path)
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    rows = _union(parts).collect()
    kept = rows[0]["rows"] if rows else 0
    log.info("split listing file: %d listings kept after deduplication, six tables written to %s",
             kept, folder)
    return spark.createDataFrame([tuple(r) for r in rows], "table_name string, rows bigint")


# ---------------------------------------------------------------------------
# Pre-load cleaning and checks of the staged batch
# ---------------------------------------------------------------------------

def _cleaned(spark, root, as_of):
    return staged.clean_all(staged.staged_batch(_wide(spark, root)), as_of, unique=True)


def _clean_one(table):
    def run(spark, root, as_of: dt.date | None = None):
        batch = staged.staged_batch(_wide(spark, root), tables=[table])
        return staged.cleaned_report(table, staged.clean_staged(table, batch[table], as_of, unique=True))
    run.__name__ = f"run_clean_{table}"
    run.__doc__ = f"Cleaned staged {table} rows of the wide file's batch."
    return run


run_clean_core = _clean_one("core")
run_clean_pricing = _clean_one("pricing")
run_clean_vehicle = _clean_one("vehicle")
run_clean_specs = _clean_one("specs")
run_clean_appearance = _clean_one("appearance")
run_clean_status = _clean_one("status")


def run_stage_row_counts(spark, root, as_of: dt.date | None = None):
    batch = staged.staged_batch(_wide(spark, root))
    return staged.stage_row_counts(batch, staged.clean_all(batch, as_of, unique=True))


def run_conform_to_schema(spark, root, as_of: dt.date | None = None):
    _, violations = staged.conform_to_schema(_cleaned(spark, root, as_of))
    return violations


def run_check_ranges(spark, root, as_of: dt.date | None = None):
    typed, _ = staged.conform_to_schema(_cleaned(spark, root, as_of))
    return integrity.check_ranges(typed, as_of)


def run_insert_ignore(spark, root, as_of: dt.date | None = None):
    """Rows that loading the wide file's batch would add to the stored tables."""
    stored = read_tables(spark, root, LISTING_TABLES)
    batch = staged.staged_batch(_wide(spark, root), materialize=True)
    cleaned = staged.clean_all(batch, as_of, unique=True)
    if batch["core"].count() <= loading.SMALL_BATCH:  # the six tables are columns of the same rows
        stored = loading.comparable_keys(stored, cleaned)
    return loading.added_summary(loading.insert_ignore(stored, cleaned))


def run_load_all_or_nothing(spark, root, as_of: dt.date | None = None, db_root: str | None = None):
    """Register the stored tables as a database and load the wide file's batch."""
    db = ListingDatabase(spark, db_root or fresh_path(spark, "listing-db"))
    if db.current()[0] == 0:
        db.register(root, DATABASE_TABLES)
    batch = staged.staged_batch(_wide(spark, root), materialize=True)
    return loading.load_all_or_nothing(spark, db, batch, as_of, unique=True)


# ---------------------------------------------------------------------------
# Stored database checks and deletes
# ---------------------------------------------------------------------------

def run_check_keys(spark, root):
    return integrity.check_keys(read_tables(spark, root, DATABASE_TABLES))


def run_check_foreign_keys(spark, root):
    return integrity.check_foreign_keys(read_tables(spark, root, DATABASE_TABLES))


def run_delete_listings_cascade(spark, root, ids: DataFrame | None = None, db_root: str | None = None):
    """Delete listings (default: those without pricing) from a database over
    the stored tables, publishing the seven tables at once; report removals."""
    db = ListingDatabase(spark, db_root or fresh_path(spark, "listing-db"))
    if db.current()[0] == 0:
        db.register(root, DATABASE_TABLES)
    return loading.publish_deletion(db, ids)


def run_delete_features_restrict(spark, root, ids: DataFrame | None = None, db_root: str | None = None):
    db = ListingDatabase(spark, db_root or fresh_path(spark, "listing-db"))
    if db.current()[0] == 0:
        db.register(root, DATABASE_TABLES)
    version, _ = db.current()
    report, remaining = loading.delete_features_restrict(db.table("feature"), db.table("listing_feature"), ids)
    report = report.checkpoint()
    if report.where(F.col("outcome") == "deleted").limit(1).count() > 0:
        db.publish({"feature": [db.write_segment("feature", remaining)]}, expected_version=version)
    return report


# ---------------------------------------------------------------------------
# Features
# ---------------------------------------------------------------------------

def run_build_feature_dim(spark, root):
    t = read_tables(spark, root, ["raw_items", "feature"])
    return feat_ops.build_feature_dim(t["raw_items"], t["feature"])


def run_build_listing_feature(spark, root):
    t = read_tables(spark, root, ["raw_items", "feature", "core"])
    dim = feat_ops.build_feature_dim(t["raw_items"], t["feature"])
    return feat_ops.build_listing_feature(t["raw_items"], dim, t["core"])


def run_refresh_features(spark, root, db_root: str | None = None):
    """Update feature and listing_feature from raw comfort lists and publish
    both together; return the updated bridge."""
    db = ListingDatabase(spark, db_root or fresh_path(spark, "listing-db"))
    if db.current()[0] == 0:
        db.register(root, DATABASE_TABLES)
    version, _ = db.current()
    raw = read_table(spark, root, "raw_items")
    dim = feat_ops.build_feature_dim(raw, db.table("feature")).drop("is_new").checkpoint()
    built = feat_ops.build_listing_feature(raw, dim, db.table("core"))
    bridge = feat_ops.refresh_bridge(db.table("listing_feature"), built)
    seg_f = db.write_segment("feature", dim)
    seg_b = db.write_segment("listing_feature", bridge)
    db.publish({"feature": [seg_f], "listing_feature": [seg_b]}, expected_version=version)
    return spark.read.parquet(seg_b)


# ---------------------------------------------------------------------------
# Fact table and layouts
# ---------------------------------------------------------------------------

def _write_fact(spark, root, path=None):
    t = read_tables(spark, root, ["pricing", "vehicle"])
    path = path or fresh_path(spark, "listing-fact")
    fact_ops.write_partitioned_fact(fact_ops.build_listing_fact(t["pricing"], t["vehicle"]), path)
    return path


def run_build_listing_fact(spark, root, path: str | None = None):
    """Build the fact table, write it partitioned by year, return it read back."""
    return fact_ops.read_fact(spark, _write_fact(spark, root, path))


def run_write_partitioned_fact(spark, root, path: str | None = None):
    return fact_ops.fact_year_counts(fact_ops.read_fact(spark, _write_fact(spark, root, path)))


def _stored_fact(spark, root, path):
    """The fact table stored at ``path``; without a path, one built for this run."""
    return fact_ops.read_fact(spark, path or _write_fact(spark, root))


def run_fact_make_prices(spark, root, path: str | None = None):
    return fact_ops.fact_make_prices(_stored_fact(spark, root, path))


def run_fact_segment_summary(spark, root, path: str | None = None):
    return fact_ops.fact_segment_summary(_stored_fact(spark, root, path))


def run_write_clustered(spark, root, folder: str | None = None):
    t = read_tables(spark, root, list(fact_ops.CLUSTER_COLUMNS))
    return fact_ops.write_clustered(spark, t, folder or fresh_path(spark, "clustered"))


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


"""Copies of the listing database as CSV files, restored without loss.

An export is a folder with one CSV table for each table of the database
(UTF-8, header first).  Plain CSV keeps neither NULL and empty text apart nor
lines whole, so cells follow the usual convention of database dumps: ``\\N``
is NULL, and a backslash, line feed or carriage return inside a text is
written ``\\\\``, ``\\n`` or ``\\r``.  A row is thus always one line, and large
files are read by many tasks.

Exporting again into the same folder publishes the new files in one step; the
earlier ones stay on disk but are no longer read.  An export folder may be
moved or copied as a whole.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.model import DATABASE_TABLES, DECLARED_TYPES, SATELLITES
from carlot.session import fresh_path
from carlot.sources.csv_tables import MissingTableError
from carlot.sources.database import ListingDatabase
from carlot.sources.tables import growing, read_tables

# Outer white space belongs to the text; an empty text is written as "".
DUMP_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": r"\N", "encoding": "UTF-8", "lineSep": "\n",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def dump_text(c: Column) -> Column:
    """A text as one line without loose backslashes."""
    return F.replace(F.replace(F.replace(c, F.lit("\\"), F.lit(r"\\")), F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r"))


def undump_text(c: Column) -> Column:
    """The text that :func:`dump_text` was given.  Between doubled
    backslashes, each single one starts a line feed or carriage return."""
    breaks = lambda part: F.replace(F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r"))
    return F.array_join(F.transform(F.split(c, r"\\\\"), breaks), "\\")


def export_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write every table with its declared columns, then make them the
    folder's current export."""
    spark = next(iter(tables.values())).sparkSession
    export = ListingDatabase(spark, folder)
    version, _ = export.current()
    written = {}
    for name, df in tables.items():
        written[name] = [export.new_segment(name)]
        cells = [dump_text(F.col(c)) if isinstance(kind, T.StringType) else F.col(c).cast("string") for c, kind in DECLARED_TYPES[name].items()]
        df.select(*[cell.alias(c) for cell, c in zip(cells, DECLARED_TYPES[name])]).write.options(**DUMP_OPTIONS).csv(written[name][0])
    export.publish(written, expected_version=version)


def restore_tables(spark: SparkSession, folder: str, names=tuple(DATABASE_TABLES)) -> dict[str, DataFrame]:
    """The tables of the folder's current export in their declared types.
    Raises :class:`MissingTableError` naming every table that is not there."""
    current, tables, missing = ListingDatabase(spark, folder).current()[1], {}, []
    for name in names:
        kinds = DECLARED_TYPES[name]
        # The folder may have been moved since; the files keep their place in it.
        paths = [os.path.join(folder, name, os.path.basename(p)) for p in current.get(name, [])]
        try:
            cells = spark.read.options(**DUMP_OPTIONS).schema(", ".join(f"{c} string" for c in kinds)).csv(paths) if paths else None
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            cells = None
        if cells is None:
            missing.append(name)
        else:
            tables[name] = cells.select(*[(undump_text(F.col(c)) if isinstance(kind, T.StringType) else F.col(c).cast(kind)).alias(c)
                                          for c, kind in kinds.items()])
    if missing:
        raise MissingTableError(f"table(s) missing in the export at {folder}: {', '.join(missing)}")
    return tables


def with_features(listings: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``listings`` with the sorted names of their features; bridge rows of
    unknown features add no name."""
    names = (tables["listing_feature"].join(tables["feature"], "feature_id")
             .groupBy("listing_id").agg(F.array_sort(F.collect_list("feature_name")).alias("features")))
    return listings.join(growing(names), "listing_id", "left").withColumn("features", F.coalesce("features", F.array().cast("array<string>")))


def whole_listings(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per core row with the columns of all satellites and its features."""
    df = tables["core"]
    for name in SATELLITES:
        df = df.join(growing(tables[name]), "listing_id", "left")
    return with_features(df, tables)


def run_export_listing_database(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export the stored database to ``folder`` and return its listings as restored from there."""
    folder = folder or fresh_path(spark, "listing-export")
    export_tables(read_tables(spark, root, DATABASE_TABLES), folder)
    return whole_listings(restore_tables(spark, folder))

"""A listing database of Parquet tables published together through a manifest.

Parquet has no multi-table commit, so a database is a folder holding table
segments and a small manifest: one row per (table, segment path).  A change
(a load, a delete) first writes every new segment, and only then publishes a
new manifest version naming them.  Readers resolve each table through the
latest manifest version, so they see either all of a change or none of it.

* The manifest version is a partition folder ``_manifest/version=<n>`` with
  a single small file, written by one task; an unfinished write leaves only
  Spark's hidden ``_temporary`` folder, which readers never see.
* Segments are never rewritten in place; an append adds a segment.  Old
  segments stay readable by queries that started before the switch.
* Removing listings writes their ids only, as a *removal*: readers leave out
  the rows that older segments hold of them.  An update is a removal and a
  segment with the new rows in one version, so its cost follows the changed
  rows and not the table.
* One writer at a time is assumed; two writers racing for the same version
  do not both succeed, because a version folder is created only if absent
  and a publish checks the version it started from.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.model import DECLARED_TYPES

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("version", T.LongType()),
])


REMOVED = "_removed_from_"  # manifest name of a table's removals


def _written_in() -> Column:
    """Version in which the segment or removal of a row was written; 0 for tables registered from elsewhere."""
    path = F.col("_metadata.file_path")
    return F.coalesce(F.regexp_extract(path, r".*/(?:segment|removed)-([0-9]+)-", 1).try_cast("long"), F.lit(0))


class ListingDatabase:
    """Tables of a database folder, resolved through its manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.manifest_dir = os.path.join(root, "_manifest")
        self._cached: tuple[int, dict[str, list[str]]] | None = None

    # --- manifest ----------------------------------------------------------
    def _manifest(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema(MANIFEST_SCHEMA)
                    .option("basePath", self.manifest_dir).json(self.manifest_dir))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def current(self, refresh: bool = False) -> tuple[int, dict[str, list[str]]]:
        """Latest version and its table -> segment paths (a few rows of metadata).

        The manifest read by this object is remembered until it publishes or
        ``refresh`` is set (one writer at a time is assumed).
        """
        if self._cached is not None and not refresh:
            return self._cached
        self._cached = self._read_current()
        return self._cached

    def _read_current(self) -> tuple[int, dict[str, list[str]]]:
        m = self._manifest()
        if m is None:
            return 0, {}
        rows = m.where(F.col("version") == m.agg(F.max("version")).scalar()).collect()
        if not rows:
            return 0, {}
        tables: dict[str, list[str]] = {}
        for r in rows:
            tables.setdefault(r["table_name"], []).append(r["path"])
        return int(rows[0]["version"]), {k: sorted(v) for k, v in tables.items()}

    def publish(self, tables: dict[str, list[str]], expected_version: int | None = None) -> int:
        """Switch every table to the given segments in one manifest version.

        Tables not named keep their current segments.
        """
        version, current = self.current(refresh=True)
        if expected_version is not None and version != expected_version:
            raise RuntimeError(f"database changed during the job (version {version}, "
                               f"expected {expected_version})")
        merged = dict(current)
        merged.update(tables)
        new_version = version + 1
        rows = [(t, p) for t, paths in sorted(merged.items()) for p in paths]
        df = self.spark.createDataFrame(rows, "table_name string, path string")
        (df.coalesce(1).write.mode("errorifexists")
         .json(os.path.join(self.manifest_dir, f"version={new_version}")))
        self._cached = (new_version, {k: sorted(v) for k, v in merged.items() if v})
        return new_version

    # --- tables --------------------------------------------------------------
    def register(self, source_root: str, names) -> int:
        """Create the database over existing Parquet tables ``<name>.parquet``."""
        return self.publish({n: [os.path.join(source_root, f"{n}.parquet")] for n in names})

    def paths(self, name: str) -> list[str]:
        _, tables = self.current()
        if name not in tables:
            raise KeyError(f"table {name!r} is not in the database at {self.root}")
        return tables[name]

    def table(self, name: str, outside: str | None = None) -> DataFrame:
        """A table in its declared column types, without removed listings;
        ``outside`` leaves out the segments of that area."""
        paths = [p for p in self.paths(name) if not outside or not p.startswith(os.path.join(self.root, outside, ""))]
        df = self.spark.read.parquet(*paths)
        removals = self.current()[1].get(REMOVED + name)
        if removals:
            gone = (self.spark.read.schema("listing_id bigint").parquet(*removals)
                    .groupBy(F.col("listing_id").alias("_gone_id")).agg(F.max(_written_in()).alias("_gone_in")))
            df = df.withColumn("_written_in", _written_in())
            df = df.join(gone, (df["listing_id"] == gone["_gone_id"]) & (df["_written_in"] < gone["_gone_in"]),
                         "left_anti").drop("_written_in")
        decl = DECLARED_TYPES.get(name)
        if decl:
            df = df.select(*[F.col(c).cast(decl[c]).alias(c) if c in decl else F.col(c)
                             for c in df.columns])
        return df

    def tables(self, names) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}

    def register_catalog(self, database: str = "car_market", names=None) -> None:
        """Create the catalog database if absent and one view per table over
        its current segments, so SQL can use bare table names after
        ``USE <database>``.  Rerun after a publish to follow the new segments."""
        _, tables = self.current()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name in names or sorted(t for t in tables if not t.startswith("_")):
            decl = DECLARED_TYPES.get(name, {})
            cols = self.spark.read.parquet(*tables[name]).columns
            select = ", ".join(f"CAST(`{c}` AS {decl[c].simpleString()}) AS `{c}`" if c in decl else f"`{c}`"
                               for c in cols)
            gone = {p: [r for r in tables.get(REMOVED + name, []) if _version_of(r) > _version_of(p)] for p in tables[name]}
            removed = {p: f" LEFT ANTI JOIN ({' UNION ALL '.join(f'SELECT listing_id FROM parquet.`{r}`' for r in later)}) r USING (listing_id)"
                       for p, later in gone.items() if later}
            body = " UNION ALL ".join(f"SELECT {select} FROM parquet.`{p}`{removed.get(p, '')}" for p in tables[name])
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {body}")

    def new_segment(self, name: str, area: str = "") -> str:
        return os.path.join(self.root, area, name, f"segment-{self.current()[0] + 1}-{uuid.uuid4().hex}")

    def write_removal(self, ids: DataFrame, names) -> dict[str, list[str]]:
        """Write listing ids whose rows the tables ``names`` are to lose;
        returns the removals to publish.  Segments written for the same
        version keep their rows."""
        path = os.path.join(self.root, "_removed", f"removed-{self.current()[0] + 1}-{uuid.uuid4().hex}")
        ids.select(F.col("listing_id").cast("long")).write.mode("errorifexists").parquet(path)
        return {REMOVED + t: self.current()[1].get(REMOVED + t, []) + [path] for t in names}

    def write_segment(self, name: str, df: DataFrame, area: str = "") -> str:
        """Write rows of a table as a new (unpublished) segment; return its path.

        ``area`` groups segments of one writer (for example a stream) under
        their own folder of the database.
        """
        path = self.new_segment(name, area)
        decl = DECLARED_TYPES.get(name, {})
        cols = [F.col(c).cast(decl[c]).alias(c) if c in decl else F.col(c)
                for c in df.columns if not c.startswith("_")]
        df.select(*cols).write.mode("errorifexists").parquet(path)
        return path


def _version_of(path: str) -> int:
    name = os.path.basename(path).split("-")
    return int(name[1]) if len(name) == 3 and name[0] in ("segment", "removed") else 0


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make tables addressable by bare name in SQL (session temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

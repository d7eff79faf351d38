"""The wide listing file and the six staged table files, as CSV.

* :func:`read_wide_csv` reads a wide listing file (header row, every field as
  text) and adds an order column that follows file order.
* :func:`write_table_csvs` writes the six split tables as CSV folders, header
  first, quoting with doubled quotes, NULL as an empty field, booleans as
  True/False, numbers as plain decimal text.
* :func:`read_table_csvs` reads them back by name, all text, columns chosen
  by name; a missing table folder stops the job naming it.

CSV files are read splittably unless ``multi_line`` is set (needed only when
quoted fields hold line breaks; it makes each file one task).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.model import SPLIT_TABLES

CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "",
                     "encoding": "UTF-8", "lineSep": "\n"}
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "inferSchema": "false",
                    "encoding": "UTF-8", "mode": "PERMISSIVE"}


def file_order() -> Column:
    """Order of a row within the scanned files: file, block, then position.

    Rows of one file block are read by one task in file order, so the
    increasing id follows the lines inside a block.
    """
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"))


def _read_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_wide_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Wide listing file(s) as text, header names stripped, with ``_ord``.

    Missing-value tokens are left to :func:`carlot.operators.wide.scan_wide`.
    """
    df = _read_csv(spark, path, multi_line)
    df = df.toDF(*[c.strip() for c in df.columns])
    return df.withColumn("_ord", file_order())


# --- writing ---------------------------------------------------------------

def double_text(c: Column) -> Column:
    """A double as plain decimal text with at least one fraction digit
    ('13700.0', '0.004'), never in exponent form."""
    # Twelve fraction digits cover what has an exponent from 1e7 to 1e20;
    # above, doubles are whole numbers, below 1e-3 they need more digits.
    shortest = c.cast("string")
    middle = c.try_cast(T.DecimalType(38, 12)).cast("string")
    dec = (F.when(~shortest.contains("E"), shortest).when(F.abs(c) >= 1e20, F.format_string("%.1f", c))
           .when(F.abs(c) >= 1, middle).otherwise(F.format_string("%.340f", c)))
    trimmed = F.regexp_replace(F.regexp_replace(dec, r"0+$", ""), r"\.$", ".0")
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string")).when(
        dec.isNull(), c.cast("string")).otherwise(trimmed)


def as_text(df: DataFrame, keep=("_ord",)) -> DataFrame:
    """Every column rendered as the text a CSV file holds for it."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            cols.append(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(double_text(c).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c)
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_table_csvs(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as a CSV folder ``<folder>/<name>`` (overwriting).

    Returns the folder of each table.
    """
    paths = {}
    for name, df in tables.items():
        path = os.path.join(folder, name)
        text = as_text(df.drop("_ord") if "_ord" in df.columns else df)
        text.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
        paths[name] = path
    return paths


# --- reading ---------------------------------------------------------------

class MissingTableError(FileNotFoundError):
    """A staged table file the job needs does not exist."""


def read_table_csvs(spark: SparkSession, folder: str, names=tuple(SPLIT_TABLES),
                    multi_line: bool = True) -> dict[str, DataFrame]:
    """The staged tables by name, all text, header names stripped, with ``_ord``.

    Raises :class:`MissingTableError` naming every missing table.
    """
    out, missing = {}, []
    for name in names:
        path = os.path.join(folder, name)
        try:
            df = _read_csv(spark, path, multi_line)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                missing.append(name)
                continue
            raise
        df = df.toDF(*[c.strip() for c in df.columns])
        out[name] = df.withColumn("_ord", file_order())
    if missing:
        raise MissingTableError(f"staged table file(s) missing in {folder}: {', '.join(missing)}")
    return out


def csv_table_summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, rows, columns (header columns)."""
    parts = []
    for name, df in tables.items():
        ncols = len([c for c in df.columns if c != "_ord"])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(ncols).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

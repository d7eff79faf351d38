"""Reading the listing tables from a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` file or directory per table.  The
readers only declare the scan; Catalyst prunes the columns and pushes the
filters each job needs down into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def growing(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that has about a row per listing.

    Such a table may look small enough to broadcast, since a few of its columns
    compress well; its rows would then all pass through the Spark driver.  Both
    sides are shuffled and merged instead, whatever their size.
    """
    return df.hint("merge")


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Several tables of a table folder, by name."""
    return {n: read_table(spark, root, n) for n in names}

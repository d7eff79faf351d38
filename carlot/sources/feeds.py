"""JSON-lines feeds of items and cards.

Feeds are folders of UTF-8 JSON-lines files, one object per row, field names
as the column names.  NULL fields are omitted; non-ASCII text is written as
characters.  Reading a feed back takes an explicit schema, so the types are
the written ones rather than inferred ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JSON_OPTIONS = {"encoding": "UTF-8", "lineSep": "\n", "ignoreNullFields": "true",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def schema_of(df: DataFrame) -> T.StructType:
    return df.schema


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a feed folder (overwriting by default)."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a feed folder with the given schema."""
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)

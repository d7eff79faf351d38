"""Appending load results to an external SQL database over JDBC.

Rows go out in batches of ``batch_size`` statements per round trip.  Each
Spark task commits its own partition, so a JDBC append is not atomic across
tasks; the rows to append should come from :func:`carlot.operators.loading.insert_ignore`
so that a retried or repeated append adds nothing twice once the target's
keys reject duplicates.  An empty input writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 5000, partitions: int | None = None) -> bool:
    """Append ``df`` to ``table`` at ``url``; return False when it had no rows.

    ``partitions`` caps the number of concurrent connections.
    """
    if df.isEmpty():
        return False
    out = df.coalesce(partitions) if partitions else df
    (out.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=dict(properties or {})))
    return True

"""Price history of listings across repeated scrapes.

A listing is scraped many times and its price is edited between scrapes.
Counting edits needs each scrape's previous price in time order -- a lag per
listing.  A plain ``lag`` window puts every scrape of one listing in one task,
and a pinned advert can hold a large share of all rows, so the lag here is
computed without a per-listing partition:

1. rows are range-partitioned and sorted on (listing, time, price), which
   splits a heavy listing over several partitions;
2. each partition takes the lag inside itself (a window per partition, whose
   size the range partitioner bounds);
3. the first row of each partition takes its predecessor from the last row of
   the nearest earlier non-empty partition, from a table with one row per
   partition that is broadcast.

Everything after that is a per-listing partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlot.functions.urls import listing_id_from_url
from carlot.operators.items import usd_price
from carlot.session import work_root


def lag_by_key(df: DataFrame, key: str, order: list[str], value: str, out: str = "prev") -> DataFrame:
    """Add ``out``: ``value`` of the previous row with the same ``key`` in
    ``order`` (NULL for a key's first row), without grouping a key into one
    task.  ``order`` should make rows of a key totally ordered."""
    cols = [key] + list(order)
    pid, prev_key, rn = "_lag_pid", "_lag_prev_key", "_lag_rn"
    w = Window.partitionBy(pid).orderBy(*cols)
    local = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
             .withColumn(pid, F.spark_partition_id())
             .withColumn(prev_key, F.lag(key).over(w))
             .withColumn(out, F.lag(value).over(w))
             .withColumn(rn, F.row_number().over(w)))
    work_root(df.sparkSession)
    local = local.checkpoint()
    last = local.groupBy(pid).agg(
        F.max(F.struct(*[F.col(c) for c in cols], F.col(value).alias("_lag_value"))).alias("_last"))
    # Partition ids are few (one row each), so this window and broadcast stay small.
    before = last.select(pid, F.lag("_last").over(Window.orderBy(pid)).alias("_before"))
    joined = local.join(F.broadcast(before), pid, "left")
    first_prev = F.when(F.col(f"_before.{key}") == F.col(key), F.col("_before._lag_value"))
    inner_prev = F.when(F.col(prev_key) == F.col(key), F.col(out))
    return (joined.withColumn(out, F.when(F.col(rn) == 1, first_prev).otherwise(inner_prev))
            .drop(pid, prev_key, rn, "_before"))


def listing_price_history(raw_items: DataFrame) -> DataFrame:
    """Per listing (id from the advert URL): scrapes, first and last scrape
    time, dollar-priced scrapes, first and last dollar price, and the number
    of price edits between consecutive priced scrapes.

    Scrapes at the same time are ordered by price.  Listings without a
    dollar price have NULL prices and 0 edits.
    """
    rows = raw_items.select(listing_id_from_url(F.col("url")).alias("listing_id"),
                            F.col("scraped_at"), usd_price(F.col("price")).alias("price"))
    rows = rows.where(F.col("listing_id").isNotNull())
    seen = rows.groupBy("listing_id").agg(F.count(F.lit(1)).alias("scrapes"),
                                          F.min("scraped_at").alias("first_seen"),
                                          F.max("scraped_at").alias("last_seen"))
    priced = lag_by_key(rows.where(F.col("price").isNotNull()), "listing_id",
                        ["scraped_at", "price"], "price", "prev_price")
    edits = (priced.groupBy("listing_id")
             .agg(F.count(F.lit(1)).alias("priced_scrapes"),
                  F.min(F.struct("scraped_at", "price")).alias("_first"),
                  F.max(F.struct("scraped_at", "price")).alias("_last"),
                  F.sum(F.when(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")), 1)
                        .otherwise(0)).alias("price_changes")))
    return (seen.join(edits, "listing_id", "left")
            .select("listing_id", "scrapes", "first_seen", "last_seen",
                    F.coalesce("priced_scrapes", F.lit(0)).alias("priced_scrapes"),
                    F.col("_first.price").alias("first_price"), F.col("_last.price").alias("last_price"),
                    F.coalesce("price_changes", F.lit(0)).alias("price_changes"))
            .orderBy("listing_id"))

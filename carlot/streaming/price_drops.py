"""Alerts for listings scraped at a lower price than before, as items arrive.

Whether a scrape is a drop depends on the scrape before it, and that one may
arrive later.  The stream therefore keeps the scrapes of each listing and day
in Spark's state store (a streaming aggregation without a watermark, so no row
is too late).  A micro-batch writes anew only the days that it touched: their
drops, and their first and last scrape.  Reading takes the newest version of
each day, which is how a late row adds, changes or withdraws alerts, and
compares neighbouring days by those first and last scrapes.

Keeping days apart splits a listing that is scraped all the time: no state
value and no task ever holds more of it than one day's scrapes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.functions.urls import listing_id_from_url
from carlot.operators.items import clean_usd_price
from carlot.session import fresh_path
from carlot.sources.tables import read_table
from carlot.streaming.jobs import read_batches, read_stream, run_query, table_stream_path, write_batch

SCRAPE = "struct<scraped_at: timestamp, price: double>"
DAYS_SCHEMA = (f"listing_id bigint, day bigint, first {SCRAPE}, last {SCRAPE}, "
               "drops array<struct<scraped_at: timestamp, previous_price: double, price: double>>, batch bigint")


def daily_scrapes(raw: DataFrame) -> DataFrame:
    """The dollar-priced scrapes of each listing and UTC day; repeated rows count once."""
    rows = clean_usd_price(raw).select(listing_id_from_url(F.col("url")).alias("listing_id"), "scraped_at", "price")
    day = F.floor(F.unix_seconds("scraped_at") / 86400)
    return (rows.where(F.col("listing_id").isNotNull()).groupBy("listing_id", day.alias("day"))
            .agg(F.collect_set(F.struct("scraped_at", "price")).alias("scrapes")))


def daily_drops(days: DataFrame) -> DataFrame:
    """Per listing and day the first and last scrape and the drops between
    its scrapes.  Of scrapes at one time the one with the lowest price counts."""
    ordered = days.withColumn("scrapes", F.array_sort("scrapes"))
    before = lambda i: F.get("scrapes", i - 1)
    lowest = ordered.withColumn("scrapes", F.filter(
        "scrapes", lambda s, i: (i == 0) | (s["scraped_at"] != before(i)["scraped_at"])))
    steps = F.transform("scrapes", lambda s, i: F.struct(
        s["scraped_at"].alias("scraped_at"), before(i)["price"].alias("previous_price"), s["price"].alias("price")))
    return lowest.select("listing_id", "day", F.get("scrapes", F.lit(0)).alias("first"),
                         F.element_at("scrapes", -1).alias("last"),
                         F.filter(steps, lambda d: d["price"] < d["previous_price"]).alias("drops"))


def stream_price_drops(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True):
    """Follow raw items as they land; see :func:`current_price_drops` for the
    alerts.  A replayed batch writes its folder again with the same rows.  On
    large streams set ``spark.sql.streaming.stateStore.providerClass`` to the
    RocksDB provider, which keeps the state on disk."""
    days = daily_scrapes(read_stream(spark, source, schema, max_files))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(daily_drops(df), out, batch_id)

    return run_query(days.writeStream.outputMode("update").foreachBatch(batch), checkpoint, available_now)


def current_price_drops(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold after all batches so far: ``listing_id, scraped_at,
    previous_price, price``."""
    written = read_batches(spark, out, DAYS_SCHEMA)
    days = (written.groupBy("listing_id", "day").agg(F.max_by(F.struct("first", "last", "drops"), "batch").alias("d"))
            .select("listing_id", "day", "d.*"))
    # One row per day and listing, so a window holds as many rows as there are days.
    previous = F.lag("last").over(Window.partitionBy("listing_id").orderBy("day"))["price"]
    overnight = F.struct(F.col("first.scraped_at").alias("scraped_at"), previous.alias("previous_price"),
                         F.col("first.price").alias("price"))
    steps = days.select("listing_id", "drops", overnight.alias("overnight"))
    drops = F.concat("drops", F.filter(F.array("overnight"), lambda d: d["price"] < d["previous_price"]))
    return steps.select("listing_id", F.explode(drops).alias("d")).select("listing_id", "d.*")


def run_stream_price_drops(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the alert stream over the raw_items table; return the alerts."""
    work = work or fresh_path(spark, "stream-price-drops")
    out = os.path.join(work, "days")
    stream_price_drops(spark, table_stream_path(root, "raw_items"), read_table(spark, root, "raw_items").schema,
                       out, os.path.join(work, "checkpoint"))
    return current_price_drops(spark, out)

"""Cars on offer and their asking prices, week by week.

A listing is on offer from the week of its first scrape to that of its last,
also through weeks in which nobody scraped it; the latest known price and make
carry forward.  The scrapes of a listing are first reduced to one per week
where they lie, so a listing that is scraped all the time weighs no more than
another from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.functions.text import strip_ws
from carlot.functions.urls import listing_id_from_url
from carlot.operators.items import usd_price
from carlot.sources.tables import read_table


def weekly_market_prices(raw: DataFrame) -> DataFrame:
    """``week`` (its Monday, UTC), ``make, listings, avg_price`` over the
    dollar-priced scrapes.  Of scrapes at one time the lowest price counts,
    then the first make; NULL is a make of its own."""
    make = F.nullif(strip_ws(F.col("make")), F.lit(""))
    scrapes = raw.select(listing_id_from_url(F.col("url")).alias("listing_id"), F.date_trunc("week", "scraped_at").cast("date").alias("week"),
                         F.struct((-F.unix_micros("scraped_at")).alias("age"), usd_price(F.col("price")).alias("price"),
                                  make.isNull().alias("unnamed"), make.alias("make")).alias("scrape"))
    latest = (scrapes.where(F.col("listing_id").isNotNull() & F.col("scrape.price").isNotNull())
              .groupBy("listing_id", "week").agg(F.min("scrape").alias("scrape")))
    following = F.lead("week").over(Window.partitionBy("listing_id").orderBy("week"))  # a row per week and listing
    until = F.coalesce(F.date_sub(following, 7), F.col("week"))
    offers = latest.withColumn("until", until).select(F.explode(F.sequence("week", "until", F.expr("INTERVAL 7 DAYS"))).alias("week"), "scrape.make", "scrape.price")
    return offers.groupBy("week", "make").agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"))


def run_weekly_market_prices(spark: SparkSession, root: str) -> DataFrame:
    """Weekly offers per make over all raw items."""
    return weekly_market_prices(read_table(spark, root, "raw_items"))

"""Listings priced far outside their make's range.

Quartiles are exact.  Prices are sorted over all tasks by make and price, and
each price's position within its make follows from its place in its sorted
part and the sizes of the parts before, so the largest make is spread over
many tasks and no make is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.session import work_root
from carlot.sources.tables import growing, read_table


def positions_within(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``df`` with ``position``, counted from 0 within each ``key`` in
    ``order``, and ``n``, the key's rows.  NULL is a key of its own."""
    work_root(df.sparkSession)
    place = F.monotonically_increasing_id()  # the part in the upper bits, the row in the lower 33
    placed = (df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
              .withColumns({"_place": place, "_part": F.shiftright(place, 33)}).checkpoint())
    # A row per key and part that holds some of it: about as many as keys and parts together.
    parts = placed.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_in")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    of_key = Window.partitionBy("_key")
    before = F.sum("_rows").over(of_key.orderBy("_in")) - F.col("_rows")
    parts = parts.select("_key", "_in", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(of_key).alias("n"))
    return (placed.join(parts, placed[key].eqNullSafe(parts["_key"]) & (placed["_part"] == parts["_in"]))
            .withColumn("position", F.col("_place") + F.col("_shift")).drop("_place", "_part", "_key", "_in", "_shift"))


def _quantile(share: float, value: Column) -> Column:
    """Aggregate for the value at position ``share * (n - 1)``, linear between its neighbours."""
    at = F.lit(share) * (F.col("n") - 1)
    weight = 1 - F.abs(F.col("position") - at)
    return F.sum(F.when(weight > 0, weight * value))


def flag_price_outliers(vehicle: DataFrame, pricing: DataFrame, reach: float = 3.0) -> DataFrame:
    """Listings whose log price lies more than ``reach`` interquartile ranges
    beyond their make's quartiles: ``listing_id, make, price, median_price,
    side`` ('high' or 'low').  Makes compare exactly; NULL is one of them."""
    priced = (vehicle.select("listing_id", "make").join(growing(pricing.where("price > 0").select("listing_id", "price")), "listing_id")
              .withColumn("log_price", F.ln(F.col("price").cast("double"))))
    placed = positions_within(priced, "make", ["price", "listing_id"])
    ranges = (placed.groupBy(F.col("make").alias("of_make"))
              .agg(_quantile(0.25, F.col("log_price")).alias("q1"), _quantile(0.75, F.col("log_price")).alias("q3"),
                   _quantile(0.5, F.col("price").cast("double")).alias("median_price")))
    out = F.lit(reach) * (F.col("q3") - F.col("q1")) + 1e-9
    side = F.when(F.col("log_price") > F.col("q3") + out, "high").when(F.col("log_price") < F.col("q1") - out, "low")
    return (priced.join(ranges, F.col("make").eqNullSafe(F.col("of_make"))).withColumn("side", side).where(F.col("side").isNotNull())
            .select("listing_id", "make", "price", "median_price", "side"))


def run_flag_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Price outliers among the stored listings."""
    return flag_price_outliers(read_table(spark, root, "vehicle"), read_table(spark, root, "pricing"))


FLAG_PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT v.listing_id, v.make, p.price, ln(p.price::DOUBLE) AS l FROM vehicle v JOIN pricing p USING (listing_id) WHERE p.price > 0),
q AS (SELECT make, quantile_cont(l, 0.25) AS q1, quantile_cont(l, 0.75) AS q3, median(price::DOUBLE) AS median_price FROM p GROUP BY make)
SELECT listing_id, p.make, price, median_price, CASE WHEN l > q3 THEN 'high' ELSE 'low' END AS side
FROM p JOIN q ON p.make IS NOT DISTINCT FROM q.make
WHERE l > q3 + 3 * (q3 - q1) + 1e-9 OR l < q1 - 3 * (q3 - q1) - 1e-9
"""

"""Cars advertised again under a new listing id.

Two listings are taken for one car when they share what does not change about
a car, their mileages are at most ``km`` apart and their prices within a
quarter.  Sellers leave fields out, so there are two sets of such attributes,
and sharing one in full is enough.

Listings meet in groups: one attribute set and one band of mileage (two
bands, half a band apart, so that near mileages always share one).  Inside a
group they are sorted by price and each is linked to the one before: who is
linked through others is found later, so a popular model or a dealer who
posts one car a thousand times gives as many links as listings, not pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.text import strip_ws
from carlot.operators.history import lag_by_key
from carlot.session import work_root
from carlot.sources.tables import read_tables

DESCRIBED_BY = ["core", "pricing", "vehicle", "specs", "appearance", "listing_feature"]
SAME_CAR = [["make", "model", "year", "engine_size", "engine_type", "color", "body_type", "transmission"],
            ["make", "model", "year", "features", "drive_type", "interior_material", "wheel_size", "steering_wheel"]]


def connected_listings(links: DataFrame) -> DataFrame:
    """``listing_id, car_id`` for every listing of ``links(a, b)``, ``car_id``
    being the smallest listing linked to it, directly or through others.

    Every round hands all neighbours of a listing to the smallest of them, the
    larger and the smaller ones in turn; the number of rounds grows with the
    logarithm of the longest chain."""
    pairs = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges, before = links.select(*pairs("a", "b")).where("a <> b").distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("listing_id"), F.col("b").alias("car_id")).unionByName(
                edges.select(F.col("b").alias("listing_id"), F.col("b").alias("car_id")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct().checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(*pairs("b", "least"))
        edges = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()


def find_reposted_cars(tables: dict[str, DataFrame], km: int = 500, price_step: float = 1.25) -> DataFrame:
    """``listing_id, url, car_id, listings`` for every listing whose car is
    advertised more than once: ``car_id`` is the car's first listing id and
    ``listings`` how many adverts it has.  Listings without price, mileage or
    any value of an attribute set do not match by that set."""
    features = tables["listing_feature"].groupBy("listing_id").agg(F.array_sort(F.collect_set("feature_id")).cast("string").alias("features"))
    cars = tables["pricing"].where("price > 0 AND mileage IS NOT NULL").join(tables["vehicle"], "listing_id")
    for t in (tables["specs"], tables["appearance"], features):
        cars = cars.join(t, "listing_id", "left")
    value = lambda c: F.lower(strip_ws(F.col(c).cast("string")))
    signature = lambda i, names: F.when(F.coalesce(*[F.when(F.col(c).isNull(), True) for c in names], F.lit(False)) == F.lit(False),
                                        F.sha2(F.concat_ws("|", F.lit(i), *[value(c) for c in names]), 256))
    bands = [F.floor(F.col("mileage") / (2 * km)), F.floor((F.col("mileage") + km) / (2 * km)) + F.lit(0.5)]
    keys = [F.concat_ws("/", F.lit(j), signature(i, names), band.cast("string")) for i, names in enumerate(SAME_CAR) for j, band in enumerate(bands)]
    known = [signature(i, names).isNotNull() for i, names in enumerate(SAME_CAR) for _ in bands]
    groups = cars.select("listing_id", F.col("price").cast("double").alias("price"), F.explode(F.array_compact(F.array(
        *[F.when(k, key) for k, key in zip(known, keys)]))).alias("key")).withColumn("listing", F.struct("listing_id", "price"))
    work_root(cars.sparkSession)
    linked = lag_by_key(groups, "key", ["price", "listing_id"], "listing", "before").where(F.col("price") <= F.col("before.price") * price_step)
    found = connected_listings(linked.select(F.col("listing_id").alias("a"), F.col("before.listing_id").alias("b")))
    adverts = found.groupBy("car_id").agg(F.count(F.lit(1)).alias("listings"))
    return found.join(adverts, "car_id").join(tables["core"].select("listing_id", "url"), "listing_id").select("listing_id", "url", "car_id", "listings")


def run_find_reposted_cars(spark: SparkSession, root: str) -> DataFrame:
    """Reposted cars among the stored listings."""
    return find_reposted_cars(read_tables(spark, root, DESCRIBED_BY))

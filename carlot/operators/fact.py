"""The year-partitioned listing fact table and clustered table layouts.

The fact table (price, year, mileage and make per listing) is written with
one folder per model year, so a year-range filter prunes folders at planning
time and reads only the matching years.  Routing years into a few wide bands
would give no partition filter for a year predicate, so the band is only a
reported label.

``write_clustered`` rewrites tables globally range-ordered on their lookup
columns: each output file holds a disjoint, sorted range, and Parquet min/max
statistics let range and equality filters skip whole files and row groups.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.numbers import exact_mean_double
from carlot.sources.tables import growing

FACT_COLUMNS = ["listing_id", "year", "price", "mileage", "make"]

# Sort columns of the clustered layouts, per table.
CLUSTER_COLUMNS = {
    "pricing": ["year", "price"],
    "vehicle": ["make", "model"],
    "specs": ["engine_type"],
    "listing_feature": ["feature_id"],
}
# Last sort key of every layout: it lets the range partitioner split one
# heavy value of the lookup columns (a common engine type, a popular model
# year) over several files instead of one task writing all of it.
TIE_BREAK = "listing_id"


def build_listing_fact(pricing: DataFrame, vehicle: DataFrame) -> DataFrame:
    """One row per pricing row with a year (NULL prices kept), with make."""
    return (pricing.where(F.col("year").isNotNull())
            .select("listing_id", "year", "price", "mileage")
            .join(growing(vehicle.select("listing_id", "make")), "listing_id", "left")
            .select(*FACT_COLUMNS))


def year_band(year) -> F.Column:
    """The band label a year falls into: '2010', '2020' or 'other'."""
    y = F.col(year) if isinstance(year, str) else year
    return (F.when(y.between(2010, 2019), F.lit("2010"))
            .when(y.between(2020, 2029), F.lit("2020")).otherwise(F.lit("other")))


def write_partitioned_fact(fact: DataFrame, path: str) -> str:
    """Write the fact table with one folder per year, overwriting ``path``.

    Rows are range-partitioned on (year, listing_id) first: a large year is
    split over several tasks, and each task writes files for a few adjacent
    years only, instead of every task writing a small file for every year.
    """
    (fact.repartitionByRange("year", "listing_id")
     .write.mode("overwrite").partitionBy("year").parquet(path))
    return path


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def fact_year_counts(fact_read: DataFrame) -> DataFrame:
    """Rows per year folder read back, with the year's band."""
    return (fact_read.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("year").cast("int"), year_band("year").alias("band"), "rows")
            .orderBy("year"))


def fact_make_prices(fact_read: DataFrame, years=(2015, 2019), limit: int = 10) -> DataFrame:
    """Exact mean price and count per make over priced fact rows of the year
    range; the ``limit`` dearest makes.  The year filter prunes folders."""
    return (fact_read.where(F.col("year").between(*years) & F.col("price").isNotNull())
            .groupBy("make")
            .agg(exact_mean_double("price").alias("avg_price"), F.count(F.lit(1)).alias("listings"))
            .orderBy(F.col("avg_price").desc(), F.col("make").asc_nulls_last())
            .limit(limit))


def fact_segment_summary(fact_read: DataFrame, years=(2020, 2022), prices=(8000, 20000)) -> DataFrame:
    """Count and exact mean price of fact rows in the year and price ranges;
    always one row ((0, NULL) when none)."""
    return (fact_read.where(F.col("year").between(*years) & F.col("price").between(*prices))
            .agg(F.count(F.lit(1)).alias("listings"), exact_mean_double("price").alias("avg_price")))


def write_clustered(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                    layout=CLUSTER_COLUMNS) -> DataFrame:
    """Rewrite tables range-ordered on their lookup columns (NULLs last).

    Files hold consecutive ranges of the lookup columns (ranges touch only
    where one value spans two files).  Returns one row per table:
    table_name, rows (read back), sort_columns.
    """
    parts = []
    for name, cols in layout.items():
        if name not in tables:
            continue
        keys = [F.col(c).asc_nulls_last() for c in cols + [TIE_BREAK]
                if c in tables[name].columns]
        path = os.path.join(folder, name)
        (tables[name].repartitionByRange(*keys).sortWithinPartitions(*keys)
         .write.mode("errorifexists").parquet(path))
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(",".join(cols)).alias("sort_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored pricing and vehicle tables.
# ---------------------------------------------------------------------------

BUILD_LISTING_FACT_SQL = """
SELECT p.listing_id, p.year, p.price, p.mileage, v.make
FROM pricing p LEFT JOIN vehicle v ON v.listing_id = p.listing_id WHERE p.year IS NOT NULL
"""

WRITE_PARTITIONED_FACT_SQL = f"""
SELECT year, CASE WHEN year BETWEEN 2010 AND 2019 THEN '2010' WHEN year BETWEEN 2020 AND 2029 THEN '2020'
                  ELSE 'other' END AS band, count(*) AS rows
FROM ({BUILD_LISTING_FACT_SQL}) GROUP BY year ORDER BY year
"""

FACT_MAKE_PRICES_SQL = f"""
SELECT make, CAST(sum(CAST(price * 100 AS HUGEINT)) AS DOUBLE) / 100 / count(*) AS avg_price,
       count(*) AS listings
FROM ({BUILD_LISTING_FACT_SQL}) WHERE year BETWEEN 2015 AND 2019 AND price IS NOT NULL
GROUP BY make ORDER BY avg_price DESC, make ASC NULLS LAST LIMIT 10
"""

FACT_SEGMENT_SUMMARY_SQL = f"""
SELECT count(*) AS listings,
       CAST(sum(CAST(price * 100 AS HUGEINT)) AS DOUBLE) / 100 / NULLIF(count(*), 0) AS avg_price
FROM ({BUILD_LISTING_FACT_SQL}) WHERE year BETWEEN 2020 AND 2022 AND price BETWEEN 8000 AND 20000
"""

WRITE_CLUSTERED_SQL = """
SELECT 'pricing' AS table_name, count(*) AS rows, 'year,price' AS sort_columns FROM pricing
UNION ALL SELECT 'vehicle', count(*), 'make,model' FROM vehicle
UNION ALL SELECT 'specs', count(*), 'engine_type' FROM specs
UNION ALL SELECT 'listing_feature', count(*), 'feature_id' FROM listing_feature
"""

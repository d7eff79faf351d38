"""Jobs that change stored listings: prices, removed adverts, the fact table."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from carlot.functions.urls import listing_id_from_url
from carlot.model import DATABASE_TABLES
from carlot.operators import fact, items
from carlot.operators.loading import CASCADE_TABLES
from carlot.plans import upkeep as U
from carlot.sources.database import ListingDatabase
from tests.conftest import data_dir

AS_OF = dt.date(2027, 1, 10)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plain_newest(spark, folder):
    """Newest scrape per stored listing, one item at a time."""
    core = {r.listing_id for r in spark.read.parquet(f"{folder}/core.parquet").collect()}
    kept = items.clean_items(spark.read.parquet(f"{folder}/raw_items.parquet"))[0].withColumn("id", listing_id_from_url("url"))
    best = {}
    for r in kept.collect():
        if r.id in core and r.price < 1e12:
            key = (-r.scraped_at.timestamp(), r.price, r.year, r.mileage)
            best[r.id] = min(key, best.get(r.id, key))
    year = lambda y: y if 1950 <= y <= AS_OF.year else None
    return {i: (Decimal(repr(p)).quantize(Decimal("0.01"), ROUND_HALF_UP), year(y), m if m >= 0 else None) for i, (_, p, y, m) in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prices_follow_the_newest_scrape(spark, scale, scratch):
    folder = data_dir(scale)
    got = {r.listing_id: tuple(r)[1:] for r in U.run_update_stored_prices(spark, folder, scratch, AS_OF).collect()}
    old = {r.listing_id: (r.price, r.year, r.mileage) for r in spark.read.parquet(f"{folder}/pricing.parquet").collect()}
    new = plain_newest(spark, folder)
    action = lambda i: "unchanged" if i in old and new.get(i, old[i]) == old[i] else "updated" if i in old else "inserted"
    assert got == {i: (*new.get(i, old.get(i)), action(i)) for i in old | new}
    assert {a for *_, a in got.values()} == {"unchanged", "updated", "inserted"}
    again = U.run_update_stored_prices(spark, folder, scratch, AS_OF)
    assert {r.listing_id: tuple(r)[1:4] for r in again.collect()} == {i: v[:3] for i, v in got.items()}
    assert again.where("action <> 'unchanged'").count() == 0
    assert ListingDatabase(spark, scratch).current()[0] == 2  # the second run published nothing


def test_removed_listings_are_those_not_seen_again(spark):
    day = lambda d: dt.datetime(2026, 9, d)
    url = "https://www.cars.example/en/item/"
    pages = [(1, 200, 2), (1, 404, 5), (1, 404, 4), (2, 404, 3), (2, 404, 8), (3, 404, 6), (4, 404, 6), (5, 503, 9), (6, 404, 9)]  # listing, status, day
    scraped = [(1, 1), (2, 4), (2, 4), (3, 6), (5, 1)]
    got = U.removed_listings(spark.createDataFrame([(f"{url}{i}", day(d), s) for i, s, d in pages], "url string, fetched_at timestamp, status int"),
                             spark.createDataFrame([(day(d), f"{url}0{i}?x=1") for i, d in scraped], "scraped_at timestamp, url string"),
                             spark.createDataFrame([(i,) for i in range(1, 6)], "listing_id bigint"))
    assert rows(got) == [(1, day(1), day(2), day(4)), (2, day(4), day(4), day(8)), (4, None, None, day(6))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retired_listings_leave_all_tables(spark, scale, scratch):
    folder = data_dir(scale)
    retired = {r.listing_id for r in U.run_retire_removed_listings(spark, folder, scratch).collect()}
    assert retired
    db = ListingDatabase(spark, scratch)
    for t in CASCADE_TABLES:
        old = spark.read.parquet(f"{folder}/{t}.parquet")
        assert rows(db.table(t)) == rows(old.where(~F.col("listing_id").isin(retired)))
    written = [n for _, _, names in os.walk(scratch) for n in names if n.endswith(".parquet")]
    assert spark.read.parquet(*db.current()[1]["_removed_from_core"]).count() == len(retired) and len(written) <= 8
    assert U.run_retire_removed_listings(spark, folder, scratch).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_refresh_writes_only_changed_years(spark, scale, scratch):
    folder = data_dir(scale)
    old = rows(fact.build_listing_fact(spark.read.parquet(f"{folder}/pricing.parquet"), spark.read.parquet(f"{folder}/vehicle.parquet")))
    report = {r.year: tuple(r)[1:] for r in U.run_refresh_listing_fact(spark, folder, scratch, AS_OF).collect()}
    db = ListingDatabase(spark, scratch)
    new = rows(fact.build_listing_fact(db.table("pricing"), db.table("vehicle")))
    assert rows(U.read_stored_fact(db)) == new
    year = fact.FACT_COLUMNS.index("year")
    of = lambda table, y: [r for r in table if r[year] == y]
    assert report == {y: (len(of(old, y)), len(of(new, y)), of(old, y) != of(new, y)) for y in {r[year] for r in old + new}}
    again = U.run_refresh_listing_fact(spark, folder, scratch, AS_OF)
    assert again.where("rewritten").count() == 0 and ListingDatabase(spark, scratch).current()[0] == db.current()[0]


def test_fact_refresh_keeps_other_files_and_drops_empty_years(spark, scratch):
    store = ListingDatabase(spark, scratch)
    table = lambda *r: spark.createDataFrame([(i, y, p, None, "A") for i, y, p in r], "listing_id bigint, year int, price int, mileage int, make string").select(*fact.FACT_COLUMNS)
    U.refresh_listing_fact(store, table((1, 2001, 5), (2, 2002, 5), (3, 2003, None)))
    before = store.current()[1]
    got = U.refresh_listing_fact(store, table((1, 2001, 5), (2, 2003, 5), (3, 2003, None), (4, 2004, 1)))
    assert rows(got) == [(2001, 1, 1, False), (2002, 1, 0, True), (2003, 1, 2, True), (2004, 0, 1, True)]
    after = store.current()[1]
    assert after["listing_fact/2001"] == before["listing_fact/2001"] and "listing_fact/2002" not in after
    plan = U.read_stored_fact(store).where("year = 2001")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert fact.fact_make_prices(U.read_stored_fact(store), years=(2003, 2004)).collect()[0].listings == 2


def test_catalog_views_leave_out_removed_listings(spark, sf01, scratch):
    db = ListingDatabase(spark, scratch)
    db.register(sf01, DATABASE_TABLES)
    ids = db.table("core").select("listing_id").limit(3).checkpoint()
    db.publish(db.write_removal(ids, ["core"]))
    db.register_catalog("removal_test", ["core"])
    assert spark.sql("SELECT count(*) AS n FROM removal_test.core").first().n == db.table("core").count() == spark.read.parquet(f"{sf01}/core.parquet").count() - 3

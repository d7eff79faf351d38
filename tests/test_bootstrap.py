"""Stored detail pages become a whole listing database, or an empty one."""

import datetime as dt
import os

from carlot.model import DATABASE_TABLES
from carlot.plans import bootstrap
from carlot.sources.database import ListingDatabase

# Adverts made up for the test.
ADVERT = {"Make": "Ford", "Model": "Fusion", "Year": "2015", "Mileage": "43,440 km", "Engine Size": "2.5 L", "Wheel Size": "R17", "Condition": "Car is not damaged",
          "Steering Wheel": "Left", "Cleared Customs": "Yes", "Color": "Black", "Comfort": "ABS, Alarm"}


def page(page_id, listing, day, price="$19,600", status=200, **changes):
    cells = "".join(f"<div><div>{label}</div><div>{value}</div></div>" for label, value in (ADVERT | changes).items())
    html = f'<span class="xprice" id="xprice"><span>{price}</span></span><div class="attr">{cells}</div>'
    return page_id, f"https://www.cars.example/en/item/{listing}", dt.datetime(2026, 9, day), status, html


def build(spark, rows, scratch):
    db, quarantine = ListingDatabase(spark, os.path.join(scratch, "db")), os.path.join(scratch, "rejected")
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")
    report = bootstrap.build_database(db, pages, quarantine, dt.date(2027, 1, 10)).collect()
    return db, {r.outcome for r in report}, spark.read.parquet(quarantine)


def test_earliest_complete_page_of_a_listing_counts(spark, scratch):
    rows = [page(1, 7, 3, "$900", Comfort="Sunshade"), page(2, 7, 2, Comfort="Alarm, ABS,ABS, "), page(3, 7, 1, "by agreement", Comfort="Radio"),
            page(4, 8, 4, Comfort="Alarm"), page(5, 9, 4, status=404)]
    db, outcome, rejected = build(spark, rows, scratch)
    assert outcome == {"loaded"}
    assert [r.page_id for r in rejected.collect()] == [3]
    assert sorted((r.listing_id, float(r.price), r.year) for r in db.table("pricing").collect()) == [(7, 19600.0, 2015), (8, 19600.0, 2015)]
    assert sorted(r.feature_name for r in db.table("feature").collect()) == ["ABS", "Alarm"]
    pairs = db.table("listing_feature").join(db.table("feature"), "feature_id").collect()
    assert sorted((r.listing_id, r.feature_name) for r in pairs) == [(7, "ABS"), (7, "Alarm"), (8, "Alarm")]


def test_one_value_too_large_leaves_all_tables_empty(spark, scratch):
    db, outcome, _ = build(spark, [page(1, 7, 1), page(2, 8, 1, "$9999999999999")], scratch)
    assert outcome == {"rolled_back"}
    assert all(db.table(t).isEmpty() for t in DATABASE_TABLES)

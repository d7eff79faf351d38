"""Price-drop alerts from a stream, whatever the order and size of its batches."""

import datetime as dt
import os
import random

import pytest

from carlot.streaming import price_drops as D
from tests.conftest import data_dir

SCHEMA = "scraped_at timestamp, url string, price string"


def plain_drops(rows):
    """Drops between successive scrapes of each listing, from (listing, time, price) rows."""
    lowest = {}
    for listing, time, price in rows:
        lowest[listing, time] = min(price, lowest.get((listing, time), price))
    out, before = [], {}
    for (listing, time), price in sorted(lowest.items()):
        if listing in before and price < before[listing]:
            out.append((listing, time, before[listing], price))
        before[listing] = price
    return sorted(out)


def made_up_scrapes(n=400):
    r = random.Random(3)
    start = dt.datetime(2026, 7, 1)
    return [(r.choice([1, 1, 1, 2, 3, 4]), start + dt.timedelta(hours=r.randrange(0, 300, 5)), float(r.randrange(900, 1100, 20))) for _ in range(n)]


@pytest.mark.parametrize("seed,files,per_batch", [(1, 1, 1), (2, 7, 3), (3, 5, 1)])
def test_final_alerts_do_not_depend_on_arrival(spark, scratch, seed, files, per_batch):
    scrapes = made_up_scrapes()
    rows = [(t, f"https://www.cars.example/{'en' if i % 2 else 'ru'}/item/{listing}", f"${price:,.0f}") for i, (listing, t, price) in enumerate(scrapes)]
    rows += rows[:30] + [(rows[0][0], "https://www.cars.example/about", "$5"), (rows[0][0], rows[0][1], "5,000 ֏")]
    random.Random(seed).shuffle(rows)
    folder, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "checkpoint"))
    run = lambda: D.stream_price_drops(spark, os.path.join(folder, "*"), SCHEMA, out, checkpoint, per_batch)
    for i in range(files):
        spark.createDataFrame(rows[i::files], SCHEMA).coalesce(1).write.parquet(os.path.join(folder, str(i)))
        if i == files // 2:
            run()  # the stream stops here and goes on later
    run()
    run()
    assert sorted(map(tuple, D.current_price_drops(spark, out).collect())) == plain_drops(scrapes)


def test_a_late_row_withdraws_an_alert(spark, scratch):
    folder, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "checkpoint"))
    url, noon = "https://www.cars.example/en/item/9", dt.datetime(2026, 8, 1, 12)
    alerts = []
    for name, hours, price in [("a", 0, "$900"), ("b", 48, "$800"), ("c", 24, "$700")]:
        spark.createDataFrame([(noon + dt.timedelta(hours=hours), url, price)], SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))
        D.stream_price_drops(spark, os.path.join(folder, "*"), SCHEMA, out, checkpoint)
        alerts.append([(r.previous_price, r.price) for r in D.current_price_drops(spark, out).collect()])
    assert alerts == [[], [(900.0, 800.0)], [(900.0, 700.0)]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_of_the_stored_items(spark, scale):
    from carlot.functions.urls import listing_id_from_url
    from carlot.operators.items import clean_usd_price
    raw = spark.read.parquet(os.path.join(data_dir(scale), "raw_items.parquet"))
    scrapes = clean_usd_price(raw).select(listing_id_from_url("url").alias("id"), "scraped_at", "price").where("id is not null").collect()
    got = sorted(map(tuple, D.run_stream_price_drops(spark, data_dir(scale)).collect()))
    assert got == plain_drops(scrapes) and got

"""Price outliers, weekly prices, valuations and reposts against plain computations and planted cases."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carlot.functions.text import strip_ws
from carlot.functions.urls import listing_id_from_url
from carlot.operators.items import usd_price
from carlot.plans import outliers, reposts, valuation, weekly
from carlot.sources.tables import read_table, read_tables
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql, assert_same_rows, duck, rows_of_spark

ODD = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", ODD)
def test_price_outliers(spark, scale):
    assert_matches_sql(outliers.run_flag_price_outliers(spark, data_dir(scale)), duck(data_dir(scale)), outliers.FLAG_PRICE_OUTLIERS_SQL)


def test_positions_of_a_key_spread_over_many_parts(spark):
    frame = spark.createDataFrame([("a" if i % 10 else None, (i * 7) % 1000) for i in range(1000)], "k string, v int").repartition(8)
    placed = outliers.positions_within(frame, "k", ["v"])
    rows = placed.select("k", "v", "position", "n").collect()
    for key in ("a", None):
        own = sorted((r.position, r.v, r.n) for r in rows if r.k == key)
        values = sorted(r.v for r in rows if r.k == key)
        assert own == [(i, v, len(values)) for i, v in enumerate(values)]


@pytest.mark.parametrize("scale", ODD)
def test_weekly_prices(spark, scale):
    raw = read_table(spark, data_dir(scale), "raw_items")
    scrapes = defaultdict(list)
    for r in raw.select(listing_id_from_url("url").alias("id"), "scraped_at", usd_price(F.col("price")).alias("p"), strip_ws("make").alias("make")).collect():
        if r.id is not None and r.p is not None:
            scrapes[r.id].append((r.scraped_at, -r.p, r.make or None))
    monday = lambda t: t.date() - dt.timedelta(days=t.weekday())
    offers = defaultdict(list)
    for rows in scrapes.values():
        week, last = monday(min(rows)[0] if len(rows) == 1 else min(r[0] for r in rows)), monday(max(r[0] for r in rows))
        while week <= last:
            known = [r for r in rows if monday(r[0]) <= week]
            newest = max(r[0] for r in known)
            _, price, make = min((r for r in known if r[0] == newest), key=lambda r: (-r[1], r[2] is None, (r[2] or "").encode()))
            offers[week, make].append(-price)
            week += dt.timedelta(days=7)
    assert_same_rows(rows_of_spark(weekly.run_weekly_market_prices(spark, data_dir(scale))), [(*k, len(p), sum(p) / len(p)) for k, p in offers.items()])


def test_valuations_beat_the_overall_median(spark):
    rows = valuation.run_predict_prices(spark, data_dir("sf0.01")).collect()
    assert len(rows) == read_table(spark, data_dir("sf0.01"), "pricing").count()
    assert all(r.predicted_price > 0 and math.isfinite(r.predicted_price) for r in rows)
    priced = [(float(r.price), r.predicted_price) for r in rows if r.price]
    middle = statistics.median(p for p, _ in priced)
    error = lambda pairs: statistics.median(abs(math.log(b / a)) for a, b in pairs)
    assert error(priced) <= 0.6 * error([(p, middle) for p, _ in priced])


def test_own_price_has_no_part_in_a_valuation(spark):
    tables = read_tables(spark, data_dir("sf0.001"), valuation.VALUED_BY)
    before = {r.listing_id: r.predicted_price for r in valuation.predict_prices(tables).collect()}
    one = min(before)
    raised = F.when(F.col("listing_id") == one, F.lit(9_000_000)).otherwise(F.col("price")).cast("decimal(14,2)")
    after = {r.listing_id: r.predicted_price for r in valuation.predict_prices(tables | {"pricing": tables["pricing"].withColumn("price", raised)}).collect()}
    assert after[one] == before[one] and after != before


@pytest.mark.parametrize("prices,known", [([None, 0], [False, False]), ([100, None], [False, True]), ([100, 400], [True, True]), ([], [])])
def test_valuations_of_a_few_cars(spark, prices, known):
    tables = {t: df.where("false") for t, df in read_tables(spark, data_dir("sf0.001"), valuation.VALUED_BY).items()}
    tables["pricing"] = spark.createDataFrame([(i, p, 2010, 5) for i, p in enumerate(prices)], "listing_id bigint, price int, year int, mileage int") \
        .withColumn("price", F.col("price").cast("decimal(14,2)"))
    got = valuation.predict_prices(tables).orderBy("listing_id").collect()
    assert [r.predicted_price is not None for r in got] == known


def test_planted_reposts_are_found(spark):
    """Every tenth listing is posted again, once to four times, with another id, price and mileage; some lose a field."""
    r = random.Random(7)
    tables = {t: [row.asDict() for row in df.collect()] for t, df in read_tables(spark, data_dir("sf0.01"), reposts.DESCRIBED_BY).items()}
    schemas = {t: df.schema for t, df in read_tables(spark, data_dir("sf0.01"), reposts.DESCRIBED_BY).items()}
    by_id = {t: defaultdict(list) for t in tables}
    for t, rows in tables.items():
        for row in rows:
            by_id[t][row["listing_id"]].append(row)
    whole = [i for i in by_id["core"] if all(by_id[t][i] for t in ("pricing", "vehicle", "specs", "appearance"))
             and by_id["pricing"][i][0]["price"] and by_id["pricing"][i][0]["mileage"] is not None and by_id["pricing"][i][0]["year"] and by_id["vehicle"][i][0]["make"]
             and by_id["specs"][i][0]["engine_size"] and by_id["specs"][i][0]["engine_type"] and by_id["specs"][i][0]["transmission"] and by_id["appearance"][i][0]["color"] and by_id["appearance"][i][0]["body_type"]]
    want, new = {}, 10 ** 9
    for i in whole[::10]:
        want[i] = {i}
        for _ in range(r.randint(1, 4)):
            new += 1
            want[i].add(new)
            for t in tables:
                for row in by_id[t][i]:
                    copy = row | {"listing_id": new}
                    if t == "core":
                        copy["url"] = f"https://www.cars.example/en/item/{new}"
                    if t == "pricing":
                        copy |= {"price": round(row["price"] * r.randint(95, 100) / 100, 2), "mileage": row["mileage"] + r.randint(0, 90)}
                    if t == "specs" and r.random() < 0.3:
                        copy["drive_type"] = None
                    tables[t].append(copy)
    found = reposts.find_reposted_cars({t: spark.createDataFrame(rows, schemas[t]) for t, rows in tables.items()}).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row.car_id].add(row.listing_id)
    assert all(row.listings == len(groups[row.car_id]) and row.car_id == min(groups[row.car_id]) for row in found)
    right = sum(groups.get(i) == members for i, members in want.items())
    assert right / len(want) > 0.97 and len(groups) < 1.05 * len(want)


def test_a_long_chain_of_links_is_one_car(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501)]
    random.Random(1).shuffle(links)
    got = {r.listing_id: r.car_id for r in reposts.connected_listings(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_cars_with_a_common_value_stay_where_they_are(spark):
    """Their effects are broadcast; only the cars with rare values are shuffled, and none is lost."""
    cars = spark.range(5000).select("id", F.when(F.col("id") < 4000, "common").otherwise(F.concat(F.lit("rare"), "id")).alias("make")).checkpoint()
    found = cars.groupBy("make").agg(F.count(F.lit(1)).alias("cars"), F.min("id").alias("effect"))
    got = valuation.with_effects(cars, found.checkpoint(), "make", 5000)
    assert {(r.id, r.effect) for r in got.collect()} == {(i, 0 if i < 4000 else i) for i in range(5000)} and got.count() == 5000
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan

"""Streaming jobs equal their batch jobs, across restarts and reruns."""

import datetime as dt
import os

from pyspark.sql import functions as F

from carlot.model import DATABASE_TABLES
from carlot.operators import items
from carlot.sources.database import ListingDatabase
from carlot.streaming import jobs as S
from tests.helpers import assert_same_rows, rows_of_spark

AS_OF = dt.date(2027, 1, 10)


def _land(df, folder, parts, start=0):
    """Write ``parts`` files of ``df`` into a landing folder, one folder write each."""
    chunks = df.withColumn("_part", F.abs(F.hash("url", "scraped_at" if "scraped_at" in df.columns else "page_id"))
                           % parts)
    for p in range(parts):
        (chunks.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("append").parquet(os.path.join(folder, f"arrival-{start + p}")))


def test_clean_stream_survives_restart(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/raw_items.parquet")
    landing = os.path.join(scratch, "landing")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    _land(first, landing, 2)
    out, quarantine, ckpt = (os.path.join(scratch, n) for n in ("out", "quarantine", "ckpt"))
    src = os.path.join(landing, "*")
    S.stream_clean_items(spark, src, raw.schema, out, quarantine, ckpt, max_files=1)
    _land(second, landing, 2, start=2)
    S.stream_clean_items(spark, src, raw.schema, out, quarantine, ckpt, max_files=1)
    S.stream_clean_items(spark, src, raw.schema, out, quarantine, ckpt, max_files=1)
    kept, rejected = items.clean_items(raw)
    got = S.read_batches(spark, out, kept.schema)
    assert_same_rows(rows_of_spark(got), rows_of_spark(kept))
    q = spark.read.parquet(quarantine)
    assert q.count() == rejected.count()


def test_ingest_adds_new_listings_once(spark, sf001, scratch):
    work = os.path.join(scratch, "ingest")
    added = S.run_ingest_incremental(spark, sf001, work=work, as_of=AS_OF)
    rows = rows_of_spark(added)
    core = {r.listing_id for r in spark.read.parquet(f"{sf001}/core.parquet").collect()}
    assert rows and not {r[0] for r in rows} & core
    again = S.run_ingest_incremental(spark, sf001, work=work, as_of=AS_OF)
    assert rows_of_spark(again) == rows
    db = ListingDatabase(spark, os.path.join(work, "db"))
    from carlot.operators.integrity import check_foreign_keys, check_keys
    tables = db.tables(DATABASE_TABLES)
    assert check_keys(tables).count() == 0
    assert check_foreign_keys(tables).count() == 0


def test_ingest_keeps_earliest_scrape(spark, sf01, scratch):
    from carlot.functions.text import strip_ws
    from carlot.functions.urls import listing_id_from_url
    from pyspark.sql import Window
    added = S.run_ingest_incremental(spark, sf01, work=os.path.join(scratch, "i"), as_of=AS_OF)
    kept, _ = items.clean_items(spark.read.parquet(f"{sf01}/raw_items.parquet"))
    core = spark.read.parquet(f"{sf01}/core.parquet")
    w = Window.partitionBy("listing_id").orderBy("scraped_at", "u")
    first = (kept.select("scraped_at", strip_ws(F.col("url")).alias("u"))
             .withColumn("listing_id", listing_id_from_url(F.col("u")))
             .where(F.col("listing_id").isNotNull())
             .withColumn("rn", F.row_number().over(w)).where("rn = 1")
             .join(core.select("listing_id"), "listing_id", "left_anti")
             .join(core.select(F.col("url").alias("u")), "u", "left_anti")
             .select("listing_id", F.col("u").alias("url")))
    assert_same_rows(rows_of_spark(added), rows_of_spark(first))


def test_ingest_late_rows_in_later_batches(spark, sf01, scratch):
    """Rows of one listing spread over several arrivals, the earliest last."""
    from carlot.functions.text import strip_ws
    from carlot.functions.urls import listing_id_from_url
    from pyspark.sql import Window
    raw = spark.read.parquet(f"{sf01}/raw_items.parquet")
    landing = os.path.join(scratch, "landing")
    # Latest scrapes arrive first: arrival 0 holds the newest third.
    ranked = raw.withColumn("_r", F.ntile(3).over(Window.orderBy(F.col("scraped_at").desc(), "url")))
    for i in (1, 2, 3):
        (ranked.where(F.col("_r") == i).drop("_r").coalesce(1)
         .write.parquet(os.path.join(landing, f"arrival-{i}")))
    work = os.path.join(scratch, "w")
    db = ListingDatabase(spark, os.path.join(work, "db"))
    db.register(sf01, DATABASE_TABLES)
    src = os.path.join(landing, "*")
    S.ingest_incremental(spark, db, src, raw.schema, os.path.join(work, "q"), os.path.join(work, "c"),
                         AS_OF, max_files=1)
    S.ingest_incremental(spark, db, src, raw.schema, os.path.join(work, "q"), os.path.join(work, "c"),
                         AS_OF, max_files=1)
    core = spark.read.parquet(f"{sf01}/core.parquet")
    got = ListingDatabase(spark, db.root).table("core").join(core.select("listing_id"), "listing_id", "left_anti")
    kept, _ = items.clean_items(raw)
    w = Window.partitionBy("listing_id").orderBy("scraped_at", "u")
    want = (kept.select("scraped_at", strip_ws(F.col("url")).alias("u"))
            .withColumn("listing_id", listing_id_from_url(F.col("u")))
            .where(F.col("listing_id").isNotNull())
            .withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .join(core.select("listing_id"), "listing_id", "left_anti")
            .join(core.select(F.col("url").alias("u")), "u", "left_anti")
            .select("listing_id", F.col("u").alias("url")))
    assert_same_rows(rows_of_spark(got.select("listing_id", "url")), rows_of_spark(want))


def _scrape(listing, variant, hours, price="$5,000"):
    """A complete made-up item of one listing under one of its URLs."""
    item = dict(url=f"https://www.cars.example/{variant}/item/{listing}", make="Kia", model="Rio", price=price, year="2015", mileage="50,000 km",
                engine_size="1.6 L", engine_type="Gasoline", transmission="Manual", drive_type="Front", condition="Car is not damaged",
                steering_wheel="Left", cleared_customs="Yes", color="Red", wheel_size="R15", interior_material="Textile", sunroof="No",
                comfort="ABS", body_type="Sedan")
    return (dt.datetime(2026, 9, 1) + dt.timedelta(hours=hours), *item.values())


def test_ingest_does_not_depend_on_the_batches(spark, sf001, scratch):
    """A listing first scraped under a URL that the tables hold is refused, in
    whatever batches its scrapes come; a batch writes its own rows only."""
    from carlot.model import RAW_ITEM_SCHEMA
    from carlot.operators.loading import LISTING_TABLES
    taken = "https://www.cars.example/en/item/7000001"
    scrapes = [_scrape(7000001, "en", 0), _scrape(7000001, "ru", 5), _scrape(7000002, "am", 3), _scrape(7000002, "en", 1), _scrape(7000003, "en", 2)]
    results = []
    for name, batches in {"one": [scrapes], "forward": [[s] for s in scrapes], "backward": [[s] for s in scrapes[::-1]]}.items():
        db = ListingDatabase(spark, os.path.join(scratch, name))
        db.register(sf001, DATABASE_TABLES)
        core = db.table("core")
        held = core.select("listing_id", F.when(F.col("listing_id") == core.agg(F.min("listing_id")).scalar(), taken).otherwise(F.col("url")).alias("url")).checkpoint()
        db.publish({"core": [db.write_segment("core", held)]})
        for i, rows in enumerate(batches + batches[:1]):  # the first one is replayed at the end
            S.ingest_batch(spark, db, spark.createDataFrame(rows, RAW_ITEM_SCHEMA), os.path.join(scratch, f"q-{name}"), i, AS_OF)
        new = {t: rows_of_spark(db.table(t).where("listing_id between 7000001 and 7000003").orderBy("listing_id")) for t in LISTING_TABLES}
        assert new["core"] == [(7000002, "https://www.cars.example/en/item/7000002"), (7000003, "https://www.cars.example/en/item/7000003")]
        results.append(new)
        written = [spark.read.parquet(p).count() for p in db.paths("core") if f"/{S.AREA}/" in p]
        assert max(written) <= len(batches[0]) + 1
    assert results[0] == results[1] == results[2]

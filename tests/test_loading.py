"""Loading, deletes and the published database: all-or-nothing and reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carlot.model import DATABASE_TABLES, LISTING_TABLES, SPLIT_TABLES
from carlot.operators import loading as L
from carlot.operators import staged as S
from carlot.plans import pipeline as P
from carlot.sources.database import ListingDatabase

AS_OF = dt.date(2027, 1, 10)


def _db(spark, scratch, root):
    db = ListingDatabase(spark, os.path.join(scratch, "db"))
    db.register(root, DATABASE_TABLES)
    return db


def _snapshot(db):
    return {t: sorted(tuple(r) for r in db.table(t).collect()) for t in LISTING_TABLES}


def _text_batch(spark, rows):
    """Six staged text tables from wide-like dicts (made up for the test)."""
    out = {}
    for t, cols in SPLIT_TABLES.items():
        data = [tuple(r.get(c) for c in cols) + (i,) for i, r in enumerate(rows)]
        out[t] = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols) + ", _ord bigint")
    return out


GOOD = [
    {"listing_id": "90000001", "url": "https://www.cars.example/en/item/90000001", "price": "12500.0",
     "year": "2018", "mileage": "95000", "make": "Kia", "model": "Rio", "engine_size": "1.6",
     "wheel_size": "15.0", "sunroof": "False", "cleared_customs": "True", "condition": "True"},
    {"listing_id": "90000002", "url": "https://www.cars.example/en/item/90000002", "price": "8000.0",
     "year": "2015", "mileage": "120000", "make": "Опель", "model": "Astra"},
]


def test_real_batch_is_rolled_back_and_changes_nothing(spark, sf01, scratch):
    db = _db(spark, scratch, sf01)
    before, version = _snapshot(db), db.current()[0]
    out = P.run_load_all_or_nothing(spark, sf01, as_of=AS_OF, db_root=db.root)
    rows = {r.table_name: r for r in out.collect()}
    assert {r.outcome for r in rows.values()} == {"rolled_back"}
    assert all(r.added == 0 for r in rows.values())
    fresh = ListingDatabase(spark, db.root)
    assert fresh.current()[0] == version and _snapshot(fresh) == before


def test_clean_batch_loads_once(spark, sf01, scratch):
    db = _db(spark, scratch, sf01)
    before = _snapshot(db)
    out = L.load_all_or_nothing(spark, db, _text_batch(spark, GOOD), AS_OF)
    rows = {r.table_name: r for r in out.collect()}
    assert {r.outcome for r in rows.values()} == {"loaded"}
    assert rows["core"].added == 2 and rows["pricing"].added == 2 and rows["status"].added == 2
    after = _snapshot(ListingDatabase(spark, db.root))
    assert len(after["core"]) == len(before["core"]) + 2
    again = L.load_all_or_nothing(spark, db, _text_batch(spark, GOOD), AS_OF)
    assert all(r.added == 0 for r in again.collect())
    assert _snapshot(ListingDatabase(spark, db.root)) == after


def test_bad_value_rolls_back_every_table(spark, sf01, scratch):
    db = _db(spark, scratch, sf01)
    before = _snapshot(db)
    bad = [dict(GOOD[0]), dict(GOOD[1], engine_size="1000")]
    out = L.load_all_or_nothing(spark, db, _text_batch(spark, bad), AS_OF)
    assert {r.outcome for r in out.collect()} == {"rolled_back"}
    assert _snapshot(ListingDatabase(spark, db.root)) == before


def test_orphan_satellite_rolls_back(spark, sf01, scratch):
    db = _db(spark, scratch, sf01)
    stored_url = spark.read.parquet(f"{sf01}/core.parquet").first().url
    # A new id whose url is already stored: core skips it, its satellites would be orphans.
    clash = [dict(GOOD[0], listing_id="90000009", url=stored_url)]
    out = L.load_all_or_nothing(spark, db, _text_batch(spark, clash), AS_OF)
    assert {r.outcome for r in out.collect()} == {"rolled_back"}


def test_missing_column_fails_early(spark, sf01, scratch):
    db = _db(spark, scratch, sf01)
    batch = _text_batch(spark, GOOD)
    batch["core"] = batch["core"].drop("url")
    with pytest.raises(L.MissingColumnsError, match="core.url"):
        L.load_all_or_nothing(spark, db, batch, AS_OF)


def test_delete_cascade_leaves_no_orphans(spark, sf01, scratch):
    db = _db(spark, scratch, sf01)
    report = P.run_delete_listings_cascade(spark, sf01, db_root=db.root)
    gone = {r.listing_id for r in report.where(F.col("table_name") == "core").collect()}
    assert gone
    fresh = ListingDatabase(spark, db.root)
    for t in L.CASCADE_TABLES:
        ids = {r.listing_id for r in fresh.table(t).select("listing_id").collect()}
        assert not ids & gone
    from carlot.operators.integrity import check_foreign_keys
    assert check_foreign_keys(fresh.tables(DATABASE_TABLES)).count() == 0


def test_delete_features_restrict(spark, sf01, scratch):
    feature = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "feature_id bigint, feature_name string")
    bridge = spark.createDataFrame([(10, 1)], "listing_id bigint, feature_id bigint")
    report, remaining = L.delete_features_restrict(feature, bridge)
    assert [(r.feature_id, r.outcome) for r in report.collect()] == [(1, "blocked"), (2, "kept"), (3, "kept")]
    assert remaining.count() == 3
    ids = spark.createDataFrame([(2,), (3,)], "feature_id bigint")
    report, remaining = L.delete_features_restrict(feature, bridge, ids)
    assert [(r.feature_id, r.outcome) for r in report.collect()] == [(2, "deleted"), (3, "deleted")]
    assert [r.feature_id for r in remaining.collect()] == [1]


def test_csv_round_trip(spark, sf01, scratch):
    from carlot.operators import wide
    from carlot.sources import csv_tables
    w = spark.read.parquet(f"{sf01}/wide_listings.parquet")
    folder = os.path.join(scratch, "csv")
    csv_tables.write_table_csvs(wide.split_tables_from_wide(w), folder)
    back = csv_tables.read_table_csvs(spark, folder)
    direct = S.staged_batch(w)
    for t, cols in SPLIT_TABLES.items():
        a = sorted(tuple(r) for r in back[t].select(*cols).collect())
        b = sorted(tuple(r) for r in direct[t].select(*cols).collect())
        assert a == b, t
    with pytest.raises(csv_tables.MissingTableError, match="nothere"):
        csv_tables.read_table_csvs(spark, folder, names=["core", "nothere"])


def test_catalog_views_resolve_bare_names(spark, sf01, scratch):
    db = _db(spark, scratch, sf01)
    L.load_all_or_nothing(spark, db, _text_batch(spark, GOOD), AS_OF)
    db.register_catalog("car_market_test")
    spark.sql("USE car_market_test")
    try:
        n = spark.sql("SELECT count(*) AS n FROM core").first().n
        assert n == db.table("core").count() == spark.read.parquet(f"{sf01}/core.parquet").count() + 2
        assert spark.sql("SELECT count(*) AS n FROM listing_feature").first().n > 0
    finally:
        spark.sql("USE default")


def test_publish_refuses_a_stale_version(spark, sf01, scratch):
    db = _db(spark, scratch, sf01)
    version, _ = db.current()
    other = ListingDatabase(spark, db.root)
    other.publish({"feature": other.paths("feature")})
    with pytest.raises(RuntimeError, match="changed during the job"):
        db.publish({"feature": db.paths("feature")}, expected_version=version)


def test_a_small_batch_meets_only_stored_rows_with_its_keys(spark, sf01):
    stored = {t: spark.read.parquet(f"{sf01}/{t}.parquet") for t in LISTING_TABLES}
    taken = stored["core"].orderBy("listing_id").limit(2).collect()
    rows = [dict(GOOD[0], listing_id=str(taken[0].listing_id)), dict(GOOD[0], url=taken[1].url), GOOD[1], dict(GOOD[1], listing_id="90000003")]
    typed, _ = S.conform_to_schema(S.clean_all(_text_batch(spark, rows), AS_OF))
    met = L.comparable_keys(stored, typed)
    assert {r.listing_id for r in met["core"].collect()} == {r.listing_id for r in taken}
    assert met["pricing"].count() <= 1
    for whole, small in zip(L.insert_ignore(stored, typed).values(), L.insert_ignore(met, typed).values()):
        assert sorted(map(str, whole.collect())) == sorted(map(str, small.collect()))

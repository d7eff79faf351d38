"""Item cleaning rules: reference SQL over the raw items, and edge cases."""

import datetime as dt

import pytest

from carlot.operators import items as I
from carlot.plans import pipeline as P
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql, duck

CASES = [
    ("clean_usd_price", P.run_clean_usd_price, I.CLEAN_USD_PRICE_SQL),
    ("count_comfort", P.run_count_comfort, I.COUNT_COMFORT_SQL),
    ("clean_engine_size", P.run_clean_engine_size, I.CLEAN_ENGINE_SIZE_SQL),
    ("convert_mileage", P.run_convert_mileage, I.CONVERT_MILEAGE_SQL),
    ("flag_condition", P.run_flag_condition, I.FLAG_CONDITION_SQL),
    ("convert_item_fields", P.run_convert_item_fields, I.CONVERT_ITEM_FIELDS_SQL),
    ("item_reject_counts", P.run_item_reject_counts, I.ITEM_REJECT_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_rule_matches_sql(spark, scale, name, run, sql):
    folder = data_dir(scale)
    assert_matches_sql(run(spark, folder), duck(folder), sql)


def _raw(spark, rows):
    """Raw items from partial dicts; the values are made up for the test."""
    from carlot.model import RAW_ITEM_SCHEMA
    base = dict.fromkeys(RAW_ITEM_SCHEMA.fieldNames())
    full = []
    for r in rows:
        d = dict(base, scraped_at=dt.datetime(2026, 8, 1), url="https://www.cars.example/en/item/1")
        d.update(r)
        full.append(tuple(d[k] for k in RAW_ITEM_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, RAW_ITEM_SCHEMA)


GOOD = {"price": "$12,500", "engine_size": "2.0 L", "mileage": "95,000 miles",
        "condition": "Car is not damaged", "wheel_size": "R17", "year": "2018",
        "steering_wheel": "Left", "cleared_customs": "Yes", "comfort": "a, b"}


def test_price_forms(spark):
    df = _raw(spark, [{"price": p} for p in ["$12,500", None, "", "12,500 ֏", "$abc", "$1.5"]])
    got = sorted(r.price for r in I.clean_usd_price(df).collect())
    assert got == [1.5, 12500.0]


def test_comfort_counts(spark):
    df = _raw(spark, [{"comfort": c} for c in [None, "", "a, b", "a,b,", " "]])
    assert [r.comfort for r in I.count_comfort(df).collect()] == [0, 0, 2, 3, 1]


def test_engine_size_forms(spark):
    df = _raw(spark, [{"engine_size": e} for e in ["2.5 L", "1.6L", None, "abc"]])
    got = [r.engine_size for r in I.clean_engine_size(df).collect()]
    assert got == [2.5, 1.0, None]


def test_mileage_forms(spark):
    df = _raw(spark, [{"mileage": m} for m in ["95,000 miles", "61,000 miles", "10 mi", None, "55000",
                                               "55 000 km", "154,000 km"]])
    got = [r.mileage for r in I.convert_mileage(df).collect()]
    assert got == [152887, 98169, 10, 154000]


def test_condition_and_flags(spark):
    df = _raw(spark, [{"condition": "Car is not damaged"}, {"condition": "Damaged"}, {"condition": None}])
    assert [r.condition for r in I.flag_condition(df).collect()] == [True, False]
    df = _raw(spark, [dict(wheel_size="R17", year="2018"), dict(wheel_size=None, year="2018"),
                      dict(wheel_size="R17", year=None, steering_wheel="Left")])
    got = [(r.wheel_size, r.year, r.steering_wheel, r.cleared_customs)
           for r in I.convert_item_fields(df).collect()]
    assert got == [(17, 2018, False, False)]


def test_first_failure_wins(spark):
    bad_both = dict(GOOD, price="$abc", mileage="55000")
    df = _raw(spark, [GOOD, bad_both, dict(GOOD, engine_size=None), dict(GOOD, condition="")])
    kept, rejected = I.clean_items(df)
    assert kept.count() == 2
    assert sorted(r.reject_reason for r in rejected.collect()) == ["condition", "price"]
    k = kept.collect()[0]
    assert (k.price, k.mileage, k.wheel_size, k.comfort, k.condition) == (12500.0, 152887, 17, 2, True)


def test_kept_plus_rejected_is_input(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/raw_items.parquet")
    kept, rejected = I.clean_items(raw)
    assert kept.count() + rejected.count() == raw.count()


def test_stored_outcomes_equal_the_cleaned_items(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/raw_items.parquet")
    for name, rows in (("all", raw), ("none", raw.limit(0))):
        for got, want in zip(I.store_outcomes(rows, f"{scratch}/{name}"), I.clean_items(rows)):
            assert got.columns == want.columns
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

"""Wide-file normalisation and split: reference SQL and edge cases."""

import pytest

from carlot.operators import wide as W
from carlot.plans import pipeline as P
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql, duck

CASES = [
    ("scan_wide_csv", P.run_scan_wide_csv, W.SCAN_WIDE_CSV_SQL),
    ("normalize_text_columns", P.run_normalize_text_columns, W.NORMALIZE_TEXT_COLUMNS_SQL),
    ("parse_boolean_columns", P.run_parse_boolean_columns, W.PARSE_BOOLEAN_COLUMNS_SQL),
    ("parse_numeric_columns", P.run_parse_numeric_columns, W.PARSE_NUMERIC_COLUMNS_SQL),
    ("round_integer_columns", P.run_round_integer_columns, W.ROUND_INTEGER_COLUMNS_SQL),
    ("derive_listing_id", P.run_derive_listing_id, W.DERIVE_LISTING_ID_SQL),
    ("dedupe_listings", P.run_dedupe_listings, W.DEDUPE_LISTINGS_SQL),
    ("split_tables", P.run_split_tables, W.SPLIT_TABLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_step_matches_sql(spark, scale, name, run, sql):
    folder = data_dir(scale)
    assert_matches_sql(run(spark, folder), duck(folder), sql)


def _wide(spark, rows):
    """Wide-file rows from partial dicts; the values are made up for the test."""
    from carlot.model import ITEM_FIELDS
    cols = ["line_no"] + ITEM_FIELDS
    full = []
    for i, r in enumerate(rows, start=1):
        d = dict.fromkeys(cols)
        d["line_no"] = i
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}"
                                                 for c in cols))


def test_strip_and_blank(spark):
    df = _wide(spark, [{"make": "\tKia "}, {"make": "   "}, {"make": "KIA"}, {"make": None}])
    got = [r.make for r in W.normalize_text_columns(W.scan_wide(df)).orderBy("line_no").collect()]
    assert got == ["Kia", None, "KIA", None]


def test_flags(spark):
    vals = ["Y", "Այո", "No", "ոչ", "t", "Regular Sunroof", " TRUE ", None]
    df = _wide(spark, [{"sunroof": v} for v in vals])
    got = [r.sunroof for r in W.parse_boolean_columns(df).orderBy("line_no").collect()]
    assert got == [True, True, False, False, None, None, True, None]


def test_numbers_and_rounding(spark):
    vals = ["1,200,000 AMD", "12 500", "1,5", "-5", "-", "1.2.3", "10-20", "R17", "5.", ".5"]
    df = _wide(spark, [{"price": v} for v in vals])
    got = [r.price for r in W.parse_numeric_columns(df).orderBy("line_no").collect()]
    assert got == [1200000.0, 12500.0, 15.0, -5.0, None, None, None, 17.0, 5.0, 0.5]
    df = _wide(spark, [{"year": v} for v in ["2.5", "3.5", "2019.5", "-2.5", None]])
    got = [r.year for r in W.round_integer_columns(W.parse_numeric_columns(df)).orderBy("line_no").collect()]
    assert got == [2, 4, 2020, -2, None]


def test_first_row_per_listing_wins_whole(spark):
    df = _wide(spark, [
        {"url": "https://www.cars.example/en/item/7", "make": None},
        {"url": " https://www.cars.example/ru/item/007?x=1 ", "make": "Kia"},
        {"url": "https://www.cars.example/en/category/23", "make": "Opel"},
        {"url": None, "make": "Opel"},
    ])
    got = W.split_wide(df).collect()
    assert [(r.listing_id, r.line_no, r.make) for r in got] == [(7, 1, None)]

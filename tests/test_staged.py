"""Staged batch cleaning, conforming, range checks and insert-ignore."""

import datetime as dt

import pytest

from carlot.operators import loading as L
from carlot.operators import staged as S
from carlot.plans import pipeline as P
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql, duck

AS_OF = dt.date(2027, 1, 10)


def _with_as_of(run):
    return lambda spark, root: run(spark, root, as_of=AS_OF)


CASES = [
    ("clean_core", P.run_clean_core, S.CLEAN_CORE_SQL),
    ("clean_pricing", _with_as_of(P.run_clean_pricing), S.CLEAN_PRICING_SQL),
    ("clean_vehicle", P.run_clean_vehicle, S.CLEAN_VEHICLE_SQL),
    ("clean_specs", P.run_clean_specs, S.CLEAN_SPECS_SQL),
    ("clean_appearance", P.run_clean_appearance, S.CLEAN_APPEARANCE_SQL),
    ("clean_status", P.run_clean_status, S.CLEAN_STATUS_SQL),
    ("stage_row_counts", P.run_stage_row_counts, S.STAGE_ROW_COUNTS_SQL),
    ("conform_to_schema", _with_as_of(P.run_conform_to_schema), S.CONFORM_TO_SCHEMA_SQL),
    ("check_ranges", _with_as_of(P.run_check_ranges), S.CHECK_RANGES_SQL),
    ("insert_ignore", _with_as_of(P.run_insert_ignore), L.INSERT_IGNORE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_staged_step_matches_sql(spark, scale, name, run, sql):
    folder = data_dir(scale)
    assert_matches_sql(run(spark, folder), duck(folder), sql)


def _staged(spark, table, rows, columns):
    """Staged text rows; the values are made up for the test."""
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def test_pricing_rules(spark):
    df = _staged(spark, "pricing", [("1", "0", "1950", "0"), ("2", "-1", "1949", "-5"),
                                    ("3", "10.5", "2027", "12.5"), ("4", "x", "2028", "7.0"),
                                    ("5.0", "1", "2019.5", "1"), ("abc", "1", "2000", "1")],
                 ["listing_id", "price", "year", "mileage"])
    got = sorted(tuple(r) for r in S.cleaned_report("pricing", S.clean_staged("pricing", df, AS_OF)).collect())
    assert got == [(1, 0.0, 1950, 0), (2, None, None, None), (3, 10.5, 2027, None),
                   (4, None, None, 7), (5, 1.0, None, 1)]


def test_flags_and_sizes(spark):
    df = _staged(spark, "appearance", [("1", "YES"), ("2", "y"), ("3", " no "), ("4", None)],
                 ["listing_id", "sunroof"])
    got = sorted((r.listing_id, r.sunroof) for r in S.clean_staged("appearance", df).collect())
    assert got == [(1, True), (2, None), (3, False), (4, None)]
    df = _staged(spark, "specs", [("1", "0", "17"), ("2", "0.004", "0"), ("3", "1000", "-1")],
                 ["listing_id", "engine_size", "wheel_size"])
    cleaned = {"specs": S.clean_staged("specs", df)}
    typed, bad = S.conform_to_schema(cleaned)
    assert sorted((r.listing_id, r.engine_size, r.wheel_size) for r in cleaned["specs"].collect()) == \
        [(1, None, 17.0), (2, 0.004, None), (3, 1000.0, None)]
    assert [(r.column_name, r.listing_id) for r in bad.collect()] == [("engine_size", 3)]
    from carlot.operators.integrity import check_ranges
    assert [(r.rule_name, r.listing_id) for r in check_ranges(typed, AS_OF).collect()] == \
        [("engine_size_pos", 2)]


def test_customs_not_defaulted(spark):
    df = _staged(spark, "status", [("1", None, "True"), ("2", "1", "False")],
                 ["listing_id", "cleared_customs", "condition"])
    got = sorted((r.listing_id, r.cleared_customs) for r in S.clean_staged("status", df).collect())
    assert got == [(1, None), (2, True)]


def test_insert_ignore_stored_rows_win(spark):
    stored = {"core": spark.createDataFrame([(1, "x")], "listing_id bigint, url string")}
    batch = {"core": spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "a", 3), (4, "x", 4)],
                                           "listing_id bigint, url string, _ord bigint")}
    added = L.insert_ignore(stored, batch)["core"]
    assert [(r.listing_id, r.url) for r in added.collect()] == [(2, "a")]

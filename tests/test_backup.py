"""Exports of the listing database come back as they were."""

import os
import shutil
from collections import Counter

import pytest

from carlot.model import DATABASE_TABLES, DECLARED_TYPES
from carlot.plans import backup
from carlot.sources.csv_tables import MissingTableError
from carlot.sources.tables import read_tables
from tests.conftest import data_dir

# Made up for the test: texts that plain CSV readers trim, split or take for NULL.
ODD_TEXTS = [None, "", " ", "  both ends\t", "NA", "null", r"\N", "\\", r"\\n", "\\\n", "a\\nb", "a\nb", "a\r\nb\r", '"', '""', 'say "x", y', "'", ",", "#x",
             "Հայերեն", "  \u0085", "end\\"]


def rows(df, name):
    return Counter(tuple(r) for r in df.select(*DECLARED_TYPES[name]).collect())


def test_odd_texts_return_exactly(spark, scratch):
    vehicle = spark.createDataFrame([(i, a, b) for i, a in enumerate(ODD_TEXTS) for b in ODD_TEXTS], "listing_id long, make string, model string")
    backup.export_tables({"vehicle": vehicle}, scratch)
    assert rows(backup.restore_tables(spark, scratch, ["vehicle"])["vehicle"], "vehicle") == rows(vehicle, "vehicle")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_tables_return_with_their_types(spark, scratch, scale):
    stored = read_tables(spark, data_dir(scale), DATABASE_TABLES)
    backup.export_tables(stored, scratch)
    back = backup.restore_tables(spark, scratch)
    for name in DATABASE_TABLES:
        assert [(f.name, f.dataType) for f in back[name].schema] == list(DECLARED_TYPES[name].items())
        assert rows(back[name], name) == rows(stored[name], name), name


def test_new_export_replaces_the_old_and_may_be_moved(spark, scratch):
    feature = spark.createDataFrame([(1, "ABS"), (2, "Alarm")], "feature_id long, feature_name string")
    folder, moved = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    backup.export_tables({"feature": feature}, folder)
    backup.export_tables({"feature": feature.where("feature_id = 2")}, folder)
    shutil.move(folder, moved)
    assert [tuple(r) for r in backup.restore_tables(spark, moved, ["feature"])["feature"].collect()] == [(2, "Alarm")]
    with pytest.raises(MissingTableError, match="core, status"):
        backup.restore_tables(spark, moved, ["core", "feature", "status"])


def test_listings_hold_all_columns_and_known_features(spark, scratch):
    empty = {n: spark.createDataFrame([], ", ".join(f"{c} {k.simpleString()}" for c, k in DECLARED_TYPES[n].items())) for n in DATABASE_TABLES}
    tables = empty | {
        "core": spark.createDataFrame([(1, "u1"), (2, "u2")], "listing_id long, url string"),
        "vehicle": spark.createDataFrame([(1, "", None)], "listing_id long, make string, model string"),
        "feature": spark.createDataFrame([(1, "b"), (2, "B")], "feature_id long, feature_name string"),
        "listing_feature": spark.createDataFrame([(1, 1), (1, 2), (1, 9), (5, 1)], "listing_id long, feature_id long")}
    backup.export_tables(tables, scratch)
    got = {r.listing_id: r for r in backup.whole_listings(backup.restore_tables(spark, scratch)).collect()}
    assert set(got) == {1, 2}
    assert (got[1].url, got[1].make, got[1].model, got[1].price, got[1].features) == ("u1", "", None, None, ["B", "b"])
    assert (got[2].make, got[2].features) == (None, [])

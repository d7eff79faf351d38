"""Integrity checks, features and the fact table against reference SQL."""

import pytest

from carlot.model import FOREIGN_KEYS
from carlot.operators import fact as FT
from carlot.operators import features as FE
from carlot.operators import integrity as IG
from carlot.plans import pipeline as P
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql, duck

CASES = [
    ("check_keys", P.run_check_keys, IG.CHECK_KEYS_SQL, False),
    ("check_foreign_keys", P.run_check_foreign_keys, IG.CHECK_FOREIGN_KEYS_SQL, False),
    ("build_listing_fact", P.run_build_listing_fact, FT.BUILD_LISTING_FACT_SQL, False),
    ("write_partitioned_fact", P.run_write_partitioned_fact, FT.WRITE_PARTITIONED_FACT_SQL, True),
    ("fact_make_prices", P.run_fact_make_prices, FT.FACT_MAKE_PRICES_SQL, True),
    ("fact_segment_summary", P.run_fact_segment_summary, FT.FACT_SEGMENT_SUMMARY_SQL, False),
    ("write_clustered", P.run_write_clustered, FT.WRITE_CLUSTERED_SQL, False),
    ("build_feature_dim", P.run_build_feature_dim, FE.BUILD_FEATURE_DIM_SQL, True),
    ("build_listing_feature", P.run_build_listing_feature, FE.BUILD_LISTING_FEATURE_SQL, False),
    ("refresh_features", P.run_refresh_features, FE.REFRESH_FEATURES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_database_job_matches_sql(spark, scale, name, run, sql, ordered):
    folder = data_dir(scale)
    assert_matches_sql(run(spark, folder), duck(folder), sql, ordered)


def test_orphans_of_every_foreign_key_are_found(spark):
    """One made-up parent and, per child column, one orphan value in two rows."""
    parents = {parent: pcol for _, _, parent, pcol in FOREIGN_KEYS}
    tables = {t: spark.createDataFrame([(1,)], f"{c} long") for t, c in parents.items()}
    columns = {}
    for child, col, _, _ in FOREIGN_KEYS:
        columns.setdefault(child, []).append(col)
    for child, cols in columns.items():
        rows = [tuple(v + i if v > 1 else v for i in range(len(cols))) for v in (1, 70, 70)] + [(None,) * len(cols)]
        tables[child] = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in cols))
    want = {(child, col, 70 + columns[child].index(col), 2) for child, col, _, _ in FOREIGN_KEYS}
    assert len(want) == 7
    assert {tuple(r) for r in IG.check_foreign_keys(tables).collect()} == want

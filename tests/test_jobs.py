"""Write jobs, feeds and plans: round trips, laws and the shape of plans."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from carlot.operators import fact as FT
from carlot.operators import items
from carlot.operators import loading as L
from carlot.plans import pipeline as P
from carlot.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of_spark


def test_item_feed_reads_back_unchanged(spark, sf01, scratch):
    path = os.path.join(scratch, "feed")
    back = P.run_item_feed(spark, sf01, path=path)
    kept, _ = items.clean_items(spark.read.parquet(f"{sf01}/raw_items.parquet"))
    assert_same_rows(rows_of_spark(back), rows_of_spark(kept))
    text = open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".json")),
                encoding="utf-8").read()
    assert "\\u" not in text


def test_require_columns(spark, sf01):
    assert P.run_require_columns(spark, sf01).count() == 0
    df = spark.createDataFrame([(1,)], "x bigint")
    rows = L.missing_columns(spark, {"core": df, "pricing": df}).collect()
    assert sorted(tuple(r) for r in rows) == [("core", "listing_id"), ("core", "url"), ("pricing", "listing_id")]
    with pytest.raises(L.MissingColumnsError, match="core.listing_id, core.url"):
        L.require_columns({"core": df})


def test_split_listing_file_counts(spark, sf01, scratch):
    out = {r.table_name: r.rows for r in P.run_split_listing_file(spark, sf01, folder=scratch).collect()}
    n = P.run_dedupe_listings(spark, sf01).count()
    assert set(out) == {"core", "pricing", "vehicle", "specs", "appearance", "status"}
    assert set(out.values()) == {n}
    header = open(next(os.path.join(scratch, "core", f) for f in os.listdir(os.path.join(scratch, "core"))
                       if f.endswith(".csv")), encoding="utf-8").readline().strip()
    assert header == "listing_id,url"


def test_write_table_csvs_and_scan(spark, sf01, scratch):
    w = {r.table_name: (r.header, r.rows) for r in P.run_write_table_csvs(spark, sf01, folder=scratch).collect()}
    assert w["specs"][0] == "listing_id,engine_size,engine_type,transmission,drive_type,steering_wheel,wheel_size,comfort"
    s = {r.table_name: (r.rows, r.columns) for r in P.run_scan_table_csvs(spark, sf01, folder=scratch).collect()}
    assert s["status"] == (w["status"][1], 3)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


def test_fact_queries_prune_year_folders(spark, sf01, scratch):
    path = os.path.join(scratch, "fact")
    P.run_build_listing_fact(spark, sf01, path=path).count()
    fact = FT.read_fact(spark, path)
    for df, years in ((FT.fact_make_prices(fact), (2015, 2019)), (FT.fact_segment_summary(fact), (2020, 2022))):
        plan = _plan(df)
        assert "PartitionFilters: [isnotnull(year" in plan and f">= {years[0]}" in plan
    folders = [d for d in os.listdir(path) if d.startswith("year=")]
    assert len(folders) > 10


def test_fact_reports_query_the_stored_table(spark, sf01, scratch):
    path = os.path.join(scratch, "fact")
    P.run_write_partitioned_fact(spark, sf01, path=path)
    files = sorted(os.walk(path))
    nowhere = os.path.join(scratch, "no-tables-here")
    assert P.run_fact_make_prices(spark, nowhere, path=path).count() == 10
    assert P.run_fact_segment_summary(spark, nowhere, path=path).first().listings > 0
    assert sorted(os.walk(path)) == files


def test_staged_cleaner_reads_its_columns_and_shuffles_once(spark, sf01):
    plan = P.run_clean_core(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_no:bigint,url:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_clustered_files_hold_disjoint_ranges(spark, sf01, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        P.run_write_clustered(spark, sf01, folder=scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    df = spark.read.parquet(os.path.join(scratch, "pricing")).withColumn("f", F.input_file_name())
    ranges = sorted((r.lo, r.hi) for r in df.where(F.col("year").isNotNull())
                    .groupBy("f").agg(F.min("year").alias("lo"), F.max("year").alias("hi")).collect())
    assert len(ranges) > 4
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi <= b_lo
    assert df.count() == spark.read.parquet(f"{sf01}/pricing.parquet").count()


def test_the_fact_join_is_never_broadcast(spark, sf01):
    """Prices and vehicles grow together; neither passes through the driver."""
    plan = FT.build_listing_fact(read_table(spark, sf01, "pricing"), read_table(spark, sf01, "vehicle"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""The whole set of market reports, stored anew and stamped with the refresh time.

Dashboards read the stored reports instead of querying the listing tables.
All reports of a refresh are published together, so a reader never sees some
of them from one refresh and some from another.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators import fact
from carlot.plans import market, pipeline
from carlot.session import fresh_path
from carlot.sources.database import ListingDatabase

REPORTS = {
    "listing_overview": market.run_listing_overview,
    "top_makes": market.run_top_makes,
    "price_buckets_by_year": market.run_price_buckets_by_year,
    "segment_search": market.run_segment_search,
    "mileage_metrics": market.run_mileage_metrics,
    "top_listings_per_make": market.run_top_listings_per_make,
    "price_trend": market.run_price_trend,
    "premium_makes": market.run_premium_makes,
    "listings_full": market.run_listings_full,
    "avg_price_make_year": market.run_avg_price_make_year,
}


def store_reports(reports: dict[str, DataFrame], store: ListingDatabase, refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Store every report with the refresh stamp, replacing the refresh before.

    Returns ``report, rows`` and the four stamp columns, one row per report.
    ``refreshed_at`` defaults to now.
    """
    refreshed_at = refreshed_at or dt.datetime.now(dt.timezone.utc)
    version, _ = store.current()
    segments = {name: [store.write_segment(name, market.with_refresh_stamp(report, refreshed_at))]
                for name, report in reports.items()}
    store.publish(segments, expected_version=version)
    counts = None
    for name in reports:
        rows = store.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = rows if counts is None else counts.unionByName(rows)
    return market.with_refresh_stamp(counts, refreshed_at)


def run_refresh_reports(spark: SparkSession, root: str, store: str | None = None,
                        refreshed_at: dt.datetime = dt.datetime(2027, 1, 10, 14, 30, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Refresh all twelve reports over a table folder.  The stamp is fixed
    unless given, so that repeated runs store the same rows.

    Six reports start from the priced vehicles.  That join is kept while the
    reports are stored; Spark recognises it in their plans and joins once.
    """
    priced_vehicles = market.priced_vehicles(spark, root).persist(StorageLevel.DISK_ONLY)
    try:
        return _refresh(spark, root, store, refreshed_at)
    finally:
        priced_vehicles.unpersist()


def _refresh(spark, root, store, refreshed_at):
    stored_fact = pipeline.run_build_listing_fact(spark, root)
    reports = {name: run(spark, root) for name, run in REPORTS.items()} | {
        "fact_make_prices": fact.fact_make_prices(stored_fact),
        "fact_segment_summary": fact.fact_segment_summary(stored_fact)}
    return store_reports(reports, ListingDatabase(spark, store or fresh_path(spark, "market-reports")), refreshed_at)

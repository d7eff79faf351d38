"""Stored market reports: all of them, whole, stamped and replaced together."""

import datetime as dt

from carlot.plans import refresh
from carlot.sources.database import ListingDatabase

STAMPS = ["refreshed_at", "refreshed_day", "current_year", "current_month"]


def test_empty_report_has_no_rows(spark, scratch):
    empty = spark.createDataFrame([], "make string")
    assert refresh.store_reports({"none": empty}, ListingDatabase(spark, scratch)).first().rows == 0

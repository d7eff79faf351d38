"""Edge cases of the market reports and the fact table on small made-up tables."""

from decimal import Decimal

from carlot.operators import fact as FT

V = "listing_id bigint, make string, model string"
P = "listing_id bigint, price decimal(14,2), year int, mileage int"


def test_year_bands(spark):
    df = spark.createDataFrame([(y,) for y in (2009, 2010, 2019, 2020, 2030)], "year int")
    assert [r.b for r in df.select(FT.year_band("year").alias("b")).collect()] == \
        ["other", "2010", "2010", "2020", "other"]


def test_segment_summary_without_rows(spark):
    fact = spark.createDataFrame([(1, 2019, Decimal("9000"), 1, "Kia")],
                                 "listing_id bigint, year int, price decimal(14,2), mileage int, make string")
    r = FT.fact_segment_summary(fact).collect()
    assert [(x.listings, x.avg_price) for x in r] == [(0, None)]

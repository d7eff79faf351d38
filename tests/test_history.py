"""Price history per listing against a direct computation of the same rows."""

import datetime as dt

import pandas as pd

from carlot.operators.history import lag_by_key, listing_price_history
from carlot.plans import pipeline as P


def _expected(raw: pd.DataFrame) -> dict:
    import re
    out = {}
    for r in raw.itertuples():
        m = re.search(r"/item/([0-9]+)", (r.url or "").strip())
        if not m:
            continue
        p = r.price
        ok = isinstance(p, str) and p.startswith("$") and re.fullmatch(
            r"[ \t\n\r\f]*[0-9]+(\.[0-9]+)?[ \t\n\r\f]*", p[1:].replace(",", ""))
        out.setdefault(int(m.group(1)), []).append((r.scraped_at, float(p[1:].replace(",", "")) if ok else None))
    want = {}
    for lid, rows in out.items():
        priced = sorted((t, v) for t, v in rows if v is not None)
        changes = sum(1 for a, b in zip(priced, priced[1:]) if a[1] != b[1])
        want[lid] = (len(rows), len(priced), priced[0][1] if priced else None,
                     priced[-1][1] if priced else None, changes)
    return want


def test_history_matches_direct_computation(spark, sf01):
    raw = pd.read_parquet(f"{sf01}/raw_items.parquet")
    want = _expected(raw)
    got = {r.listing_id: (r.scrapes, r.priced_scrapes, r.first_price, r.last_price, r.price_changes)
           for r in P.run_listing_price_history(spark, sf01).collect()}
    assert got == want
    assert max(v[4] for v in got.values()) > 0


def test_lag_across_partitions(spark):
    # One heavy key spread over many range partitions, plus small keys.
    rows = [(1, i, i // 3) for i in range(300)] + [(2, 0, 5), (3, 0, 7), (3, 1, 7)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.k, r.t): r.prev for r in lag_by_key(df, "k", ["t"], "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, v) in enumerate(seq):
            want[(k, t)] = seq[i - 1][1] if i else None
    assert got == want


def test_history_of_made_up_rows(spark):
    # Scrapes of two adverts, made up for the test.
    t0 = dt.datetime(2026, 8, 1)
    rows = [(t0, "https://www.cars.example/en/item/5", "$10,000"),
            (t0 + dt.timedelta(days=1), " https://www.cars.example/ru/item/5 ", "$9,500"),
            (t0 + dt.timedelta(days=2), "https://www.cars.example/en/item/5", "4,000,000 ֏"),
            (t0 + dt.timedelta(days=3), "https://www.cars.example/en/item/5", "$9,500"),
            (t0, "https://www.cars.example/en/item/6", None)]
    df = spark.createDataFrame(rows, "scraped_at timestamp, url string, price string")
    got = [tuple(r) for r in listing_price_history(df).collect()]
    assert got == [(5, 4, t0, t0 + dt.timedelta(days=3), 3, 10000.0, 9500.0, 1),
                   (6, 1, t0, t0, 0, None, None, 0)]

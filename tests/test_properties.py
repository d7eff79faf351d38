"""Properties: keep-first and parsing agree with direct Python versions on
generated rows, whatever the partitioning."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carlot.model import ITEM_FIELDS
from carlot.operators import wide

# Made-up URL and value fragments, including padding and odd forms.
URLS = st.sampled_from([
    "https://www.cars.example/en/item/7", " https://www.cars.example/ru/item/007?x=1",
    "https://www.cars.example/en/item/8", "https://www.cars.example/en/category/23", None, "  ",
    "https://www.cars.example/am/item/9?utm=top", "https://www.cars.example/en/item/8 ",
])
PRICES = st.sampled_from(["22500.0", "$22,500", "8,775,000 AMD", "22 500", "-1", "NA", None,
                          "1,5", "10-20", ".5", "-"])

ROWS = st.lists(st.tuples(URLS, PRICES, st.sampled_from(["Kia", " KIA ", None, "Opel"])),
                min_size=1, max_size=25)


def _py_number(text):
    if text is None:
        return None
    s = re.sub(r"[^0-9.\-]", "", text)
    return float(s) if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", s) else None


def _py_first(rows):
    out = {}
    for line_no, (url, price, make) in enumerate(rows, start=1):
        u = url.strip() if url is not None else None
        if not u:
            continue
        m = re.search(r"/item/([0-9]+)", u)
        if not m:
            continue
        lid = int(m.group(1))
        if lid not in out:
            p = None if price == "NA" else _py_number(price)
            mk = make.strip() if make is not None and make.strip() else None
            out[lid] = (line_no, u, p, mk)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_split_matches_python(spark, rows, parts):
    cols = ["line_no"] + ITEM_FIELDS
    data = []
    for i, (url, price, make) in enumerate(rows, start=1):
        d = dict.fromkeys(cols)
        d.update(line_no=i, url=url, price=price, make=make)
        data.append(tuple(d[c] for c in cols))
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols)
    df = spark.createDataFrame(data, schema).repartition(parts)
    got = {r.listing_id: (r.line_no, r.url, r.price, r.make)
           for r in wide.split_wide(df).collect()}
    assert got == _py_first(rows)

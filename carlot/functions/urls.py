"""Listing ids from advert URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carlot.functions.text import strip_ws

# The item number: ASCII digits right after the first "/item/" that is
# followed by a digit.
ITEM_ID_PATTERN = r"/item/([0-9]+)"


def listing_id_from_url(c, strip: bool = True) -> Column:
    """Listing id (bigint) from an advert URL; NULL when the URL has none.

    Leading zeros are ignored (/item/007 is 7).  Ids beyond 64 bits give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    if strip:
        c = strip_ws(c)
    # No match gives '', which casts to NULL.
    return F.regexp_extract(c, ITEM_ID_PATTERN, 1).try_cast("long")

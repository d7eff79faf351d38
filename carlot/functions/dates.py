"""The clock used by jobs that depend on today's date."""

from __future__ import annotations

import datetime as dt


def today_utc() -> dt.date:
    """Today's date in UTC (the default ``as_of`` of the jobs)."""
    return dt.datetime.now(dt.timezone.utc).date()

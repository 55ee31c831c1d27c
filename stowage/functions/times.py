"""Time expressions that do not depend on the session time zone.

Snapshot times are instants; calendar years, months and days are taken in
UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text: str) -> Column:
    """An ISO-8601 instant given in UTC, e.g. ``2025-01-15T00:00:00Z``."""
    return F.lit(text).cast("timestamp")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_index(ts) -> Column:
    """Months since year 0 of the UTC date: year * 12 + month."""
    d = utc_date(ts)
    return F.year(d) * 12 + F.month(d)

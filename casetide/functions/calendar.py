"""Date and timestamp helpers. All timestamps in the data are naive UTC, regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import month, year


def to_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert ``timestamp`` to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
    )


def year_month(date: Column | str) -> Column:
    """Return the year and month of a date or timestamp as a yyyyMM integer, such as 202403."""
    return year(date) * 100 + month(date)

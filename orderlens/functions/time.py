"""Wall-clock time helpers. The log's timestamps carry no zone, so everything is TIMESTAMP_NTZ."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_wall_clock(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a zone-less timestamp; null when it does not parse."""
    return text.try_cast("timestamp_ntz")


def day_start(day: str | dt.date) -> Column:
    """Midnight at the start of a date, as a timestamp literal."""
    day = to_date_value(day)
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def week_start(ts: Column) -> Column:
    """The Monday of the timestamp's date."""
    return F.date_trunc("week", ts).cast("date")


def to_date_value(day: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day

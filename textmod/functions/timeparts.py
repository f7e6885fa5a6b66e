"""UTC calendar parts of timestamps, whatever the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; these
work from epoch seconds instead, so a job run from a session in another zone
still cuts hours and days at UTC boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmod.functions.text import as_col


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    secs = F.unix_seconds(as_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / F.lit(86400)).cast("int"))

"""Strict parsing of the traffic exports' text times and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted shape of an export time: ``YYYY-MM-DD HH:MM:SS.000``.
EXPORT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\.000\z"


def parse_strict_time(text: Column) -> Column:
    """Zone-less timestamp of ``text``, or NULL unless it has exactly the export
    shape and names a real calendar date and time of day.

    The regular expression rejects other shapes (ISO ``T`` form, missing
    milliseconds); the cast gives NULL for impossible dates such as 30 February.
    """
    return F.when(text.rlike(EXPORT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def weekday(ts: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts).cast("int")


def hour(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def clock_hour(ts: Column) -> Column:
    """The start of the hour that ``ts`` lies in, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def year_range(column: str, year: int) -> Column:
    """``column`` falls in calendar ``year``, written as a half-open range of
    zone-less literals so that Parquet row groups are skipped by min/max
    statistics (``year(column) = y`` is not pushed to the scan)."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col(column) >= lo) & (F.col(column) < hi)


def month_range(column: str, year: int, month: int) -> Column:
    """``column`` falls in the given calendar month (half-open literal range)."""
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    lo = F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{nxt_year:04d}-{nxt_month:02d}-01 00:00:00").cast("timestamp_ntz")
    return (F.col(column) >= lo) & (F.col(column) < hi)

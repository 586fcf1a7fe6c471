"""Helpers for timezone-naive timestamps, treated as UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
# Bounds of the supported date range (years 1 to 9999), in days since the Unix epoch.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896

TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is malformed or invalid."""
    return F.regexp_extract(text, TIME_PATTERN, 0).try_cast("timestamp_ntz")


def start_of_year(year: int) -> Column:
    """Return midnight on 1 January as a literal suitable for predicate pushdown."""
    return F.lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch."""
    return F.timestamp_diff("SECOND", start_of_year(1970), as_column(timestamp))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", as_column(start), as_column(end)) / 3600.0


def months_before(timestamp: ColumnOrName, months: int) -> Column:
    """Subtract calendar months, preserving the time of day and clamping the day to month end."""
    return as_column(timestamp) - F.make_ym_interval(F.lit(0), F.lit(months))


def month_end(timestamp: ColumnOrName) -> Column:
    """Return the last day of the calendar month."""
    return F.last_day(as_column(timestamp).cast("date"))


def day_number(timestamp: ColumnOrName) -> Column:
    """Return days since the Unix epoch."""
    return F.unix_date(as_column(timestamp).cast("date"))


def epoch_seconds_to_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to epoch days, clamped to the supported range to bound cardinality."""
    day = F.floor(as_column(seconds) / SECONDS_PER_DAY)
    return F.least(F.greatest(day, F.lit(FIRST_DAY)), F.lit(LAST_DAY))

"""Time column expressions: strict trip-time parsing and ISO weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted trip-time text: 'yyyy-MM-dd HH:mm:ss', 'T' allowed instead of the
# space, optional '.' plus 1 to 6 fraction digits; nothing before or after.
TRIP_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shape_ok(c: Column) -> Column:
    return c.rlike(TRIP_TIME_RE) & (F.substring(c, 1, 4) != F.lit("0000"))


def parse_trip_time(c: str | Column) -> Column:
    """Parse trip-time text into TIMESTAMP_NTZ, NULL when NULL or invalid.

    The text must match the accepted shape and name a real calendar instant
    (no 30 February, month 13, hour 24 or year 0000); fractions are kept to
    the microsecond. The cast only ever sees text of the accepted shape, so
    its leniency (spaces, one-digit fields) cannot leak through.
    """
    c = _col(c)
    cast = F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz")
    return F.when(_shape_ok(c), cast)


def is_valid_trip_time(c: str | Column) -> Column:
    """True for parseable text, False for invalid text, NULL for NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(parse_trip_time(c).isNotNull(), F.lit(False)))


def iso_week(c: str | Column) -> Column:
    """ISO-8601 week number (1 to 53, weeks start on Monday)."""
    return F.weekofyear(_col(c))


def iso_week_year(c: str | Column) -> Column:
    """ISO week-based year: 2024-12-30 belongs to week 1 of 2025."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def week_monday(c: str | Column) -> Column:
    """Date of the Monday that starts the ISO week of the timestamp."""
    return F.to_date(F.date_trunc("week", _col(c)))


def epoch_micros_ntz(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone, read as UTC
    (independent of the session time zone)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))

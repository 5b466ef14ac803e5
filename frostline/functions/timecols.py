"""Time arithmetic that does not depend on the session time zone.

Days and hours are UTC calendar units computed from epoch microseconds, so results are the same
whatever ``spark.sql.session.timeZone`` a caller runs with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )

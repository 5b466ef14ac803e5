"""Column expressions shared by the jobs. All of them stay inside the JVM (no Python UDF)."""

from frostline.functions.geo import haversine_km
from frostline.functions.nulls import strict_greatest, strict_least
from frostline.functions.timecols import hours_between, utc_date, utc_hour_start

__all__ = [
    "haversine_km",
    "hours_between",
    "strict_greatest",
    "strict_least",
    "utc_date",
    "utc_hour_start",
]

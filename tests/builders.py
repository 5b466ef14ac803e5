"""Small made-up inputs for the unit tests (invented values, not real telemetry)."""

from __future__ import annotations

import datetime as dt

from frostline.schemas import CONTAINER_METADATA, MARKET_PRICE_DATA, READING, SPOILAGE_REFERENCE

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def reading(ts, cid="C1", com="Dairy", t=3.0, h=80.0, lat=0.0, lon=0.0, rid=None, anomaly=False):
    return (ts, cid, com, t, h, lat, lon, rid, anomaly)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READING)


def rules_df(spark, rows):
    return spark.createDataFrame(rows, SPOILAGE_REFERENCE)


def metadata_df(spark, rows):
    return spark.createDataFrame(rows, CONTAINER_METADATA)


def markets_df(spark, rows):
    return spark.createDataFrame(rows, MARKET_PRICE_DATA)

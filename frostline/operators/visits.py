"""When containers were near a market, from their position fixes.

Markets are found through a grid of cubes around the globe's centre, with edges as long as the radius: whatever
lies within the radius of a fix is in its cube or a neighbouring one. Cubes have no date line and no poles.
Visits are put together like loads: runs of fixes within a time bucket first, then runs that go on
in the container's next bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.geo import EARTH_RADIUS_KM, haversine_km
from frostline.functions.timecols import MICROS_PER_HOUR, hours_between
from frostline.operators.joins import bounded_broadcast

DEFAULT_RADIUS_KM = 50.0
CELL = ["_x", "_y", "_z"]


def _cells(lat: Column, lon: Column, radius_km: float) -> list[Column]:
    """Cube of a position, as three whole numbers. The edge is a little over the radius, for rounding."""
    edge = radius_km * (1 + 1e-9) + 1e-6
    phi, lam = F.radians(lat), F.radians(lon)
    axes = [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
    return [F.floor(axis * F.lit(EARTH_RADIUS_KM / edge)).alias(name) for axis, name in zip(axes, CELL)]


def _markets_by_cell(markets: DataFrame, radius_km: float) -> DataFrame:
    """For every cube, the markets that may be within the radius of a fix there, with their positions."""
    places = markets.select("market_id", "gps_lat", "gps_lon").dropna().distinct()
    near = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    cells = places.select("*", *_cells(F.col("gps_lat"), F.col("gps_lon"), radius_km))
    for axis in CELL:
        cells = cells.withColumn("_step", near).withColumn(axis, F.col(axis) + F.col("_step"))
    positions = F.collect_list(F.struct("gps_lat", "gps_lon")).alias("positions")
    by_market = cells.groupBy(*CELL, "market_id").agg(positions)
    return by_market.groupBy(*CELL).agg(F.collect_list(F.struct("market_id", "positions")).alias("_markets"))


def market_visits(
    readings: DataFrame, markets: DataFrame, radius_km: float = DEFAULT_RADIUS_KM, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Runs of consecutive fixes of a container within ``radius_km`` of a market, one row each.

    A fix near several markets counts for each of them. Fixes at exactly (0, 0) are devices without
    reception and are left out.
    """
    fixes = readings.select("container_id", "timestamp", "reading_id", "gps_lat", "gps_lon").dropna(
        subset=["container_id", "timestamp", "gps_lat", "gps_lon"]
    ).where((F.col("gps_lat") != 0) | (F.col("gps_lon") != 0))
    placed = fixes.select("*", *_cells(F.col("gps_lat"), F.col("gps_lon"), radius_km)).join(
        bounded_broadcast(_markets_by_cell(markets, radius_km)), CELL, "left"
    )

    def measured(market: Column) -> Column:
        distances = F.transform(
            market["positions"], lambda p: haversine_km(F.col("gps_lat"), F.col("gps_lon"), p["gps_lat"], p["gps_lon"])
        )
        return F.struct(market["market_id"].alias("market_id"), F.array_min(distances).alias("km"))

    near = F.filter(F.transform("_markets", measured), lambda m: m["km"] <= F.lit(radius_km))
    bucket = Window.partitionBy("container_id", "_bucket")
    order = ["timestamp", "reading_id", "gps_lat", "gps_lon"]
    numbered = (
        placed.withColumn("_bucket", F.floor(F.unix_micros("timestamp") / F.lit(bucket_micros)))
        .withColumns({"_place": F.row_number().over(bucket.orderBy(*order)), "_last": F.count("*").over(bucket)})
        # A fix near no market stays as a row without one, so that each bucket remains visible.
        .select("container_id", "timestamp", "_bucket", "_place", "_last", F.explode_outer(near).alias("_near"))
        .select("*", "_near.*")
    )
    among = Window.partitionBy("container_id", "_bucket", "market_id").orderBy("_place")
    run = F.when(F.col("market_id").isNotNull(), F.col("_place") - F.row_number().over(among))
    pieces = numbered.withColumn("_run", run).groupBy("container_id", "_bucket", "market_id", "_run", "_last").agg(
        F.min("_place").alias("_from"), F.max("_place").alias("_to"), F.min("timestamp").alias("arrived_ts"),
        F.max("timestamp").alias("left_ts"), F.count("*").alias("fixes"), F.min("km").alias("closest_km"),
    )
    # Buckets without fixes do not interrupt a visit.
    ranked = pieces.withColumn("_nth", F.dense_rank().over(Window.partitionBy("container_id").orderBy("_bucket")))
    along = Window.partitionBy("container_id", "market_id").orderBy("_nth", "_from")
    goes_on = (
        (F.col("_from") == 1) & (F.lag("_nth").over(along) == F.col("_nth") - 1)
        & (F.lag("_to").over(along) == F.lag("_last").over(along))
    )
    visits = ranked.where(F.col("market_id").isNotNull()).withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn(
        "_visit", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return visits.groupBy("container_id", "market_id", "_visit").agg(
        F.min("arrived_ts").alias("arrived_ts"), F.max("left_ts").alias("left_ts"),
        F.sum("fixes").alias("fixes"), F.min("closest_km").alias("closest_km"),
    ).select(
        "container_id", "market_id", "arrived_ts", "left_ts",
        hours_between(F.col("arrived_ts"), F.col("left_ts")).alias("dwell_hours"), "fixes", "closest_km",
    )


# Expected-result SQL (DuckDB dialect): every fix against every market, runs by windows over whole containers.

MARKET_VISITS_SQL = """
WITH f AS (
  SELECT container_id, timestamp, gps_lat, gps_lon,
         row_number() OVER (PARTITION BY container_id
                            ORDER BY timestamp, reading_id NULLS FIRST, gps_lat, gps_lon) AS place
  FROM raw_readings
  WHERE container_id IS NOT NULL AND timestamp IS NOT NULL AND gps_lat IS NOT NULL AND gps_lon IS NOT NULL
    AND NOT (gps_lat = 0 AND gps_lon = 0)),
d AS (
  SELECT f.container_id, f.timestamp, f.place, m.market_id,
         min(2 * 6371 * asin(sqrt(least(1::DOUBLE, power(sin(radians(m.gps_lat - f.gps_lat) / 2), 2)
             + cos(radians(f.gps_lat)) * cos(radians(m.gps_lat))
               * power(sin(radians(m.gps_lon - f.gps_lon) / 2), 2))))) AS km
  FROM f JOIN (SELECT DISTINCT market_id, gps_lat, gps_lon FROM market_price_data
               WHERE gps_lat IS NOT NULL AND gps_lon IS NOT NULL) m ON true
  GROUP BY f.container_id, f.timestamp, f.place, m.market_id),
n AS (
  SELECT *, place - row_number() OVER (PARTITION BY container_id, market_id ORDER BY place) AS visit
  FROM d WHERE km <= 50)
SELECT container_id, market_id, min(timestamp) AS arrived_ts, max(timestamp) AS left_ts,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp)))::DOUBLE / 3600000000::DOUBLE AS dwell_hours,
       count(*)::BIGINT AS fixes, min(km) AS closest_km
FROM n GROUP BY container_id, market_id, visit
"""

"""The reporting layer: staged and clean readings and the summary marts built on them.

All aggregations group on exact text: case or space variants of a commodity or container are
separate groups and NULL is a group of its own. Every landed row counts, repeats included.
Aggregates are declarative ``groupBy`` calls, so Spark combines partial results inside each task
before the shuffle; a container or commodity holding a large share of the rows therefore costs
one small partial row per task, not a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.timecols import utc_date, utc_hour_start
from frostline.operators.joins import bounded_broadcast
from frostline.schemas import READING_COLUMNS

# Readings above this temperature (degrees C) are tagged ALERT, whatever the commodity.
DEFAULT_ALERT_THRESHOLD_C = 6.0


def staged_readings(raw: DataFrame) -> DataFrame:
    """The nine reading columns of the raw table, unchanged: no cast, filter or deduplication."""
    return raw.select(*READING_COLUMNS)


def temperature_status_col(temperature, threshold: float = DEFAULT_ALERT_THRESHOLD_C):
    """'ALERT' above the threshold, else 'NORMAL' (the threshold itself and NULL are NORMAL)."""
    return F.when(temperature > F.lit(threshold), "ALERT").otherwise("NORMAL")


def sensor_clean(staged: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD_C) -> DataFrame:
    """Clean view: every staged reading with its temperature status; reading_id is dropped."""
    return staged.select(
        "container_id",
        "commodity_type",
        "timestamp",
        "temperature_c",
        "humidity_pct",
        "gps_lat",
        "gps_lon",
        "anomaly",
        temperature_status_col(F.col("temperature_c"), threshold).alias("temperature_status"),
    )


def commodity_summary(clean: DataFrame) -> DataFrame:
    """Mean temperature and humidity, reading count and anomaly count per commodity."""
    return clean.groupBy("commodity_type").agg(
        F.avg("temperature_c").alias("avg_temperature"),
        F.avg("humidity_pct").alias("avg_humidity"),
        F.count(F.lit(1)).alias("total_readings"),
        F.count_if(F.col("anomaly")).alias("anomalies"),
    )


def container_history(clean: DataFrame) -> DataFrame:
    """All-time temperature statistics per (container, commodity) pair."""
    return clean.groupBy("container_id", "commodity_type").agg(
        F.avg("temperature_c").alias("avg_temperature"),
        F.max("temperature_c").alias("max_temperature"),
        F.min("temperature_c").alias("min_temperature"),
        F.count(F.lit(1)).alias("total_readings"),
    )


def sensor_pricing(clean: DataFrame, commodity_prices: DataFrame) -> DataFrame:
    """Every clean reading with its seed price per kg; unpriced readings keep a NULL price.

    The price seed is a small dimension, joined by a size-checked broadcast, so the readings are
    never shuffled. A commodity priced twice yields two rows, as an exact left join does.
    """
    prices = bounded_broadcast(commodity_prices.select("commodity_type", "price_per_kg"))
    return clean.join(prices, "commodity_type", "left").select(
        "container_id",
        "commodity_type",
        "timestamp",
        "temperature_c",
        "humidity_pct",
        "temperature_status",
        "price_per_kg",
    )


def commodity_daily_conditions(raw: DataFrame) -> DataFrame:
    """Per commodity and UTC day: readings, temperature spread, humidity, anomalies, containers.

    The distinct container count is exact; it is computed as a two-level aggregation (distinct
    container per group, then count), which Spark plans as partial aggregates on both levels.
    """
    return (
        raw.where(F.col("timestamp").isNotNull())
        .withColumn("day", utc_date(F.col("timestamp")))
        .groupBy("commodity_type", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature_c").alias("avg_temperature"),
            F.min("temperature_c").alias("min_temperature"),
            F.max("temperature_c").alias("max_temperature"),
            F.avg("humidity_pct").alias("avg_humidity"),
            F.count_if(F.col("anomaly")).alias("anomalies"),
            F.count_distinct("container_id").alias("containers"),
        )
    )


def container_hourly_conditions(
    raw: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD_C
) -> DataFrame:
    """Per container and UTC hour: readings, temperature spread, humidity and alert count."""
    return (
        raw.where(F.col("container_id").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("hour_start", utc_hour_start(F.col("timestamp")))
        .groupBy("container_id", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature_c").alias("avg_temperature"),
            F.min("temperature_c").alias("min_temperature"),
            F.max("temperature_c").alias("max_temperature"),
            F.avg("humidity_pct").alias("avg_humidity"),
            F.count_if(F.col("temperature_c") > F.lit(threshold)).alias("alerts"),
        )
    )


def city_price_spread(city_prices: DataFrame) -> DataFrame:
    """Quote count, distinct cities and price range per commodity of the city price list."""
    return city_prices.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("city").alias("cities"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


# Expected-result SQL (DuckDB dialect) stating each result over the stored tables; tests compare the
# DataFrame jobs above with these statements.

STAGED_READINGS_SQL = """
SELECT timestamp, container_id, commodity_type, temperature_c, humidity_pct, gps_lat, gps_lon,
       reading_id, anomaly
FROM raw_readings
"""

TEMPERATURE_STATUS_SQL = """
SELECT container_id, commodity_type, timestamp, temperature_c, humidity_pct, gps_lat, gps_lon,
       anomaly, CASE WHEN temperature_c > 6 THEN 'ALERT' ELSE 'NORMAL' END AS temperature_status
FROM raw_readings
"""

COMMODITY_SUMMARY_SQL = """
SELECT commodity_type, avg(temperature_c) AS avg_temperature, avg(humidity_pct) AS avg_humidity,
       count(*)::BIGINT AS total_readings,
       count(*) FILTER (WHERE anomaly)::BIGINT AS anomalies
FROM raw_readings GROUP BY commodity_type
"""

CONTAINER_HISTORY_SQL = """
SELECT container_id, commodity_type, avg(temperature_c) AS avg_temperature,
       max(temperature_c) AS max_temperature, min(temperature_c) AS min_temperature,
       count(*)::BIGINT AS total_readings
FROM raw_readings GROUP BY container_id, commodity_type
"""

SENSOR_PRICING_SQL = """
SELECT r.container_id, r.commodity_type, r.timestamp, r.temperature_c, r.humidity_pct,
       CASE WHEN r.temperature_c > 6 THEN 'ALERT' ELSE 'NORMAL' END AS temperature_status,
       p.price_per_kg
FROM raw_readings r LEFT JOIN commodity_prices p ON r.commodity_type = p.commodity_type
"""

COMMODITY_DAILY_CONDITIONS_SQL = """
SELECT commodity_type, CAST(timezone('UTC', timestamp) AS DATE) AS day,
       count(*)::BIGINT AS readings, avg(temperature_c) AS avg_temperature,
       min(temperature_c) AS min_temperature, max(temperature_c) AS max_temperature,
       avg(humidity_pct) AS avg_humidity, count(*) FILTER (WHERE anomaly)::BIGINT AS anomalies,
       count(DISTINCT container_id)::BIGINT AS containers
FROM raw_readings WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

CONTAINER_HOURLY_CONDITIONS_SQL = """
SELECT container_id, date_trunc('hour', timezone('UTC', timestamp)) AS hour_start,
       count(*)::BIGINT AS readings, avg(temperature_c) AS avg_temperature,
       min(temperature_c) AS min_temperature, max(temperature_c) AS max_temperature,
       avg(humidity_pct) AS avg_humidity,
       count(*) FILTER (WHERE temperature_c > 6)::BIGINT AS alerts
FROM raw_readings WHERE container_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
"""

CITY_PRICE_SPREAD_SQL = """
SELECT commodity, count(*)::BIGINT AS quotes, count(DISTINCT city)::BIGINT AS cities,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM city_prices GROUP BY commodity
"""

PRICE_LISTS_SQL = """
SELECT 'seed' AS source, CAST(NULL AS VARCHAR) AS city, commodity_type AS commodity,
       price_per_kg AS price
FROM commodity_prices
UNION ALL
SELECT 'city', city, commodity, price FROM city_prices
"""


def band_compliance_daily(raw: DataFrame, spoilage_reference: DataFrame) -> DataFrame:
    """Per commodity and UTC day: how many readings sat inside the ideal temperature band.

    Readings with a time and temperature whose commodity has a rule (exact text). ``in_band``
    counts readings within [min, max] inclusive; ``compliance`` is their share; the mean excess
    is the average distance outside the band over all counted readings (0 inside). Rules are a
    small dimension, broadcast after a size check; the aggregation combines partially.
    """
    rules = bounded_broadcast(
        spoilage_reference.select("commodity_type", "ideal_temp_min_c", "ideal_temp_max_c")
    )
    t, lo, hi = F.col("temperature_c"), F.col("ideal_temp_min_c"), F.col("ideal_temp_max_c")
    inside = (t >= lo) & (t <= hi)
    excess = F.greatest(F.lit(0.0), t - hi) + F.greatest(F.lit(0.0), lo - t)
    return (
        raw.where(F.col("timestamp").isNotNull() & t.isNotNull())
        .join(rules, "commodity_type", "inner")
        .withColumn("day", utc_date(F.col("timestamp")))
        .groupBy("commodity_type", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(inside).alias("in_band"),
            F.avg(excess).alias("mean_excess_c"),
        )
        .withColumn("compliance", F.col("in_band") / F.col("readings"))
        .select("commodity_type", "day", "readings", "in_band", "compliance", "mean_excess_c")
    )


BAND_COMPLIANCE_DAILY_SQL = """
SELECT r.commodity_type, CAST(timezone('UTC', r.timestamp) AS DATE) AS day,
       count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE r.temperature_c >= s.ideal_temp_min_c
                          AND r.temperature_c <= s.ideal_temp_max_c)::BIGINT AS in_band,
       count(*) FILTER (WHERE r.temperature_c >= s.ideal_temp_min_c
                          AND r.temperature_c <= s.ideal_temp_max_c)::DOUBLE / count(*) AS compliance,
       avg(coalesce(greatest(0::DOUBLE, r.temperature_c - s.ideal_temp_max_c), 0)
           + coalesce(greatest(0::DOUBLE, s.ideal_temp_min_c - r.temperature_c), 0)) AS mean_excess_c
FROM raw_readings r JOIN spoilage_reference s ON s.commodity_type = r.commodity_type
WHERE r.timestamp IS NOT NULL AND r.temperature_c IS NOT NULL
GROUP BY 1, 2
"""

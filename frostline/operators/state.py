"""Container state: the latest reading and exposure statistics of every container.

The state is one ``groupBy("container_id")``. The current reading is picked with ``max`` over a
struct whose leading fields are the ordering key ``(timestamp, reading_id)``, so the choice is
made inside the aggregation and combined partially in every task. A container that holds a large
share of all readings therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.timecols import hours_between

STATE_COLUMNS = [
    "container_id",
    "commodity_type",
    "first_reading_ts",
    "latest_reading_ts",
    "hours_elapsed",
    "current_temperature_c",
    "current_humidity_pct",
    "current_gps_lat",
    "current_gps_lon",
    "avg_temperature_c",
    "max_temperature_c",
    "min_temperature_c",
    "avg_humidity_pct",
    "anomaly_reading_count",
    "total_valid_readings",
]


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings that can describe a container: container, time, temperature and humidity known.

    Anomalies and sentinel values stay: they are part of what the load went through.
    """
    return readings.where(
        F.col("container_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("temperature_c").isNotNull()
        & F.col("humidity_pct").isNotNull()
    )


def current_reading_struct() -> F.Column:
    """Struct ordered by (timestamp, reading_id), NULL reading ids lowest; max() picks the latest.

    The remaining fields make ties deterministic: equal keys yield one consistent row.
    """
    return F.struct(
        F.col("timestamp").alias("ts"),
        F.col("reading_id").alias("rid"),
        F.col("commodity_type").alias("commodity_type"),
        F.col("temperature_c").alias("temperature_c"),
        F.col("humidity_pct").alias("humidity_pct"),
        F.col("gps_lat").alias("gps_lat"),
        F.col("gps_lon").alias("gps_lon"),
    )


def partial_state(valid: DataFrame, *keys: str) -> DataFrame:
    """Mergeable per-key state: sums, counts, extremes and the latest reading.

    Every column combines associatively, so states of disjoint batches can be merged with
    :func:`merge_partial_states` and finished with :func:`finish_state`.
    """
    return valid.groupBy("container_id", *keys).agg(
        F.min("timestamp").alias("first_reading_ts"),
        F.max("timestamp").alias("latest_reading_ts"),
        F.max(current_reading_struct()).alias("current"),
        F.sum("temperature_c").alias("sum_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.sum("humidity_pct").alias("sum_humidity_pct"),
        F.count_if(F.col("anomaly")).alias("anomaly_reading_count"),
        F.count(F.lit(1)).alias("total_valid_readings"),
    )


def merge_partial_states(states: DataFrame, *keys: str) -> DataFrame:
    """Combine partial states of the same container (from several batches) into one."""
    return states.groupBy("container_id", *keys).agg(
        F.min("first_reading_ts").alias("first_reading_ts"),
        F.max("latest_reading_ts").alias("latest_reading_ts"),
        F.max("current").alias("current"),
        F.sum("sum_temperature_c").alias("sum_temperature_c"),
        F.max("max_temperature_c").alias("max_temperature_c"),
        F.min("min_temperature_c").alias("min_temperature_c"),
        F.sum("sum_humidity_pct").alias("sum_humidity_pct"),
        F.sum("anomaly_reading_count").alias("anomaly_reading_count"),
        F.sum("total_valid_readings").alias("total_valid_readings"),
    )


def finish_state(states: DataFrame, *keys: str) -> DataFrame:
    """Turn a partial state into the published container state columns."""
    n = F.col("total_valid_readings")
    return states.select(
        *keys,
        "container_id",
        F.col("current.commodity_type").alias("commodity_type"),
        "first_reading_ts",
        "latest_reading_ts",
        hours_between(F.col("first_reading_ts"), F.col("latest_reading_ts")).alias(
            "hours_elapsed"
        ),
        F.col("current.temperature_c").alias("current_temperature_c"),
        F.col("current.humidity_pct").alias("current_humidity_pct"),
        F.col("current.gps_lat").alias("current_gps_lat"),
        F.col("current.gps_lon").alias("current_gps_lon"),
        (F.col("sum_temperature_c") / n).alias("avg_temperature_c"),
        "max_temperature_c",
        "min_temperature_c",
        (F.col("sum_humidity_pct") / n).alias("avg_humidity_pct"),
        F.col("anomaly_reading_count").cast("long").alias("anomaly_reading_count"),
        F.col("total_valid_readings").cast("long").alias("total_valid_readings"),
    )


def container_state(readings: DataFrame) -> DataFrame:
    """Current state and exposure statistics of every container, from its valid readings."""
    valid = valid_readings(readings)
    return valid.groupBy("container_id").agg(
        F.min("timestamp").alias("first_reading_ts"),
        F.max("timestamp").alias("latest_reading_ts"),
        F.max(current_reading_struct()).alias("current"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
        F.count_if(F.col("anomaly")).alias("anomaly_reading_count"),
        F.count(F.lit(1)).alias("total_valid_readings"),
    ).select(
        "container_id",
        F.col("current.commodity_type").alias("commodity_type"),
        "first_reading_ts",
        "latest_reading_ts",
        hours_between(F.col("first_reading_ts"), F.col("latest_reading_ts")).alias(
            "hours_elapsed"
        ),
        F.col("current.temperature_c").alias("current_temperature_c"),
        F.col("current.humidity_pct").alias("current_humidity_pct"),
        F.col("current.gps_lat").alias("current_gps_lat"),
        F.col("current.gps_lon").alias("current_gps_lon"),
        "avg_temperature_c",
        "max_temperature_c",
        "min_temperature_c",
        "avg_humidity_pct",
        "anomaly_reading_count",
        "total_valid_readings",
    )


# Expected-result SQL (DuckDB dialect) stating the container state over the stored tables; tests
# compare :func:`container_state` with it.

CONTAINER_STATE_SQL = """
WITH v AS (
  SELECT * FROM raw_readings
  WHERE container_id IS NOT NULL AND timestamp IS NOT NULL
    AND temperature_c IS NOT NULL AND humidity_pct IS NOT NULL),
agg AS (
  SELECT container_id, min(timestamp) AS first_reading_ts, max(timestamp) AS latest_reading_ts,
         avg(temperature_c) AS avg_temperature_c, max(temperature_c) AS max_temperature_c,
         min(temperature_c) AS min_temperature_c, avg(humidity_pct) AS avg_humidity_pct,
         count(*) FILTER (WHERE anomaly)::BIGINT AS anomaly_reading_count,
         count(*)::BIGINT AS total_valid_readings
  FROM v GROUP BY container_id),
cur AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (
      PARTITION BY container_id
      ORDER BY timestamp DESC, reading_id DESC NULLS LAST, commodity_type DESC NULLS LAST,
               temperature_c DESC, humidity_pct DESC, gps_lat DESC NULLS LAST,
               gps_lon DESC NULLS LAST) AS rn
    FROM v) WHERE rn = 1)
SELECT a.container_id, c.commodity_type, a.first_reading_ts, a.latest_reading_ts,
       (epoch_us(a.latest_reading_ts) - epoch_us(a.first_reading_ts))::DOUBLE / 3600000000::DOUBLE
         AS hours_elapsed,
       c.temperature_c AS current_temperature_c, c.humidity_pct AS current_humidity_pct,
       c.gps_lat AS current_gps_lat, c.gps_lon AS current_gps_lon,
       a.avg_temperature_c, a.max_temperature_c, a.min_temperature_c, a.avg_humidity_pct,
       a.anomaly_reading_count, a.total_valid_readings
FROM agg a JOIN cur c USING (container_id)
"""
